"""Schemas of the five operational extracts that site offices deliver."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# Name of the struct column in raw rows that holds any columns beyond the required ones.
EXTRAS = "extras"


@dataclass(frozen=True, eq=False)
class Source:
    """An extract's required columns and their parsed types. The first column is the primary key."""

    name: str
    types: Mapping[str, str]
    parent: Source | None = None
    optional: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def filename(self) -> str:
        return f"{self.name}.csv"

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def text_schema(self) -> str:
        return ", ".join(f"{column} string" for column in self.types)

    def columns_of_type(self, sql_type: str) -> list[str]:
        return [
            column
            for column, declared_type in self.types.items()
            if declared_type == sql_type
        ]


PROPERTIES = Source(
    "properties", {"property_id": "string", "property_name": "string", "city": "string"}
)
UNITS = Source(
    "units",
    {
        "unit_id": "string",
        "property_id": "string",
        "floor_area_sqm": "double",
        "active": "int",
    },
    parent=PROPERTIES,
)
LEASES = Source(
    "leases",
    {
        "lease_id": "string",
        "unit_id": "string",
        "start_date": "date",
        "end_date": "date",
        "monthly_rent_usd": "double",
    },
    parent=UNITS,
    optional=("end_date",),
)
WORK_ORDERS = Source(
    "work_orders",
    {
        "work_order_id": "string",
        "unit_id": "string",
        "opened_date": "date",
        "closed_date": "date",
        "priority": "string",
        "response_hours": "double",
        "cost_usd": "double",
        "status": "string",
    },
    parent=UNITS,
    optional=("closed_date", "response_hours"),
)
METER_READINGS = Source(
    "meter_readings",
    {
        "reading_id": "string",
        "unit_id": "string",
        "reading_month": "date",
        "energy_kwh": "double",
    },
    parent=UNITS,
)

UNIT_CHILDREN = (LEASES, WORK_ORDERS, METER_READINGS)
SOURCES = (PROPERTIES, UNITS, *UNIT_CHILDREN)
