"""The dimensional mart: two dimensions and a fact table with natural keys.

Rates are derived at read time rather than stored, so they are always consistent with the underlying counts.
"""

from dataclasses import replace

from rentfold.operators.constraints import Table

AMOUNT = "decimal(18,2)"
TOTAL = "decimal(28,2)"


def _is_count(column: str) -> str:
    return f"{column} between 0 and 2147483647"


def _is_amount(column: str) -> str:
    return f"try_cast({column} as {AMOUNT}) >= 0"


DIM_PROPERTY = Table(
    "dim_property",
    {"property_id": "string", "property_name": "string", "city": "string"},
    key=("property_id",),
    checks={
        column: f"{column} <> ''" for column in ("property_id", "property_name", "city")
    },
)
DIM_MONTH = Table(
    "dim_month", {"month": "date"}, key=("month",), checks={"month": "day(month) = 1"}
)
FACTS = Table(
    "fact_property_month",
    {
        "property_id": "string",
        "month": "date",
        "total_units": "int",
        "occupied_units": "int",
        "earned_monthly_rent_usd": AMOUNT,
        "resolved_orders": "int",
        "sla_eligible_orders": "int",
        "sla_compliant_orders": "int",
        "sla_noncompliant_orders": "int",
        "missing_response_orders": "int",
        "open_orders": "int",
        "energy_kwh": AMOUNT,
        "floor_area_sqm": AMOUNT,
    },
    key=("property_id", "month"),
    nullable=("floor_area_sqm",),
    foreign_keys={"property_fk": DIM_PROPERTY, "month_fk": DIM_MONTH},
    # Each check constraint is named after the column it validates.
    checks={
        "month": "day(month) = 1",
        "total_units": _is_count("total_units"),
        "occupied_units": "occupied_units between 0 and total_units",
        "earned_monthly_rent_usd": _is_amount("earned_monthly_rent_usd"),
        "resolved_orders": _is_count("resolved_orders"),
        "sla_eligible_orders": "sla_eligible_orders = resolved_orders",
        "sla_compliant_orders": "sla_compliant_orders between 0 and sla_eligible_orders",
        "sla_noncompliant_orders": "sla_noncompliant_orders = try_subtract(resolved_orders, sla_compliant_orders)",
        "missing_response_orders": "missing_response_orders between 0 and sla_noncompliant_orders",
        "open_orders": _is_count("open_orders"),
        "energy_kwh": _is_amount("energy_kwh"),
        "floor_area_sqm": _is_amount("floor_area_sqm"),
    },
)

MART_TABLES = (DIM_PROPERTY, DIM_MONTH, FACTS)
FACT_MEASURES = [column for column in FACTS.columns if column not in FACTS.key]

# Each load populates the month dimension itself, so only the property foreign key must hold beforehand.
STAGED_FACTS = replace(FACTS, foreign_keys={"property_fk": DIM_PROPERTY})

# Incoming facts use wider types, so that out-of-range values can be reported.
UNROUNDED_FACT_TYPES = {
    column: {"int": "bigint", AMOUNT: "double"}.get(sql_type, sql_type)
    for column, sql_type in FACTS.types.items()
}
