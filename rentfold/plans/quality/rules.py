"""Row-level validation rules, each defined as a reason code and a SQL failure condition.

In a condition, a column name refers to its trimmed and parsed value, which is null if parsing fails, and
`<column>_text` refers to its trimmed text. A condition that evaluates to null is not a violation.
"""

from rentfold.functions.measures import IS_OPEN, IS_RESOLVED, RESPONSE_LIMIT
from rentfold.period import Period
from rentfold.sources.extracts import (
    LEASES,
    METER_READINGS,
    PROPERTIES,
    UNITS,
    WORK_ORDERS,
    Source,
)

# Reason codes for cross-row checks, assigned by the `validation` module.
EXACT_DUPLICATE = "EXACT_DUPLICATE"
DUPLICATE_ID = "DUPLICATE_ID"
DUPLICATE_UNIT_MONTH = "DUPLICATE_UNIT_MONTH"
OVERLAPPING_LEASE = "OVERLAPPING_LEASE"
UNKNOWN_PARENT = {PROPERTIES: "UNKNOWN_PROPERTY", UNITS: "UNKNOWN_UNIT"}

# Warning only: counted in the quality report, but the work order is not rejected.
MISSING_RESPONSE_RETAINED = "MISSING_RESPONSE_RETAINED"


def _is_invalid_amount(column: str) -> str:
    return f"{column} is null or {column} < 0"


def _is_unparseable(column: str) -> str:
    return f"{column} is null and {column}_text <> ''"


def row_rules(source: Source, period: Period) -> dict[str, str]:
    """Return a source's row-level rules. Only meter readings are checked against the reporting period."""
    rules = {
        PROPERTIES: {
            "MISSING_PROPERTY_NAME": "property_name = ''",
            "MISSING_CITY": "city = ''",
        },
        UNITS: {
            "INVALID_FLOOR_AREA_SQM": _is_invalid_amount("floor_area_sqm"),
            "ZERO_AREA": "floor_area_sqm = 0",
            "INVALID_ACTIVE": "active is null",
        },
        LEASES: {
            "INVALID_START_DATE": "start_date is null",
            "INVALID_END_DATE": _is_unparseable("end_date"),
            "LEASE_DATE_ORDER": "start_date > end_date",
            "INVALID_MONTHLY_RENT_USD": _is_invalid_amount("monthly_rent_usd"),
        },
        WORK_ORDERS: {
            "INVALID_OPENED_DATE": "opened_date is null",
            "INVALID_CLOSED_DATE": _is_unparseable("closed_date"),
            "WORK_ORDER_DATE_ORDER": "opened_date > closed_date",
            "INVALID_PRIORITY": f"{RESPONSE_LIMIT} is null",
            "INVALID_RESPONSE_HOURS": f"{_is_unparseable('response_hours')} or response_hours < 0",
            "INVALID_COST_USD": _is_invalid_amount("cost_usd"),
            "INVALID_STATUS": f"not ({IS_OPEN} or {IS_RESOLVED})",
            "MISSING_CLOSED_DATE": f"{IS_RESOLVED} and closed_date is null",
            "OPEN_WITH_CLOSED_DATE": f"{IS_OPEN} and closed_date is not null",
        },
        METER_READINGS: {
            "INVALID_READING_MONTH": "reading_month is null",
            "READING_OUT_OF_RANGE": f"{period.contains('reading_month')} is not true",
            "INVALID_ENERGY_KWH": _is_invalid_amount("energy_kwh"),
        },
    }
    return {"MISSING_ID": f"{source.key} = ''", **rules[source]}
