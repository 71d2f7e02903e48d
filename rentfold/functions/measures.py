"""Portfolio rate and SLA definitions, shared by every table and report."""

# First-response SLA for work orders, in hours, by priority.
RESPONSE_LIMIT_HOURS = {"CRITICAL": 4, "HIGH": 12, "MEDIUM": 48, "LOW": 72}
STATUSES = ("OPEN", "RESOLVED")

# Numerator and denominator of each reported rate.
RATES = {
    "occupancy_rate": ("occupied_units", "total_units"),
    "sla_compliance_rate": ("sla_compliant_orders", "sla_eligible_orders"),
    "energy_intensity_kwh_sqm": ("energy_kwh", "floor_area_sqm"),
}

RESPONSE_LIMIT = "case priority {} end".format(
    " ".join(
        f"when '{priority}' then {hours}"
        for priority, hours in RESPONSE_LIMIT_HOURS.items()
    )
)
IS_OPEN = "status = 'OPEN'"
IS_RESOLVED = "status = 'RESOLVED'"
IS_COMPLIANT = f"coalesce({IS_RESOLVED} and response_hours <= {RESPONSE_LIMIT}, false)"

# Predicate for each work order count. A resolved order without a response is not compliant.
ORDER_COUNTS = {
    "open_orders": IS_OPEN,
    "resolved_orders": IS_RESOLVED,
    "sla_compliant_orders": IS_COMPLIANT,
    "missing_response_orders": f"{IS_RESOLVED} and response_hours is null",
}


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide without rounding. A zero or null denominator yields null, since undefined is not the same as zero."""
    return f"try_divide(double({numerator}), double({denominator}))"


def row_rate(name: str) -> str:
    """Return the row-level expression for a rate in `RATES`."""
    return safe_divide(*RATES[name])


def weighted_rate(name: str) -> str:
    """Return the aggregate expression for a rate in `RATES`: a ratio of sums, not a mean of ratios."""
    numerator, denominator = RATES[name]
    return safe_divide(f"sum({numerator})", f"sum({denominator})")


def row_rates() -> list[str]:
    """Return aliased row-level expressions for all rates."""
    return [f"{row_rate(name)} as {name}" for name in RATES]


def weighted_rates() -> list[str]:
    """Return aliased aggregate expressions for all rates."""
    return [f"{weighted_rate(name)} as {name}" for name in RATES]


def truncate_to_month(date_expr: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date_expr}, 'month')"
