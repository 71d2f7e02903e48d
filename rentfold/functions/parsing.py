"""Strict parsing of trimmed strings. Unparseable values become null.

Spark's casts alone are too lenient for validation: they accept `2026-03` as a date and `5d` or `NaN` as a number.
"""

DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
NUMBER_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Date range of a 64-bit nanosecond timestamp. Sentinel dates like 9999-12-31 are out of range.
EARLIEST_DATE = "1677-09-22"
LATEST_DATE = "2262-04-11"


def _cast_if_matches(text: str, pattern: str, sql_type: str) -> str:
    # Check the pattern first, because every failed cast incurs the cost of a JVM exception.
    return f"if({text} rlike r'{pattern}', try_cast({text} as {sql_type}), null)"


def strict_date(text: str) -> str:
    """Parse a valid, in-range date in year-month-day format, with no extra characters."""
    date = _cast_if_matches(text, DATE_PATTERN, "date")
    return f"if({date} >= date'{EARLIEST_DATE}' and {date} <= date'{LATEST_DATE}', {date}, null)"


def strict_number(text: str) -> str:
    """Parse a finite number in ASCII digits, with optional sign, decimal point and exponent."""
    number = _cast_if_matches(text, NUMBER_PATTERN, "double")
    return f"if({number} > double('-infinity') and {number} < double('infinity'), {number}, null)"


def strict_flag(text: str) -> str:
    """Parse exactly '0' or '1' as an integer flag."""
    return f"case {text} when '0' then 0 when '1' then 1 end"


def parse_as_type(text: str, sql_type: str) -> str:
    """Parse text as `sql_type`, which must be one of the types used in the extract schemas."""
    parsers = {
        "string": str,
        "date": strict_date,
        "double": strict_number,
        "int": strict_flag,
    }
    return parsers[sql_type](text)
