"""Candidate repairs for values that fail strict parsing.

Each `*_repairs` function takes a trimmed string expression and returns candidate corrections keyed by repair reason.
A candidate evaluates to null when its reason does not apply.
"""

from collections.abc import Iterable

# Placeholders that users enter for missing values.
NULL_PLACEHOLDERS = (
    "N/A",
    "NA",
    "NAN",
    "NONE",
    "NULL",
    "TBD",
    "-",
    "0000-00-00",
    "9999-12-31",
)
FLAG_SPELLINGS = {
    "1": ("Y", "YES", "TRUE", "1.0", "01"),
    "0": ("N", "NO", "FALSE", "0.0", "00"),
}

_SLASHED_DATE = r"^([0-9]{1,2})[/.]([0-9]{1,2})[/.]([0-9]{4})\z"


def _is_in(text: str, values: Iterable[str]) -> str:
    return f"{text} in ({', '.join(map(repr, values))})"


def _replace_if_matches(text: str, pattern: str, replacement: str) -> str:
    return f"if({text} rlike r'{pattern}', regexp_replace({text}, r'{pattern}', '{replacement}'), null)"


def _reformat_date(text: str, pattern: str, replacement: str) -> str:
    return (
        f"string(try_cast({_replace_if_matches(text, pattern, replacement)} as date))"
    )


def parse_day_first_date(text: str) -> str:
    """Convert a date like 31/01/2026 to ISO format, or null if it is invalid."""
    return _reformat_date(text, _SLASHED_DATE, "$3-$2-$1")


def parse_month_first_date(text: str) -> str:
    """Convert a date like 01/31/2026 to ISO format, or null if it is invalid."""
    return _reformat_date(text, _SLASHED_DATE, "$3-$1-$2")


def date_repairs(text: str, date_order: str) -> dict[str, str]:
    """Return repairs for dates in other formats.

    `date_order` evaluates to `day` or `month` if the source is known to put that part first.
    """
    dates = f"{parse_day_first_date(text)}, {parse_month_first_date(text)}"
    date_from_serial = f"string(date_add(date'1899-12-30', try_cast({text} as int)))"
    return {
        "date with a time of day": _reformat_date(
            text, r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})[ T][0-9:.]+\z", "$1"
        ),
        "year, month and day without hyphens": _reformat_date(
            text, r"^([0-9]{4})[/.]?([0-9]{2})[/.]?([0-9]{2})\z", "$1-$2-$3"
        ),
        "spreadsheet day number": rf"if({text} rlike r'^[345][0-9]{{4}}\z', {date_from_serial}, null)",
        "day and month can be read in one way only": f"if(least({dates}) = greatest({dates}), least({dates}), null)",
        "day and month in the order of the source's unambiguous dates": (
            f"case {date_order} when 'day' then {parse_day_first_date(text)} when 'month' then {parse_month_first_date(text)} end"
        ),
    }


def month_repairs(text: str) -> dict[str, str]:
    """Return repairs for year-month values, for columns where the day does not matter."""
    return {
        "month without a day": _reformat_date(
            text, r"^([0-9]{4}-[0-9]{1,2})\z", "$1-01"
        )
    }


def number_repairs(text: str) -> dict[str, str]:
    """Return repairs that strip number formatting. Negative and infinite values cannot be safely repaired."""
    digits = f"regexp_replace({text}, '[^0-9.]', '')"
    formats = {
        "number with a currency sign": r"\$[0-9]+(\.[0-9]+)?",
        "number with thousands separators": r"\$?[1-9][0-9]{0,2}(,[0-9]{3})+(\.[0-9]+)?",
        "number with a type suffix": r"[0-9]+(\.[0-9]+)?[dDfF]",
    }
    return {
        reason: rf"if({text} rlike r'^{pattern}\z', {digits}, null)"
        for reason, pattern in formats.items()
    }


def flag_repairs(text: str) -> dict[str, str]:
    """Return repairs that normalize alternative flag spellings to 0 or 1."""
    cases = " ".join(
        f"when {_is_in(f'upper({text})', aliases)} then '{flag}'"
        for flag, aliases in FLAG_SPELLINGS.items()
    )
    return {"another spelling of the flag": f"case {cases} end"}


def category_repairs(text: str, categories: Iterable[str]) -> dict[str, str]:
    """Return repairs for known categories with the wrong case or a trailing note. Unknown values are not inferred."""
    candidates = {
        "category in another case": f"upper({text})",
        "category followed by a note": f"upper(regexp_extract({text}, '^([A-Za-z]+) - ', 1))",
    }
    return {
        reason: f"if({_is_in(expr, categories)}, {expr}, null)"
        for reason, expr in candidates.items()
    }


def placeholder_repairs(text: str) -> dict[str, str]:
    """Return repairs that replace null placeholders with an empty string, for nullable columns."""
    return {
        "placeholder for a missing value": f"if({_is_in(f'upper({text})', NULL_PLACEHOLDERS)}, '', null)"
    }
