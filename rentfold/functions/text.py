"""SQL helpers for string cleaning and semicolon-delimited code lists."""

from collections.abc import Mapping

# The characters with the Unicode White_Space property, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def to_sql_literal(text: str) -> str:
    """Escape and quote arbitrary text as a SQL string literal."""
    escaped = (
        char if " " <= char <= "~" and char not in "\\'$" else f"\\U{ord(char):08x}"
        for char in text
    )
    return f"'{''.join(escaped)}'"


def identifier(name: str) -> str:
    """Escape and quote an arbitrary name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing Unicode whitespace.

    Trimming by a character set is expensive, so it is skipped for values that start and end with visible ASCII.
    """
    is_trimmed = f"{text} >= '!' and {text} < '~' and substring(binary({text}), -1) between X'21' and X'7E'"
    return f"if({is_trimmed}, {text}, btrim({text}, {to_sql_literal(WHITE_SPACE)}))"


def trim_to_empty(text: str) -> str:
    """Trim whitespace and replace null with an empty string."""
    return f"coalesce({trim_whitespace(text)}, '')"


def build_code_list(conditions: Mapping[str, str]) -> str:
    """Build a sorted, semicolon-delimited list of the codes whose condition is true, or null if there are none."""
    codes = ", ".join(
        f"if({conditions[code]}, '{code}', null)" for code in sorted(conditions)
    )
    return f"nullif(concat_ws(';', {codes}), '')"


def split_codes(codes: str) -> str:
    """Split a code list into an array. Null yields an empty array."""
    return f"coalesce(split({codes}, ';'), array())"


def join_codes(codes: str) -> str:
    """Join an array of distinct codes into a sorted code list. An empty array yields null."""
    return f"nullif(array_join(sort_array({codes}), ';'), '')"
