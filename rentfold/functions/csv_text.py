"""SQL expressions for parsing CSV stored in a string column.

Spark's CSV reader works on paths and applies one header to all files. Each extract has its own header and must be
rejected for errors that the reader tolerates, such as an unclosed quote.

Dialect: comma delimiters, CRLF or LF line endings, and double-quoted fields that may contain commas, doubled quotes
and line breaks. Quotes elsewhere are literal. All quantifiers are possessive, so matching takes linear time and
constant stack depth.
"""

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_PLAIN_TEXT = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!")){_PLAIN_TEXT}'
RECORD_PATTERN = rf"{_FIELD}(?:,{_FIELD})*+"

_LINE_WITHOUT_QUOTES = r'[^"\r\n]*+'


def decode_utf8(content: str) -> str:
    """Decode bytes as UTF-8 and strip the byte-order mark (BOM). Invalid UTF-8 yields null."""
    without_bom = f"if(substring({content}, 1, 3) = X'EFBBBF', substring({content}, 4), {content})"
    return f"try_validate_utf8(string({without_bom}))"


def records(text: str) -> str:
    """Split CSV text into records, skipping empty lines. A record with an unclosed quote runs to the end of input."""
    pattern = rf"\G((?:{_LINE_WITHOUT_QUOTES}|{RECORD_PATTERN})(?=\r?\n|\z)|(?s:.++))(?:\r?\n)?"
    return f"array_remove(regexp_extract_all({text}, r'{pattern}', 1), '')"


def is_complete_record(record: str) -> str:
    """Check that every quoted field in the record is closed."""
    return rf"{record} rlike r'^{RECORD_PATTERN}\z'"


def fields(record: str) -> str:
    """Split a record into an array of field values, unquoted but otherwise unchanged."""
    pattern = rf"""r'(?s)^"({_QUOTED_TEXT})"(.*)'"""
    unquoted = f"""replace(regexp_extract(field, {pattern}, 1), '""', '"') || regexp_extract(field, {pattern}, 2)"""
    raw_fields = rf"regexp_extract_all({record} || ',', r'\G({_FIELD}),', 1)"
    parsed_fields = f"""transform({raw_fields}, field -> if(startswith(field, '"'), {unquoted}, field))"""
    return f"""if(contains({record}, '"'), {parsed_fields}, split({record}, ',', -1))"""


def exceeds_field_count(record: str, max_fields: str) -> str:
    """Check whether the record has more than `max_fields` fields. Only records with enough commas are parsed."""
    comma_count = f"octet_length({record}) - octet_length(replace({record}, ',', ''))"
    return f"({comma_count} >= {max_fields} and size({fields(record)}) > {max_fields})"
