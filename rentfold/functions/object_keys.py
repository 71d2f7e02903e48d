"""SQL expressions for object store keys and ETags."""

from rentfold.functions.text import to_sql_literal

# JSON's two-character escapes. Any other character outside printable ASCII is escaped as UTF-16 code units.
_JSON_ESCAPES = {
    '"': r"\"",
    "\\": r"\\",
    "\b": r"\b",
    "\f": r"\f",
    "\n": r"\n",
    "\r": r"\r",
    "\t": r"\t",
}
_JSON_PLAIN = r"[ !#-\[\]-~]"


def url_decode(key: str) -> str:
    """Decode a key's plus signs and %XX escapes once. Bare percent signs are preserved; invalid bytes become U+FFFD."""
    escaped_key = f"regexp_replace({key}, r'%(?![0-9A-Fa-f]{{2}})', '%25')"
    # The JVM replaces an encoded surrogate with a single U+FFFD, while Unicode recommends one per byte.
    # Substituting an invalid lead byte forces per-byte replacement.
    return f"url_decode(regexp_replace({escaped_key}, r'(?i)%ED(?=%[AB])', '%FF'))"


def strip_etag_quotes(etag: str) -> str:
    """Strip the surrounding double quotes from an ETag."""
    return f"""btrim({etag}, '"')"""


def is_raw_csv(key: str) -> str:
    """Check whether a key is a raw CSV extract. Audit records use another prefix, so they are never audited."""
    return rf"(startswith({key}, 'raw/') and right({key}, 4) rlike r'(?i)\.csv')"


def to_json_string(text: str) -> str:
    """Encode text as a quoted, ASCII-only JSON string."""
    short_escapes = " ".join(
        f"when run = {to_sql_literal(char)} then {to_sql_literal(code)}"
        for char, code in _JSON_ESCAPES.items()
    )
    astral_offset = "(ascii(run) - 65536)"
    escaped_run = rf"""case
        when run rlike r'^{_JSON_PLAIN}' then run
        {short_escapes}
        when {astral_offset} < 0 then format_string(r'\u%04x', ascii(run))
        else format_string(r'\u%04x\u%04x', 55296 + {astral_offset} div 1024, 56320 + {astral_offset} % 1024)
    end"""
    runs = f"regexp_extract_all({text}, r'(?s){_JSON_PLAIN}++|.', 0)"
    return (
        f"""concat('"', array_join(transform({runs}, run -> {escaped_run}), ''), '"')"""
    )


def audit_key(bucket: str, key: str, etag: str) -> str:
    """Build an audit record's key from the object's identity alone, so duplicate events map to the same key."""
    identity = f"concat('[', {to_json_string(bucket)}, ', ', {to_json_string(key)}, ', ', {to_json_string(etag)}, ']')"
    return f"concat('audit/', sha2({identity}, 256), '.json')"
