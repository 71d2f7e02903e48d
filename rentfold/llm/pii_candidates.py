"""Generate candidate PII spans and extract their format and context features.

All logic is expressed as SQL over the `text` column. The regexes use possessive quantifiers and match only from the
start of a run, so they take linear time and avoid stack growth on texts of any length.
"""

from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "ssn")
CONTEXT_CHARACTERS = 32


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(values: str, combine: str) -> str:
    """Build SQL for an inclusive prefix scan over an array of non-negative integers.

    `combine` is a binary operator template such as `{} + {}`. Each step doubles the window that an element covers,
    which avoids copying the array once per element.
    """
    lagged = "coalesce(get(so_far, place - shiftleft(1, step)), 0)"
    scan_step = f"transform(so_far, (own, place) -> {combine.format('own', lagged)})"
    steps = "sequence(0, int(log2(size(initial) + 1)))"
    return let(
        "initial", values, f"aggregate({steps}, initial, (so_far, step) -> {scan_step})"
    )


def luhn_sum(digits: str) -> str:
    """Build SQL for the Luhn sum of a digit string. A valid number's sum is divisible by 10."""
    term = "if(place % 2 = 0, int(digit), int(digit) * 2 % 10 + if(digit > '4', 1, 0))"
    terms = f"transform(regexp_extract_all(reverse({digits}), '[0-9]', 0), (digit, place) -> {term})"
    return f"aggregate({terms}, 0, (total, term) -> total + term)"


# Predicates on a candidate struct `c`, which holds the matched `value`, its `digits`, and the text `before` and `after`.
PASSES_LUHN = (
    f"if(length(c.digits) between 12 and 19, {luhn_sum('c.digits')} % 10 = 0, false)"
)
HAS_OCTETS = "forall(split(c.value, '[.]'), part -> coalesce(try_cast(part as double) <= 255, false))"
HAS_PHONE_LENGTH = "length(c.digits) between 9 and 15"


class CandidateGenerator(NamedTuple):
    """A regex whose leftmost matches are candidates. Matches that satisfy the `certain` predicate bypass the model."""

    kind: str
    pattern: str
    certain: str = "false"


EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
SPELT_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )"
SPELT_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{EMAIL_LOCAL_CHAR})){EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    CandidateGenerator("ip", r"(?<!\d)\d++(?:\.\d++){3}", HAS_OCTETS),
    CandidateGenerator("card", r"\d(?:[ -]?\d){11,}+", PASSES_LUHN),
    CandidateGenerator("phone", r"\+\d[ ().\d-]+\d", HAS_PHONE_LENGTH),
    CandidateGenerator(
        "email",
        rf"(?i)(?<!{EMAIL_LOCAL_CHAR}){EMAIL_LOCAL_CHAR}++{SPELT_AT}[a-z0-9-]++(?:{SPELT_DOT}[a-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?!\w)"
    ),
    CandidateGenerator(
        "card",
        r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ .-]\d{4}){3}|\d{4}[ .-]\d{6}[ .-]\d{5})(?!\d)",
    ),
    CandidateGenerator(
        "phone",
        r"(?=[+(\d])(?<!\d)(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    ),
    CandidateGenerator("phone", r"(?=[+(\d])[+(]?\d(?:[ .()-]{0,2}+\d){6,}+"),
    CandidateGenerator("ssn", r"(?<!\d)\d{3}([ -]?)\d{2}\1\d{4}(?!\d)"),
)
# Prefilter: every generator match contains one of these alternatives, so a single pass rules out most prose.
ANY_CANDIDATE = (
    rf"(?i)[\d@]|:\p{{XDigit}}|[\[(]at[\])]| at [a-z-]++{SPELT_DOT}[a-z0-9-]"
)

# Keywords that commonly precede each kind of PII, and those that precede non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write to"),
    "ip": ("ip", "address", "client", "login from", "host"),
    "card": ("card", "visa", "mastercard", "amex", "paid with"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
    "ssn": ("ssn", "social security", "taxpayer"),
    "harmless": (
        "order",
        "invoice",
        "serial",
        "isbn",
        "version",
        "build",
        "total",
        "tracking",
        "ticket",
        "part",
    ),
}

FORMAT_FEATURES = (
    *(f"c.kind = '{kind}'" for kind in KINDS),
    *(f"length(c.digits) >= {count}" for count in (1, 7, 9, 10, 11, 12, 13, 15, 17)),
    *(
        f"regexp_count(c.value, '[A-Za-z0-9]+') >= {groups}"
        for groups in (2, 3, 4, 5, 7)
    ),
    *(
        f"contains(c.value, '{symbol}')"
        for symbol in (" ", ".", "-", "(", "+", "@", "::")
    ),
    PASSES_LUHN,
    HAS_OCTETS,
    "c.digits rlike '^0'",
    "c.digits rlike '^[3-6]'",
    r"c.value rlike r'(?<!\d)\d{3}\D{1,2}\d{3}\D\d{4}$'",
    r"c.value rlike r'^(?:(?:19|20)\d\d[.-][01]\d[.-][0-3]\d|[0-3]\d[.-][0-3]\d[.-](?:19|20)\d\d)(?!\d)'",
    r"c.value rlike r'^\d{1,3}(?:[ .]\d{3})++$'",
    r"c.value rlike r'(?i)[\[(]at[\])]'",
    r"c.value rlike r'(?i)\bdot\b'",
    r"c.value rlike r'(?i)\b(?:com|org|net|edu|gov|io|de|fr|es|uk)$'",
)
CONTEXT_FEATURES = (
    *(
        rf"c.before rlike r'(?i)\b(?:{'|'.join(keywords)})\b'"
        for keywords in CONTEXT_KEYWORDS.values()
    ),
    r"c.before rlike r'\w\z'",
    r"c.before rlike r'\w[./=_-]\z'",
    r"c.before rlike r'[$€£#] ?\z'",
    r"c.after rlike r'^\w'",
    r"c.after rlike r'^[./_-]\w'",
)
FEATURES = (*FORMAT_FEATURES, *CONTEXT_FEATURES)


def _matches_sql(generator: CandidateGenerator) -> str:
    """Build SQL for a generator's matches, deriving offsets from the lengths of the matches and the gaps between them."""
    candidate = f"""named_struct(
        'kind', '{generator.kind}', 'start', ends[i] - length(value), 'end', ends[i], 'value', value,
        'digits', regexp_replace(value, '[^0-9]+', ''),
        'before', substr(gaps[i], -{CONTEXT_CHARACTERS}), 'after', substr(gaps[i + 1], 1, {CONTEXT_CHARACTERS}))"""
    end_offsets = prefix_scan(
        "transform(found, (value, i) -> length(gaps[i]) + length(value))", "{} + {}"
    )
    candidates = let(
        "ends", end_offsets, f"transform(found, (value, i) -> {candidate})"
    )
    candidates = let("gaps", f"split(text, r'{generator.pattern}')", candidates)
    flagged = f"transform({candidates}, c -> named_struct('candidate', c, 'certain', {generator.certain}))"
    matches = f"regexp_extract_all(text, r'{generator.pattern}', 0)"
    return let("found", matches, f"if(size(found) = 0, array(), {flagged})")


def candidates_sql() -> str:
    """Build a SQL array of possibly overlapping candidates: `kind`, `start`, `end`, `certain` and a `features` bitmask."""
    bits = ", ".join(
        f"if({feature}, {1 << bit}L, 0L)" for bit, feature in enumerate(FEATURES)
    )
    featurized = f"""named_struct('kind', c.kind, 'start', c.start, 'end', c.end, 'certain', proposal.certain,
        'features', aggregate(array({bits}), 0L, (features, bit) -> features | bit))"""
    candidates = f"if(text rlike r'{ANY_CANDIDATE}', concat({', '.join(map(_matches_sql, CANDIDATE_GENERATORS))}), array())"
    return f"transform({candidates}, proposal -> {let('c', 'proposal.candidate', featurized)})"
