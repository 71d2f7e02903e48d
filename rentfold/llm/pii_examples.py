"""Generate training data from an unlabelled corpus by inserting synthetic PII and hard negatives into its passages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    expr,
    get,
    length,
    lit,
    map_keys,
    pmod,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from rentfold.llm.corpus import select_id_and_text
from rentfold.llm.pii_candidates import (
    ANY_CANDIDATE,
    CONTEXT_CHARACTERS,
    CONTEXT_KEYWORDS,
    luhn_sum,
)

# Character set for each template placeholder. In addition, `!` is a valid Luhn check digit and `?` is an invalid one.
PLACEHOLDERS = {
    "#": "0123456789",
    "%": "23456789",
    "&": "0123456789abcdef",
    "~": "abcdefghiklmnoprstuvw",
}

# Templates that are PII regardless of context.
UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~~~~ [at] ~~~~~ [dot] com",
        "~~~.~~~~(at)~~~~.org",
        "~~~~~## at ~~~~ dot net",
        "~~~~ @ ~~~~~.com",
    ),
    "ip": (
        "2001:db8:&&&&:&&&:&&&&:&&&&:&&:&&&&",
        "2001:db8::&&&&:&&&",
        "fe80::&&&&:&&&&:&&&&:&&&&",
        "1##.%#.1##.%#",
    ),
    "card": (
        "4##############!",
        "5### #### #### ###!",
        "4###-####-####-###!",
        "6###.####.####.###!",
        "37## ###### ####!",
    ),
    "phone": (
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
        "+1 (###) ###-####",
        "0% ## ## ## ##",
        "0%# #### ####",
    ),
    "ssn": ("###-##-####",),
}
# Templates that are PII only when preceded by a context keyword of the same kind.
AMBIGUOUS_TEMPLATES = {
    "email": ("~~~~~ at ~~~~~.com",),
    "phone": ("%#########", "%##-####", "0%## #######"),
    "ssn": ("#########", "### ## ####"),
}
NON_PII_TEMPLATES = (
    *(
        "###############?",
        "4##############?",
        "#### #### #### ###?",
        "978#########?",
        "1###########!",
        "############",
    ),
    *(
        "20##-0%-1#",
        "1#.0%.19##",
        "20##-0%-2# 1#:2#:3#",
        "1#:2#:4#",
        "19##-20##",
        "#.##.###.####",
        "%##.%##.9##.#",
    ),
    *(
        "% ### ###",
        "%#.###.###",
        "$%######.##",
        "#.#########",
        "## ## ## ##",
        "# # # # # # # #",
        "########",
    ),
    *(
        "&" * 32,
        "&&a#########f&&&",
        "&c4##############!e&",
        "&b##############d",
        "~~-%##-###-####",
    ),
    *(
        "~~~~~@#.#.##",
        "~~~~ at ~~~~.~~~~~",
        "~~~~ at #.##",
        "/~~~~/#########/",
        "~~~~=##########",
    ),
)


def _random_choice(options: Column, *salts: Column | str) -> Column:
    return get(options, pmod(xxhash64("draw", *salts), size(options)).cast("int"))


def _sample_clean_passages(docs: DataFrame, count: int, seed: int) -> DataFrame:
    """Return one row with up to `count` candidate-free `passages`, each from a different document, plus an empty one."""
    hashed = select_id_and_text(docs).withColumn("draw", xxhash64(lit(seed), "doc_id"))
    passage = f"substr(text, int(pmod(draw, length(text) + 1)), {2 * CONTEXT_CHARACTERS}) as passage"
    clean = hashed.selectExpr("draw", passage).where(
        ~col("passage").rlike(ANY_CANDIDATE)
    )
    passage_array = sort_array(array_append(collect_list("passage"), ""))
    return (
        clean.orderBy("draw", "passage")
        .limit(count)
        .agg(passage_array.alias("passages"))
    )


def generate_synthetic_examples(
    docs: DataFrame, count: int = 12_000, max_passages: int = 1_000, seed: int = 0
) -> DataFrame:
    """Generate `count` rows of `text` with labelled PII `spans`. Negative examples have no spans."""
    templates = [
        *(
            f"{kind}|evident|{text}"
            for kind, texts in UNAMBIGUOUS_TEMPLATES.items()
            for text in texts
        ),
        *(
            f"{kind}|ambiguous|{text}"
            for kind, texts in AMBIGUOUS_TEMPLATES.items()
            for text in texts
        ),
        *(f"harmless|never|{text}" for text in NON_PII_TEMPLATES),
    ]
    df = _sample_clean_passages(docs, max_passages, seed).selectExpr(
        "passages", f"explode(sequence(1, {count})) as number"
    )
    df = df.withColumn("draw", xxhash64(lit(seed), "number"))
    df = df.select(
        "draw", _random_choice(col("passages"), lit("passage")).alias("passage")
    )
    df = df.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    df = df.withColumn(
        "format", split(_random_choice(lit(templates), lit("format")), "[|]")
    )

    kind = col("format")[0]
    template_type = col("format")[1]
    charsets = create_map(
        *(
            lit(item)
            for symbol, chars in PLACEHOLDERS.items()
            for item in (symbol, list(chars))
        )
    )
    keywords = create_map(
        *(
            lit(item)
            for name, words in CONTEXT_KEYWORDS.items()
            for item in (name, list(words))
        )
    )
    symbols = split(col("format")[2], "")
    filled = transform(
        symbols, lambda symbol, i: coalesce(_random_choice(charsets[symbol], i), symbol)
    )
    random_kind = _random_choice(map_keys(keywords), lit("stray cue"))
    keyword_kind = _random_choice(
        array(kind, kind, random_kind, lit(None), lit(None)), lit("cued")
    )
    df = df.withColumns({"value": array_join(filled, ""), "cued_kind": keyword_kind})

    check_digit = pmod(-expr(luhn_sum("concat(value, '0')")), lit(10))
    invalid_check_digit = pmod(check_digit + 1 + pmod("draw", lit(9)), lit(10))
    value = replace("value", lit("!"), check_digit.cast("string"))
    value = replace(value, lit("?"), invalid_check_digit.cast("string"))
    separator = _random_choice(
        lit([" ", ": ", " number ", " is ", " no. "]), lit("link")
    )
    keyword = coalesce(
        concat(_random_choice(keywords[col("cued_kind")], lit("cue")), separator),
        lit(""),
    )
    prefix = concat(substring("passage", 1, CONTEXT_CHARACTERS), lit(" "), keyword)
    terminator = _random_choice(lit([" ", " ", ". ", ", ", "\n"]), lit("stop"))
    df = df.withColumns({"value": value, "lead": prefix})

    is_pii = (template_type == "evident") | (
        (template_type == "ambiguous") & col("cued_kind").eqNullSafe(kind)
    )
    start = length("lead").alias("start")
    end = (length("lead") + length("value")).alias("end")
    return df.select(
        concat(
            "lead", "value", terminator, substr("passage", lit(CONTEXT_CHARACTERS + 1))
        ).alias("text"),
        when(is_pii, array(struct(kind.alias("kind"), start, end)))
        .otherwise(array())
        .alias("spans"),
    )
