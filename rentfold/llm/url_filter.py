"""Allow or block web pages by URL, using explicit rules and falling back to a classifier when none matches.

Hosts and paths are split into words by `segmentation` and scored with naive Bayes. This catches sites whose URLs
concatenate words, or only contain words that co-occur with known bad ones.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    try_url_decode,
    when,
)

from rentfold.llm.corpus import lower_ascii, read_corpus_table, text_hash_key
from rentfold.llm.naive_bayes import NaiveBayes, fit_naive_bayes
from rentfold.llm.segmentation import count_words, extract_alpha_tokens, segment_names
from rentfold.operators.joins import hot_keys, lookup, salted_lookup
from rentfold.runtime import Scratch, materialize_with_stats

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """An allow or block rule that matches a host, including its subdomains, and a path prefix."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        return concat(lit("."), "host").endswith(f".{self.host}") & col(
            "path"
        ).startswith(self.path)


RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# Words that mark a host as gambling, pharmacy, adult, piracy or advertising spam.
SUSPECT_WORDS = (
    *("casino", "poker", "bets", "betting", "jackpot", "slots"),
    *("pills", "viagra", "cialis"),
    *("adult", "porn", "xxx", "escorts"),
    *("warez", "keygen"),
    *("spam", "ads", "adserver", "backlinks", "payday"),
)

MARKUP = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&\w++;"


def parse_urls(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `host` and `path`. Host and path are empty if `url` is null or has no `://`."""
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return pages.select("page_id", lower_ascii(host).alias("host"), path.alias("path"))


def build_page_vocabulary(
    pages: DataFrame, extra_words: Sequence[str] = SUSPECT_WORDS
) -> DataFrame:
    """Count words across the visible text of `html`, the hyphenated labels of distinct hosts, and `extra_words`."""
    visible_text = pages.select(
        regexp_replace(col("html").cast("string"), MARKUP, " ").alias("text")
    )
    host_labels = (
        parse_urls(pages)
        .select("host")
        .distinct()
        .select(explode(split("host", r"\.")).alias("text"))
    )
    extra_text = pages.sparkSession.range(1, numPartitions=1).select(
        lit(" ".join(extra_words))
    )
    return count_words(
        visible_text.union(host_labels.where(col("text").contains("-"))).union(
            extra_text
        )
    )


def segment_urls(pages: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Segment each URL into words and materialize `page_id`, `host`, `path`, `host_words` and `path_words`.

    Each distinct host, path and alphabetic token is processed once. Digits and punctuation only act as delimiters.
    Tokens reference their host or path by a short hash key, so the cost stays linear in the URL length.
    """
    with Scratch(pages.sparkSession) as scratch:
        urls = scratch.table(parse_urls(pages))
        parts = urls.select(explode(array("host", "path")).alias("part")).distinct()
        decoded = coalesce(try_url_decode("part"), "part")
        parts = parts.select(
            text_hash_key(col("part")).alias("part_key"),
            extract_alpha_tokens(decoded).alias("names"),
        )
        tokens = scratch.table(
            parts.select("part_key", posexplode("names").alias("place", "name"))
        )
        segmented = segment_names(
            scratch.table(tokens.select("name").distinct()), scratch.table(vocabulary)
        )
        ordered_words = flatten(
            sort_array(collect_list(struct("place", "words")))["words"]
        ).alias("words")
        words = scratch.table(
            salted_lookup(tokens, segmented, ["name"])
            .groupBy("part_key")
            .agg(ordered_words)
        )

        urls = urls.withColumns(
            {f"{part}_key": text_hash_key(col(part)) for part in ("host", "path")}
        )
        skewed_keys = hot_keys(urls, ["host_key"], ["path_key"])
        for part in ("host", "path"):
            urls = lookup(
                urls,
                words.withColumnRenamed("part_key", f"{part}_key"),
                [f"{part}_key"],
                "left",
                skewed_keys,
            )
            urls = urls.withColumn(f"{part}_words", coalesce("words", array())).drop(
                "words"
            )
        return materialize_with_stats(
            urls.select("page_id", "host", "path", "host_words", "path_words")
        )


def _tokens() -> Column:
    return concat("host_words", "path_words").alias("tokens")


def label_by_suspect_words(
    urls: DataFrame, suspect_words: Sequence[str] = SUSPECT_WORDS
) -> DataFrame:
    """Add a weak `blocked` label to segmented URLs, as a substitute for manual labels.

    The label is true if a suspect word is a whole token in the host, false if the URL has none, and null otherwise.
    """
    suspect_array = lit(list(suspect_words)).cast("array<string>")
    host_matches = arrays_overlap(extract_alpha_tokens(col("host")), suspect_array)
    return urls.withColumn(
        "blocked",
        when(host_matches, True).when(~arrays_overlap(_tokens(), suspect_array), False),
    )


def fit_url_model(
    labelled_urls: DataFrame, suspect_words: Sequence[str] = SUSPECT_WORDS
) -> NaiveBayes:
    """Train on all segmented URLs with a `blocked` label, adding the suspect words as one extra positive example."""
    examples = labelled_urls.select(
        col("host").alias("origin"), _tokens(), col("blocked").alias("label")
    )
    if suspect_words:
        one_row = labelled_urls.sparkSession.range(1, numPartitions=1)
        examples = examples.union(
            one_row.select(lit(None), lit(list(suspect_words)), lit(True))
        )
    return fit_naive_bayes(examples)


def classify_urls(
    urls: DataFrame,
    model: NaiveBayes,
    rules: Sequence[Rule] = RULES,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Classify segmented URLs, returning `page_id`, `host`, `path`, `rule`, `verdict`, model `score` and the words.

    The longest matching rule takes precedence, with ties broken by rule order. If none matches, `rule` is null and the
    URL is blocked when its score exceeds `block_threshold`, unless it has no words (e.g. a null or empty URL). URLs are
    never truncated. Null and duplicate ids pass through, other columns are ignored, and empty input returns no rows.
    """
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_matches = (
        when(rule.fits(), lit([rule.name, rule.verdict])) for rule in sorted_rules
    )
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    model_verdict = when(
        (col("score") > block_threshold) & (size("tokens") > 0), BLOCK
    ).otherwise(ALLOW)
    scored = model.score(
        urls.select("page_id", "host", "path", "host_words", "path_words", _tokens())
    )
    rule = best_match[0].alias("rule")
    verdict = coalesce(best_match[1], model_verdict).alias("verdict")
    return scored.select(
        "page_id", "host", "path", rule, verdict, "score", "host_words", "path_words"
    )


def filter_pages(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Classify pages using a vocabulary and a model that are both fitted on those same pages."""
    urls = segment_urls(pages, build_page_vocabulary(pages))
    return classify_urls(urls, fit_url_model(label_by_suspect_words(urls)), rules)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, falling back to the classifier."""
    classified = filter_pages(read_corpus_table(spark, data_dir, "pages"))
    return classified.withColumns(
        {name: array_join(name, " ") for name in ("host_words", "path_words")}
    )
