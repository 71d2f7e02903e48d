"""Tests for URL filtering by rule, with a fallback to classifying the URL's words. All URLs are synthetic."""

import math
from itertools import combinations, pairwise

import pytest

from rentfold.llm.naive_bayes import fit_naive_bayes
from rentfold.llm.segmentation import UNKNOWN_LETTER_COST, find_best_segmentation
from rentfold.llm.url_filter import filter_pages, url_verdicts
from tests.llm.corpus import generate_text
from tests.support.results import assert_same_rows, collect_rows
from tests.support.tables import create_df, read_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
HTML = "<p>The garden club <b>news</b> and the best recipes</p><script>var gardenclub;</script>"
TRAINING_URLS = [
    *(
        f"https://{name}.example.net/en/1"
        for name in ("cheap-pills", "free-bets", "cheap-casino", "win-bets")
    ),
    *(
        f"https://{name}.example.net/en/2"
        for name in ("garden-news", "chess-club", "town-hall", "library", "school")
    ),
]
# Each URL with its expected host, path, rule and verdict.
CASES = [
    (
        "http://WWW.Example.ORG/es/1?a=/b",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/12#x",
        "example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    (
        "http://free-bets.example.org/ES/",
        "free-bets.example.org",
        "/ES/",
        "org/",
        "allow",
    ),
    ("ftp://com/de/x://y", "com", "/de/x://y", "com/de/", "block"),
    ("http://example.org?to=/es/", "example.org", "", None, "allow"),
    (
        "http://Éa.example.com/fr/\n%zz",
        "Éa.example.com",
        "/fr/\n%zz",
        "com/fr/",
        "allow",
    ),
    (
        "http://cheappills24.example.net/",
        "cheappills24.example.net",
        "/",
        None,
        "block",
    ),
    (
        "http://bestpoker.example.net/en/",
        "bestpoker.example.net",
        "/en/",
        None,
        "block",
    ),
    (
        "http://gardenclub.example.net/" + "news" * 3000,
        "gardenclub.example.net",
        "/" + "news" * 3000,
        None,
        "allow",
    ),
    ("example.org/es/", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.mark.parametrize("name", ["a", "therestart", "xtheqqartz", "artartart"])
def test_segmentation_maximizes_likelihood(name):
    counts = {
        "the": 50,
        "there": 4,
        "rest": 9,
        "start": 7,
        "art": 12,
        "a": 30,
        "restart": 1,
    }

    def compute_cost(words):
        log_count_sum = sum(math.log(counts[word]) for word in words if word in counts)
        unknown_letters = sum(len(word) for word in words if word not in counts)
        return (
            len(words) * math.log(115)
            - log_count_sum
            + UNKNOWN_LETTER_COST * unknown_letters
        )

    splits = (
        boundaries
        for count in range(len(name))
        for boundaries in combinations(range(1, len(name)), count)
    )
    min_cost = min(
        compute_cost(
            [name[start:end] for start, end in pairwise([0, *boundaries, len(name)])]
        )
        for boundaries in splits
    )
    words = find_best_segmentation(name, counts, 113)
    assert "".join(words) == name and compute_cost(words) == pytest.approx(min_cost)


def test_naive_bayes_matches_hand_computed_posterior(spark):
    rows = [
        *[("a", ["x", "y"], True)] * 9,
        ("b", ["y"], False),
        ("c", ["z"], False),
        ("d", ["x"], None),
    ]
    model = fit_naive_bayes(
        spark.createDataFrame(
            rows, "origin string, tokens array<string>, label boolean"
        ),
        1.0,
    )
    odds = 2 / 3 * ((2 / 5) / (1 / 5)) ** 2 * ((1 / 5) / (2 / 5))
    scored_df = model.score(
        spark.sql("select array('x', 'x', 'z', 'unseen') as tokens")
    )
    assert collect_rows(scored_df, "score") == [(pytest.approx(odds / (1 + odds)),)]


def test_applies_longest_matching_rule_and_segments_concatenated_words(spark):
    rows = [
        *((1, url, HTML) for url in TRAINING_URLS),
        *((None, case[0], None) for case in CASES),
    ]
    pages_df = create_df(spark, rows, PAGES_SCHEMA).selectExpr(
        "*", "'clash' as host", "'clash' as tokens", "'clash' as text"
    )
    classified = [
        row[1:] for row in collect_rows(filter_pages(pages_df)) if row[0] is None
    ]
    assert_same_rows([row[:4] for row in classified], [case[1:] for case in CASES])
    words = {row[0].partition(".")[0]: row[5][:2] for row in classified}
    assert (words["cheappills24"], words["gardenclub"]) == (
        ["cheap", "pills"],
        ["garden", "club"],
    )


def test_very_long_url_is_not_truncated(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    path = "/" + generate_text("long path", 40_000).replace(" ", "/") + "/casino" * 50
    rows = [
        *((1, url, HTML) for url in TRAINING_URLS),
        (2, f"https://library.example.net{path}", None),
    ]
    classified_df = filter_pages(create_df(spark, rows, PAGES_SCHEMA)).where(
        "page_id = 2"
    )
    assert collect_rows(
        classified_df, "path", "array_join(path_words, '')", "verdict"
    ) == [(path, path.replace("/", ""), "block")]


def test_blocks_only_spam_sites_when_no_rule_matches(spark, large_sample_dir):
    classified = collect_rows(
        url_verdicts(spark, large_sample_dir), "page_id", "host", "rule", "verdict"
    )
    assert sorted(row[0] for row in classified) == sorted(
        page.page_id for page in read_rows(large_sample_dir, "pages")
    )
    # In the sample data, the spam sites are those with a hyphen in the hostname.
    outcomes = {
        ("-" in host, verdict) for _, host, rule, verdict in classified if not rule
    }
    assert outcomes == {(True, "block"), (False, "allow")}


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(filter_pages(create_df(spark, [], PAGES_SCHEMA))) == []
