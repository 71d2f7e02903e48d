"""Tests for locating license notices by exact and fuzzy matching."""

import random
import re

import pytest

from rentfold.llm.licenses import (
    NOTICES,
    Notice,
    NoticeFinder,
    find_notices,
    license_scan,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_docs_df,
    lower_ascii,
    generate_text,
    write_docs,
)
from tests.support.results import assert_same_rows, collect_rows
from tests.support.tables import read_rows

LICENSE_KEYWORDS = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}


def summarize_exact_mentions(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    positions = range(len(words))
    matches = {
        i: label
        for i in positions
        for label, phrase in LICENSE_KEYWORDS.items()
        if words[i : i + len(phrase)] == phrase
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def test_exact_mentions_match_naive_search(spark, tmp_path, sample_dir):
    texts = ["MIT-License mit_LICENSE", "permit license", "é Apache\n\nLicense"]
    texts.append(generate_text(1, 9000) + " General Public License")
    docs = [*read_rows(sample_dir, "documents"), *EDGE_CASE_DOCS, *enumerate(texts)]
    write_docs(tmp_path / "documents.parquet", "all", docs)
    actual = collect_rows(license_scan(spark, str(tmp_path)))
    assert_same_rows(
        [row[:6] for row in actual],
        [(doc[0], *summarize_exact_mentions(doc[1])) for doc in docs],
    )
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(",")) and (
            0 < score <= 1
        ) == bool(labels)


@pytest.mark.parametrize("notice", NOTICES, ids=lambda notice: notice.phrase)
def test_finds_misspellings_within_max_edit_distance(notice):
    finder = NoticeFinder([notice])
    rng = random.Random(2)
    for _ in range(40):
        # Inject random typos into the phrase.
        chars = list(notice.phrase.replace(",", ""))
        for pos in rng.sample(
            [i for i, char in enumerate(chars) if char.isalpha()], notice.max_edits
        ):
            chars[pos] = rng.choice(["q", "q" + chars[pos]])
        _, matches = finder.search(f"before it, {''.join(chars)}. After it")
        assert matches and matches[0][5] <= notice.max_edits


def test_match_reports_span_in_original_text(spark):
    # Intentionally misspelled.
    text = "😀 Größe: the  Apahe  Licence, v2"
    [(_, num_words, [match])] = collect_rows(
        find_notices(create_docs_df(spark, [(1, text, None)]))
    )
    assert (num_words, match["label"], match["word"], match["edits"]) == (
        6,
        "apache",
        3,
        2,
    )
    assert text[match["start"] : match["end"]] == "Apahe  Licence"


def test_handles_empty_input_and_rejects_excessive_max_edits(spark):
    assert collect_rows(find_notices(create_docs_df(spark, []))) == []
    with pytest.raises(ValueError, match="fewer edits"):
        find_notices(create_docs_df(spark, []), [Notice("any", "ab", 2)])
