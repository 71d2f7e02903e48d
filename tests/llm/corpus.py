"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import os
import random
import re
import zlib
from functools import cache
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from rentfold.llm.tokenizing import WORD_VOCABULARY
from tests.support.tables import create_df

DOCS_SCHEMA = "doc_id bigint, text string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "score",
    "size",
    "count",
    "digest",
    "locator",
    "salt",
    "spans",
    "doc",
    "draw",
    "length",
    "tokens",
)


def generate_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


EDGE_CASE_DOCS = [
    (1, None, "web"),
    (2, "", None),
    (3, " \t\r\n", "web"),
    (
        4,
        "Zwölf ÄPFEL, l'été's 12½ e\u0301a 😀\x00 a<|endoftext|>b\u00a0c\u3000ǅ İ ΟΔΟΣ",
        "books",
    ),
    (5, generate_text(5, 30_000), "books"),
    (6, "The same row twice", "web"),
    (6, "The same row twice", "web"),
    (6, "Another text under that id", "news"),
    (None, "A row without an id", None),
    (-7, "THE SAME ROW TWICE", "news"),
]


def create_docs_df(spark, rows):
    """Create a multi-partition DataFrame from (doc_id, text, source) rows, adding `CONFLICTING_COLUMNS`."""
    return (
        create_df(spark, rows, DOCS_SCHEMA)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
        .coalesce(3)
    )


def write_docs(directory, name, rows):
    Path(directory).mkdir(parents=True, exist_ok=True)
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    pq.write_table(table, Path(directory, f"{name}.parquet"))
    return str(directory)


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def tokenizer(name=WORD_VOCABULARY):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def token_ids(text, eos_id, name=WORD_VOCABULARY):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def serialize_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def checksum(ids):
    return zlib.crc32(serialize_token_ids(ids))


def get_shingles(text, width):
    words = split_words(lower_ascii(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def brute_force_components(texts, width, threshold_percent):
    """Map each ID in `texts` to the smallest ID in its connected component, using all-pairs Jaccard similarity."""
    shingles, roots = {
        doc_id: get_shingles(text, width) for doc_id, text in texts.items()
    }, {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            min_root, max_root = sorted((roots[left], roots[right]))
            if min_root != max_root:
                roots = {
                    doc_id: min_root if root == max_root else root
                    for doc_id, root in roots.items()
                }
    return roots
