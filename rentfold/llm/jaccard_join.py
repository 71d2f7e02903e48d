"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

1. Deduplicate identical sets, and prune sets with too many unique shingles to match any other set.
2. Sort the rest by their smallest shared shingles and split them into size-limited groups of similar sets. Each group
   stores the union of its tokens, and its members are compared immediately.
3. Use the token-group matrix to compute an upper bound on the overlap between sets in different groups.
4. Verify only group pairs whose bound meets the threshold, starting with one large neighbour. Sets connected by that
   pass need no further comparison, so a large near-duplicate cluster takes linear work without enumerating all pairs.

Every step is a bound or an exact comparison, so there are no false negatives. Shingles are compared by 64-bit hash.
"""

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    desc,
    explode,
    expr,
    inline,
    least,
    min_by,
    posexplode,
    row_number,
    size,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rentfold.llm.arrays import to_list_array, slice_text_batches
from rentfold.llm.components import connected_components
from rentfold.llm.corpus import (
    join_decisions,
    select_id_and_text,
    read_corpus_table,
    limit_batch_size,
    text_or_empty,
)
from rentfold.llm.shingles import Threshold, set_id, shingle_sets
from rentfold.llm.token_groups import (
    GROUP_SCHEMA,
    form_groups,
    find_edges_between_groups,
)
from rentfold.operators.joins import hot_keys, lookup, salted_lookup
from rentfold.runtime import Scratch, materialize_with_stats

# A sketch extends the minimum prefix by 1 / SKETCH_MARGIN of the set size. Longer sketches prune more documents.
SKETCH_MARGIN = 12
# Number of leading shingles considered for the signature that co-locates similar sets. Only shared ones are used.
SIGNATURE_TOKENS = 6
SKETCH_SCHEMA = "doc_id long, row_key long, set_id binary, n_shingles long, spare long, head array<long>, sketch array<long>"


def _row_key() -> Column:
    return xxhash64(col("doc_id").cast("long"), text_or_empty())


def _row_identity() -> Column:
    """Return a composite key that distinguishes rows even when their ids are null or duplicated."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), _row_key().alias("row_key")
    )


def _build_sketches(docs: DataFrame, width: int, threshold: Threshold) -> DataFrame:
    """Compute each row's set id, size and smallest shingles. `spare` is how many of those a match may lack.

    Prefix filtering: if two sets match, their first m common shingles are among each set's first m + size - overlap.
    """

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = shingle_sets(batch["text"], width)
            sizes = np.array([len(shingles) for shingles in sets])
            min_overlap = threshold.least_overlap(sizes)
            prefix_lengths = np.minimum(
                sizes, sizes - min_overlap + sizes // SKETCH_MARGIN + 1
            )

            def take_prefixes(counts: np.ndarray) -> pa.Array:
                return to_list_array(
                    np.concatenate(
                        [shingles[:count] for shingles, count in zip(sets, counts)]
                    ),
                    counts,
                )

            columns = {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                "set_id": [set_id(shingles) for shingles in sets],
                "n_shingles": sizes,
                "spare": prefix_lengths - min_overlap // SKETCH_MARGIN - 1,
                "head": take_prefixes(np.minimum(prefix_lengths, SIGNATURE_TOKENS)),
                "sketch": take_prefixes(prefix_lengths),
            }
            yield pa.record_batch(columns)

    return (
        select_id_and_text(docs)
        .withColumn("row_key", _row_key())
        .mapInArrow(sketch_batches, SKETCH_SCHEMA)
    )


def _find_candidate_sets(sketches: DataFrame) -> DataFrame:
    """Return a representative `row` and a `signature` for each distinct set that could match another."""
    sketches = sketches.where("n_shingles > 0").withColumn("owner", xxhash64("set_id"))
    tokens = sketches.select("owner", posexplode("sketch").alias("place", "token"))
    token_owners = tokens.groupBy("token").agg(
        F.min("owner").alias("owner"),
        F.max("owner").alias("last_owner"),
        expr(f"max(if(place < {SIGNATURE_TOKENS}, shiftleft(1, place), 0))").alias(
            "head_bit"
        ),
    )
    unique_tokens = token_owners.where("owner = last_owner").groupBy("owner")
    unique_tokens = unique_tokens.agg(
        F.count("*").alias("own"), bit_or("head_bit").alias("own_in_head")
    )

    sets = sketches.groupBy("owner", "set_id").agg(
        F.min(struct("doc_id", "row_key", "spare", "head")).alias("first")
    )
    sets = sets.join(unique_tokens, "owner", "left").fillna(0, ["own", "own_in_head"])
    # If two sets collide on the `owner` hash, their unique-token counts are unreliable, so keep both.
    sets = sets.withColumn("namesakes", F.count("*").over(Window.partitionBy("owner")))
    return sets.where("own <= first.spare or namesakes > 1").selectExpr(
        "struct(first.doc_id, first.row_key) as row",
        "filter(first.head, (token, place) -> bit_get(own_in_head, place) = 0) as signature",
    )


def _group_candidates(
    docs: DataFrame,
    candidates: DataFrame,
    width: int,
    threshold: Threshold,
    group_size: int,
) -> DataFrame:
    """Split the candidates into groups. Range partitioning spreads even a single signature across many tasks."""

    def group_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeded_sets = (
            pair
            for batch in slice_text_batches(batches)
            for pair in zip(
                batch["seed"].to_pylist(), shingle_sets(batch["text"], width)
            )
        )
        groups = form_groups(seeded_sets, threshold, group_size)
        while rows := list(islice(groups, 32)):
            yield pa.RecordBatch.from_pylist(rows, GROUP_SCHEMA)

    texts = join_decisions(
        docs.select(_row_identity().alias("row"), text_or_empty().alias("text")),
        candidates,
        "row",
    ).distinct()
    sorted_texts = texts.repartitionByRange("signature", "row").sortWithinPartitions(
        "signature", "row"
    )
    return sorted_texts.selectExpr("get(signature, 0) as seed", "text").mapInArrow(
        group_batches, from_arrow_schema(GROUP_SCHEMA)
    )


def _token_group_matrix(
    groups: DataFrame, threshold: Threshold, scratch: Scratch
) -> DataFrame:
    """Return the matrix cells that could be the first shared token of two matching groups.

    Tokens are ordered by ascending frequency. A cell's `reach` is the suffix length of the group's token union starting
    at that token. The overlap of two unions is at most the smaller `reach` at their first shared token. Cells whose
    suffix is too short to meet the threshold are pruned, which removes boilerplate common to many documents.
    """
    cells = groups.select(
        "group_id",
        size("content.sizes").alias("members"),
        array_min("content.sizes").alias("least_size"),
        explode("content.tokens").alias("token"),
    )
    shared_tokens = scratch.table(
        cells.groupBy("token").agg(F.count("*").alias("groups")).where("groups > 1")
    )
    suffix_length = (
        row_number()
        .over(Window.partitionBy("group_id").orderBy(desc("groups"), "token"))
        .cast("long")
    )
    cells = salted_lookup(cells, shared_tokens, ["token"]).withColumn(
        "reach", suffix_length
    )
    return cells.where(
        threshold.bottom * col("reach") >= threshold.top * col("least_size")
    ).drop("groups")


def _find_candidate_pairs(cell_pairs: DataFrame, threshold: Threshold) -> DataFrame:
    """Return the distinct group pairs (`own_id`, `other_id`) whose overlap bound meets the threshold at any token."""
    max_overlap = least("own.reach", "other.reach")
    qualifying = cell_pairs.where(
        threshold.is_met(max_overlap, col("own.least_size"), col("other.least_size"))
    )
    pairs = qualifying.selectExpr(
        "own.group_id as own_id", "other.group_id as other_id"
    )
    return pairs.where("own_id != other_id").distinct()


def _cell(name: str) -> Column:
    return struct("members", "group_id", "least_size", "reach").alias(name)


def _pair_with_largest_group(matrix: DataFrame) -> DataFrame:
    """For each token, pair every group with the group that has the most members."""
    largest_groups = matrix.groupBy("token").agg(F.max(_cell("other")).alias("other"))
    return salted_lookup(
        matrix.select("token", _cell("own")), largest_groups, ["token"]
    )


def _pair_across_components(
    matrix: DataFrame, groups: DataFrame, roots: DataFrame, scratch: Scratch
) -> DataFrame:
    """Pair unconnected groups by token. `side` is a group's component, or a per-group key if it spans several."""
    parts = groups.select(
        "group_id", explode(array_distinct("content.parts")).alias("node")
    )
    parts = parts.join(roots, "node", "left").select(
        "group_id", coalesce("root", "node").alias("root")
    )
    group_components = parts.groupBy("group_id").agg(
        expr("if(min(root) = max(root), min(root), group_id || X'00') as side")
    )
    cells = scratch.table(matrix.join(group_components, "group_id"))
    hot_tokens = hot_keys(cells, ["token"])
    # Join to distinct components first to avoid pairing the many groups within a single component.
    token_components = cells.selectExpr("token", "side as other_side").distinct()
    own_cells = lookup(
        cells.select("token", "side", _cell("own")),
        token_components,
        ["token"],
        hot=hot_tokens,
    )
    other_cells = cells.select("token", col("side").alias("other_side"), _cell("other"))
    return salted_lookup(
        other_cells, own_cells.where("side < other_side"), ["token", "other_side"]
    )


def _verify_candidate_pairs(
    pairs: DataFrame, groups: DataFrame, threshold: Threshold
) -> DataFrame:
    """Compare each pair of groups and return the edges (`a`, `b`) between their local components."""

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = {
                edge
                for pair in zip(batch["own"], batch["other"])
                for edge in find_edges_between_groups(*pair, threshold)
            }
            if edges:
                yield pa.record_batch(dict(zip("ab", zip(*edges))))

    hot_groups = hot_keys(pairs, ["own_id"], ["other_id"])
    for side in ("own", "other"):
        contents = groups.selectExpr(f"group_id as {side}_id", f"content as {side}")
        pairs = lookup(pairs, contents, [f"{side}_id"], hot=hot_groups)
    return pairs.select("own", "other").mapInArrow(verify_batches, "a binary, b binary")


def _find_set_components(
    groups: DataFrame, threshold: Threshold, scratch: Scratch
) -> DataFrame:
    """Map each grouped `set_id` to `root`, the id of the set that represents its connected component."""
    matrix = scratch.table(_token_group_matrix(groups, threshold, scratch))
    initial_pairs = scratch.table(
        _find_candidate_pairs(_pair_with_largest_group(matrix), threshold)
    )
    roots = connected_components(
        _verify_candidate_pairs(initial_pairs, groups, threshold), scratch
    )

    checked_pairs = initial_pairs.union(initial_pairs.select("other_id", "own_id"))
    pairs = _find_candidate_pairs(
        _pair_across_components(matrix, groups, roots, scratch), threshold
    )
    remaining_pairs = scratch.table(
        pairs.join(checked_pairs, ["own_id", "other_id"], "left_anti")
    )
    if not remaining_pairs.isEmpty():
        roots = connected_components(
            _verify_candidate_pairs(remaining_pairs, groups, threshold).union(roots),
            scratch,
        )

    members = groups.select(
        inline(arrays_zip("set_ids", "content.parts")).alias("set_id", "node")
    )
    return members.join(roots, "node", "left").select(
        "set_id", coalesce("root", "node").alias("root")
    )


def _assign_row_components(
    docs: DataFrame, width: int, similarity: float, group_size: int
) -> DataFrame:
    """Return a materialized table of each `row`, its `n_shingles`, and the `first` row of its component."""
    threshold = Threshold.of(similarity)
    if width < 1 or group_size < 1:
        raise ValueError("Shingles and groups need a size of at least 1.")
    with limit_batch_size(docs.sparkSession), Scratch(docs.sparkSession) as scratch:
        with Scratch(docs.sparkSession) as sketch_scratch:
            sketches = sketch_scratch.table(_build_sketches(docs, width, threshold))
            candidates = scratch.table(_find_candidate_sets(sketches))
            rows = scratch.table(
                sketches.selectExpr(
                    "struct(doc_id, row_key) as row", "n_shingles", "set_id"
                )
            )
        groups = scratch.table(
            _group_candidates(docs, candidates, width, threshold, group_size)
        )
        roots = _find_set_components(groups, threshold, scratch)
        row_roots = salted_lookup(
            rows.where("n_shingles > 0"), roots, ["set_id"], "left"
        )
        row_roots = scratch.table(
            row_roots.select(
                "row", "n_shingles", coalesce("root", "set_id").alias("root")
            )
        )
        first_rows = row_roots.groupBy("root").agg(
            expr("min(struct(row.doc_id is null, row)).row as first")
        )
        empty_docs = rows.where("n_shingles = 0").selectExpr(
            "row", "n_shingles", "row as first"
        )
        return materialize_with_stats(
            salted_lookup(row_roots, first_rows, ["root"])
            .drop("root")
            .unionByName(empty_docs)
        )


def jaccard_components(
    docs: DataFrame, width: int = 5, similarity: float = 0.8, group_size: int = 128
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Two rows match when the Jaccard similarity of their `width`-word shingle sets is greater than or equal to
    `similarity`. `group_size` affects only performance. Texts that are null or have no words match nothing, and long
    texts are never truncated. Each row is shingled separately, even if its id is null or duplicated; a component with
    only null ids has a null id. Other columns are ignored, and empty input produces empty output.
    """
    components = _assign_row_components(docs, width, similarity, group_size)
    return components.selectExpr(
        "row.doc_id", "n_shingles", "first.doc_id as component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8, group_size: int = 128
) -> DataFrame:
    """Return the row with the smallest id in each component, with all its columns.

    Among rows with the same id and text, only the one with the smallest hash is kept, even if the text has no words.
    """
    row_counts = (
        _assign_row_components(docs, width, similarity, group_size)
        .groupBy("row", "first")
        .count()
    )
    duplicates = materialize_with_stats(
        row_counts.where("row != first or count > 1").selectExpr(
            "row", "row = first as is_tie"
        )
    )
    flagged = join_decisions(
        docs.select(struct("*").alias("doc"), _row_identity().alias("row")),
        duplicates,
        "row",
        "left",
    )
    deduplicated = flagged.where("is_tie is null").select("doc")
    if not duplicates.where("is_tie").isEmpty():
        resolved_ties = (
            flagged.where("is_tie")
            .groupBy("row")
            .agg(min_by("doc", xxhash64(to_json("doc"))).alias("doc"))
        )
        deduplicated = deduplicated.union(resolved_ties.select("doc"))
    return deduplicated.select("doc.*")


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate component, using four-word shingles and a Jaccard threshold of 0.85."""
    return jaccard_components(
        read_corpus_table(spark, data_dir, "documents"), width=4, similarity=0.85
    )
