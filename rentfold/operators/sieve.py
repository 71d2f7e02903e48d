"""Bloom filter for prefiltering a large table by id during the scan, without joining or shuffling it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, expr

from rentfold.operators.frames import aggregate, split
from rentfold.runtime import Scratch

BITS_PER_ID = 32
# Every task holds the entire filter in memory, so cap its size at 16 MB.
MAX_WORDS = 2**21
# Number of 64-bit words in a Spark bitmap.
WORDS_PER_BITMAP = 512


def _bloom_bits(hash_expr: str) -> list[str]:
    """Build SQL expressions for the three bit positions that an id sets in its word."""
    return [f"int(shiftright({hash_expr}, {shift}) & 63)" for shift in (0, 6, 12)]


class BloomFilter:
    """A Bloom filter over the `id` column, with no false negatives and a few false positives.

    The false positive rate rises beyond roughly ten million ids, so use it only where extra rows are harmless.
    """

    def __init__(self, ids: DataFrame, scratch: Scratch):
        hashes_df = scratch.table(ids.selectExpr("xxhash64(id) as hash"))
        self._size = min(hashes_df.count() * BITS_PER_ID // 64 + 1, MAX_WORDS)
        bits_expr = f"explode(array({', '.join(_bloom_bits('hash'))})) as bit"
        padding_df = scratch.spark.range(0, self._size, WORDS_PER_BITMAP, 1).selectExpr(
            "id", "null"
        )
        # Bitmaps are little-endian but hex strings are parsed as big-endian, so swap the byte order.
        bitmaps_df = aggregate(
            hashes_df.selectExpr(f"{self._place('hash')} as place", bits_expr).union(
                padding_df
            ),
            [f"place div {WORDS_PER_BITMAP} as part"],
            f"bitmap_construct_agg(place % {WORDS_PER_BITMAP} * 64 + (bit ^ 56)) as bitmap",
        )
        word_expr = "bigint(conv(hex(substr(bitmap, 8 * number - 7, 8)), 16, -10))"
        parts_df = bitmaps_df.selectExpr(
            "part",
            f"transform(sequence(1, {WORDS_PER_BITMAP}), number -> {word_expr}) as words",
        )
        concat_expr = (
            "flatten(sort_array(collect_list(struct(part, words))).words) as words"
        )
        self._words = scratch.table(aggregate(parts_df, [], concat_expr))

    def _place(self, hash_expr: str) -> str:
        return f"int(pmod(shiftright({hash_expr}, 18), {self._size}))"

    def passes(self, id_expr: str) -> Column:
        """Return a predicate that is true if the filter might contain the value of `id_expr`."""
        hash_expr = f"xxhash64({id_expr})"
        word = self._words.scalar()[expr(self._place(hash_expr))]
        bitmask = expr(
            " | ".join(f"shiftleft(1L, {bit})" for bit in _bloom_bits(hash_expr))
        )
        return bitwise_not(word).bitwiseAND(bitmask) == 0

    def passing(self, df: DataFrame, id_expr: str) -> DataFrame:
        # A plain filter would recompute the id and its hash for every bit.
        return split(df, self.passes(id_expr))[0]
