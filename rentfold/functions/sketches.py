"""Mergeable HyperLogLog sketches for approximate distinct counts."""

# 2**14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
_REGISTER_BITS = 14


def build_distinct_sketch(column: str) -> str:
    """Aggregate a column's distinct non-null values into a sketch."""
    return f"hll_sketch_agg({column}, {_REGISTER_BITS})"


def merge_sketches(sketch: str) -> str:
    """Aggregate sketches into their union, so a value present in several is counted once."""
    return f"hll_union_agg({sketch})"


def estimate_distinct_count(sketch: str) -> str:
    """Estimate a sketch's distinct count. The self-union discards insertion history, so row order has no effect."""
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"
