"""Local and distributed connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from rentfold.operators.joins import hot_keys, lookup
from rentfold.runtime import Scratch


def local_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a small symmetric adjacency matrix with the smallest node in its component."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        new_labels = np.minimum(new_labels[new_labels], labels)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels


def _is_star_forest(links: DataFrame) -> bool:
    """Check that every node has exactly one root and that no root has a root of its own."""
    nodes = links.selectExpr(
        "inline(array(struct(node as id, 1 as below), struct(root as id, 0 as below)))"
    )
    return (
        nodes.groupBy("id")
        .agg(expr("max(below) = 1 and count(*) > 1").alias("astray"))
        .where("astray")
        .isEmpty()
    )


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Given edges (`a`, `b`), map each non-root `node` to its `root`, the smallest node in its component.

    Alternates large-star and small-star steps (Kiveris et al., 2014). The edge count never grows, and even a long chain
    converges in a logarithmic number of steps. Each iteration is materialized to truncate the lineage.
    """
    links = scratch.table(
        edges.where("a != b")
        .selectExpr("greatest(a, b) as node", "least(a, b) as root")
        .distinct()
    )
    while not _is_star_forest(links):
        skewed_keys = hot_keys(links, ["root"], ["node"])
        min_roots = links.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("lowest")
        )
        large_star = lookup(links, min_roots, ["root"], "left", skewed_keys).selectExpr(
            "node", "coalesce(lowest, root) as root"
        )
        min_roots = large_star.groupBy("node").agg(F.min("root").alias("lowest"))
        joined = lookup(large_star, min_roots, ["node"], hot=skewed_keys)
        links = scratch.table(
            joined.selectExpr(
                "if(root = lowest, node, root) as node", "lowest as root"
            ).distinct()
        )
    return links
