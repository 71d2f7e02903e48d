"""Cluster properties with similar performance into peer groups for benchmarking."""

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from rentfold.functions.measures import RATES, weighted_rates
from rentfold.operators.frames import aggregate
from rentfold.runtime import materialize
from rentfold.sources.mart_tables import FACTS
from rentfold.sources.tables import read_table

log = logging.getLogger(__name__)

PEER_GROUPS = 5
# Maximum k-means runs. Retry with a new seed if a cluster is empty or less than half of the variance is explained.
ATTEMPTS = 8
# Centroids have converged once they move by less than this many standard deviations.
TOLERANCE = 0.01

Centroid = Sequence[float]


def _standardize(rates: DataFrame) -> DataFrame:
    """Add `point`, an array of the rates scaled to mean 0 and variance 1. Constant rates map to 0."""
    stats = [
        f"struct(avg({rate}), stddev_pop({rate}), min({rate}) < max({rate}))"
        for rate in RATES
    ]
    scaled = [
        f"({rate} - double({mean!r})) / double({stddev!r})" if varies else "0D"
        for rate, (mean, stddev, varies) in zip(
            RATES, aggregate(rates, [], *stats).first(), strict=True
        )
    ]
    return rates.selectExpr("*", f"array({', '.join(scaled)}) as point")


def _squared_distance(centre: Centroid) -> str:
    return " + ".join(
        f"pow(point[{axis}] - double({coordinate!r}), 2)"
        for axis, coordinate in enumerate(centre)
    )


def _fit_centroids(points: DataFrame, groups: int) -> list[Centroid]:
    distinct_points = points.select("point").distinct().take(groups + 1)
    if len(distinct_points) <= groups:
        return [row.point for row in distinct_points]
    total_sum_squares = aggregate(
        points, [], f"sum({_squared_distance([0.0] * len(RATES))})"
    ).first()[0]
    features = points.select(array_to_vector("point").alias("features"))
    attempts = []
    for seed in range(ATTEMPTS):
        model = KMeans(k=groups, seed=seed, tol=TOLERANCE, maxIter=100).fit(features)
        empty_clusters = groups - sum(size > 0 for size in model.summary.clusterSizes)
        centroids = [centre.tolist() for centre in model.clusterCenters()]
        attempts.append((empty_clusters, model.summary.trainingCost, centroids))
        if not empty_clusters and model.summary.trainingCost <= total_sum_squares / 2:
            return centroids
    empty_clusters, training_cost, centroids = min(attempts)
    log.warning(
        "The peer groups are loose: the best of %d attempts leaves %d empty and explains %.0f%% of the variance.",
        ATTEMPTS,
        empty_clusters,
        100 * (1 - training_cost / total_sum_squares),
    )
    return centroids


def group_peers(facts: DataFrame, groups: int = PEER_GROUPS) -> DataFrame:
    """Assign a k-means `peer_group`, numbered by ascending occupancy, to properties with all three rates defined."""
    all_defined = " and ".join(
        f"sum({denominator}) > 0" for _, denominator in RATES.values()
    )
    rates = aggregate(
        facts, ["property_id"], *weighted_rates(), f"{all_defined} as defined"
    ).where("defined")
    points = _standardize(materialize(rates.drop("defined")))
    distances = f"array({', '.join(map(_squared_distance, sorted(_fit_centroids(points, groups)))) or '0D'})"
    return points.selectExpr(
        "property_id",
        *RATES,
        f"int(array_position({distances}, array_min({distances})) - 1) as peer_group",
    )


def property_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster properties into five peer groups by occupancy, SLA compliance and energy intensity."""
    return group_peers(read_table(spark, data_dir, FACTS.name))
