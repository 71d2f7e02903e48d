"""Two-class multinomial naive Bayes. Weights are stored in a DataFrame, so the vocabulary can be arbitrarily large."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    explode,
    explode_outer,
    lit,
    log,
    to_json,
)

from rentfold.llm.corpus import text_hash_key, unique_column_name
from rentfold.operators.joins import hot_keys, lookup, salted_lookup
from rentfold.runtime import materialize_with_stats


class NaiveBayes(NamedTuple):
    """A fitted model: the prior log odds of the positive class and a log-likelihood ratio (`weight`) per `token`."""

    prior: float
    weights: DataFrame

    def score(self, df: DataFrame) -> DataFrame:
        """Add `score`, the positive-class probability given each row's `tokens`. `df` should be materialized.

        Identical token lists are scored once. Out-of-vocabulary tokens are ignored.
        """
        # Key exploded tokens by a hash of their list. Carrying the list itself would be quadratic in its length.
        key_col = unique_column_name(df, "list_key")
        keyed = df.withColumn(key_col, text_hash_key(to_json("tokens")))

        def explode_tokens(token_lists: DataFrame) -> DataFrame:
            return token_lists.select(key_col, explode_outer("tokens").alias("token"))

        hot_tokens = hot_keys(keyed, ["token"], derive=explode_tokens)
        weighted_tokens = lookup(
            explode_tokens(keyed.select(key_col, "tokens").distinct()),
            self.weights,
            ["token"],
            "left",
            hot_tokens,
        )
        log_odds = coalesce(F.sum("weight").cast("double"), lit(0.0)) + self.prior
        scores = weighted_tokens.groupBy(key_col).agg(
            (1 / (1 + exp(-log_odds))).alias("score")
        )
        return salted_lookup(keyed, scores, [key_col]).drop(key_col)


def fit_naive_bayes(examples: DataFrame, smoothing: float = 0.01) -> NaiveBayes:
    """Fit a model on materialized rows with `origin`, `tokens` and a boolean `label`. Unlabeled rows are skipped.

    Each token is counted once per origin and class, so origins with many rows do not dominate the model.
    With no training examples, every row scores 0.5.
    """
    examples = examples.where("label is not null")
    class_counts = [
        count_if("label").alias("positive"),
        count_if(~col("label")).alias("negative"),
    ]
    occurrences = examples.select(
        "origin", "label", explode("tokens").alias("token")
    ).distinct()
    token_counts = materialize_with_stats(
        occurrences.groupBy("token").agg(*class_counts)
    )
    origin_counts = (
        examples.select("origin", "label").distinct().agg(*class_counts).first()
    )
    totals = token_counts.agg(
        *(F.sum(col(name) + smoothing).alias(name) for name in ("positive", "negative"))
    ).first()
    p_positive, p_negative = (
        (col(name) + smoothing) / (totals[name] or 1)
        for name in ("positive", "negative")
    )
    # Use decimals so that sums do not depend on aggregation order.
    weights = token_counts.select(
        "token", log(p_positive / p_negative).cast("decimal(18,9)").alias("weight")
    )
    return NaiveBayes(
        math.log((origin_counts.positive + 1) / (origin_counts.negative + 1)), weights
    )
