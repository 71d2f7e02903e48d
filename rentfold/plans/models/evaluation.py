"""Evaluate a model's holdout error against a naive baseline."""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from rentfold.operators.frames import aggregate
from rentfold.sources.files import join_path, write_json

log = logging.getLogger(__name__)

_LOSSES = {"mean_absolute_error": "abs({})", "mean_squared_error": "pow({}, 2)"}


@dataclass(frozen=True)
class Evaluation:
    metric: str
    held_out_rows: int
    model_error: float | None
    baseline_error: float | None


def report_error(
    scored: DataFrame, metric: str, actual: str, predicted: str, model_dir: str
) -> Evaluation:
    """Compare `predicted` and the column `baseline` with `actual` where it is known, and write `evaluation.json`."""
    errors = [
        f"avg({_LOSSES[metric].format(f'{prediction} - {actual}')})"
        for prediction in (predicted, "baseline")
    ]
    evaluation = Evaluation(
        metric, *aggregate(scored, [], f"count({actual})", *errors).first()
    )
    write_json(
        scored.sparkSession, join_path(model_dir, "evaluation.json"), asdict(evaluation)
    )
    log.info("%s: %s", model_dir, evaluation)
    return evaluation
