"""Per-fleet logistic regression models of replacement risk, fitted in parallel.

Each Newton iteration is a single aggregation over the computers, with each fleet's gradient and Hessian
partially aggregated before the shuffle. This avoids a single-node bottleneck for both very large fleets
and very many fleets. Converged fleets are excluded from later iterations.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwear.functions.values import sum_columns, all_of
from fleetwear.schema import COST, HOURS, TARGET, TRAINING_RANGES, USER_AGE
from fleetwear.session import get_broadcast_threshold, checkpoint

RISK_FEATURES = (HOURS, COST, USER_AGE)

_NUM_COEFFICIENTS = 1 + len(RISK_FEATURES)
# L2 regularisation adds half the sum of squared weights to the loss. The intercept is not penalised.
_L2_PENALTY = np.diag([0.0, *[1.0] * len(RISK_FEATURES)])
# Newton's method converges quadratically, so only rounding error remains after a step this small.
_STEP_TOLERANCE = 1e-6
_LOSS_TOLERANCE = 1e-11
_MAX_ITERATIONS = 100
_BYTES_PER_FLEET = 256


def filter_valid_records(computers_df: DataFrame) -> DataFrame:
    """Keep labelled computers whose three risk features are within the training ranges."""
    in_range = all_of(
        TRAINING_RANGES[name].holds(F.col(name)) for name in (*RISK_FEATURES, TARGET)
    )
    return computers_df.filter(in_range).select(
        "computer_id", "fleet_id", TARGET, *RISK_FEATURES
    )


def fit_risk_functions(df: DataFrame) -> DataFrame:
    """Fit each fleet with both classes; return its ``means``, ``deviations`` and ``coefficients`` (intercept first)."""
    positive_rate = F.avg(TARGET)
    features = [F.col(name) for name in RISK_FEATURES]
    stddevs = (
        F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature)).otherwise(0.0)
        for feature in features
    )
    initial_coefficients = F.array(
        F.log(positive_rate) - F.log(1 - positive_rate), *(F.lit(0.0) for _ in features)
    )
    initial_df = df.groupBy("fleet_id").agg(
        F.array(*map(F.avg, features)).alias("means"),
        F.array(*stddevs).alias("deviations"),
        initial_coefficients.alias("coefficients"),
        initial_coefficients.alias("best_coefficients"),
        F.lit(np.inf).alias("best_loss"),
        F.lit(False).alias("is_done"),
    )
    pending_df = checkpoint(initial_df.filter("coefficients[0] IS NOT NULL"))
    converged_df = pending_df.limit(0)
    for _ in range(_MAX_ITERATIONS):
        if not (num_pending := pending_df.count()):
            return converged_df.select(
                "fleet_id", "means", "deviations", "coefficients"
            )
        aggregates_df = (
            _with_predictions(df, pending_df, num_pending)
            .groupBy("fleet_id")
            .agg(*_newton_aggregates())
        )
        updated_df = checkpoint(
            pending_df.join(aggregates_df, "fleet_id").mapInArrow(
                _newton_step, pending_df.schema
            )
        )
        converged_df = converged_df.unionByName(updated_df.filter("is_done"))
        pending_df = updated_df.filter("NOT is_done")
    raise ArithmeticError(
        f"Some fleets' risk functions have not converged after {_MAX_ITERATIONS} passes."
    )


def score_by_fleet(df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Predict the ``probability`` for each record whose fleet has a fitted model."""
    scored_df = _with_predictions(df, models_df, models_df.count())
    return scored_df.select("computer_id", "fleet_id", TARGET, "probability")


def _with_predictions(
    df: DataFrame, models_df: DataFrame, num_fleets: int
) -> DataFrame:
    """Add the standardised features, ``margin`` and ``probability`` using each fleet's model."""
    models_df = models_df.select("fleet_id", "means", "deviations", "coefficients")
    if num_fleets * _BYTES_PER_FLEET <= get_broadcast_threshold(df.sparkSession):
        models_df = F.broadcast(models_df)
    terms = {"term_0": F.lit(1.0)} | {
        f"term_{i + 1}": F.expr(
            f"coalesce(try_divide({name} - means[{i}], deviations[{i}]), 0)"
        )
        for i, name in enumerate(RISK_FEATURES)
    }
    return (
        df.join(models_df, "fleet_id")
        .withColumns(terms)
        .withColumn(
            "margin",
            sum_columns(
                F.col("coefficients")[i] * F.col(name) for i, name in enumerate(terms)
            ),
        )
        .withColumn("probability", 1 / (1 + F.exp(-F.col("margin"))))
    )


def _newton_aggregates() -> list[Column]:
    prob = F.col("probability")
    margin = F.col("margin")
    label = F.col(TARGET)
    terms = [F.col(f"term_{i}") for i in range(_NUM_COEFFICIENTS)]
    loss = (
        F.greatest(margin, F.lit(0.0)) - label * margin + F.log1p(F.exp(-F.abs(margin)))
    )
    return [
        F.sum(loss).alias("loss"),
        F.array(*(F.sum((prob - label) * term) for term in terms)).alias("gradient"),
        F.array(
            *(F.sum(prob * (1 - prob) * a * b) for a, b in product(terms, terms))
        ).alias("curvature"),
    ]


def _newton_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take a Newton step if the loss improved; otherwise backtrack halfway to the best coefficients so far."""
    for batch in batches:
        current, best, gradient, hessian = (
            batch[name].flatten().to_numpy().reshape(len(batch), _NUM_COEFFICIENTS, -1)
            for name in ("coefficients", "best_coefficients", "gradient", "curvature")
        )
        loss = (
            batch["loss"].to_numpy()
            + (current * (_L2_PENALTY @ current)).sum(axis=(1, 2)) / 2
        )
        best_loss = batch["best_loss"].to_numpy()
        improved = loss <= best_loss * (1 + _LOSS_TOLERANCE)
        step = np.linalg.solve(hessian + _L2_PENALTY, gradient + _L2_PENALTY @ current)
        updates = {
            "coefficients": list(
                np.where(improved[:, None, None], current - step, (current + best) / 2)[
                    ..., 0
                ]
            ),
            "best_coefficients": list(
                np.where(improved[:, None, None], current, best)[..., 0]
            ),
            "best_loss": np.minimum(loss, best_loss),
            "is_done": improved & (np.abs(step).max(axis=(1, 2)) < _STEP_TOLERANCE),
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("fleet_id", "means", "deviations")}
            | updates
        )
