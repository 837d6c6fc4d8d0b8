"""Incremental naive Bayes classifier over binned features, updated monthly.

The model state is a table of counts, so an update adds the new month's counts without rereading
earlier rows. The result is identical to training on all months at once.
"""

from collections import defaultdict
from dataclasses import dataclass
from datetime import date
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwear.functions.histograms import BINS, equal_width_bin
from fleetwear.functions.times import month_start
from fleetwear.functions.values import sum_columns
from fleetwear.schema import FEATURES, TARGET, TRAINING_RANGES
from fleetwear.sources.tables import create_local_dataframe
from fleetwear.sources.workspace import Workspace

_MODEL_DIR = "models/monthly"

# Smoothing pseudocount per class, spread according to the pooled distribution. It prevents
# overfitting to the few positives in the first months.
_PRIOR_ROWS = 20.0


@dataclass(frozen=True)
class CountModel:
    """Naive Bayes model stored as row counts per class, feature and bin."""

    counts: np.ndarray

    @classmethod
    def empty(cls) -> Self:
        """Return an untrained model with all counts set to zero."""
        return cls(np.zeros((2, len(FEATURES), BINS), dtype=np.int64))

    @property
    def trained_rows(self) -> int:
        """Number of rows the model was trained on."""
        return int(self.counts[:, 0].sum())

    def log_odds(self) -> tuple[float, list[float]]:
        """Return the prior log odds of class 1 and the log-likelihood ratio for each feature and bin."""
        class_counts = self.counts.sum(axis=2, keepdims=True)
        pooled = (self.counts.sum(axis=0) + 1) / (self.trained_rows + BINS)
        neg_log_probs, pos_log_probs = np.log(
            (self.counts + _PRIOR_ROWS * pooled) / (class_counts + _PRIOR_ROWS)
        )
        prior = np.log((class_counts[1, 0, 0] + 1) / (class_counts[0, 0, 0] + 1))
        return float(prior), (pos_log_probs - neg_log_probs).ravel().tolist()


def train_new_months(
    labelled_df: DataFrame, workspace: Workspace
) -> dict[date, CountModel]:
    """Train from the latest saved month onwards, saving a snapshot per month, and return all snapshots by month.

    The latest saved month may have been incomplete, so it is recomputed from the previous snapshot.
    All pending months are aggregated in one pass. Late-arriving rows for earlier months are ignored.
    """
    saved_months = [
        path.rsplit("/", 1)[1].removesuffix(".json")
        for path in workspace.find(f"{_MODEL_DIR}/*.json")
    ]
    models = {
        date.fromisoformat(month): CountModel(
            np.array(workspace.read_json(f"{_MODEL_DIR}/{month}.json")["counts"])
        )
        for month in saved_months
    }
    if models:
        labelled_df = labelled_df.filter(
            F.col("recorded_at") >= F.lit(max(models)).cast("timestamp_ntz")
        )

    binned_df = labelled_df.select(
        month_start("recorded_at").alias("month"),
        TARGET,
        F.posexplode(F.array(*_feature_bins())),
    )
    monthly_counts = defaultdict(lambda: CountModel.empty().counts)
    for month, label, feature_idx, bin_idx, count in (
        binned_df.groupBy(*binned_df.columns).count().collect()
    ):
        monthly_counts[month][label, feature_idx, bin_idx] = count
    for month in sorted(monthly_counts):
        prev_month = max(
            (model_month for model_month in models if model_month < month), default=None
        )
        model = models[month] = CountModel(
            models.get(prev_month, CountModel.empty()).counts + monthly_counts[month]
        )
        workspace.write_json(
            f"{_MODEL_DIR}/{month}.json",
            {"features": FEATURES, "counts": model.counts.tolist()},
        )
    return models


def score_prequential(
    labelled_df: DataFrame, models: dict[date, CountModel]
) -> DataFrame:
    """Score every month except the first with the preceding model snapshot."""
    months = sorted(models)
    # One small row per calendar month, so this is safe to broadcast.
    snapshots_df = create_local_dataframe(
        labelled_df.sparkSession,
        [
            (month, models[prev].trained_rows, *models[prev].log_odds())
            for prev, month in zip(months, months[1:])
        ],
        "month_start date, trained_rows bigint, prior double, evidence array<double>",
    )
    log_odds = F.col("prior") + sum_columns(
        F.get("evidence", i * BINS + bin_idx)
        for i, bin_idx in enumerate(_feature_bins())
    )
    return (
        labelled_df.withColumn("month_start", month_start("recorded_at"))
        .join(F.broadcast(snapshots_df), "month_start")
        .select(
            "computer_id",
            "month_start",
            TARGET,
            "trained_rows",
            (1 / (1 + F.exp(-log_odds))).alias("probability"),
        )
    )


def _feature_bins() -> list[Column]:
    ranges = {name: TRAINING_RANGES[name] for name in FEATURES}
    return [
        equal_width_bin(F.col(name).cast("double"), bounds.low, bounds.high)
        for name, bounds in ranges.items()
    ]
