"""Compute classification metrics from scored rows, for many models or segments at once.

A scored row has a ``probability`` and the target. Rows are aggregated by score before
sorting, which also ensures that tied scores form a single point on every curve.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwear.functions.histograms import BINS, probability_bin
from fleetwear.functions.values import (
    f1_score,
    has_label,
    has_probability,
    is_flagged,
    ratio_or_zero,
)
from fleetwear.operators.ordered import group_sum, running_sum, scan_groups
from fleetwear.schema import TARGET
from fleetwear.session import checkpoint

METRICS = ("roc_auc", "avg_precision", "f1")

_MIN_LIKELIHOOD = 1e-15
_BANDS_PER_LOGIT = 256
_LOGIT_LIMIT = 20.0


def filter_valid_scores(holdout_scores: DataFrame) -> DataFrame:
    """Return the deduplicated holdout scores that have a valid label and probability."""
    return holdout_scores.filter(has_label() & has_probability()).distinct()


def with_outcome(scored_df: DataFrame) -> DataFrame:
    """Add each row's ``predicted`` class and confusion matrix ``outcome`` (tp, fp, fn or tn)."""
    predicted = F.col("predicted")
    label = F.col(TARGET)
    cells = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
    outcome = F.coalesce(
        *(
            F.when((predicted == p) & (label == y), name)
            for name, (p, y) in cells.items()
        )
    )
    return scored_df.withColumn(
        "predicted", F.when(has_probability(), is_flagged().cast("int"))
    ).withColumn("outcome", outcome)


def count_by_score(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count all rows (``tied``), positives (``pos``) and negatives (``neg``) per group and distinct score."""
    return scored_df.groupBy(*keys, "probability").agg(
        F.count("*").alias("tied"), *_class_counts()
    )


def sweep_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute cumulative counts at each score threshold, given input shaped like :func:`count_by_score` output.

    Adds ``tp`` and ``fp``, the positives and negatives scoring at or above the threshold, and ``all_pos``
    and ``all_neg``, the group's class totals.
    """
    scans = {
        "tp": running_sum("pos"),
        "fp": running_sum("neg"),
        "all_pos": group_sum("pos"),
        "all_neg": group_sum("neg"),
    }
    return scan_groups(counts, keys, [-F.col("probability")], scans)


def threshold_sweep(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute :func:`sweep_counts` from scored rows. All curves and ranking metrics derive from the result."""
    return sweep_counts(count_by_score(scored_df, keys), keys)


def summarise_metrics(sweep_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute all scalar metrics per group. Select only those needed; column pruning skips the rest."""
    pos = F.col("pos")
    neg = F.col("neg")
    probability = F.col("probability")
    concordant_pairs = F.sum(neg * (F.col("tp") - pos / 2))
    cross_entropy = -pos * _log_likelihood(probability) - neg * _log_likelihood(
        1 - probability
    )
    totals = sweep_df.groupBy(*keys).agg(
        F.sum("tied").alias("n"),
        F.sum(pos + neg).alias("labelled"),
        F.sum(pos).alias("positives"),
        *confusion_counts(pos, neg),
        F.try_divide(concordant_pairs, F.sum(pos).cast("double") * F.sum(neg)).alias(
            "roc_auc"
        ),
        F.try_divide(F.sum(pos * _precision()), F.sum(pos)).alias("avg_precision"),
        F.try_divide(F.sum(cross_entropy), F.sum(pos + neg)).alias("log_loss"),
    )
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    return totals.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, F.col("labelled")),
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": f1_score(tp, fp, fn),
            "lift": F.try_divide(
                "avg_precision", F.try_divide("positives", "labelled")
            ),
        }
    )


def evaluate(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact metrics of :func:`summarise_metrics` for each group of scored rows."""
    return summarise_metrics(threshold_sweep(scored_df, keys), keys)


def confusion_counts(pos: Column, neg: Column) -> list[Column]:
    """Build tp, fp, fn and tn aggregates for rows that each represent ``pos`` positives and ``neg`` negatives."""
    flagged = is_flagged()
    cells = {
        "tp": (flagged, pos),
        "fp": (flagged, neg),
        "fn": (~flagged, pos),
        "tn": (~flagged, neg),
    }
    return [
        F.sum(F.when(condition, count).otherwise(0)).alias(name)
        for name, (condition, count) in cells.items()
    ]


def roc_points(sweep_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all points on each group's ROC curve."""
    return sweep_df.select(
        *keys,
        F.col("probability").alias("threshold"),
        "tp",
        "fp",
        F.try_divide("tp", "all_pos").alias("tpr"),
        F.try_divide("fp", "all_neg").alias("fpr"),
    )


def pr_points(sweep_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all points on each group's precision-recall curve."""
    return sweep_df.select(
        *keys,
        F.col("probability").alias("threshold"),
        (F.col("tp") + F.col("fp")).alias("flagged"),
        _precision().alias("precision"),
        F.try_divide("tp", "all_pos").alias("recall"),
        F.try_divide("pos", "all_pos").alias("recall_gain"),
    )


def best_thresholds(sweep_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the threshold that maximises F1 for each group with positives, choosing the highest on ties."""
    tp = F.col("tp")
    fp = F.col("fp")
    all_pos = F.col("all_pos")
    candidate = F.struct(
        f1_score(tp, fp, all_pos - tp).alias("f1"),
        F.col("probability").alias("threshold"),
        _precision().alias("precision"),
        F.try_divide(tp, all_pos).alias("recall"),
    )
    return (
        sweep_df.filter(all_pos > 0)
        .groupBy(*keys)
        .agg(
            F.max(candidate).alias("best"),
            *confusion_counts(F.col("pos"), F.col("neg")),
        )
        .select(
            *keys,
            *(f"best.{name}" for name in ("threshold", "precision", "recall", "f1")),
            f1_score(tp, fp, F.col("fn")).alias("f1_at_half"),
        )
    )


def confusion_matrix(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the four confusion matrix counts per group, without sorting."""
    return scored_df.groupBy(*keys).agg(
        *confusion_counts(F.col(TARGET), 1 - F.col(TARGET))
    )


def class_report(confusion_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F1 for both classes from each group's confusion counts."""

    def build_class_metrics(
        label: int, true_pos: Column, false_pos: Column, false_neg: Column
    ) -> Column:
        return F.struct(
            F.lit(label).alias("class_label"),
            (true_pos + false_neg).alias("support"),
            (true_pos + false_pos).alias("predicted"),
            true_pos.alias("correct"),
            ratio_or_zero(true_pos, true_pos + false_pos).alias("precision"),
            ratio_or_zero(true_pos, true_pos + false_neg).alias("recall"),
            f1_score(true_pos, false_pos, false_neg).alias("f1"),
        )

    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    return confusion_df.select(
        *keys,
        F.inline(
            F.array(
                build_class_metrics(0, tn, fn, fp), build_class_metrics(1, tp, fp, fn)
            )
        ),
    )


def calibration_bins(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return class counts, mean score and observed positive rate for ten score bins per group, including empty bins."""
    entry = F.struct("bin", F.struct("neg", "pos", "mean_probability"))
    bin_stats = F.try_element_at("bins", F.col("bin"))
    return (
        scored_df.groupBy(*keys, probability_bin(F.col("probability")).alias("bin"))
        .agg(*_class_counts(), F.avg("probability").alias("mean_probability"))
        .groupBy(*keys)
        .agg(F.map_from_entries(F.collect_list(entry)).alias("bins"))
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(BINS - 1))))
        .select(
            *keys,
            "bin",
            F.nvl(bin_stats["neg"], F.lit(0)).alias("negatives"),
            F.nvl(bin_stats["pos"], F.lit(0)).alias("positives"),
            bin_stats["mean_probability"].alias("mean_probability"),
            (bin_stats["pos"] / (bin_stats["pos"] + bin_stats["neg"])).alias(
                "positive_rate"
            ),
        )
    )


def estimate_ranking_metrics(
    scored_df: DataFrame,
    keys: Sequence[str],
    auc_tolerance: float = 0.002,
    precision_tolerance: float = 0.01,
) -> DataFrame:
    """Approximate ROC-AUC and average precision within the given tolerances, without sorting the scores.

    Scores are bucketed into at most 10,241 narrow bands per group. Only the order within a band is
    lost, which bounds the error. Groups whose scores are so concentrated that the error bound
    exceeds a tolerance fall back to exact evaluation.
    """
    pos, neg, tp, fp, probability = map(
        F.col, ("pos", "neg", "tp", "fp", "probability")
    )
    logit = _log_likelihood(probability) - _log_likelihood(1 - probability)
    band = F.floor(
        F.least(F.greatest(logit, F.lit(-_LOGIT_LIMIT)), F.lit(_LOGIT_LIMIT))
        * _BANDS_PER_LOGIT
    )
    descending_window = Window.partitionBy(*keys).orderBy(F.desc("band"))
    band_counts = (
        scored_df.groupBy(*keys, band.alias("band"))
        .agg(
            *_class_counts(),
            (F.min(probability) < F.max(probability)).alias("is_blurred"),
        )
        .withColumns(
            {
                "tp": F.sum(pos).over(descending_window),
                "fp": F.sum(neg).over(descending_window),
            }
        )
    )
    has_ambiguous_order = F.col("is_blurred") & (pos > 0)
    max_precision = F.when(has_ambiguous_order, tp / (tp + fp - neg)).otherwise(
        _precision()
    )
    min_precision = F.when(
        has_ambiguous_order, (tp - pos + 1) / (tp - pos + 1 + fp)
    ).otherwise(_precision())
    num_pairs = F.sum(pos).cast("double") * F.sum(neg)
    auc_error = F.try_divide(
        F.sum(F.when(has_ambiguous_order, pos / 2 * neg)), num_pairs
    )
    precision_error = F.try_divide(
        F.sum(pos * (max_precision - min_precision) / 2), F.sum(pos)
    )
    exceeds_tolerance = (auc_error > auc_tolerance) | (
        precision_error > precision_tolerance
    )
    estimates = checkpoint(
        band_counts.groupBy(*keys).agg(
            F.sum(pos + neg).alias("n"),
            F.sum(pos).alias("positives"),
            F.try_divide(F.sum(neg * (tp - pos / 2)), num_pairs).alias("roc_auc"),
            F.try_divide(
                F.sum(pos * (max_precision + min_precision) / 2), F.sum(pos)
            ).alias("avg_precision"),
            F.coalesce(exceeds_tolerance, F.lit(False)).alias("is_too_rough"),
        )
    )
    approx_metrics = estimates.filter("not is_too_rough").drop("is_too_rough")
    fallback_groups = estimates.filter("is_too_rough")
    if fallback_groups.isEmpty():
        return approx_metrics
    exact_metrics = evaluate(
        scored_df.join(fallback_groups, list(keys), "left_semi"), keys
    )
    return approx_metrics.unionByName(exact_metrics.select(*approx_metrics.columns))


def _class_counts() -> list[Column]:
    return [
        F.count_if(F.col(TARGET) == 1).alias("pos"),
        F.count_if(F.col(TARGET) == 0).alias("neg"),
    ]


def _precision() -> Column:
    return F.try_divide("tp", F.col("tp") + F.col("fp"))


def _log_likelihood(probability: Column) -> Column:
    return F.log(F.greatest(probability, F.lit(_MIN_LIKELIHOOD)))
