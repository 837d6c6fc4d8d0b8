"""Jobs that evaluate the holdout scores of multiple training runs at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.learning.tracking import RunLog
from fleetwear.operators import comparison, metrics
from fleetwear.operators.bootstrap import bootstrap_intervals
from fleetwear.operators.runs import metric_entries
from fleetwear.schema import BRAND, FEATURES, TARGET, USAGE
from fleetwear.session import checkpoint
from fleetwear.sources.tables import read_table
from fleetwear.sources.workspace import Workspace, observe_metrics

SEGMENT_DIMENSIONS = ("cohort", BRAND, USAGE)

_RUN_KEYS = ("run_id",)
_REPORTED_METRICS = (
    "n",
    "tp",
    "fp",
    "fn",
    "tn",
    "accuracy",
    "precision",
    "recall",
    "f1",
    "roc_auc",
    "log_loss",
)


def write_classification_report(
    scores_df: DataFrame, keys: Sequence[str], workspace: Workspace
) -> DataFrame:
    """Write each model's summary metrics, ROC and PR curves and per-class metrics using a single sort."""
    sweep_df = checkpoint(metrics.threshold_sweep(scores_df, keys))
    summary_df = metrics.summarise_metrics(sweep_df, keys).select(
        *keys, *_REPORTED_METRICS
    )
    observed_df, observation = observe_metrics(summary_df, test_rows=F.sum("n"))
    report_dfs = {
        "summary": observed_df,
        "roc_points": metrics.roc_points(sweep_df, keys),
        "pr_points": metrics.pr_points(sweep_df, keys),
        "per_class": metrics.class_report(summary_df, keys),
    }
    published_dfs = workspace.publish_all(report_dfs, "reports/model_evaluation")
    workspace.record(
        "model_evaluation_report",
        location=workspace.path("reports/model_evaluation"),
        **observation.get
    )
    return published_dfs["summary"]


def model_evaluation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each run's classification report: confusion counts, threshold metrics, ROC-AUC and log loss."""
    return write_classification_report(
        _read_holdout_scores(spark, data_dir),
        _RUN_KEYS,
        Workspace.open(spark, output_dir),
    )


def run_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and log each run's exact ROC-AUC, average precision, F1 and lift over a random baseline."""
    metrics_df = metrics.evaluate(_read_holdout_scores(spark, data_dir), _RUN_KEYS)
    result_df = checkpoint(
        metrics_df.select(
            *_RUN_KEYS, "n", "positives", "roc_auc", "avg_precision", "lift", "f1"
        )
    )
    RunLog(Workspace.open(spark, output_dir)).write(metric_entries(result_df))
    return result_df


def run_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC-AUC to within 0.002 and average precision to within 0.01, without sorting."""
    return metrics.estimate_ranking_metrics(
        _read_holdout_scores(spark, data_dir), _RUN_KEYS
    )


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for each run."""
    return metrics.class_report(
        metrics.confusion_matrix(_read_holdout_scores(spark, data_dir), _RUN_KEYS),
        _RUN_KEYS,
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on each run's ROC curve."""
    return metrics.roc_points(
        metrics.threshold_sweep(_read_holdout_scores(spark, data_dir), _RUN_KEYS),
        _RUN_KEYS,
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on each run's precision-recall curve."""
    return metrics.pr_points(
        metrics.threshold_sweep(_read_holdout_scores(spark, data_dir), _RUN_KEYS),
        _RUN_KEYS,
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each run's scores to show their distribution by class and their calibration against observed rates."""
    return metrics.calibration_bins(_read_holdout_scores(spark, data_dir), _RUN_KEYS)


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises each run's F1, and include the F1 at the default threshold of 0.5."""
    return metrics.best_thresholds(
        metrics.threshold_sweep(_read_holdout_scores(spark, data_dir), _RUN_KEYS),
        _RUN_KEYS,
    )


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each run's ROC-AUC, average precision and F1."""
    return bootstrap_intervals(_read_holdout_scores(spark, data_dir), _RUN_KEYS)


def scored_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join holdout scores to computer features and add the prediction outcome for error analysis."""
    features_df = read_table(spark, data_dir, "computers").select(
        "computer_id", *FEATURES
    )
    joined_df = (
        read_table(spark, data_dir, "holdout_scores")
        .distinct()
        .join(features_df, "computer_id", "left")
    )
    return metrics.with_outcome(
        joined_df.select(*_RUN_KEYS, "computer_id", *FEATURES, TARGET, "probability")
    )


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's metrics by cohort, brand and usage type to identify underperforming segments."""
    segments_df = read_table(spark, data_dir, "computers").select(
        "computer_id",
        *(
            F.nvl(F.col(name).cast("string"), F.lit("missing")).alias(name)
            for name in SEGMENT_DIMENSIONS
        )
    )
    unpivoted_df = (
        _read_holdout_scores(spark, data_dir)
        .join(segments_df, "computer_id")
        .unpivot(
            [*_RUN_KEYS, TARGET, "probability"],
            list(SEGMENT_DIMENSIONS),
            "dimension",
            "segment",
        )
    )
    keys = [*_RUN_KEYS, "dimension", "segment"]
    return metrics.evaluate(unpivoted_df, keys).select(
        *keys, "n", "positives", "roc_auc", "f1"
    )


def compare_cycle_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cycle's tuned and baseline models on their shared test computers, with a significance test."""
    paired_df = comparison.paired_scores(
        _read_holdout_scores(spark, data_dir),
        read_table(spark, data_dir, "training_runs"),
    )
    return comparison.compare_candidates(paired_df)


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_valid_scores(read_table(spark, data_dir, "holdout_scores"))
