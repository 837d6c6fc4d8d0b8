"""Drift detection jobs: reference vs. current cohort, and serving traffic vs. labelled data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.functions.times import week_start
from fleetwear.operators import deliveries, drift, synthesis, traffic
from fleetwear.schema import NUMERIC_FEATURES, REFERENCE_COHORT
from fleetwear.sources.tables import read_table
from fleetwear.sources.workspace import Workspace


def write_drift_report(
    computers: DataFrame, workspace: Workspace, method: str = "distance"
) -> DataFrame:
    """Publish and return the drift report for the two cohorts."""
    report = workspace.publish(
        drift.drift_report(drift.cohort_samples(computers), method),
        "reports/data_drift",
    )
    workspace.record("data_drift_report", location=workspace.path("reports/data_drift"))
    return report


def data_drift_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    method: str = "distance",
) -> DataFrame:
    """Report column-level and dataset-level drift between the cohorts."""
    return write_drift_report(
        read_table(spark, data_dir, "computers"),
        Workspace.open(spark, output_dir),
        method,
    )


def drift_significance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cohort drift using significance tests instead of distances. Suitable for small cohorts."""
    return drift.significance_report(_read_cohort_samples(spark, data_dir))


def ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each numeric feature for cohort drift with the exact Kolmogorov-Smirnov statistic."""
    return drift.ks_test(_read_cohort_samples(spark, data_dir))


def chi2_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-squared goodness-of-fit test of current category counts against the reference proportions."""
    return drift.chi2_fit_test(_read_cohort_samples(spark, data_dir))


def chi2_homogeneity_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test categorical columns for drift with a two-sample chi-squared test, which gives fewer false positives."""
    return drift.chi2_homogeneity_test(_read_cohort_samples(spark, data_dir))


def target_drift_z(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a z-test for a change in replacement rate between cohorts, for each fleet that has both."""
    return drift.target_z_test(
        _read_cohort_samples(spark, data_dir), ["fleet_id"]
    ).filter("n_reference > 0 and n_current > 0")


def binned_divergence_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric feature's cohort drift by KL divergence, PSI and JS distance."""
    return drift.binned_divergences(_read_cohort_samples(spark, data_dir))


def drift_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both cohorts' histograms side by side to show where each column's distribution shifted."""
    return drift.bucket_shares(_read_cohort_samples(spark, data_dir)).select(
        "column_name",
        "bucket",
        F.col("in_reference").alias("n_reference"),
        F.col("in_current").alias("n_current"),
        "share_reference",
        "share_current",
    )


def mean_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each numeric feature's mean shift between the cohorts and whether drift was detected."""
    shifts = drift.mean_shifts(_read_cohort_samples(spark, data_dir))
    return shifts.select(
        "column_name", "mean_reference", "mean_current", "shift", "detected"
    )


def injected_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the drift monitor: shift two features by known amounts and check that only those are flagged."""
    computers = read_table(spark, data_dir, "computers")
    return synthesis.run_drift_self_check(
        computers.filter(F.col("cohort") == REFERENCE_COHORT)
    )


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each delivery for drift between its original file and the records appended to it."""
    records = deliveries.cohort_records(read_table(spark, data_dir, "usage_file_lines"))
    return drift.ks_test_by(drift.cohort_samples(records), ["delivery_id"])


def fleet_serving_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift between each fleet's serving traffic and its labelled data."""
    columns = ["fleet_id", *NUMERIC_FEATURES]
    served = traffic.deduplicate_predictions(
        read_table(spark, data_dir, "served_predictions"), *columns
    )
    samples = drift.paired_samples(
        read_table(spark, data_dir, "computers"), served, columns
    )
    return (
        drift.compare_distributions(samples, by=["fleet_id"])
        .filter("n_reference > 0 and n_current > 0")
        .select(
            "fleet_id",
            "column_name",
            F.col("n_reference").alias("n_training"),
            F.col("n_current").alias("n_serving"),
            "distance",
            "score",
            (F.col("score") >= drift.DISTANCE_THRESHOLD).alias("drifted"),
        )
    )


def weekly_ks_drift_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each week's serving traffic with the labelled data using an approximate KS statistic."""
    predictions = read_table(spark, data_dir, "served_predictions")
    served = traffic.deduplicate_predictions(
        predictions, week_start("requested_at").alias("week_start"), *NUMERIC_FEATURES
    )
    return traffic.approximate_ks_statistic(
        read_table(spark, data_dir, "computers"), served, "week_start"
    )


def weekly_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each fleet's week-over-week prediction drift before ground truth is available."""
    return traffic.weekly_score_shift(read_table(spark, data_dir, "served_predictions"))


def _read_cohort_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.cohort_samples(read_table(spark, data_dir, "computers"))
