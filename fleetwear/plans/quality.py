"""Profiling and data quality jobs for the labelled data and serving traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.functions import risk
from fleetwear.functions.values import out_of_range_columns
from fleetwear.operators import categories, profiling
from fleetwear.operators.traffic import deduplicate_predictions
from fleetwear.schema import (
    BRAND,
    NUMERIC_FEATURES,
    SERVING_RANGES,
    TRAINING_RANGES,
    USAGE,
)
from fleetwear.sources.tables import read_table
from fleetwear.sources.workspace import Workspace


def write_quality_report(computers_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Write the column summary and per-column distributions, and return the summary."""
    report_dfs = {
        "columns": profiling.column_summary(computers_df),
        "histograms": profiling.histograms(computers_df),
        "code_shares": profiling.code_shares(computers_df),
    }
    published_dfs = workspace.publish_all(report_dfs, "reports/data_quality")
    workspace.record(
        "data_quality_report", location=workspace.path("reports/data_quality")
    )
    return published_dfs["columns"]


def data_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report missing-value rates and exact descriptive statistics for every data column."""
    return write_quality_report(
        read_table(spark, data_dir, "computers"), Workspace.open(spark, output_dir)
    )


def cohort_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and positives per fleet and cohort, per cohort and overall."""
    return profiling.cohort_rollup(read_table(spark, data_dir, "computers"))


def dataset_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cohort's missing values, empty and duplicate rows, and constant columns."""
    return profiling.dataset_checks(read_table(spark, data_dir, "computers"), "cohort")


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram of each numeric feature over its observed range."""
    return profiling.histograms(read_table(spark, data_dir, "computers"))


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and replacement rate of each category code."""
    return profiling.code_shares(read_table(spark, data_dir, "computers"))


def distribution_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cohort's distribution parameters for sampling synthetic records."""
    return profiling.distribution_parameters(
        read_table(spark, data_dir, "computers"), "cohort"
    )


def fleet_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each fleet's serving traffic with approximate quantiles and distinct counts."""
    columns = [*NUMERIC_FEATURES, "probability"]
    predictions_df = deduplicate_predictions(
        read_table(spark, data_dir, "served_predictions"), "fleet_id", *columns
    )
    return profiling.sketch_profile(predictions_df, "fleet_id", columns)


def rate_by_usage_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed replacement rates with the risk rule's expected rates for each daily usage band."""
    return profiling.replacement_rates_by_usage_band(
        read_table(spark, data_dir, "computers"), "cohort"
    )


def replacement_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each computer's rule-based risk score and its three factors."""
    return read_table(spark, data_dir, "computers").select(
        "computer_id",
        risk.base_rate().alias("base_rate"),
        risk.cost_factor().alias("cost_factor"),
        risk.age_factor().alias("age_factor"),
        risk.risk().alias("risk"),
    )


def decode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each computer's usage and brand codes to display labels."""
    labels_df = read_table(spark, data_dir, "category_labels")
    decoded_df = categories.decode(read_table(spark, data_dir, "computers"), labels_df)
    return decoded_df.select(
        "computer_id",
        USAGE,
        f"{USAGE}_label",
        BRAND,
        f"{BRAND}_label",
        "has_unknown_code",
    )


def training_range_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate labelled records against the training and serving ranges, and quarantine training range failures."""
    validated_df = (
        read_table(spark, data_dir, "computers")
        .withColumn("strict_failures", out_of_range_columns(TRAINING_RANGES))
        .withColumn("serving_failures", out_of_range_columns(SERVING_RANGES))
        .withColumn(
            "destination",
            F.when(F.col("strict_failures") == "", "clean").otherwise("quarantine"),
        )
    )
    published_df = Workspace.open(spark, output_dir).publish(
        validated_df, "tables/checked_computers", ["destination"]
    )
    return published_df.select(
        "computer_id", "strict_failures", "serving_failures", "destination"
    )
