"""Input table schemas and I/O. Each table is a file or directory at ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetwear.session import get_setting

_ROWS_PER_PARTITION = 4_000_000

SCHEMAS = {
    "computers": """
        computer_id bigint, fleet_id bigint, cohort string, recorded_at timestamp_ntz,
        hours_used_per_day double, cost double, user_age double, needs_replacement int,
        primary_usage int, brand int, computer_age_months double""",
    "usage_file_lines": "delivery_id bigint, file_kind string, line_no bigint, line_text string",
    "score_requests": """
        request_id bigint, fleet_id bigint, received_at timestamp_ntz, logged_at timestamp_ntz,
        endpoint string, request_body string""",
    "form_entries": """
        entry_id bigint, submitted_at timestamp_ntz, hours_used_per_day double, cost double,
        user_age double, primary_usage_label string, brand_label string, computer_age_months double""",
    "served_predictions": """
        prediction_id bigint, fleet_id bigint, computer_id bigint, requested_at timestamp_ntz,
        logged_at timestamp_ntz, hours_used_per_day double, cost double, user_age double,
        primary_usage int, brand int, computer_age_months double, probability double""",
    "label_reports": """
        report_id bigint, computer_id bigint, observed_at timestamp_ntz, reported_at timestamp_ntz,
        needs_replacement int""",
    "holdout_scores": "run_id string, computer_id bigint, needs_replacement int, probability double",
    "training_runs": """
        run_id string, cycle_id bigint, fleet_id bigint, model_name string, run_status string,
        started_at timestamp_ntz, ended_at timestamp_ntz,
        params array<struct<param_name: string, param_value: string>>,
        metrics struct<roc_auc: double, avg_precision: double, f1: double>""",
    "tuning_trials": """
        cycle_id bigint, trial_number bigint, trial_value double, datetime_start timestamp_ntz,
        datetime_complete timestamp_ntz, params_colsample_bytree double, params_gamma double,
        params_learning_rate double, params_max_depth int, params_min_child_weight int,
        params_n_estimators int, params_reg_alpha double, params_reg_lambda double,
        params_subsample double, trial_state string""",
    "model_versions": """
        fleet_id bigint, registry_version bigint, cycle_id bigint, run_id string, model_name string,
        registered_at timestamp_ntz, summary_json string""",
    "category_labels": "label_text string, feature string, code bigint",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Write a new input table with its declared schema."""
    df.to(StructType.fromDDL(SCHEMAS[name])).write.parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream with a bounded micro-batch size."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", get_setting(spark, "maxBytesPerTrigger")
    )
    # The file source treats a plain path as a directory. A glob pattern also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def create_id_range(spark: SparkSession, num_rows: int, fan_out: int = 1) -> DataFrame:
    """Generate ``id`` values from 0 to ``num_rows - 1``, in partitions sized for ``fan_out`` output rows per id."""
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows * fan_out // _ROWS_PER_PARTITION
    )
    return spark.range(0, num_rows, numPartitions=num_partitions)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a run's settings, through Arrow so it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
