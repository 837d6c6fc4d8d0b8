"""Jobs that ingest labelled records from CSV deliveries and export them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.functions.times import utc_now
from fleetwear.operators import deliveries
from fleetwear.operators.profiling import label_aggregates
from fleetwear.operators.synthesis import generate_synthetic_cohort
from fleetwear.schema import REFERENCE_COHORT
from fleetwear.session import run_concurrently
from fleetwear.sources.stored import GroupOverwriteTable
from fleetwear.sources.tables import create_table, read_table
from fleetwear.sources.usage_csv import (
    FILE_COLUMNS,
    read_lines,
    read_usage_csv,
    write_usage_csv,
)
from fleetwear.sources.workspace import Workspace, observe_metrics

SYNTHETIC_PER_ORIGINAL = 2


class DeliveryStore:
    """Storage for ingested deliveries: raw lines, typed records and quarantined lines.

    Records and quarantined lines are partitions of the same table, so reloading a delivery
    overwrites both at once, even if the new files produce no rows for one of them.
    """

    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        self.raw = GroupOverwriteTable(workspace, "raw/usage_files", "delivery_id")
        self.parsed = GroupOverwriteTable(
            workspace, "tables/usage_records", "delivery_id", ["status", "file_kind"]
        )

    def load(self, lines_df: DataFrame) -> DataFrame:
        """Write the raw and parsed delivery lines, record load metrics and return the parsed lines."""
        status = F.col("status")
        parsed_df, observation = observe_metrics(
            deliveries.parse_lines(lines_df).withColumn(
                "line_text", F.when(status == "malformed", F.col("line_text"))
            ),
            **label_aggregates(status == "ok"),
            malformed_lines=F.count_if(status == "malformed"),
        )
        run_concurrently(
            self.workspace.spark,
            lambda: self.raw.write(lines_df),
            lambda: self.parsed.write(parsed_df),
        )
        self.workspace.record(
            "ingest_usage_files", **observation.get, columns=FILE_COLUMNS
        )
        return self.parsed.read_commit(self.parsed.commits()[-1])

    def records(self) -> DataFrame:
        """Return the typed records from all deliveries."""
        return self.parsed.read().filter("status = 'ok'").drop("status", "line_text")

    def quarantine(self) -> DataFrame:
        """Return the malformed lines from all deliveries, with their raw text and position."""
        return (
            self.parsed.read()
            .filter("status = 'malformed'")
            .drop("status", *FILE_COLUMNS)
        )


def ingest_usage_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered CSV lines into a typed table, keeping a raw copy and quarantining malformed lines."""
    parsed_df = DeliveryStore(Workspace.open(spark, output_dir)).load(
        read_table(spark, data_dir, "usage_file_lines")
    )
    return parsed_df.filter("status != 'skipped'").drop("line_text")


def import_csv_delivery(
    spark: SparkSession, original_path: str, augmented_path: str, data_dir: str
) -> None:
    """Create the input tables from an original CSV file and a copy of it with appended rows.

    Writes ``usage_file_lines`` and ``computers``, which are sufficient for training, and fails
    if a table already exists. Records are numbered by position and assigned to a single fleet.
    """
    paths = {deliveries.ORIGINAL: original_path, deliveries.AUGMENTED: augmented_path}
    original_df, augmented_df = (
        read_lines(spark, path).withColumn("file_kind", F.lit(kind))
        for kind, path in paths.items()
    )
    lines_df = deliveries.with_line_numbers(
        original_df.unionByName(augmented_df).withColumn("delivery_id", F.lit(1))
    )
    create_table(lines_df, data_dir, "usage_file_lines")
    records_df = deliveries.cohort_records(
        read_table(spark, data_dir, "usage_file_lines")
    )
    computers_df = records_df.withColumnsRenamed(
        {"record_no": "computer_id", "delivery_id": "fleet_id"}
    )
    create_table(
        computers_df.withColumn("recorded_at", utc_now()), data_dir, "computers"
    )


def usage_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivered file's lines, loaded rows, positives and rows appended to the original file."""
    return deliveries.summarise_files(read_table(spark, data_dir, "usage_file_lines"))


def appended_cohort_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each delivery into its two cohorts, which can only be identified by row position in the files."""
    return deliveries.cohorts_by_position(
        read_table(spark, data_dir, "usage_file_lines")
    )


def export_usage_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the labelled data to CSV, partitioned by cohort, then read the export back and return it."""
    export_dir = Workspace.open(spark, output_dir).path("exports/usage")
    write_usage_csv(
        read_table(spark, data_dir, "computers"),
        export_dir,
        ["cohort"],
        mode="overwrite",
    )
    # Empty partition values are read back as null. Cohort is never null, so restore the empty string.
    return read_usage_csv(spark, export_dir, ["cohort"]).fillna("", ["cohort"])


def augment_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a synthetic cohort with known drift to the original records and publish the result."""
    workspace = Workspace.open(spark, output_dir)
    original_df = read_table(spark, data_dir, "computers").filter(
        F.col("cohort") == REFERENCE_COHORT
    )
    original_df = workspace.publish(
        original_df.select("computer_id", *FILE_COLUMNS), "raw/original"
    )
    original_count = original_df.count()
    synthetic_df = generate_synthetic_cohort(
        spark, SYNTHETIC_PER_ORIGINAL * original_count
    )

    combined_df, observation = observe_metrics(
        original_df.select(F.lit("original").alias("origin"), "*").unionByName(
            synthetic_df.withColumn("origin", F.lit("synthetic")),
            allowMissingColumns=True,
        ),
        synthetic_rows=F.count_if(F.col("origin") == "synthetic"),
        **label_aggregates(),
    )
    augmented_df = workspace.publish(combined_df, "raw/augmented")
    write_usage_csv(augmented_df, workspace.path("exports/augmented"), mode="overwrite")
    workspace.record("augment_dataset", original_rows=original_count, **observation.get)
    return augmented_df
