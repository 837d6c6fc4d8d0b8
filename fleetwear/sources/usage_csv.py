"""Read and write the CSV format used to deliver and publish labelled records."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.schema import BRAND, COMPUTER_AGE, COST, HOURS, TARGET, USAGE, USER_AGE


class CsvField(NamedTuple):
    heading: str
    name: str
    type: str


# CSV fields in file order, which differs from the models' feature order.
LAYOUT = (
    CsvField("Hours Used Per Day", HOURS, "double"),
    CsvField("Cost", COST, "double"),
    CsvField("User Age", USER_AGE, "double"),
    CsvField("Needs Replacement", TARGET, "int"),
    CsvField("Primary Usage", USAGE, "int"),
    CsvField("Brand", BRAND, "int"),
    CsvField("Computer Age (Months)", COMPUTER_AGE, "double"),
)
FILE_COLUMNS = tuple(field.name for field in LAYOUT)


def write_usage_csv(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "error"
) -> None:
    """Write records as UTF-8 CSV with the delivery header, partitioned by the ``partition_by`` columns."""
    (
        df.select(
            *(F.col(field.name).alias(field.heading) for field in LAYOUT), *partition_by
        )
        .write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
        .csv(path, header=True, encoding="UTF-8")
    )


def read_usage_csv(
    spark: SparkSession, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Read CSV in the delivery format, failing on a header mismatch or a malformed line."""
    schema = [f"`{field.heading}` {field.type}" for field in LAYOUT] + [
        f"{name} string" for name in partition_by
    ]
    df = spark.read.csv(
        path, ", ".join(schema), header=True, enforceSchema=False, mode="FAILFAST"
    )
    return df.select(
        *partition_by,
        *(F.col(f"`{field.heading}`").alias(field.name) for field in LAYOUT),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory of part files as ``line_text`` rows, with a ``position`` that sorts in file order.

    Large files are split into blocks that are read in parallel. Line order is preserved within each block.
    """
    position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    return spark.read.text(path, lineSep="\n").select(
        F.col("value").alias("line_text"), position.alias("position")
    )
