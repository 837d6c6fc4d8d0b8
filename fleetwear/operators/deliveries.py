"""Process delivered CSV files as one row per line, so that a file can be split across tasks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwear.functions.values import (
    DECIMAL_PATTERN,
    all_of,
    pushdown_barrier,
    is_finite,
)
from fleetwear.operators.joins import skew_aware_join
from fleetwear.operators.ordered import running_count, scan_groups
from fleetwear.operators.profiling import label_aggregates
from fleetwear.schema import CURRENT_COHORT, NUMERIC_FEATURES, REFERENCE_COHORT
from fleetwear.sources.usage_csv import FILE_COLUMNS, LAYOUT

ORIGINAL, AUGMENTED = "original", "augmented"

_FILE_KEYS = ("delivery_id", "file_kind")
_VALUE_PATTERNS = {"double": DECIMAL_PATTERN, "int": r"[+-]?+\d{1,9}+"}
_PADDING = ' \t\n\x0b\f\r"'


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Replace each line's ``position`` in its file with a 1-based ``line_no``."""
    return scan_groups(
        lines, _FILE_KEYS, ["position"], {"line_no": running_count()}
    ).drop("position")


def is_data_line() -> Column:
    """Return a predicate matching non-blank lines after the header."""
    return (F.col("line_no") > 1) & F.col("line_text").rlike(r"\S")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add a parse ``status`` to each line and, if it is 'ok', the seven typed values.

    A data line is 'ok' if it has exactly seven fields, each empty or a finite number of the expected type,
    optionally padded or quoted; otherwise it is 'malformed'. Headers and blank lines are 'skipped'.
    """
    field_patterns = [_VALUE_PATTERNS[field.type] for field in LAYOUT]
    line_pattern = ",".join(
        rf'\s*+(?:{pattern}|"(?:{pattern})?+")?+\s*+' for pattern in field_patterns
    )
    text, record = F.col("line_text"), F.col("record")
    cleaned_text = F.when(
        text.rlike(rf"\A{line_pattern}\z"), F.translate(text, _PADDING, "")
    )
    is_valid = record.isNotNull() & all_of(
        record[name].isNull() | is_finite(record[name]) for name in NUMERIC_FEATURES
    )
    values = [
        F.when(F.col("status") == "ok", record[name]).alias(name)
        for name in FILE_COLUMNS
    ]
    return (
        lines.withColumn(
            "record",
            F.from_csv(
                cleaned_text,
                ", ".join(f"{field.name} {field.type}" for field in LAYOUT),
            ),
        )
        .withColumn(
            "status",
            F.when(~is_data_line(), "skipped")
            .when(is_valid, "ok")
            .otherwise("malformed"),
        )
        .select(*lines.columns, pushdown_barrier("status", *values))
    )


def summarise_files(lines: DataFrame) -> DataFrame:
    """Count data lines, loaded rows and positives per file, plus the synthetic rows in each augmented file."""
    status = F.col("status")
    file_kind = F.col("file_kind")
    file_stats = (
        parse_lines(lines)
        .groupBy(*_FILE_KEYS)
        .agg(
            F.count_if(status != "skipped").alias("num_lines"),
            *(
                expr.alias(name)
                for name, expr in label_aggregates(status == "ok").items()
            ),
        )
    )
    # Each window partition has only one row per file kind, regardless of file size.
    original_rows = F.max(F.when(file_kind == ORIGINAL, F.col("num_rows"))).over(
        Window.partitionBy("delivery_id")
    )
    return file_stats.withColumn(
        "synthetic_rows",
        F.when(file_kind == AUGMENTED, F.col("num_rows") - original_rows),
    )


def cohorts_by_position(lines: DataFrame) -> DataFrame:
    """Assign original records to the reference cohort, and those the augmented file appends to the current cohort."""
    file_kind = F.col("file_kind")
    cohort_lines = lines.filter(file_kind.isin(ORIGINAL, AUGMENTED))
    complete_deliveries = (
        cohort_lines.groupBy("delivery_id")
        .agg(
            F.count_if((file_kind == ORIGINAL) & is_data_line()).alias(
                "original_records"
            ),
            (
                F.bool_or(file_kind == ORIGINAL) & F.bool_or(file_kind == AUGMENTED)
            ).alias("has_both"),
        )
        .filter("has_both")
    )
    records = scan_groups(
        cohort_lines.filter(is_data_line()),
        _FILE_KEYS,
        ["line_no"],
        {"record_no": running_count()},
        cheap_to_reread=True,
    )
    cohort = F.when(file_kind == ORIGINAL, REFERENCE_COHORT).otherwise(CURRENT_COHORT)
    return (
        skew_aware_join(records, complete_deliveries, ["delivery_id"])
        .filter(
            (file_kind == ORIGINAL) | (F.col("record_no") > F.col("original_records"))
        )
        .select(
            "delivery_id", "record_no", cohort.alias("cohort"), "line_no", "line_text"
        )
    )


def cohort_records(lines: DataFrame) -> DataFrame:
    """Parse the output of :func:`cohorts_by_position`. Malformed lines are dropped, leaving gaps in ``record_no``."""
    parsed_df = parse_lines(cohorts_by_position(lines))
    return parsed_df.filter("status = 'ok'").select(
        "delivery_id", "record_no", "cohort", *FILE_COLUMNS
    )
