"""Descriptive statistics and data quality metrics for labelled records and serving traffic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwear.functions import risk
from fleetwear.functions.histograms import equal_width_bin
from fleetwear.functions.values import (
    sum_columns,
    finite_or_null,
    has_features,
    has_label,
)
from fleetwear.operators.columns import (
    aggregate_columns,
    unpivot_values,
    unpivot_finite_values,
    fill_missing_column_stats,
    with_column_totals,
)
from fleetwear.operators.ordered import group_max, group_sum
from fleetwear.operators.quantiles import exact_quantile, add_cumulative_counts
from fleetwear.schema import (
    CATEGORICAL_COLUMNS,
    COST,
    CURRENT_COHORT,
    DATA_COLUMNS,
    HOURS,
    NUMERIC_FEATURES,
    TARGET,
    TRAINING_RANGES,
    USER_AGE,
)

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
_SKETCH_LEVELS = _QUARTILES | {"p99": 0.99}
_SKETCH_ACCURACY = 500
_SKETCH_REGISTER_BITS = 12


def label_aggregates(condition: Column | None = None) -> dict[str, Column]:
    """Return row count, positive count and positive rate aggregates, optionally filtered by ``condition``."""
    condition = F.lit(True) if condition is None else condition
    positives = F.count_if(condition & (F.col(TARGET) == 1))
    return {
        "num_rows": F.count_if(condition),
        "num_positives": positives,
        "positive_rate": F.try_divide(positives, F.count_if(condition & has_label())),
    }


def cohort_rollup(computers: DataFrame) -> DataFrame:
    """Count rows and positives per cohort and fleet, per cohort and overall."""
    counts = {
        "num_rows": F.count("*"),
        "num_labelled": F.count_if(has_label()),
        "num_positives": F.count_if(F.col(TARGET) == 1),
        "current_rows": F.count_if(F.col("cohort") == CURRENT_COHORT),
    }
    # The rollup triples its input, so pre-aggregate by fleet.
    per_fleet = computers.groupBy("cohort", "fleet_id").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    level = (
        F.when(F.grouping("cohort") == 1, "all")
        .when(F.grouping("fleet_id") == 1, "cohort")
        .otherwise("fleet")
    )
    # A rollup of empty input has no grand total row, so union in a row of zeros.
    zeros = computers.sparkSession.range(1).select(
        *(F.lit(0).alias(name) for name in counts)
    )
    return (
        per_fleet.unionByName(zeros, allowMissingColumns=True)
        .rollup("cohort", "fleet_id")
        .agg(level.alias("level"), *(F.sum(name).alias(name) for name in counts))
        .filter("num_rows > 0 or level = 'all'")
        .select("level", "cohort", "fleet_id", *counts)
        .withColumn("positive_rate", F.try_divide("num_positives", "num_labelled"))
    )


def column_summary(
    df: DataFrame,
    numeric_cols: Sequence[str] = NUMERIC_FEATURES,
    categorical_cols: Sequence[str] = CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Compute missing counts and exact descriptive statistics in a single scan, one row per column."""
    columns = [*numeric_cols, *categorical_cols]
    value, n = F.col("value"), F.col("n")
    counts = (
        unpivot_values(df, columns)
        .groupBy("column_name", finite_or_null(value).alias("value"))
        .agg(F.count("*").alias("n"))
    )
    ranked = add_cumulative_counts(
        counts,
        ["column_name"],
        value_sum=group_sum(value * n),
        most=group_max(F.when(value.isNotNull(), n)),
    )
    mean = F.try_divide("value_sum", "n_present")
    n_present = F.max("n_present")
    numeric_stats = {
        "mean": F.max(mean),
        "std": F.when(
            n_present > 1, F.sqrt(F.sum(n * F.pow(value - mean, 2)) / (n_present - 1))
        ),
        **{
            name: exact_quantile(probability)
            for name, probability in _QUARTILES.items()
        },
    }
    is_numeric = F.col("column_name").isin(*numeric_cols)
    summary = ranked.groupBy("column_name").agg(
        n_present.alias("present_count"),
        (F.sum(n) - n_present).alias("missing_count"),
        ((F.sum(n) - n_present) / F.sum(n)).alias("missing_rate"),
        F.count(value).alias("distinct_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.min(F.when(n == F.col("most"), value)).alias("top_value"),
        F.max("most").alias("top_count"),
        *(F.when(is_numeric, stat).alias(name) for name, stat in numeric_stats.items()),
    )
    filled = fill_missing_column_stats(
        summary,
        columns,
        ["present_count", "missing_count", "distinct_count", "top_count"],
    )
    kind = F.when(is_numeric, "numeric").otherwise("categorical")
    return filled.select("column_name", kind.alias("kind"), *summary.columns[1:])


def dataset_checks(
    df: DataFrame, by: str, columns: Sequence[str] = DATA_COLUMNS
) -> DataFrame:
    """Count missing cells, empty and duplicate rows, and constant and empty columns per ``by`` group."""
    row_count = F.col("copies")
    distinct_rows = df.groupBy(
        by, *(finite_or_null(name).alias(name) for name in columns)
    ).agg(F.count("*").alias("copies"))
    null_count = sum_columns(F.isnull(name).cast("int") for name in columns)
    return distinct_rows.groupBy(by).agg(
        F.sum(row_count).alias("num_rows"),
        F.sum(row_count * null_count).alias("missing_cells"),
        F.sum(F.when(null_count > 0, row_count).otherwise(0)).alias(
            "rows_with_missing"
        ),
        F.sum(F.when(null_count == len(columns), row_count).otherwise(0)).alias(
            "empty_rows"
        ),
        F.sum(row_count - 1).alias("duplicate_rows"),
        F.max(row_count).alias("largest_group"),
        sum_columns(
            F.when(F.min(name) == F.max(name), 1).otherwise(0) for name in columns
        ).alias("constant_columns"),
        sum_columns((F.count(name) == 0).cast("int") for name in columns).alias(
            "empty_columns"
        ),
    )


def histograms(
    df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES, bins: int = 20
) -> DataFrame:
    """Compute equal-width histograms over each column's observed range, including empty bins."""
    low = F.col("low")
    high = F.col("high")
    bin_index = F.col("bin")
    ranges = aggregate_columns(
        df, [], columns, lambda _, value: {"low": F.min(value), "high": F.max(value)}
    )
    per_column = (
        unpivot_finite_values(df, columns)
        .join(F.broadcast(ranges), "column_name")
        .groupBy(
            "column_name",
            low,
            high,
            equal_width_bin(F.col("value"), low, high, bins).alias("bin"),
        )
        .agg(F.count("*").alias("n"))
        .groupBy("column_name", low, high)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("counts"),
            F.sum("n").alias("total"),
        )
    )
    n = F.coalesce(F.try_element_at("counts", bin_index), F.lit(0))
    return per_column.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        "column_name",
        "bin",
        (low + bin_index * (high - low) / bins).alias("bin_low"),
        (low + (bin_index + 1) * (high - low) / bins).alias("bin_high"),
        n.alias("n"),
        (n / F.col("total")).alias("share"),
    )


def code_shares(
    df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Compute the frequency and replacement rate of each category code, per column."""
    code_counts = (
        unpivot_finite_values(
            df.withColumn("label", F.when(has_label(), F.col(TARGET))),
            columns,
            ["label"],
        )
        .groupBy("column_name", F.col("value").cast("int").alias("code"))
        .agg(F.count("*").alias("n"), F.avg("label").alias("positive_rate"))
    )
    return with_column_totals(code_counts, total=F.sum("n")).select(
        "column_name",
        "code",
        "n",
        (F.col("n") / F.col("total")).alias("share"),
        "positive_rate",
    )


def distribution_parameters(df: DataFrame, by: str) -> DataFrame:
    """Compute each numeric feature's mean, standard deviation, min, max and counts at the training range bounds."""

    def build_aggregates(name: str, value: Column) -> dict[str, Column]:
        return {
            "n": F.count(value),
            "mean": F.avg(value),
            "std": F.stddev_samp(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
            "at_low": F.count_if(value == TRAINING_RANGES[name].low),
            "at_high": F.count_if(value == TRAINING_RANGES[name].high),
        }

    return aggregate_columns(df, [by], NUMERIC_FEATURES, build_aggregates)


def sketch_profile(df: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Compute approximate quantiles and distinct counts using small, mergeable sketches."""

    def build_aggregates(_: str, value: Column) -> dict[str, Column]:
        hll_sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_REGISTER_BITS
        )
        quantiles = F.percentile_approx(
            value, list(_SKETCH_LEVELS.values()), _SKETCH_ACCURACY
        )
        return {
            "n": F.count(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
            "distinct_count": F.hll_sketch_estimate(hll_sketch),
            **{name: quantiles[i] for i, name in enumerate(_SKETCH_LEVELS)},
        }

    return aggregate_columns(df, [by], columns, build_aggregates).filter("n > 0")


def replacement_rates_by_usage_band(df: DataFrame, by: str) -> DataFrame:
    """Compute the observed replacement rate and the risk rule's expected rate per daily usage band."""
    return (
        df.filter(has_features([HOURS, COST, USER_AGE]) & has_label())
        .groupBy(by, risk.usage_band().alias("band"))
        .agg(
            F.count("*").alias("n"),
            F.sum(TARGET).alias("positives"),
            F.avg(TARGET).alias("observed_rate"),
            F.avg(F.greatest(risk.risk(), F.lit(0.0))).alias("expected_rate"),
        )
    )
