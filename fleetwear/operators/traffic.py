"""Monitoring of deployed models' inputs and predictions before ground truth is available."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwear.functions import histograms
from fleetwear.functions.times import week_start
from fleetwear.functions.values import finite_or_null, has_probability, is_flagged
from fleetwear.operators.columns import unpivot_finite_values
from fleetwear.operators.ordered import add_sorted_array_rank
from fleetwear.schema import NUMERIC_FEATURES, SEED
from fleetwear.session import checkpoint

# Quantile grid for the KS statistic. About 1/256 (+/- 0.001) of the baseline lies between adjacent points.
_GRID_POINTS = 255
_GRID_SAMPLE_VALUES = 250_000


def deduplicate_predictions(
    predictions: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select the prediction ID and the given columns and deduplicate. Only these columns are shuffled."""
    return predictions.select("prediction_id", *columns).distinct()


def weekly_score_shift(predictions: DataFrame) -> DataFrame:
    """Summarise scores per fleet and week, with the population stability index (PSI) against the previous week."""
    probability = F.col("probability")
    week = F.col("week_start")
    scored = predictions.filter(has_probability())
    weekly_stats = (
        deduplicate_predictions(
            scored,
            "fleet_id",
            week_start("requested_at").alias("week_start"),
            probability,
        )
        .groupBy("fleet_id", week)
        .agg(
            F.count("*").alias("n"),
            F.avg(probability).alias("mean_probability"),
            F.avg(is_flagged().cast("int")).alias("flagged_share"),
            histograms.smoothed_shares(
                histograms.bin_counts(histograms.probability_bin(probability))
            ).alias("shares"),
        )
    )
    window = Window.partitionBy("fleet_id").orderBy(week)
    prev_week_shares = F.when(
        F.lag(week).over(window) == F.date_sub(week, 7), F.lag("shares").over(window)
    )
    return (
        weekly_stats.withColumn("week_before", prev_week_shares)
        .withColumn(
            "psi", histograms.stability_index(F.col("shares"), F.col("week_before"))
        )
        .drop("shares", "week_before")
    )


def approximate_ks_statistic(
    baseline: DataFrame,
    traffic: DataFrame,
    by: str,
    columns: Sequence[str] = NUMERIC_FEATURES,
) -> DataFrame:
    """Approximate the KS statistic of each traffic group against the baseline, to within 0.006.

    Values are binned on a grid of baseline quantiles instead of being sorted. Each grid point and
    each interval between points has its own bin, so frequent values are exact and the error is at
    most the fraction of the baseline in one interval.
    """
    grids = _quantile_grids(baseline, columns)

    def compute_bin_shares(df: DataFrame, keys: list[str]) -> DataFrame:
        """Compute an array with the share of values in each bin, per group and column."""
        values = unpivot_finite_values(df, columns, keys).join(
            F.broadcast(grids), "column_name"
        )
        ranked = add_sorted_array_rank(values, "grid", "value", "passed", _GRID_POINTS)
        is_grid_point = F.get("grid", F.col("passed") - 1).eqNullSafe(F.col("value"))
        bin_index = 2 * F.col("passed") - is_grid_point.cast("int")
        shares = F.transform(
            F.sequence(F.lit(0), F.lit(2 * _GRID_POINTS)),
            lambda i: F.nvl(F.try_element_at("seen", i), F.lit(0)) / F.col("n"),
        )
        return (
            ranked.groupBy(*keys, "column_name", bin_index.alias("slot"))
            .count()
            .groupBy(*keys, "column_name")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("slot", "count"))).alias(
                    "seen"
                ),
                F.sum("count").alias("n"),
            )
            .withColumn("shares", shares)
        )

    training = compute_bin_shares(baseline, []).selectExpr(
        "column_name", "n as n_training", "shares as training_shares"
    )
    ks_statistic = F.aggregate(
        F.zip_with(
            "shares",
            "training_shares",
            lambda serving_share, training_share: serving_share - training_share,
        ),
        F.struct(F.lit(0.0).alias("gap"), F.lit(0.0).alias("largest")),
        lambda acc, diff: F.struct(
            (acc["gap"] + diff).alias("gap"),
            F.greatest(acc["largest"], F.abs(acc["gap"] + diff)).alias("largest"),
        ),
        lambda acc: F.least(acc["largest"], F.lit(1.0)),
    )
    return (
        compute_bin_shares(traffic, [by])
        .join(F.broadcast(training), "column_name")
        .select(
            by,
            "column_name",
            "n_training",
            F.col("n").alias("n_serving"),
            ks_statistic.alias("statistic"),
        )
    )


def riskiest_computers(predictions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` computers per fleet, ranked by their latest score.

    Both steps reduce map-side before the shuffle, so neither a frequently scored computer nor a
    very large fleet causes a skewed task.
    """
    latest = (
        predictions.filter(F.col("computer_id").isNotNull() & has_probability())
        .groupBy("fleet_id", "computer_id")
        .agg(
            F.max(F.struct("requested_at", "prediction_id", "probability")).alias(
                "latest"
            )
        )
        .select("fleet_id", "computer_id", "latest.prediction_id", "latest.probability")
    )
    window = Window.partitionBy("fleet_id").orderBy(
        F.desc("probability"), "computer_id"
    )
    return latest.select(
        "fleet_id",
        F.row_number().over(window).alias("risk_rank"),
        "computer_id",
        "prediction_id",
        "probability",
    ).filter(F.col("risk_rank") <= top_n)


def _quantile_grids(baseline: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate a sorted quantile ``grid`` from a bounded sample, one row per column that has finite values."""
    counts = baseline.agg(*(F.count(finite_or_null(name)) for name in columns)).first()
    fractions = {
        name: _GRID_SAMPLE_VALUES / max(count, _GRID_SAMPLE_VALUES)
        for name, count in zip(columns, counts)
    }
    probabilities = [i / (_GRID_POINTS + 1) for i in range(1, _GRID_POINTS + 1)]
    sample = unpivot_finite_values(baseline, columns).sampleBy(
        "column_name", fractions, SEED
    )
    grid = F.array_distinct(F.percentile_approx("value", probabilities))
    return checkpoint(sample.groupBy("column_name").agg(grid.alias("grid")))
