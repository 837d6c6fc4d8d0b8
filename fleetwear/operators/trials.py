"""Trial history analysis for hyperparameter searches. Each search is identified by its ``cycle_id``."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fleetwear.functions.times import elapsed, to_seconds
from fleetwear.functions.values import finite_or_null, is_finite
from fleetwear.operators.joins import skew_aware_join
from fleetwear.operators.ordered import running_max, scan_groups
from fleetwear.operators.quantiles import exact_quantile, add_cumulative_counts


def is_scored() -> Column:
    """Return whether a trial completed with a finite value. Only such trials can be selected as best."""
    return (F.col("trial_state") == "COMPLETE") & is_finite("trial_value")


def search_summaries(trials: DataFrame) -> DataFrame:
    """Compute trial counts, best and worst values and duration statistics per search."""
    seconds, n = F.col("value"), F.col("n")
    score = F.when(is_scored(), F.col("trial_value"))
    per_duration = (
        trials.select(
            "cycle_id",
            "trial_number",
            score.alias("score"),
            "datetime_start",
            "datetime_complete",
        )
        .distinct()
        .groupBy(
            "cycle_id",
            to_seconds(elapsed("datetime_start", "datetime_complete")).alias("value"),
        )
        .agg(
            F.count("*").alias("n"),
            F.count("score").alias("scored"),
            F.max("score").alias("best"),
            F.min("score").alias("worst"),
            F.min("datetime_start").alias("start"),
            F.max("datetime_complete").alias("end"),
        )
    )
    has_duration = seconds.isNotNull()
    wall_time = F.max(F.when(has_duration, F.col("end"))) - F.min(
        F.when(has_duration, F.col("start"))
    )
    return (
        add_cumulative_counts(per_duration, ["cycle_id"])
        .groupBy("cycle_id")
        .agg(
            F.sum(n).alias("n_trials"),
            F.sum("scored").alias("n_scored"),
            F.max("best").alias("best_value"),
            F.min("worst").alias("worst_value"),
            F.try_divide(F.sum(seconds * n), F.max("n_present")).alias("mean_seconds"),
            exact_quantile(0.5).alias("median_seconds"),
            F.max(seconds).alias("max_seconds"),
            to_seconds(wall_time).alias("wall_seconds"),
        )
    )


def winning_trials(trials: DataFrame) -> DataFrame:
    """Return each search's highest-scoring trial and its hyperparameters, taking the earliest on ties."""
    output_cols = ["trial_number", "trial_value", *_get_param_columns(trials)]
    return (
        trials.filter(is_scored())
        .groupBy("cycle_id")
        .agg(
            F.min(F.struct((-F.col("trial_value")).alias("loss"), *output_cols)).alias(
                "winner"
            )
        )
        .select("cycle_id", *(f"winner.{name}" for name in output_cols))
    )


def best_repeatable_trial(trials: DataFrame) -> Row | None:
    """Return the best scored trial with no missing hyperparameters, across all searches."""
    repeatable = trials.filter(is_scored()).dropna(subset=_get_param_columns(trials))
    return repeatable.orderBy(F.desc("trial_value"), "cycle_id", "trial_number").first()


def running_best_trials(trials: DataFrame) -> DataFrame:
    """For each trial, return its search's running best value and the first trial that reached it."""
    trial_number = F.col("trial_number")
    rank_key = F.when(
        is_scored(),
        F.struct("trial_value", (-trial_number).alias("earliness"), trial_number),
    )
    running_best = scan_groups(
        trials.select(
            "cycle_id", trial_number, "trial_value", "trial_state"
        ).distinct(),
        ["cycle_id"],
        [trial_number],
        {"best": running_max(rank_key)},
    )
    return running_best.select(
        "cycle_id",
        trial_number,
        F.col("best.trial_value").alias("best_so_far"),
        F.col("best.trial_number").alias("best_trial_number"),
        F.col("best.trial_number").eqNullSafe(trial_number).alias("improved"),
    )


def summarize_runs(runs: DataFrame, trials: DataFrame) -> DataFrame:
    """Return each run with its cycle's ``trials``, the best trial and the refit's gain over that trial."""
    trial_struct = F.struct(
        "trial_number",
        "trial_state",
        finite_or_null("trial_value").alias("trial_value"),
        "datetime_start",
        "datetime_complete",
        to_seconds(elapsed("datetime_start", "datetime_complete")).alias("seconds"),
        F.struct(*_get_param_columns(trials)).alias("settings"),
    )
    rank_key = F.when(
        is_scored(), F.struct((-F.col("trial_value")).alias("loss"), "trial_number")
    )
    searches = (
        trials.distinct()
        .groupBy("cycle_id")
        .agg(
            F.sort_array(F.collect_list(trial_struct)).alias("trials"),
            F.min(rank_key).alias("best"),
        )
    )
    return skew_aware_join(runs, searches, ["cycle_id"], "left").select(
        "run_id",
        "cycle_id",
        F.coalesce(F.array_size("trials"), F.lit(0)).cast("bigint").alias("n_trials"),
        F.coalesce("trials", F.array()).alias("trials"),
        F.col("best.trial_number").alias("best_trial_number"),
        (finite_or_null("metrics.avg_precision") + F.col("best.loss")).alias(
            "refit_gap"
        ),
    )


def _get_param_columns(trials: DataFrame) -> list[str]:
    return [name for name in trials.columns if name.startswith("params_")]
