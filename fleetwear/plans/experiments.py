"""Jobs that process hyperparameter search logs, training run logs and the model registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.learning.tracking import ModelRegistry, RunLog
from fleetwear.operators import runs, trials
from fleetwear.operators.metrics import METRICS
from fleetwear.schema import BOOSTED_TREES
from fleetwear.session import checkpoint, run_concurrently
from fleetwear.sources.stored import UpsertTable
from fleetwear.sources.tables import read_table
from fleetwear.sources.trial_csv import publish_trial_history
from fleetwear.sources.workspace import Workspace


def trial_history_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all tuning trials and their durations to CSV, then read the export back and return it."""
    trials_df = read_table(spark, data_dir, "tuning_trials").dropDuplicates(
        ["cycle_id", "trial_number"]
    )
    return publish_trial_history(
        trials_df, Workspace.open(spark, output_dir), "exports/trial_history"
    )


def study_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each hyperparameter search: trial counts, best and worst objective values, and duration."""
    return trials.search_summaries(read_table(spark, data_dir, "tuning_trials"))


def best_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best hyperparameters from each search for refitting."""
    return trials.winning_trials(read_table(spark, data_dir, "tuning_trials"))


def trial_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running best objective value of each search to show when it converged."""
    return trials.running_best_trials(read_table(spark, data_dir, "tuning_trials"))


def archive_run_trials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive each search's trials under the resulting tuned run, and compare the refit with the best trial."""
    workspace = Workspace.open(spark, output_dir)
    trials_df = read_table(spark, data_dir, "tuning_trials")
    is_tuned = (F.col("model_name") == BOOSTED_TREES) & (
        F.col("run_status") == "FINISHED"
    )
    tuned_df = read_table(spark, data_dir, "training_runs").filter(is_tuned)
    archive_table = UpsertTable(workspace, "tracking/run_trials", ["run_id"])
    orphan_trials_df, _ = run_concurrently(
        spark,
        lambda: workspace.publish(
            trials_df.join(tuned_df, "cycle_id", "left_anti").distinct(),
            "quarantine/orphan_trials",
        ),
        lambda: archive_table.write(trials.summarize_runs(tuned_df, trials_df)),
    )
    workspace.record("archive_run_trials", orphan_trials=orphan_trials_df.count())

    archived_df = archive_table.read().join(tuned_df, "run_id", "left_semi")
    RunLog(workspace).write(runs.setting_entries(archived_df, "n_trials"))
    return archived_df.withColumn(
        "trials",
        F.transform("trials", lambda trial: trial.dropFields("seconds", "settings")),
    )


def run_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert every run's parameters and metrics into the long-format run log, and return the log."""
    log = RunLog(Workspace.open(spark, output_dir))
    log.write(runs.log_entries(read_table(spark, data_dir, "training_runs")))
    return log.read()


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank finished runs by average precision within each fleet and each cycle."""
    return runs.leaderboard(read_table(spark, data_dir, "training_runs"))


def champion_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a JSON summary of each training cycle: the best model, its metrics and all candidates' metrics."""
    best_runs_df = checkpoint(
        runs.cycle_winners(read_table(spark, data_dir, "training_runs"))
    )
    export_dir = Workspace.open(spark, output_dir).path("exports/cycle_summaries")
    best_runs_df.select(runs.summary_document("cycle_id")).write.mode("overwrite").text(
        export_dir
    )
    return best_runs_df.select(
        "cycle_id",
        F.col("model_name").alias("winner"),
        "run_id",
        *METRICS,
        "all_metrics"
    )


def register_champions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register each new cycle's best model as its fleet's next version and update the champion alias."""
    registry = ModelRegistry(Workspace.open(spark, output_dir))
    registry.adopt(read_table(spark, data_dir, "model_versions"))
    registry.register(read_table(spark, data_dir, "training_runs"))
    join_keys = ["fleet_id", "registry_version"]
    aliases_df = registry.aliases.read().select(
        *join_keys, F.lit(True).alias("is_champion")
    )
    return (
        registry.read()
        .join(aliases_df, join_keys, "left")
        .select(*join_keys, "cycle_id", "run_id", "model_name", "is_new", "is_champion")
        .fillna(False, ["is_champion"])
    )


def champion_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each fleet's champion summary as used in serving: the model to load, its label and its metrics."""
    return runs.read_summaries(
        runs.champions(read_table(spark, data_dir, "model_versions"))
    )
