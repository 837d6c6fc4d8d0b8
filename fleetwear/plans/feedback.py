"""Jobs that use late-arriving ground truth to update labels, build training sets and evaluate live models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.functions.values import has_label, has_probability
from fleetwear.operators import feedback
from fleetwear.operators.metrics import evaluate
from fleetwear.operators.runs import with_version_in_force
from fleetwear.operators.traffic import deduplicate_predictions
from fleetwear.schema import TARGET
from fleetwear.session import checkpoint
from fleetwear.sources.stored import UpsertTable
from fleetwear.sources.tables import read_table
from fleetwear.sources.workspace import Workspace


def merge_label_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new computers and late or corrected ground truth into a stored copy of the labelled data."""
    workspace = Workspace.open(spark, output_dir)
    reports_df = read_table(spark, data_dir, "label_reports")
    workspace.publish(
        reports_df.filter(F.isnull(TARGET) | ~has_label()).distinct(),
        "quarantine/label_reports",
    )

    label_table = UpsertTable(workspace, "tables/labelled_computers", ["computer_id"])
    computers_df = read_table(spark, data_dir, "computers")
    if label_table.commits():
        label_table.write(feedback.new_computers(label_table.read(), computers_df))
    else:
        label_table.write(feedback.as_label_store(computers_df))
    label_table.write(feedback.label_changes(label_table.read(), reports_df))
    return label_table.read().select(
        "computer_id", "cohort", TARGET, "labelled_at", "report_id", "action"
    )


def point_in_time_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a training table by joining each label report to the features known as of its observation time."""
    examples_df = feedback.training_examples(
        read_table(spark, data_dir, "label_reports"),
        read_table(spark, data_dir, "served_predictions"),
    )
    return Workspace.open(spark, output_dir).publish(
        examples_df.drop("observed_at"), "tables/training_examples"
    )


def live_version_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model version's served predictions against the ground truth reported afterwards."""
    keys = ["fleet_id", "registry_version"]
    scored_df = read_table(spark, data_dir, "served_predictions").filter(
        has_probability()
    )
    predictions_df = deduplicate_predictions(
        scored_df, "fleet_id", "computer_id", "requested_at", "probability"
    )
    with_labels_df = feedback.with_next_truth(
        predictions_df.drop("prediction_id"),
        read_table(spark, data_dir, "label_reports"),
    )
    # Unlabelled predictions are counted but not ranked. With null scores, they aggregate to one row per version.
    labelled_score = F.when(has_label(), F.col("probability")).alias("probability")
    outcomes_df = with_labels_df.select(
        "fleet_id", "requested_at", labelled_score, TARGET
    )
    versioned_df = with_version_in_force(
        outcomes_df, read_table(spark, data_dir, "model_versions")
    )
    # Checkpoint so the tasks that sort entire fleets by time do not also hold the per-score counts.
    evaluation_df = checkpoint(
        versioned_df.dropna(subset=keys).select(*keys, "probability", TARGET)
    )
    return evaluate(evaluation_df, keys).select(
        *keys, "n", "labelled", "positives", "roc_auc", "f1"
    )
