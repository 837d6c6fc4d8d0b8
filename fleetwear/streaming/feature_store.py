"""A feature store with each computer's latest complete features, updated from the serving stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.functions.values import has_features
from fleetwear.schema import FEATURES
from fleetwear.sources.stored import UpsertTable
from fleetwear.sources.tables import read_table, stream_table
from fleetwear.sources.workspace import Workspace
from fleetwear.streaming.runner import run_stream

# Sort key for a computer's latest row. Labelled records have a null prediction id, so predictions win ties.
_RECENCY_COLUMNS = ("as_of", "prediction_id")


def stream_feature_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each computer's latest complete features into a table seeded from the labelled data.

    The table resolves each key to its latest row, so duplicates and late rows need no streaming state.
    """
    workspace = Workspace.open(spark, output_dir)
    store = UpsertTable(
        workspace, "tables/latest_features", ["computer_id"], newest_by=_RECENCY_COLUMNS
    )
    labelled_df = read_table(spark, data_dir, "computers").withColumns(
        {"as_of": F.col("recorded_at"), "prediction_id": F.lit(None).cast("bigint")}
    )
    store.write(_select_complete_features(labelled_df), commit=0)

    def upsert_batch(batch_df: DataFrame, commit: int) -> None:
        latest_df = batch_df.groupBy("computer_id").agg(
            F.max(F.struct(*_RECENCY_COLUMNS, *FEATURES)).alias("newest")
        )
        store.write(latest_df.select("computer_id", "newest.*"), commit)

    predictions_df = stream_table(
        spark, data_dir, "served_predictions"
    ).withColumnRenamed("requested_at", "as_of")
    run_stream(
        _select_complete_features(predictions_df),
        workspace,
        "latest_features",
        upsert_batch,
    )
    return store.read()


def _select_complete_features(df: DataFrame) -> DataFrame:
    return df.filter(F.isnotnull("computer_id") & has_features()).select(
        "computer_id", *_RECENCY_COLUMNS, *FEATURES
    )
