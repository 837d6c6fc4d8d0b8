"""Streaming jobs that score incoming requests and count rejections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.learning.champion import Champion
from fleetwear.operators import requests
from fleetwear.sources.stored import AppendTable
from fleetwear.sources.tables import read_table, stream_table
from fleetwear.sources.workspace import Workspace
from fleetwear.streaming.runner import Repeats, keep_totals, no_rows_like, run_stream

_REQUEST_DEDUPLICATION = Repeats(["request_id"], "received_at")


def stream_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming requests with the saved champion model, writing each response exactly once across restarts."""
    workspace = Workspace.open(spark, output_dir)
    champion = Champion.load_or_train(
        workspace, read_table(spark, data_dir, "computers")
    )
    responses = AppendTable(workspace, "tables/streamed_responses")
    quarantine = AppendTable(workspace, "quarantine/streamed_requests")

    def score_batch(batch_df: DataFrame, commit: int) -> None:
        quarantine.write(
            requests.rejected_requests(batch_df).drop("received_at"), commit
        )
        responses.write(champion.answer(batch_df), commit)

    validated_df = requests.admit(
        stream_table(spark, data_dir, "score_requests").drop("fleet_id", "logged_at")
    )
    run_stream(
        validated_df,
        workspace,
        "streamed_responses",
        score_batch,
        _REQUEST_DEDUPLICATION,
    )
    return (
        responses.read()
        if responses.commits()
        else champion.answer(no_rows_like(validated_df))
    )


def stream_request_rejections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly counts of accepted and rejected scoring requests."""
    is_accepted = F.col("outcome") == requests.ACCEPTED
    keys = ["hour_start", "endpoint"]

    def count_outcomes(validated_df: DataFrame) -> DataFrame:
        grouped = validated_df.withColumn(
            "hour_start", F.window("received_at", "1 hour")["start"]
        ).groupBy(*keys)
        return grouped.agg(
            F.count_if(is_accepted).alias("accepted"),
            F.count_if(~is_accepted).alias("rejected"),
            F.sum(F.when(is_accepted, F.col("n_records")).otherwise(0)).alias(
                "accepted_records"
            ),
        )

    # Validate before deduplicating so that request bodies are never shuffled.
    requests_df = stream_table(spark, data_dir, "score_requests").filter(
        requests.is_scoring_call()
    )
    stream_df = requests.admit(requests_df).select(
        "request_id", "received_at", "endpoint", "outcome", "n_records"
    )
    workspace = Workspace.open(spark, output_dir)
    return keep_totals(
        stream_df,
        _REQUEST_DEDUPLICATION,
        workspace,
        "hourly_requests",
        keys=keys,
        count=count_outcomes,
    )
