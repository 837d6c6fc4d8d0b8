"""Daily confusion matrix counts from the prediction and ground truth streams.

A stream-stream join would produce every pair for a computer and hold a hot key's entire history in
one task. Instead, the streams are unioned and written to an event log. Each micro-batch counts only
the pairs it completes, using the logged events that can match its computers and dates.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.functions.times import week_start
from fleetwear.functions.values import f1_score, has_label, has_probability
from fleetwear.operators.feedback import MATCH_WINDOW, new_pair_counts
from fleetwear.operators.joins import skew_aware_join
from fleetwear.schema import TARGET
from fleetwear.sources.stored import UpsertTable, WeeklyLog
from fleetwear.sources.tables import stream_table
from fleetwear.sources.workspace import Workspace
from fleetwear.streaming.runner import Repeats, no_rows_like, run_stream

_CONFUSION_CELLS = ("tp", "fp", "fn", "tn")
_EVENT_DEDUPLICATION = Repeats(["is_report", "id"], "time")


def stream_live_confusion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match predictions to label reports from the following seven days and maintain daily confusion counts."""
    workspace = Workspace.open(spark, output_dir)
    log = WeeklyLog(workspace.child("tables/confusion_events"), "time")
    daily_table = UpsertTable(workspace, "tables/daily_confusion", ["request_date"])

    def process_batch(batch_df: DataFrame, commit: int) -> None:
        events_df = batch_df.withColumn("is_new", F.lit(True))
        history_df = (
            log.read(batch_df.schema, _get_candidate_weeks(batch_df), before=commit)
            if log.exists()
            else None
        )
        log.write(batch_df, commit)
        if history_df is not None:
            candidates_df = _filter_candidate_events(
                history_df, batch_df
            ).dropDuplicates(_EVENT_DEDUPLICATION.keys)
            events_df = events_df.unionByName(
                candidates_df.withColumn("is_new", F.lit(False))
            )
        counts_df = _count_new_pairs(events_df)
        if daily_table.last_commit(before=commit) is not None:
            counts_df = counts_df.unionByName(
                daily_table.read(before=commit).drop("f1")
            )
        daily_table.write(_aggregate_daily_metrics(counts_df), commit)

    stream_df = _read_event_stream(spark, data_dir)
    run_stream(
        stream_df, workspace, "daily_confusion", process_batch, _EVENT_DEDUPLICATION
    )
    if daily_table.commits():
        return daily_table.read()
    return _aggregate_daily_metrics(
        _count_new_pairs(no_rows_like(stream_df).withColumn("is_new", F.lit(True)))
    )


def _read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union valid predictions and label reports into a single event stream."""
    predictions_df = (
        stream_table(spark, data_dir, "served_predictions")
        .filter(F.isnotnull("computer_id") & has_probability())
        .selectExpr(
            "false as is_report",
            "prediction_id as id",
            "computer_id",
            "requested_at as time",
            "probability",
        )
    )
    reports_df = (
        stream_table(spark, data_dir, "label_reports")
        .filter(has_label())
        .selectExpr(
            "true as is_report",
            "report_id as id",
            "computer_id",
            "observed_at as time",
            TARGET,
        )
    )
    return predictions_df.unionByName(reports_df, allowMissingColumns=True)


def _get_candidate_weeks(batch_df: DataFrame) -> list[date]:
    """Return the weeks that may contain a match for an event in the batch."""
    time, window = F.col("time"), F.lit(MATCH_WINDOW)
    weeks_df = batch_df.select(
        F.explode(F.array(*map(week_start, (time - window, time, time + window))))
    ).distinct()
    return [week for (week,) in weeks_df.collect()]


def _filter_candidate_events(history_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the logged events whose computer has an event of the opposite type in the batch."""
    join_keys_df = batch_df.select(
        "computer_id", (~F.col("is_report")).alias("is_report")
    ).distinct()
    return skew_aware_join(
        history_df, join_keys_df, ["computer_id", "is_report"], "left_semi"
    )


def _count_new_pairs(events_df: DataFrame) -> DataFrame:
    return new_pair_counts(
        events_df.filter("not is_report").withColumnsRenamed(
            {"id": "prediction_id", "time": "requested_at"}
        ),
        events_df.filter("is_report").withColumnRenamed("time", "observed_at"),
    )


def _aggregate_daily_metrics(counts_df: DataFrame) -> DataFrame:
    totals_df = counts_df.groupBy("request_date").agg(
        *(F.sum(cell).alias(cell) for cell in _CONFUSION_CELLS)
    )
    return totals_df.withColumn("f1", f1_score(F.col("tp"), F.col("fp"), F.col("fn")))
