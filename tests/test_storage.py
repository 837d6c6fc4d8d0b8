"""Tests for the checkpoint directory, the workspace and the tables that jobs store in it."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetwear.session import CHECKPOINT_DIR_KEY, is_small_input, ensure_checkpoint_dir
from fleetwear.sources.stored import AppendTable, UpsertTable, WeeklyLog
from fleetwear.sources.tables import create_local_dataframe
from fleetwear.sources.workspace import MissingArtifactError, Workspace


def entries(spark, *rows):
    return create_local_dataframe(spark, rows, "key int, age int, text string")


def test_default_workspaces_are_unique_subdirectories_of_checkpoint_dir(spark):
    first = Workspace.open(spark)
    second = Workspace.open(spark)
    assert first.root != second.root
    assert Path(first.root).parent == Path(spark.conf.get(CHECKPOINT_DIR_KEY))


def test_cluster_requires_explicit_checkpoint_dir():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        ensure_checkpoint_dir(session)


def test_is_small_input_uses_source_size_not_result_size(spark):
    assert is_small_input(spark.range(1000))
    assert not is_small_input(spark.range(10**9).groupBy(F.col("id") % 2).count())


def test_write_json_overwrites_and_read_json_reports_missing_path(workspace):
    workspace.write_json("notes/a.json", {"text": "first"})
    workspace.write_json("notes/a.json", {"text": "zwölf"})
    assert (
        workspace.read_json("notes/a.json")
        == workspace.once("notes/a.json", dict)
        == {"text": "zwölf"}
    )
    with pytest.raises(MissingArtifactError, match="notes/b.json"):
        workspace.read_json("notes/b.json")


def test_append_table_writes_are_atomic_and_idempotent(spark, workspace):
    table = AppendTable(workspace, "table")
    table.write(entries(spark, (1, 1, "first")), commit=1)
    failing_df = (
        entries(spark, (2, 1, ""))
        .repartition(2)
        .withColumn("text", F.raise_error("text").cast("string"))
    )
    with pytest.raises(PySparkException):
        table.write(failing_df, commit=2)
    assert table.read().count() == 1

    table.write(entries(spark, (2, 1, "second")), commit=2)
    table.write(entries(spark, (2, 1, "replayed")), commit=2)
    assert sorted(row.text for row in table.read().collect()) == ["first", "second"]
    assert table.read(before=2).count() == 1


def test_upserts_keep_latest_row_across_snapshots(spark, workspace):
    table = UpsertTable(
        workspace, "table", ["key"], newest_by=["age"], snapshot_every=2
    )
    expected = {}
    for rows in [
        [(1, 5, "a"), (2, 5, "a")],
        [(1, 4, "late")],
        [(2, 5, "b"), (3, 1, "b")],
        [],
        [(1, 3, "later")],
    ]:
        table.write(entries(spark, *rows))
        expected |= {
            row[0]: row for row in rows if row[1] >= expected.get(row[0], row)[1]
        }
        assert sorted(table.read().collect()) == sorted(expected.values())
    assert len(table.superseded()) == 4


def test_consecutive_commits_are_written_and_read_without_directory_listing(
    spark, workspace, monkeypatch
):
    table = UpsertTable(workspace, "table", ["key"], snapshot_every=3)
    table.write(entries(spark, (1, 1, "a")), commit=1)
    monkeypatch.setattr(
        Workspace, "find", Mock(side_effect=AssertionError("The folder was listed."))
    )
    for commit in (2, 3, 4, 4):
        table.write(entries(spark, (commit, 1, "a")), commit)
    assert sorted(row.key for row in table.read(before=5).collect()) == [1, 2, 3, 4]


def test_weekly_log_reads_earlier_commits_from_requested_partitions_only(
    spark, workspace
):
    log = WeeklyLog(workspace, "day")
    schema = create_local_dataframe(spark, [], "day date").schema
    assert not log.exists()
    for commit, days in {1: [3, 9, 10], 2: [4, 17], 3: [5]}.items():
        log.write(
            create_local_dataframe(
                spark, [(date(2025, 3, day),) for day in days], "day date"
            ),
            commit,
        )
    result_df = log.read(schema, [date(2025, 2, 24), date(2025, 3, 3)], before=3)
    assert sorted(row.day.day for row in result_df.collect()) == [3, 4, 9]
    assert {Path(file).parent.name for file in result_df.inputFiles()} == {
        "week=2025-03-03"
    }
    assert log.read(schema, [date(2025, 2, 24)], before=3) is None
