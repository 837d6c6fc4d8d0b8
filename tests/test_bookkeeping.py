"""Tests for the jobs' side outputs and how reruns and interrupted runs affect them."""

import json
from pathlib import Path

import pytest

from fleetwear.cli import main
from fleetwear.plans import experiments, feedback, quality
from fleetwear.schema import FEATURES
from fleetwear.sources.stored import UpsertTable
from fleetwear.sources.tables import read_table
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    get_data_dir,
    run_sql,
    write_table,
)


@pytest.fixture
def data_dir() -> str:
    return get_data_dir("sf0.001")


def test_union_of_clean_and_quarantined_rows_equals_input(spark, workspace, data_dir):
    quality.training_range_quarantine(spark, data_dir, workspace.root)
    table_dir = workspace.path("tables/checked_computers")
    clean_df, quarantined_df = (
        spark.read.parquet(f"{table_dir}/destination={name}")
        for name in ("clean", "quarantine")
    )
    computers_df = read_table(spark, data_dir, "computers")
    assert_same_rows(
        clean_df.union(quarantined_df).select(*computers_df.columns), computers_df
    )
    assert (
        quarantined_df.filter("strict_failures = ''").isEmpty()
        and clean_df.filter("strict_failures != ''").isEmpty()
    )


def test_cycle_summaries_key_all_metrics_by_model(spark, workspace, data_dir):
    winners = {
        row.cycle_id: row
        for row in experiments.champion_summaries(
            spark, data_dir, workspace.root
        ).collect()
    }
    summaries = [
        json.loads(row.value)
        for row in spark.read.text(workspace.path("exports/cycle_summaries")).collect()
    ]
    assert len(summaries) == len(winners)
    for summary in summaries:
        winner = winners[summary["cycle_id"]]
        assert (summary["winner"], summary["run_id"]) == (winner.winner, winner.run_id)
        assert list(summary["all_metrics"]) == [
            entry.model_name for entry in winner.all_metrics
        ]
        assert summary["metrics"] == summary["all_metrics"][winner.winner]


def test_merge_label_reports_is_idempotent_and_preserves_features(
    spark, workspace, awkward_dir
):
    feedback.merge_label_reports(spark, awkward_dir, workspace.root)
    rerun_df = feedback.merge_label_reports(spark, awkward_dir, workspace.root)
    assert_matches_definition(feedback.merge_label_reports, rerun_df, awkward_dir)

    table = UpsertTable(workspace, "tables/labelled_computers", ["computer_id"])
    assert table.read_commit(table.commits()[-1]).isEmpty()
    stored_df = table.read().filter("action != 'inserted'")
    input_df = read_table(spark, awkward_dir, "computers")
    assert_same_rows(
        stored_df.select("computer_id", *FEATURES),
        input_df.select("computer_id", *FEATURES),
    )
    invalid_reports_query = "SELECT DISTINCT * FROM label_reports WHERE coalesce(needs_replacement, -1) NOT IN (0, 1)"
    assert_same_rows(
        spark.read.parquet(workspace.path("quarantine/label_reports")),
        run_sql(awkward_dir, invalid_reports_query),
    )


def test_merge_label_reports_handles_late_arriving_computers(
    spark, workspace, tmp_path, data_dir
):
    write_table(tmp_path, "label_reports", run_sql(data_dir, "FROM label_reports"))
    for part, operator in enumerate(("<", ">=")):
        computers = run_sql(
            data_dir, f"FROM computers WHERE recorded_at {operator} '2024-11-16'"
        )
        write_table(tmp_path, "computers", computers, part=f"part-{part}")
        merged_df = feedback.merge_label_reports(spark, str(tmp_path), workspace.root)
        assert_matches_definition(feedback.merge_label_reports, merged_df, tmp_path)


def test_cli_lists_and_runs_jobs(spark, workspace, data_dir, capsys):
    main(["list"])
    assert "data_drift_report" in capsys.readouterr().out
    for name in ("class_weights", "stable_split"):
        main(["run", name, "--data-dir", data_dir, "--output-dir", workspace.root])
        assert spark.read.parquet(workspace.path(f"results/{name}")).count() > 0
    assert Path(workspace.path("records/stable_split.json")).exists()
