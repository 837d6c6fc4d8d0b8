"""Tests for scoring requests and form entries with a saved champion model."""

import json
import shutil

import pytest
from fleetwear.plans import serving
from fleetwear.schema import FEATURES, HOURS, TARGET
from fleetwear.sources.tables import create_local_dataframe
from fleetwear.sources.workspace import MissingArtifactError
from fleetwear.streaming.scoring import stream_score_requests
from tests.support import assert_same_rows, get_data_dir, run_sql


def create_requests_df(spark, endpoint: str, *bodies: str):
    rows = [(request_id, endpoint, body) for request_id, body in enumerate(bodies)]
    return create_local_dataframe(
        spark, rows, "request_id bigint, endpoint string, request_body string"
    )


def test_encoded_entries_are_written_with_request_field_names(
    spark, workspace, awkward_dir
):
    entries_df = serving.encode_form_entries(spark, awkward_dir, workspace.root)
    lines = spark.read.text(workspace.path("exports/form_records")).collect()
    assert len(lines) == entries_df.where("encoded").count()
    assert {tuple(json.loads(line.value)) for line in lines} == {FEATURES}


def test_records_are_scored_by_fleet_champion_as_of_request_time(
    spark, workspace, tmp_path
):
    data_dir = get_data_dir("sf0.01")
    responses_df = serving.serve_registered_champions(spark, data_dir, workspace.root)
    expected_sql = """
        WITH in_force AS (
            SELECT DISTINCT p.*, (
                SELECT max(registry_version) FROM model_versions v
                WHERE v.fleet_id = p.fleet_id AND registered_at <= requested_at) AS registry_version
            FROM served_predictions p),
        summaries AS (
            SELECT *, CASE WHEN json_valid(summary_json) THEN summary_json END AS doc FROM model_versions)
        SELECT prediction_id, registry_version,
            CASE WHEN registry_version IS NULL THEN 'no_champion'
                 WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'no_summary'
                 WHEN hours_used_per_day BETWEEN 0 AND 24 AND user_age BETWEEN 0 AND 120 AND brand BETWEEN 1 AND 5
                  AND cost BETWEEN 0 AND 1e308 AND computer_age_months BETWEEN 0 AND 1e308
                  AND primary_usage BETWEEN 1 AND 4 THEN 'scored' ELSE 'invalid' END AS status,
            CASE WHEN status = 'scored' THEN if(
                NOT json_exists(doc, '$.winner') OR (doc ->> 'winner') = 'BoostedTrees', 'BoostedTrees', 'RandomForest')
            END AS model_used
        FROM in_force LEFT JOIN summaries USING (fleet_id, registry_version)"""
    assert_same_rows(
        responses_df.drop("probability", TARGET), run_sql(data_dir, expected_sql)
    )

    requests_pdf = run_sql(
        data_dir, "SELECT DISTINCT * EXCLUDE probability FROM served_predictions"
    ).to_pandas()
    pdf = responses_df.toPandas().merge(requests_pdf)
    assert (
        pdf.probability.notna() == (pdf.status == "scored")
    ).all() and pdf.model_used.nunique() == 2
    for _, group in pdf.groupby("model_used"):
        assert (
            group[group[HOURS] >= 16].probability.mean()
            > group[group[HOURS] < 12].probability.mean() + 0.2
        )

    shutil.copytree(
        workspace.root,
        tmp_path / "partial",
        ignore=shutil.ignore_patterns("BoostedTrees"),
    )
    with pytest.raises(MissingArtifactError, match="BoostedTrees"):
        serving.serve_registered_champions(spark, data_dir, str(tmp_path / "partial"))
