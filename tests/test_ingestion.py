"""Tests for ingesting deliveries and exporting labelled and synthetic records as CSV."""

from pathlib import Path

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from fleetwear.cli import main
from fleetwear.operators.synthesis import DRIFTED_COHORT
from fleetwear.plans import ingestion
from fleetwear.schema import (
    BRAND,
    COST,
    HOURS,
    TARGET,
    TRAINING_RANGES,
    USAGE,
    USER_AGE,
)
from fleetwear.sources.tables import SCHEMAS, create_local_dataframe, read_table
from fleetwear.sources.usage_csv import FILE_COLUMNS, read_usage_csv
from tests.awkward_tables import HEADER
from tests.support import (
    LARGE_INPUT_CONFIG,
    assert_same_rows,
    configured,
    get_data_dir,
    run_sql,
)


def create_delivery_df(spark, delivery_id: int, *lines: str):
    rows = [
        (delivery_id, "original", line_no, line)
        for line_no, line in enumerate([HEADER, *lines], start=1)
    ]
    return create_local_dataframe(spark, rows, SCHEMAS["usage_file_lines"])


def test_reloading_delivery_overwrites_its_records_and_quarantine(spark, workspace):
    store = ingestion.DeliveryStore(workspace)
    # The malformed lines are synthetic test data.
    store.load(
        create_delivery_df(spark, 1, "1,2,3,1,1,1,1", "broken").union(
            create_delivery_df(spark, 2, "9,2,3,0,1,1,1", "a;b")
        )
    )
    assert sorted(store.quarantine().collect()) == [
        (1, "original", 3, "broken"),
        (2, "original", 3, "a;b"),
    ]
    assert workspace.read_json("records/ingest_usage_files.json") == {
        "num_rows": 2,
        "num_positives": 1,
        "positive_rate": 0.5,
        "malformed_lines": 2,
        "columns": list(FILE_COLUMNS),
    }

    corrected_df = create_delivery_df(spark, 1, "5,2,3,0,1,1,1")
    store.load(corrected_df)
    assert sorted(store.records().select("delivery_id", HOURS).collect()) == [
        (1, 5.0),
        (2, 9.0),
    ]
    assert [row.delivery_id for row in store.quarantine().collect()] == [2]
    assert_same_rows(store.raw.read().where("delivery_id = 1"), corrected_df)


def test_csv_reader_skips_bom_and_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "good.csv").write_text(
        f"{HEADER}\n1.5,2,3,1,4,5,6\n", encoding="utf-8-sig"
    )
    (tmp_path / "swapped.csv").write_text(
        HEADER.replace("Cost,User Age", "User Age,Cost") + "\n1.5,2,3,1,4,5,6\n"
    )
    assert read_usage_csv(spark, str(tmp_path / "good.csv")).collect() == [
        (1.5, 2.0, 3.0, 1, 4, 5, 6.0)
    ]
    with pytest.raises(Py4JJavaError, match="header"):
        read_usage_csv(spark, str(tmp_path / "swapped.csv")).collect()


@pytest.mark.parametrize("settings", [{}, LARGE_INPUT_CONFIG], ids=["whole", "sliced"])
def test_import_csv_preserves_line_order_across_input_splits(spark, tmp_path, settings):
    # The blank and malformed lines are synthetic test data.
    lines = [HEADER, "", "broken", *(f"{i},2,3,0,1,1,1" for i in range(2, 301))]
    (tmp_path / "a.csv").write_text("\r\n".join(lines[:102]), encoding="utf-8-sig")
    (tmp_path / "b.csv").write_text("\n".join(lines) + "\n")
    command = [
        "import-csv",
        str(tmp_path / "a.csv"),
        str(tmp_path / "b.csv"),
        "--data-dir",
        str(tmp_path),
    ]
    with configured(spark, settings | {"spark.sql.files.maxPartitionBytes": "700"}):
        main(command)
    actual = (
        read_table(spark, str(tmp_path), "computers")
        .select("computer_id", HOURS, "cohort")
        .collect()
    )
    assert sorted(actual) == [
        (i, i, "reference" if i <= 100 else "current") for i in range(2, 301)
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        main(command)


def test_export_overwrites_previous_export(spark, workspace, awkward_dir):
    ingestion.export_usage_csv(spark, awkward_dir, workspace.root)
    ingestion.export_usage_csv(spark, get_data_dir("sf0.001"), workspace.root)
    files = list(Path(workspace.path("exports/usage")).glob("*/*.csv"))
    assert {file.parent.name for file in files} == {
        "cohort=reference",
        "cohort=current",
    }
    assert {file.read_text().splitlines()[0] for file in files} == {HEADER}


def test_augment_dataset_keeps_originals_and_adds_cohort_with_configured_distributions(
    spark, workspace
):
    data_dir = get_data_dir("sf0.1")
    augmented_df = ingestion.augment_dataset(spark, data_dir, workspace.root)
    originals = run_sql(data_dir, "FROM computers WHERE cohort = 'reference'").select(
        ["computer_id", *FILE_COLUMNS]
    )
    assert_same_rows(
        augmented_df.where("origin = 'original'").drop("origin"), originals
    )
    assert_same_rows(
        read_usage_csv(spark, workspace.path("exports/augmented")),
        augmented_df.select(*FILE_COLUMNS),
    )
    run_stats = workspace.read_json("records/augment_dataset.json")
    assert [
        run_stats[key] / originals.num_rows
        for key in ("original_rows", "synthetic_rows", "num_rows")
    ] == [1, 2, 3]

    synthetic = augmented_df.where("origin = 'synthetic'").toPandas()
    rng = np.random.default_rng(0)
    samples = {
        name: rng.normal(normal.mean, normal.deviation, 10**6)
        for name, normal in DRIFTED_COHORT.items()
    }
    simulated = {
        name: x.clip(TRAINING_RANGES[name].low, TRAINING_RANGES[name].high)
        for name, x in samples.items()
    }
    base_rate = np.select(
        [simulated[HOURS] < 12, simulated[HOURS] < 16], [0.002, 0.07], 0.11
    )
    probability = (
        base_rate
        * (2 - 1.8 * (simulated[COST] - 5000) / 45000)
        * (1 + 0.01 * (simulated[USER_AGE] - 40).clip(0))
    )
    simulated |= {
        TARGET: rng.binomial(1, probability),
        USAGE: rng.integers(1, 5, 10**6),
        BRAND: rng.integers(1, 6, 10**6),
    }
    for name, expected in simulated.items():
        for statistic in (np.asarray, expected.min().__eq__, expected.max().__eq__):
            std_error = statistic(expected).std() / len(synthetic) ** 0.5
            assert statistic(synthetic[name].to_numpy()).mean() == pytest.approx(
                statistic(expected).mean(), abs=4 * std_error
            )
    assert all(
        round(x, normal.decimals) == x
        for name, normal in DRIFTED_COHORT.items()
        for x in synthetic[name]
    )
    assert (
        np.abs(synthetic[[*DRIFTED_COHORT, USAGE, BRAND]].corr() - np.eye(6)).max(
            axis=None
        )
        < 0.02
    )
