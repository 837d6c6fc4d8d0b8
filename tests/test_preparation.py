"""Tests for train/test splits and feature scaling."""

import numpy as np
import pandas as pd
import pytest
from fleetwear.operators.scaling import Scaler
from fleetwear.plans import preparation
from fleetwear.schema import FEATURES, TARGET
from fleetwear.sources.tables import create_local_dataframe
from tests.support import get_data_dir, run_sql, read_trainable_computers


def create_labelled_df(
    spark, num_rows: int, num_positives: int, num_partitions: int = 4
):
    return spark.range(0, num_rows, 1, num_partitions).selectExpr(
        "id as computer_id", f"int(id < {num_positives}) as {TARGET}"
    )


@pytest.mark.parametrize(
    "job", [preparation.stratified_split, preparation.stable_split]
)
def test_splits_are_uniform_across_ids_and_record_fold_sizes(spark, workspace, job):
    split = (
        job(spark, get_data_dir("sf0.01"), workspace.root)
        .toPandas()
        .sort_values("computer_id")
    )
    expected = run_sql(
        get_data_dir("sf0.01"),
        f"SELECT computer_id FROM computers WHERE {TARGET} IN (0, 1) ORDER BY 1",
    )
    assert split.computer_id.tolist() == expected["computer_id"].to_pylist()
    is_test = (split.fold == "test").to_numpy()
    assert all(
        abs(decile.mean() - 0.2) < 2 / len(decile) ** 0.5
        for decile in np.array_split(is_test, 10)
    )
    run_stats = workspace.read_json(f"records/{job.__name__}.json")
    assert (run_stats["test_rows"], run_stats["train_positives"]) == (
        is_test.sum(),
        split[TARGET][~is_test].sum(),
    )


def test_scaler_uses_population_stddev_and_maps_constant_columns_to_zero(spark):
    df = create_local_dataframe(
        spark, [(1.0, 0.1), (2.0, 0.1), (4.0, 0.1)], "x double, constant double"
    )
    scaler = Scaler.fit(df, ["x", "constant"])
    assert scaler.scales == {"x": pytest.approx(1.247219), "constant": 1.0}
    assert {row.constant for row in scaler.apply(df).collect()} == {0.0}
    assert {row.x for row in Scaler.fit(df.limit(0), ["x"]).apply(df).collect()} == {
        None
    }


def test_training_data_is_balanced_without_test_fold_leakage(spark, workspace):
    computers = read_trainable_computers(get_data_dir("sf0.01"))
    prepared = preparation.prepare_training_data(
        spark, get_data_dir("sf0.01"), workspace.root
    ).toPandas()
    real = (
        prepared.dropna(subset="computer_id")
        .set_index("computer_id")
        .loc[computers.index]
    )
    synthetic = prepared[prepared.computer_id.isna()]
    features = list(FEATURES)
    train = computers[real.fold == "train"]

    assert (
        len(real) + len(synthetic) == len(prepared)
        and (real[TARGET] == computers[TARGET]).all()
    )
    means = train[features].mean()
    stddevs = train[features].std(ddof=0)
    np.testing.assert_allclose(real[features], (computers[features] - means) / stddevs)
    assert prepared[prepared.fold == "train"][TARGET].mean() == 0.5
    assert set(synthetic.fold) == {"train"} and {
        *synthetic.base_id,
        *synthetic.neighbour_id,
    } <= set(train[train[TARGET] == 1].index)
    base, neighbour = (
        real.loc[ids, features].to_numpy()
        for ids in (synthetic.base_id, synthetic.neighbour_id)
    )
    base_distance, neighbour_distance = (
        np.linalg.norm(synthetic[features] - endpoint, axis=1)
        for endpoint in (base, neighbour)
    )
    np.testing.assert_allclose(
        base_distance + neighbour_distance,
        np.linalg.norm(base - neighbour, axis=1),
        atol=1e-9,
    )

    run_stats = workspace.read_json("records/prepare_training_data.json")
    quarantined_count = spark.read.parquet(
        workspace.path("quarantine/untrainable_computers")
    ).count()
    assert (
        run_stats["set_aside_rows"]
        == quarantined_count
        == len(run_sql(get_data_dir("sf0.01"), "FROM computers")) - len(real)
    )
    assert run_stats["test_positives"] == round(computers[TARGET].sum() / 5)
    feature_metadata = workspace.read_json("prepared/features.json")
    assert (feature_metadata["features"], feature_metadata["target"]) == (
        features,
        TARGET,
    )
    assert workspace.child("prepared").read_json(feature_metadata["scaler"])[
        "means"
    ] == pytest.approx(dict(means))

    audit = preparation.fold_audit(
        spark, get_data_dir("sf0.01"), workspace.root
    ).toPandas()
    assert audit.is_sound.all() and (
        audit.real_rows.sum(),
        audit.synthetic_rows.sum(),
    ) == (len(real), len(synthetic))
