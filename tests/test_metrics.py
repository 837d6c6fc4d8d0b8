"""Tests for exact, approximate and bootstrapped classification metrics."""

import numpy as np
import pandas as pd
import pytest

from fleetwear.operators import metrics
from fleetwear.operators.bootstrap import bootstrap_intervals
from fleetwear.plans import evaluation
from fleetwear.schema import TARGET
from tests.support import assert_same_rows, average_precision, get_data_dir, roc_auc


def generate_scored_run(
    run_id: str, num_rows: int, squeeze: float = 1.0, decimals: int = 15
) -> pd.DataFrame:
    rng = np.random.default_rng(num_rows)
    labels = (rng.random(num_rows) < 0.25).astype("int32")
    scores = 1 / (1 + np.exp(-rng.normal(labels - 0.8) * squeeze))
    return pd.DataFrame(
        {"run_id": run_id, TARGET: labels, "probability": scores.round(decimals)}
    )


def test_tied_scores_share_one_threshold(spark):
    rows = [
        (0.9, 1),
        (0.8, 0),
        (0.7, 1),
        (0.6, 0),
        (0.6, 1),
        (0.3, 0),
        (0.2, 0),
        (0.1, 1),
    ]
    actual = metrics.evaluate(
        spark.createDataFrame(rows, ["probability", TARGET]), []
    ).first()
    assert (actual.roc_auc, actual.avg_precision, actual.f1) == pytest.approx(
        (0.59375, 0.691667, 2 / 3), abs=1e-6
    )


def test_estimates_are_within_tolerance_even_for_clustered_scores(spark):
    runs = [
        generate_scored_run("spread", 6000),
        generate_scored_run("crowded", 3000, squeeze=1e-6),
        generate_scored_run("tied", 500, decimals=1),
    ]
    estimates = metrics.estimate_ranking_metrics(
        spark.createDataFrame(pd.concat(runs)), ["run_id"]
    ).toPandas()
    assert len(estimates) == len(runs)
    for run in runs:
        estimate = estimates.set_index("run_id").loc[run.run_id[0]]
        assert (estimate.n, estimate.positives) == (len(run), run[TARGET].sum())
        assert estimate.roc_auc == pytest.approx(
            roc_auc(run[TARGET], run.probability), abs=0.002
        )
        assert estimate.avg_precision == pytest.approx(
            average_precision(run[TARGET], run.probability), abs=0.01
        )


def test_approximate_run_metrics_are_close_to_exact(spark, awkward_dir):
    for data_dir in (get_data_dir("sf0.01"), awkward_dir):
        approximate, exact = (
            job(spark, data_dir).toPandas().set_index("run_id").sort_index()
            for job in (evaluation.run_metrics_approx, evaluation.run_metrics)
        )
        pd.testing.assert_frame_equal(
            approximate, exact[approximate.columns], atol=0.01, rtol=0
        )
        pd.testing.assert_series_equal(
            approximate.roc_auc, exact.roc_auc, atol=0.002, rtol=0
        )


@pytest.mark.parametrize("block_positives", [4096, 7], ids=["one block", "many blocks"])
def test_bootstrap_matches_naive_row_resampling(spark, block_positives):
    run = generate_scored_run("run", 400, decimals=2)
    rng = np.random.default_rng(0)
    resampled_metrics = []
    for _ in range(1500):
        indices = rng.integers(0, len(run), len(run))
        labels = run[TARGET].to_numpy()[indices]
        scores = run.probability.to_numpy()[indices]
        f1 = 2 * labels[scores >= 0.5].sum() / (labels.sum() + (scores >= 0.5).sum())
        resampled_metrics.append(
            (roc_auc(labels, scores), average_precision(labels, scores), f1)
        )

    intervals_df = bootstrap_intervals(
        spark.createDataFrame(run),
        ["run_id"],
        resamples=1500,
        block_positives=block_positives,
    )
    intervals = {
        row.metric: [row.ci_low, row.ci_high] for row in intervals_df.collect()
    }
    for name, (low, high) in zip(
        metrics.METRICS, np.percentile(resampled_metrics, [2.5, 97.5], axis=0).T
    ):
        assert intervals[name] == pytest.approx([low, high], abs=(high - low) / 10)


def test_bootstrap_does_not_depend_on_partitioning(spark):
    scored_df = spark.createDataFrame(
        pd.concat([generate_scored_run("a", 200), generate_scored_run("b", 60)])
    )
    assert_same_rows(
        *(
            bootstrap_intervals(scored_df.repartition(n), ["run_id"], block_positives=9)
            for n in (2, 7)
        )
    )


def test_runs_with_both_classes_get_exact_point_estimates_and_valid_intervals(
    spark, awkward_dir
):
    actual = evaluation.bootstrap_metric_intervals(spark, awkward_dir).toPandas()
    exact = (
        evaluation.run_metrics(spark, awkward_dir)
        .toPandas()
        .set_index("run_id")
        .dropna(subset="roc_auc")
    )
    assert len(actual) == 3 * len(exact) == 6
    assert actual.estimate.tolist() == pytest.approx(
        [exact.at[key] for key in zip(actual.run_id, actual.metric)]
    )
    assert (
        (actual.ci_low >= 0) & (actual.ci_low <= actual.ci_high) & (actual.ci_high <= 1)
    ).all()
