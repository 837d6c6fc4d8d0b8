"""Tests for drift and profiling jobs whose results are approximate or known by construction."""

import math

import numpy as np
import pandas as pd
import pytest

from fleetwear.definitions import sql_definition
from fleetwear.plans import drift, ingestion, quality
from fleetwear.schema import COST, HOURS, NUMERIC_FEATURES, TARGET
from tests.support import get_data_dir, run_sql


@pytest.fixture(params=["usual", "awkward"])
def data_dir(request, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else get_data_dir("sf0.01")


def sorted_finite_values(values: pd.Series) -> np.ndarray:
    return np.sort(values[np.isfinite(values)])


def reference_ks_statistic(sample_a: np.ndarray, sample_b: np.ndarray) -> float:
    points = np.union1d(sample_a, sample_b)
    ecdfs = [
        np.searchsorted(values, points, "right") / len(values)
        for values in (sample_a, sample_b)
    ]
    return np.abs(np.subtract(*ecdfs)).max()


def read_served_predictions(data_dir: str) -> pd.DataFrame:
    query = "SELECT DISTINCT *, date_trunc('week', requested_at)::DATE AS week_start FROM served_predictions"
    return run_sql(data_dir, query).to_pandas()


def test_weekly_ks_is_within_error_bound(spark, data_dir):
    computers = run_sql(data_dir, "FROM computers").to_pandas()
    expected = {}
    for week, rows in read_served_predictions(data_dir).groupby("week_start"):
        for name in NUMERIC_FEATURES:
            training = sorted_finite_values(computers[name])
            serving = sorted_finite_values(rows[name])
            expected[week, name] = pytest.approx(
                (
                    len(training),
                    len(serving),
                    reference_ks_statistic(training, serving),
                ),
                abs=0.006,
            )
    assert {
        row[:2]: row[2:]
        for row in drift.weekly_ks_drift_approx(spark, data_dir).collect()
    } == expected


def test_fleet_profile_is_within_error_bounds(spark, data_dir):
    groups = {
        (fleet_id, name): values
        for fleet_id, rows in read_served_predictions(data_dir).groupby("fleet_id")
        for name in (*NUMERIC_FEATURES, "probability")
        if len(values := sorted_finite_values(rows[name]))
    }
    actual = quality.fleet_profile_approx(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(groups)
    for row in actual:
        values = groups[row[:2]]
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        assert row.distinct_count == pytest.approx(len(np.unique(values)), rel=0.05)
        for name, quantile in {
            "p25": 0.25,
            "p50": 0.5,
            "p75": 0.75,
            "p99": 0.99,
        }.items():
            low = math.floor((quantile - 0.01) * row.n) - 1
            high = math.ceil((quantile + 0.01) * row.n)
            assert values[max(low, 0)] <= row[name] <= values[min(high, row.n - 1)]


def test_drift_check_flags_exactly_the_injected_shifts(spark):
    actual = drift.injected_drift_check(spark, get_data_dir("sf0.01")).collect()
    assert {row.column_name for row in actual if row.detected} == {HOURS, COST}
    assert all(
        row.statistic == row.realised_shift == 0 for row in actual if not row.injected
    )


def test_significance_report_combines_individual_test_results(spark):
    data_dir = get_data_dir("sf0.001")
    report = {
        row.column_name: row
        for row in drift.drift_significance_report(spark, data_dir).collect()
    }
    individual_results = (
        drift.ks_drift(spark, data_dir).collect()
        + drift.chi2_drift(spark, data_dir).collect()
    )
    expected = {row.column_name: row for row in individual_results}
    labels = run_sql(data_dir, f"FROM computers WHERE {TARGET} IN (0, 1)").to_pandas()
    cohorts = labels.groupby("cohort")[TARGET]
    z = np.ptp(cohorts.mean()) / math.sqrt(
        labels[TARGET].var(ddof=0) * (1 / cohorts.size()).sum()
    )

    assert report.keys() == expected.keys()
    for name, row in report.items():
        assert row.score == pytest.approx(
            math.erfc(z / math.sqrt(2)) if name == TARGET else expected[name].p_value
        )
        assert row.drift_share == pytest.approx(
            np.mean([entry.score < 0.05 for entry in report.values()])
        )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize(
    ("method", "measure"),
    [("significance", "kolmogorov_smirnov"), ("distance", "wasserstein")],
)
def test_drift_report_uses_requested_method_regardless_of_input_size(
    spark, scale, method, measure
):
    report_df = drift.data_drift_report(spark, get_data_dir(scale), method=method)
    assert {
        row.method for row in report_df.collect() if row.column_name in NUMERIC_FEATURES
    } == {measure}


def test_delivery_drift_compares_appended_and_original_records(spark, data_dir):
    records = run_sql(
        data_dir,
        f"""FROM ({sql_definition(ingestion.appended_cohort_slice)})
            JOIN ({sql_definition(ingestion.ingest_usage_files)}) USING (delivery_id, line_no)
            WHERE (cohort = 'reference' AND file_kind = 'original') OR (cohort = 'current' AND file_kind = 'augmented')
        """,
    ).to_pandas()
    expected = {}
    for delivery_id, rows in records.groupby("delivery_id"):
        for name in NUMERIC_FEATURES:
            reference, current = (
                sorted_finite_values(rows[rows.cohort == cohort][name])
                for cohort in ("reference", "current")
            )
            if len(reference) and len(current):
                stats = (
                    len(reference),
                    len(current),
                    current.mean() - reference.mean(),
                    reference_ks_statistic(reference, current),
                )
                expected[delivery_id, name] = pytest.approx(stats)
    assert (
        expected
        and {
            row[:2]: row[2:6] for row in drift.delivery_drift(spark, data_dir).collect()
        }
        == expected
    )
