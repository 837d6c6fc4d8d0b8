"""Small test cases with expected results calculated by hand, independently of the jobs' SQL."""

import json
import math
from datetime import date, datetime, timedelta

import pytest

from fleetwear.plans import (
    drift,
    evaluation,
    experiments,
    feedback,
    ingestion,
    preparation,
    quality,
    serving,
)
from fleetwear.schema import BOOSTED_TREES, FOREST, HOURS, TARGET
from fleetwear.streaming import scoring
from fleetwear.streaming.feature_store import stream_feature_store
from fleetwear.streaming.live_confusion import stream_live_confusion
from tests.awkward_tables import HEADER, VALID_RECORD
from tests.support import write_table

MONDAY = datetime(2025, 3, 3)
RECORD = tuple(VALID_RECORD.values())


def day(offset: float) -> datetime:
    return MONDAY + timedelta(days=offset)


def table(columns: str, *rows: tuple, **defaults) -> list[dict]:
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows]


def up_to_rounding(value):
    return pytest.approx(value) if isinstance(value, float) else value


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(
        job, expected: list[tuple], only: str | None = None, **tables: list[dict]
    ) -> None:
        for name, rows in tables.items():
            write_table(tmp_path, name, rows)
        result = job(spark, str(tmp_path)).collect()
        actual = sorted(
            (tuple(row) for row in result if only is None or row.column_name == only),
            key=str,
        )
        assert actual == [
            tuple(map(up_to_rounding, row)) for row in sorted(expected, key=str)
        ]

    return assert_job_output


# Scores 0.9 (+), 0.6 (+), 0.6 (-) and 0.2 (-): of the four positive-negative pairs, three are concordant, one is tied.
SCORES = table(
    f"computer_id {TARGET} probability",
    (1, 1, 0.9),
    (2, 1, 0.6),
    (3, 0, 0.6),
    (4, 0, 0.2),
    (4, 0, 0.2),
    run_id="r",
)
TRIALS = table(
    "trial_number trial_state trial_value datetime_start datetime_complete",
    (0, "COMPLETE", 0.2, day(0), day(1)),
    (1, "PRUNED", 0.9, day(1), day(4)),
    (2, "COMPLETE", 0.4, day(2), None),
    (3, "COMPLETE", 0.4, day(9), day(8)),
    cycle_id=7,
)
RUNS = table(
    "run_id cycle_id model_name started_at metrics",
    (
        "a",
        7,
        BOOSTED_TREES,
        day(0),
        {"roc_auc": math.nan, "avg_precision": 0.5, "f1": 0.25},
    ),
    ("b", 7, FOREST, day(0), {"avg_precision": 0.5, "f1": 0.25}),
    ("c", 8, BOOSTED_TREES, day(1), {"avg_precision": 0.2, "f1": 0.25}),
    fleet_id=1,
    run_status="FINISHED",
)
COHORTS = table(
    f"cohort {HOURS} brand {TARGET}",
    *[
        ("reference", 1.0, 1, 1),
        ("reference", 2.0, 1, 0),
        ("reference", 3.0, 2, 0),
        ("reference", 4.0, 2, 0),
    ],
    *[
        ("current", 3.0, 1, 1),
        ("current", 4.0, 2, 1),
        ("current", 5.0, 2, 1),
        ("current", 6.0, 3, 0),
    ],
    fleet_id=1,
    **VALID_RECORD,
)
PREDICTIONS = 2 * table(
    "prediction_id computer_id requested_at probability",
    (1, 10, day(0), 0.9),
    (2, 10, day(1), 0.03125),
    (3, 11, day(2), 0.49996),
    fleet_id=1,
    **VALID_RECORD,
)
REPORTS = table(
    f"report_id computer_id observed_at {TARGET}",
    (1, 10, day(0.5), 0),
    (2, 10, day(0.5), 1),
    (3, 11, day(1), 1),
    (4, 10, day(8), 1),
)


def test_roc_points(check):
    expected = [
        ("r", 0.9, 1, 0, 0.5, 0.0),
        ("r", 0.6, 2, 1, 1.0, 0.5),
        ("r", 0.2, 2, 2, 1.0, 1.0),
    ]
    check(evaluation.roc_curve, expected, holdout_scores=SCORES)


def test_precision_recall_points(check):
    expected = [
        ("r", 0.9, 1, 1.0, 0.5, 0.5),
        ("r", 0.6, 3, 2 / 3, 1.0, 0.5),
        ("r", 0.2, 4, 0.5, 1.0, 0.0),
    ]
    check(evaluation.pr_curve, expected, holdout_scores=SCORES)


def test_best_f1_threshold(check):
    check(
        evaluation.best_f1_threshold,
        [("r", 0.6, 2 / 3, 1.0, 0.8, 0.8)],
        holdout_scores=SCORES,
    )


def test_per_class_metrics(check):
    expected = [("r", 0, 2, 1, 1, 1.0, 0.5, 2 / 3), ("r", 1, 2, 3, 2, 2 / 3, 1.0, 0.8)]
    check(evaluation.per_class_metrics, expected, holdout_scores=SCORES)


def test_classification_report(check):
    log_loss = -math.log(0.9 * 0.6 * 0.4 * 0.8) / 4
    expected = [("r", 4, 2, 1, 0, 1, 0.75, 2 / 3, 1.0, 0.8, 0.875, log_loss)]
    check(evaluation.model_evaluation_report, expected, holdout_scores=SCORES)


def test_segment_metrics_exclude_unmatched_computers(check):
    computers = table(
        "computer_id brand",
        (2, 1),
        (3, 1),
        (4, None),
        cohort="current",
        primary_usage=2,
    )
    expected = [
        ("r", "brand", "1", 2, 1, 0.5, 2 / 3),
        ("r", "brand", "missing", 1, 0, None, 0.0),
        ("r", "cohort", "current", 3, 1, 0.75, 2 / 3),
        ("r", "primary_usage", "2", 3, 1, 0.75, 2 / 3),
    ]
    check(
        evaluation.segment_metrics, expected, holdout_scores=SCORES, computers=computers
    )


def test_study_summary_ignores_incomplete_trial_values_and_negative_durations(check):
    expected = [(7, 4, 3, 0.4, 0.2, 2 * 86400.0, 2 * 86400.0, 3 * 86400.0, 4 * 86400.0)]
    check(experiments.study_summary, expected, tuning_trials=TRIALS + TRIALS[:1])


def test_trial_convergence_breaks_ties_by_earliest_trial(check):
    expected = [
        (7, 0, 0.2, 0, True),
        (7, 1, 0.2, 0, False),
        (7, 2, 0.4, 2, True),
        (7, 3, 0.4, 2, False),
    ]
    check(experiments.trial_convergence, expected, tuning_trials=TRIALS)


def test_version_label_preserves_json_number_format(check):
    summaries = [
        '{"registry_version": 3.50, "metrics": {"f1": 0.5}}',
        '{"winner": null, "registry_version": 1E2}',
        "{",
    ]
    expected = [
        (0, 1, True, BOOSTED_TREES, "None v3.50", None, None, 0.5),
        (1, 1, True, FOREST, "None v1E2", None, None, None),
        (2, 1, False, None, None, None, None, None),
    ]
    versions = table("fleet_id summary_json", *enumerate(summaries), registry_version=1)
    check(experiments.champion_info, expected, model_versions=versions)


def test_predictions_join_to_version_as_of_request_time_and_next_label(check):
    check(
        feedback.live_version_metrics,
        [(1, 1, 2, 2, 1, 1.0, 1.0), (1, 2, 2, 1, 0, None, 0.0)],
        model_versions=table(
            "registry_version registered_at",
            (1, day(1)),
            (2, day(5)),
            fleet_id=1,
            model_name=FOREST,
        ),
        served_predictions=table(
            "prediction_id computer_id requested_at probability",
            (1, 10, day(0), 0.9),
            (2, 10, day(1), 0.5),
            (3, 11, day(2), 0.1),
            (4, 10, day(5), 0.7),
            (5, 11, day(9), 0.7),
            fleet_id=1,
        ),
        label_reports=table(
            f"report_id computer_id observed_at {TARGET}",
            (1, 10, day(1), 0),
            (2, 10, day(1), 1),
            (3, 10, day(6), 0),
            (4, 11, day(3), 0),
        ),
    )


def test_verdict_text_rounds_half_to_even_and_avoids_scientific_notation(check):
    rows = table(
        f"prediction_id probability {HOURS} cost",
        (1, 0.5, 12.25, 15000.5),
        (2, 0.07, 1.0, 2.0**60),
    )
    expected = [
        (
            1,
            "Replacement Recommended",
            "50.0%",
            "12.2h/day · $15,000 · 50yo · 48 months old",
        ),
        (
            2,
            "No Replacement Needed",
            "7.0%",
            "1.0h/day · $1,152,921,504,606,846,976 · 50yo · 48 months old",
        ),
    ]
    check(
        serving.verdict_text,
        expected,
        served_predictions=[VALID_RECORD | row for row in rows],
    )


def test_class_weights(check):
    computers = table(
        f"computer_id {TARGET}", (1, 0), (2, 0), (3, 0), (4, 1), (5, 2), fleet_id=1
    )
    check(
        preparation.class_weights, [(1, 4, 3, 1, 2 / 3, 2.0, 3.0)], computers=computers
    )


def test_weekly_score_drift_compares_with_previous_week(check):
    scores = table(
        "prediction_id requested_at probability",
        (1, day(0), 0.05),
        (2, day(7), 0.95),
        fleet_id=1,
    )
    expected = [
        (1, date(2025, 3, 3), 1, 0.05, 0.0, None),
        (1, date(2025, 3, 10), 1, 0.95, 1.0, math.log(3) / 3),
    ]
    check(drift.weekly_score_drift, expected, served_predictions=scores)


def test_ranking_metrics(check):
    check(
        evaluation.run_metrics,
        [("r", 4, 2, 0.875, 5 / 6, 5 / 3, 0.8)],
        holdout_scores=SCORES,
    )


def test_scored_frame_keeps_rows_with_unmatched_computer_or_invalid_probability(check):
    scores = table(
        f"computer_id {TARGET} probability", (1, 0, 0.5), (2, 1, 1.5), run_id="r"
    )
    expected = [
        ("r", 1, *RECORD, 0, 0.5, 1, "fp"),
        ("r", 2, *[None] * 6, 1, 1.5, None, None),
    ]
    check(
        evaluation.scored_frame,
        expected,
        holdout_scores=scores,
        computers=[VALID_RECORD | {"computer_id": 1}],
    )


def test_cohort_profile(check):
    expected = [("all", None, None, 8, 8, 4, 4, 0.5)]
    for level, fleet in (("cohort", None), ("fleet", 1)):
        expected += [
            (level, "reference", fleet, 4, 4, 1, 0, 0.25),
            (level, "current", fleet, 4, 4, 3, 4, 0.75),
        ]
    check(quality.cohort_profile, expected, computers=COHORTS)


def test_duplicate_count_treats_null_nan_and_infinity_as_equal(check):
    computers = table(
        "cost",
        (None,),
        (math.nan,),
        (math.inf,),
        (7.0,),
        cohort="current",
        **VALID_RECORD,
    )
    check(
        quality.dataset_quality_checks,
        [("current", 4, 7, 4, 0, 2, 3, 6, 1)],
        computers=computers,
    )


def test_column_summary_statistics(check):
    expected = [
        (
            HOURS,
            "numeric",
            8,
            0,
            0.0,
            6,
            1.0,
            6.0,
            3.0,
            2,
            3.5,
            math.sqrt(18 / 7),
            2.75,
            3.5,
            4.25,
        )
    ]
    check(quality.data_quality_report, expected, only=HOURS, computers=COHORTS)


def test_category_shares(check):
    expected = [
        ("brand", 1, 3, 3 / 8, 2 / 3),
        ("brand", 2, 4, 0.5, 0.5),
        ("brand", 3, 1, 1 / 8, 0.0),
    ]
    check(quality.category_shares, expected, only="brand", computers=COHORTS)


def test_usage_bands_include_lower_bound(check):
    computers = table(
        f"{HOURS} {TARGET}",
        (12.0, 1),
        (15.9, 0),
        (16.0, 0),
        cohort="c",
        cost=5000.0,
        user_age=50.0,
    )
    expected = [("c", "12_to_16", 2, 1, 0.5, 0.154), ("c", "16_plus", 1, 0, 0.0, 0.242)]
    check(quality.rate_by_usage_band, expected, computers=computers)


def test_ks_drift_and_mean_shift(check):
    p_value = 2 * (math.exp(-1) - math.exp(-4) + math.exp(-9) - math.exp(-16))
    check(
        drift.ks_drift,
        [(HOURS, 4, 4, 0.5, p_value, False)],
        only=HOURS,
        computers=COHORTS,
    )
    check(drift.mean_shift, [(HOURS, 2.5, 4.5, 2.0, False)], only=HOURS)


def test_chi2_unseen_category_is_excluded_from_goodness_of_fit_but_not_homogeneity(
    check,
):
    expected_fit = ("brand", 4, 3, 1, 1 / 3, 1, math.erfc(math.sqrt(1 / 6)), False)
    check(drift.chi2_drift, [expected_fit], only="brand", computers=COHORTS)
    check(
        drift.chi2_homogeneity_drift,
        [("brand", 4, 4, 4 / 3, 2, math.exp(-2 / 3), False)],
        only="brand",
    )


def test_target_drift_z_score(check):
    check(
        drift.target_drift_z,
        [(1, 4, 4, 0.25, 0.75, math.sqrt(2), math.erfc(1), False)],
        computers=COHORTS,
    )


def test_scaler_uses_population_stddev_or_one_for_constant_features(check):
    check(
        preparation.scaler_stats,
        [(1, HOURS, 0, 8, 3.5, 1.5)],
        only=HOURS,
        computers=COHORTS,
    )
    check(preparation.scaler_stats, [(1, "cost", 1, 8, 12000.0, 1.0)], only="cost")


def test_duplicates_within_holdout_set_are_not_leakage(check):
    computers = table(
        "computer_id cost", (1, 5.0), (2, 5.0), (3, 6.0), (9, 6.0), **VALID_RECORD
    )
    check(
        preparation.holdout_leakage_check,
        [("r", 4, 1, 1, 0.25, False)],
        computers=computers,
        holdout_scores=SCORES,
    )


def test_tied_runs_share_rank_and_next_rank_is_skipped(check):
    entries = [
        ("a", 1, 0.5, 1, 1, 0.0),
        ("b", 2, 0.5, 1, 1, 0.0),
        ("c", 2, 0.2, 3, 2, 0.3),
    ]
    runs = [
        (run_id, cycle_id, {"avg_precision": precision})
        for run_id, cycle_id, precision, *_ in entries
    ]
    check(
        experiments.model_leaderboard,
        [
            (run_id, 1, cycle_id, FOREST, *metrics)
            for run_id, cycle_id, *metrics in entries
        ],
        training_runs=table(
            "run_id cycle_id metrics",
            *runs,
            fleet_id=1,
            model_name=FOREST,
            run_status="FINISHED",
        ),
    )


def test_run_log_keeps_last_param_value_and_only_finite_metrics(check):
    params = table(
        "param_name param_value", ("depth", "3"), (None, "4"), ("depth", "5")
    )
    runs = table(
        "run_id params metrics", ("r", params, {"roc_auc": math.nan, "f1": 0.25})
    )
    expected = [("r", "param", "depth", "5", None), ("r", "metric", "f1", None, 0.25)]
    check(experiments.run_log, expected, training_runs=runs)


def test_decision_threshold_is_applied_before_rounding(check):
    versions = table(
        "registry_version registered_at", (3, day(1)), fleet_id=1, model_name=FOREST
    )
    expected = [
        (1, True, 0.9, None),
        (2, False, 0.0312, "RandomForest v3"),
        (3, False, 0.5, "RandomForest v3"),
    ]
    check(
        serving.score_responses,
        expected,
        served_predictions=PREDICTIONS,
        model_versions=versions,
    )


def test_computers_are_ranked_by_latest_score(check):
    check(
        serving.top_risk_computers,
        [(1, 1, 11, 3, 0.49996), (1, 2, 10, 2, 0.03125)],
        served_predictions=PREDICTIONS,
    )


def test_training_set_is_point_in_time_correct_and_uses_latest_label_correction(check):
    expected = [(2, 10, 1, *RECORD, 1), (4, 10, 2, *RECORD, 1)]
    check(
        feedback.point_in_time_training_set,
        expected,
        served_predictions=PREDICTIONS,
        label_reports=REPORTS,
    )


def test_label_reports_join_to_predictions_from_previous_seven_days(check):
    expected = [
        (date(2025, 3, 3), 1, 1, 0, 0, 2 / 3),
        (date(2025, 3, 4), 0, 0, 1, 0, 0.0),
    ]
    check(
        stream_live_confusion,
        expected,
        served_predictions=PREDICTIONS,
        label_reports=REPORTS,
    )


def test_feature_store_prefers_prediction_over_labelled_record_on_timestamp_tie(check):
    computers = table(
        "computer_id recorded_at", (10, day(1)), (11, day(3)), **VALID_RECORD
    )
    expected = [(10, day(1), 2, *RECORD), (11, day(3), None, *RECORD)]
    check(
        stream_feature_store,
        expected,
        served_predictions=PREDICTIONS,
        computers=computers,
    )


def test_first_validation_failure_determines_request_outcome(check):
    cases = [
        ("/health", None, "not_scoring", None, None),
        ("/predict", "{} x", "bad_json", None, None),
        ("/predict", "[]", "wrong_shape", None, None),
        ("/predict/batch", json.dumps([VALID_RECORD, 3]), "invalid_record", 2, 1),
        ("/predict/batch", "[]", "accepted", 0, 0),
    ]
    requests = table(
        "request_id endpoint request_body",
        *((i, *case[:2]) for i, case in enumerate(cases)),
    )
    check(
        serving.request_admission,
        [(i, *case[2:]) for i, case in enumerate(cases)],
        score_requests=requests,
    )


def test_added_row_count_excludes_malformed_lines(check):
    files = {
        "original": [HEADER, "1,2,3,1,1,1,4", " ", "1,2"],
        "augmented": [HEADER, *["1,2,3,0,1,1,4"] * 2, ",,,,,,"],
    }
    lines = (
        (kind, line_no, line)
        for kind in files
        for line_no, line in enumerate(files[kind], 1)
    )
    expected = [(1, "original", 2, 1, 1, 1.0, None), (1, "augmented", 3, 3, 0, 0.0, 2)]
    file_lines = table("file_kind line_no line_text", *lines, delivery_id=1)
    check(ingestion.usage_file_summary, expected, usage_file_lines=file_lines)


def test_null_category_code_is_not_flagged_as_unknown(check):
    check(
        quality.decode_categories,
        [(1, None, None, 2, "Acme", False), (2, 2, None, 2, "Acme", True)],
        computers=table("computer_id primary_usage", (1, None), (2, 2), brand=2),
        category_labels=table("feature code label_text", ("brand", 2, "Acme")),
    )


def test_drift_histograms_use_same_bins_for_both_cohorts(check):
    expected = [
        (HOURS, 0, 3, 1, 0.75, 0.25),
        (HOURS, 1, 1, 2, 0.25, 0.5),
        (HOURS, 2, 0, 1, 0.0, 0.25),
    ]
    check(drift.drift_histograms, expected, only=HOURS, computers=COHORTS)


def test_divergences_use_additive_smoothing(check):
    # Every bin gets a pseudocount of 0.5 (total count 9). The first three go from 3.5, 1.5, 0.5 to 1.5, 2.5, 1.5.
    kl = (1.5 * math.log(3 / 7) + 2.5 * math.log(5 / 3) + 1.5 * math.log(3)) / 9
    psi = (2 * math.log(7 / 3) + math.log(5 / 3) + math.log(3)) / 9
    count_mean_pairs = [(3.5, 2.5), (1.5, 2), (0.5, 1), (1.5, 2.5), (2.5, 2), (1.5, 1)]
    js = math.sqrt(
        sum(count * math.log(count / mean) for count, mean in count_mean_pairs) / 18
    )
    check(
        drift.binned_divergence_drift,
        [(HOURS, 4, 4, kl, psi, js)],
        only=HOURS,
        computers=COHORTS,
    )


def test_three_of_seven_drifted_columns_do_not_trigger_dataset_drift(check):
    expected = [(HOURS, "wasserstein", 4, 4, 2 / math.sqrt(1.25), True, 3 / 7, False)]
    check(drift.data_drift_report, expected, only=HOURS, computers=COHORTS)


def test_serving_drift_uses_per_fleet_baseline(check):
    expected = [(1, HOURS, 8, 3, 16.5, 11.0, True)]
    check(
        drift.fleet_serving_drift,
        expected,
        only=HOURS,
        computers=COHORTS,
        served_predictions=PREDICTIONS,
    )


def test_injected_drift_is_not_detected_in_small_sample(check):
    check(
        drift.injected_drift_check,
        [(HOURS, 4, True, 2.15, 0.75, False, False)],
        only=HOURS,
        computers=COHORTS,
    )


def test_distribution_params_count_values_at_range_bounds(check):
    stddev = math.sqrt(5 / 3)
    reference = ("reference", HOURS, 4, 2.5, stddev, 1.0, 4.0, 1, 0)
    current = ("current", HOURS, 4, 4.5, stddev, 3.0, 6.0, 0, 0)
    check(
        quality.distribution_params, [reference, current], only=HOURS, computers=COHORTS
    )


def test_histogram_includes_max_in_last_bin_and_keeps_empty_bins(check):
    counts = dict.fromkeys(range(20), 0) | {0: 1, 4: 1, 8: 2, 12: 2, 16: 1, 19: 1}
    expected = [
        (HOURS, bin_idx, 1 + bin_idx / 4, 1.25 + bin_idx / 4, n, n / 8)
        for bin_idx, n in counts.items()
    ]
    check(quality.numeric_histograms, expected, only=HOURS, computers=COHORTS)


def test_replacement_risk_is_capped_but_has_no_lower_bound(check):
    cases = [
        ((1, 12.0, 5000.0, 50.0), (1, 0.07, 2.0, 1.1, 0.154)),
        ((2, 16.0, 100_000.0, 30.0), (2, 0.11, -1.8, 1.0, -0.198)),
        ((3, 16.0, -195_000.0, 40.0), (3, 0.11, 10.0, 1.0, 0.85)),
        ((4, math.nan, 27_500.0, 40.0), (4, None, 1.1, 1.0, None)),
    ]
    inputs, expected = zip(*cases)
    check(
        quality.replacement_risk,
        expected,
        computers=table(f"computer_id {HOURS} cost user_age", *inputs),
    )


def test_training_ranges_are_stricter_than_serving_ranges(check):
    computers = table(
        f"computer_id {HOURS} cost {TARGET}",
        (1, 24.0, 50_000.0, 1),
        (2, 0.5, -1.0, 2),
        **VALID_RECORD,
    )
    expected = [
        (1, "", "", "clean"),
        (2, f"{HOURS},cost,{TARGET}", "cost", "quarantine"),
    ]
    check(quality.training_range_quarantine, expected, computers=computers)


def test_feature_vectors_require_all_features_but_not_target(check):
    computers = table(
        f"computer_id cost {TARGET}", (1, 12_000.0, 2), (2, math.inf, 1), **VALID_RECORD
    )
    check(preparation.feature_vectors, [(1, list(RECORD), None)], computers=computers)


def test_served_features_are_scaled_with_labelled_data_statistics(check):
    expected = [
        (prediction_id, 11.0, 0.0, 0.0, 0.0, 0.25 / math.sqrt(0.4375), 0.0)
        for prediction_id in (1, 2, 3)
    ]
    check(
        preparation.scale_served_features,
        expected,
        computers=COHORTS,
        served_predictions=PREDICTIONS,
    )


def test_minority_neighbours_include_zero_distance_matches_and_break_ties_by_id(check):
    rows = [
        (1, 0.0, 1),
        (2, 0.0, 1),
        (3, 4.0, 1),
        (4, 0.0, 0),
        (5, 4.0, 0),
        (6, 4.0, 0),
    ]
    expected = [
        (1, 1, 2, 0.0),
        (1, 2, 3, 2.0),
        (2, 1, 1, 0.0),
        (2, 2, 3, 2.0),
        (3, 1, 1, 2.0),
        (3, 2, 2, 2.0),
    ]
    computers = table(f"computer_id {HOURS} {TARGET}", *rows, **VALID_RECORD)
    check(preparation.minority_neighbours, expected, computers=computers)


def test_empty_score_bins_have_null_rates(check):
    non_empty_bins = {2: (1, 0, 0.2, 0.0), 6: (1, 1, 0.6, 0.5), 9: (0, 1, 0.9, 1.0)}
    expected = [
        ("r", bin_idx, *non_empty_bins.get(bin_idx, (0, 0, None, None)))
        for bin_idx in range(10)
    ]
    check(evaluation.score_histogram, expected, holdout_scores=SCORES)


def test_best_trials_exclude_pruned_and_break_ties_by_earliest_trial(check):
    check(experiments.best_trials, [(7, 2, 0.4, *[None] * 9)], tuning_trials=TRIALS)


def test_trial_duration_is_null_when_end_precedes_start(check):
    trials = [
        (0, 0.2, day(0), day(1), "1 days 00:00:00.000000", "COMPLETE"),
        (1, 0.9, day(1), day(4), "3 days 00:00:00.000000", "PRUNED"),
        (2, 0.4, day(2), None, None, "COMPLETE"),
        (3, 0.4, day(9), day(8), None, "COMPLETE"),
    ]
    expected = [(7, *trial, *[None] * 9, state) for *trial, state in trials]
    check(experiments.trial_history_export, expected, tuning_trials=2 * TRIALS)


def test_cycle_trials_are_archived_only_for_boosted_tree_runs(check):
    history = [tuple(trial.values())[1:] for trial in TRIALS]
    expected = [("a", 7, 4, history, 2, 0.1), ("c", 8, 0, [], None, None)]
    check(
        experiments.archive_run_trials,
        expected,
        training_runs=RUNS,
        tuning_trials=2 * TRIALS,
    )


def test_champion_selection_prefers_random_forest_on_tie(check):
    tied_metrics = (None, 0.5, 0.25)
    single_run_metrics = (None, 0.2, 0.25)
    expected = [
        (
            7,
            FOREST,
            "b",
            *tied_metrics,
            [(BOOSTED_TREES, *tied_metrics), (FOREST, *tied_metrics)],
        ),
        (
            8,
            BOOSTED_TREES,
            "c",
            *single_run_metrics,
            [(BOOSTED_TREES, *single_run_metrics)],
        ),
    ]
    check(experiments.champion_summaries, expected, training_runs=RUNS)


def test_latest_version_is_champion_despite_lower_score(check):
    versions = table(
        "fleet_id registry_version cycle_id run_id model_name", (1, 4, 6, "old", FOREST)
    )
    expected = [
        (1, 4, 6, "old", FOREST, False, False),
        (1, 5, 7, "b", FOREST, True, False),
        (1, 6, 8, "c", BOOSTED_TREES, True, True),
    ]
    check(
        experiments.register_champions,
        expected,
        training_runs=RUNS,
        model_versions=versions,
    )


def test_malformed_lines_are_not_partially_ingested(check):
    lines = enumerate(
        [HEADER, ' 1.5 ,"2e3",,1,+2,3,4\r', " ", "1,2,3,1.0,1,1,4", HEADER], 1
    )
    malformed = [
        (1, "original", line_no, "malformed", *[None] * 7) for line_no in (4, 5)
    ]
    check(
        ingestion.ingest_usage_files,
        [(1, "original", 2, "ok", 1.5, 2000.0, None, 1, 2, 3, 4.0), *malformed],
        usage_file_lines=table(
            "line_no line_text", *lines, delivery_id=1, file_kind="original"
        ),
    )


def test_appended_records_are_identified_by_position_only(check):
    files = {"original": [HEADER, " ", "a"], "augmented": [HEADER, "b", "\r", "a"]}
    lines = (
        (kind, line_no, line)
        for kind in files
        for line_no, line in enumerate(files[kind], 1)
    )
    file_lines = table("file_kind line_no line_text", *lines, delivery_id=1)
    expected = [(1, 1, "reference", 3, "a"), (1, 2, "current", 4, "a")]
    check(ingestion.appended_cohort_slice, expected, usage_file_lines=file_lines)


def test_csv_export_preserves_duplicates_nulls_and_infinity(check):
    rows = [
        ("current", 0.1, math.inf),
        ("current", 0.1, math.inf),
        ("reference", None, None),
    ]
    expected = [(*row, *[None] * 5) for row in rows]
    check(
        ingestion.export_usage_csv,
        expected,
        computers=table(f"cohort {HOURS} cost", *rows),
    )


def test_form_encoding_requires_exact_label_match(check):
    check(
        serving.encode_form_entries,
        [
            (1, None, None, None, 3, 2, None, True),
            (2, None, None, None, 3, None, None, False),
        ],
        form_entries=table(
            "entry_id brand_label",
            (1, "Acme"),
            (2, "acme"),
            primary_usage_label="Games",
        ),
        category_labels=table(
            "feature code label_text",
            ("brand", 2, "Acme"),
            ("primary_usage", 3, "Games"),
        ),
    )


def test_validation_accepts_numeric_strings_and_rejects_fractional_codes(check):
    body = json.dumps(
        [VALID_RECORD | {"cost": "12000"}, VALID_RECORD | {HOURS: 25, "brand": 1.5}]
    )
    expected = [
        (1, 0, *RECORD, "", True),
        (1, 1, 25.0, 12_000.0, 50.0, 1.0, 1.5, 48.0, f"{HOURS},brand", False),
    ]
    requests = 2 * table(
        "request_id endpoint request_body", (1, "/predict/batch", body)
    )
    check(serving.validate_request_records, expected, score_requests=requests)


def test_hourly_record_count_includes_only_accepted_requests(check):
    bodies = [[VALID_RECORD, VALID_RECORD], [VALID_RECORD, {}], []]
    rows = ((i, day(i / 48), json.dumps(body)) for i, body in enumerate(bodies))
    requests = 2 * table(
        "request_id received_at request_body", *rows, endpoint="/predict/batch"
    )
    expected = [
        (day(0), "/predict/batch", 1, 1, 2),
        (day(1 / 24), "/predict/batch", 1, 0, 0),
    ]
    check(scoring.stream_request_rejections, expected, score_requests=requests)
