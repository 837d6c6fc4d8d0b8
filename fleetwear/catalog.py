"""Job registry, keyed by name, for the CLI and schedulers."""

from fleetwear.plans import (
    drift,
    evaluation,
    experiments,
    feedback,
    ingestion,
    preparation,
    quality,
    serving,
    training,
    training_run,
)
from fleetwear.streaming import (
    feature_store,
    live_confusion,
    monitors,
    retraining,
    scoring,
)

_JOBS = (
    ingestion.ingest_usage_files,
    ingestion.usage_file_summary,
    ingestion.appended_cohort_slice,
    ingestion.export_usage_csv,
    ingestion.augment_dataset,
    quality.data_quality_report,
    quality.cohort_profile,
    quality.dataset_quality_checks,
    quality.numeric_histograms,
    quality.category_shares,
    quality.distribution_params,
    quality.fleet_profile_approx,
    quality.rate_by_usage_band,
    quality.replacement_risk,
    quality.decode_categories,
    quality.training_range_quarantine,
    preparation.prepare_training_data,
    preparation.fold_audit,
    preparation.feature_vectors,
    preparation.stratified_split,
    preparation.stable_split,
    preparation.class_weights,
    preparation.holdout_leakage_check,
    preparation.scaler_stats,
    preparation.scale_served_features,
    preparation.minority_neighbours,
    preparation.minority_neighbours_approx,
    preparation.oversample_minority,
    drift.data_drift_report,
    drift.drift_significance_report,
    drift.ks_drift,
    drift.chi2_drift,
    drift.chi2_homogeneity_drift,
    drift.target_drift_z,
    drift.binned_divergence_drift,
    drift.drift_histograms,
    drift.mean_shift,
    drift.injected_drift_check,
    drift.delivery_drift,
    drift.fleet_serving_drift,
    drift.weekly_ks_drift_approx,
    drift.weekly_score_drift,
    evaluation.model_evaluation_report,
    evaluation.run_metrics,
    evaluation.run_metrics_approx,
    evaluation.per_class_metrics,
    evaluation.roc_curve,
    evaluation.pr_curve,
    evaluation.score_histogram,
    evaluation.best_f1_threshold,
    evaluation.bootstrap_metric_intervals,
    evaluation.scored_frame,
    evaluation.segment_metrics,
    evaluation.compare_cycle_candidates,
    experiments.trial_history_export,
    experiments.study_summary,
    experiments.best_trials,
    experiments.trial_convergence,
    experiments.archive_run_trials,
    experiments.run_log,
    experiments.model_leaderboard,
    experiments.champion_summaries,
    experiments.register_champions,
    experiments.champion_info,
    serving.validate_request_records,
    serving.request_admission,
    serving.batch_score_requests,
    serving.encode_form_entries,
    serving.form_verdicts,
    serving.serve_registered_champions,
    serving.score_responses,
    serving.verdict_text,
    serving.top_risk_computers,
    feedback.merge_label_reports,
    feedback.point_in_time_training_set,
    feedback.live_version_metrics,
    training.train_baseline_forest,
    training.tune_boosted_trees,
    training.refit_best_trial,
    training.boosting_round_curve,
    training.cross_validated_scores,
    training.imbalance_strategy_scores,
    training.feature_importance,
    training.incremental_model_update,
    training.fit_fleet_risk_functions,
    training_run.full_training_run,
    scoring.stream_score_requests,
    scoring.stream_request_rejections,
    monitors.stream_drift_trigger,
    monitors.stream_quality_monitor,
    feature_store.stream_feature_store,
    live_confusion.stream_live_confusion,
    retraining.drift_triggered_retraining,
)

JOBS = {job.__name__: job for job in _JOBS}
