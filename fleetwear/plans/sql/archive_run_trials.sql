WITH trials AS (
    SELECT DISTINCT cycle_id, trial_number, trial_state, datetime_start, datetime_complete,
           CASE WHEN isfinite(trial_value) THEN trial_value END AS trial_value
    FROM tuning_trials
),
histories AS (
    SELECT cycle_id,
           list(struct_pack(trial_number, trial_state, trial_value, datetime_start, datetime_complete)
                ORDER BY trial_number) AS trials
    FROM trials
    GROUP BY cycle_id
),
winners AS (
    SELECT cycle_id, trial_number, trial_value
    FROM trials
    WHERE trial_state = 'COMPLETE' AND trial_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cycle_id ORDER BY trial_value DESC, trial_number) = 1
)
SELECT run_id, cycle_id, coalesce(len(trials), 0) AS n_trials, coalesce(trials, []) AS trials,
       trial_number AS best_trial_number,
       CASE WHEN isfinite(metrics.avg_precision) THEN metrics.avg_precision - trial_value END AS refit_gap
FROM training_runs LEFT JOIN histories USING (cycle_id) LEFT JOIN winners USING (cycle_id)
WHERE model_name = 'BoostedTrees' AND run_status = 'FINISHED'
