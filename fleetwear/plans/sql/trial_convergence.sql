WITH trials AS (
    SELECT DISTINCT *,
           CASE WHEN trial_state = 'COMPLETE' AND isfinite(trial_value) THEN trial_value END AS score
    FROM tuning_trials
),
progress AS (
    SELECT *, max(score) OVER (PARTITION BY cycle_id ORDER BY trial_number) AS best_so_far FROM trials
),
firsts AS (
    SELECT *,
           min(trial_number) FILTER (score = best_so_far) OVER (PARTITION BY cycle_id, best_so_far) AS best_trial_number
    FROM progress
)
SELECT cycle_id, trial_number, best_so_far, best_trial_number,
       coalesce(best_trial_number = trial_number, false) AS improved
FROM firsts
