WITH trials AS (
    SELECT DISTINCT *,
           CASE WHEN trial_state = 'COMPLETE' AND isfinite(trial_value) THEN trial_value END AS score
    FROM tuning_trials
)
SELECT cycle_id, trial_number, trial_value,
       params_colsample_bytree, params_gamma, params_learning_rate, params_max_depth, params_min_child_weight,
       params_n_estimators, params_reg_alpha, params_reg_lambda, params_subsample
FROM trials
WHERE score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cycle_id ORDER BY score DESC, trial_number) = 1
