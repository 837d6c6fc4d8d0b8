WITH trials AS (
    SELECT DISTINCT * FROM tuning_trials
),
timed AS (
    SELECT *, CASE WHEN datetime_complete >= datetime_start
                   THEN epoch_us(datetime_complete) - epoch_us(datetime_start) END AS micros
    FROM trials
)
SELECT cycle_id, trial_number, trial_value, datetime_start, datetime_complete,
       micros // 86400000000 || ' days ' || strftime(make_timestamp(micros), '%H:%M:%S.%f') AS duration,
       params_colsample_bytree, params_gamma, params_learning_rate, params_max_depth, params_min_child_weight,
       params_n_estimators, params_reg_alpha, params_reg_lambda, params_subsample, trial_state
FROM timed
