WITH trials AS (
    SELECT DISTINCT *,
           CASE WHEN trial_state = 'COMPLETE' AND isfinite(trial_value) THEN trial_value END AS score
    FROM tuning_trials
),
timed AS (
    SELECT *, CASE WHEN datetime_complete >= datetime_start
                   THEN epoch_us(datetime_complete) - epoch_us(datetime_start) END AS micros
    FROM trials
)
SELECT cycle_id, count(*) AS n_trials, count(score) AS n_scored, max(score) AS best_value, min(score) AS worst_value,
       avg(micros / 1e6) AS mean_seconds, median(micros / 1e6) AS median_seconds, max(micros / 1e6) AS max_seconds,
       (max(epoch_us(datetime_complete)) FILTER (micros >= 0)
           - min(epoch_us(datetime_start)) FILTER (micros >= 0)) / 1e6 AS wall_seconds
FROM timed
GROUP BY cycle_id
