WITH sightings AS (
    SELECT computer_id, recorded_at AS as_of, NULL::BIGINT AS prediction_id,
           hours_used_per_day, cost, user_age, primary_usage, brand, computer_age_months
    FROM computers
    UNION ALL
    SELECT computer_id, requested_at, prediction_id,
           hours_used_per_day, cost, user_age, primary_usage, brand, computer_age_months
    FROM served_predictions
)
SELECT *
FROM sightings
WHERE isfinite(hours_used_per_day) AND isfinite(cost) AND isfinite(user_age) AND isfinite(computer_age_months)
  AND primary_usage IS NOT NULL AND brand IS NOT NULL AND computer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY computer_id ORDER BY as_of DESC, prediction_id DESC NULLS LAST) = 1
