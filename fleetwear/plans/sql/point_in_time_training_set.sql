WITH standing AS (
    SELECT *
    FROM label_reports
    WHERE needs_replacement IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY computer_id, observed_at ORDER BY report_id DESC) = 1
)
SELECT report_id, computer_id, prediction_id,
       hours_used_per_day, cost, user_age, primary_usage, brand, computer_age_months, needs_replacement
FROM standing JOIN served_predictions USING (computer_id)
WHERE isfinite(hours_used_per_day) AND isfinite(cost) AND isfinite(user_age) AND isfinite(computer_age_months)
  AND primary_usage IS NOT NULL AND brand IS NOT NULL AND requested_at <= observed_at
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY requested_at DESC, prediction_id DESC) = 1
