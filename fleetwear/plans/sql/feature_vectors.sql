SELECT computer_id,
       [hours_used_per_day, cost, user_age, primary_usage, brand, computer_age_months]::DOUBLE[] AS features,
       CASE WHEN needs_replacement IN (0, 1) THEN needs_replacement END AS target
FROM computers
WHERE isfinite(hours_used_per_day) AND isfinite(cost) AND isfinite(user_age) AND isfinite(computer_age_months)
  AND primary_usage IS NOT NULL AND brand IS NOT NULL
