WITH trainable AS (
    SELECT *
    FROM computers
    WHERE isfinite(hours_used_per_day) AND isfinite(cost) AND isfinite(user_age) AND isfinite(computer_age_months)
      AND primary_usage IS NOT NULL AND brand IS NOT NULL AND needs_replacement IN (0, 1)
),
cells AS (
    SELECT column_name, CASE WHEN isfinite(raw) THEN raw END AS v
    FROM (
        SELECT unnest(['hours_used_per_day', 'cost', 'user_age', 'primary_usage',
                       'brand', 'computer_age_months']) AS column_name,
               unnest([hours_used_per_day, cost, user_age, primary_usage,
                       brand, computer_age_months]::DOUBLE[]) AS raw
        FROM trainable
    )
),
scaler AS (
    SELECT column_name, avg(v) AS mean, if(min(v) = max(v), 1, stddev_pop(v)) AS scale FROM cells GROUP BY ALL
),
sent AS (
    SELECT prediction_id, column_name, CASE WHEN isfinite(raw) THEN raw END AS v
    FROM (
        SELECT prediction_id,
               unnest(['hours_used_per_day', 'cost', 'user_age', 'primary_usage',
                       'brand', 'computer_age_months']) AS column_name,
               unnest([hours_used_per_day, cost, user_age, primary_usage,
                       brand, computer_age_months]::DOUBLE[]) AS raw
        FROM served_predictions
    )
)
SELECT prediction_id,
       max((v - mean) / scale) FILTER (column_name = 'hours_used_per_day') AS hours_used_per_day,
       max((v - mean) / scale) FILTER (column_name = 'cost') AS cost,
       max((v - mean) / scale) FILTER (column_name = 'user_age') AS user_age,
       max((v - mean) / scale) FILTER (column_name = 'primary_usage') AS primary_usage,
       max((v - mean) / scale) FILTER (column_name = 'brand') AS brand,
       max((v - mean) / scale) FILTER (column_name = 'computer_age_months') AS computer_age_months
FROM sent LEFT JOIN scaler USING (column_name)
GROUP BY prediction_id
