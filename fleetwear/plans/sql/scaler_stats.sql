WITH trainable AS (
    SELECT *
    FROM computers
    WHERE isfinite(hours_used_per_day) AND isfinite(cost) AND isfinite(user_age) AND isfinite(computer_age_months)
      AND primary_usage IS NOT NULL AND brand IS NOT NULL AND needs_replacement IN (0, 1)
),
cells AS (
    SELECT fleet_id, column_name, CASE WHEN isfinite(raw) THEN raw END AS v
    FROM (
        SELECT fleet_id,
               unnest(['hours_used_per_day', 'cost', 'user_age', 'primary_usage',
                       'brand', 'computer_age_months']) AS column_name,
               unnest([hours_used_per_day, cost, user_age, primary_usage,
                       brand, computer_age_months]::DOUBLE[]) AS raw
        FROM trainable
    )
)
SELECT fleet_id, column_name,
       (list_position(
           ['hours_used_per_day', 'cost', 'user_age', 'primary_usage', 'brand', 'computer_age_months'], column_name
       ) - 1)::INT AS feature_index,
       count(*) AS n, avg(v) AS mean, if(min(v) = max(v), 1, stddev_pop(v)) AS scale
FROM cells
GROUP BY fleet_id, column_name
