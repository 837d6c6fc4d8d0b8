WITH served AS (
    SELECT DISTINCT * FROM served_predictions
),
windows AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, requested_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM served
),
cells AS (
    SELECT window_start, column_name, CASE WHEN isfinite(raw) THEN raw END AS v
    FROM (
        SELECT window_start,
               unnest(['hours_used_per_day', 'cost', 'user_age', 'primary_usage',
                       'brand', 'computer_age_months']) AS column_name,
               unnest([hours_used_per_day, cost, user_age, primary_usage,
                       brand, computer_age_months]::DOUBLE[]) AS raw
        FROM windows
    )
),
ranges(column_name, lo, hi) AS (
    VALUES ('hours_used_per_day', 0, 24), ('cost', 0, NULL), ('user_age', 0, 120),
           ('primary_usage', 1, 4), ('brand', 1, 5), ('computer_age_months', 0, NULL)
)
SELECT window_start, column_name, count(*) AS n, count(*) - count(v) AS missing, missing / n AS missing_rate,
       count(*) FILTER (v < lo OR v > hi) AS out_of_range
FROM cells JOIN ranges USING (column_name)
GROUP BY window_start, column_name
