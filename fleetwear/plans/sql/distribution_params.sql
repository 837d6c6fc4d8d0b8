WITH cells AS (
    SELECT cohort, column_name, CASE WHEN isfinite(raw) THEN raw END AS v
    FROM (
        SELECT cohort,
               unnest(['hours_used_per_day', 'cost', 'user_age', 'computer_age_months']) AS column_name,
               unnest([hours_used_per_day, cost, user_age, computer_age_months]::DOUBLE[]) AS raw
        FROM computers
    )
),
ranges(column_name, lo, hi) AS (
    VALUES ('hours_used_per_day', 1, 24), ('cost', 5000, 50000), ('user_age', 8, 65), ('computer_age_months', 1, 60)
)
SELECT cohort, column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
       max(v) AS max_value, count(*) FILTER (v = lo) AS at_low, count(*) FILTER (v = hi) AS at_high
FROM cells JOIN ranges USING (column_name)
GROUP BY ALL
