WITH cells AS (
    SELECT column_name, CASE WHEN isfinite(raw) THEN raw END AS v
    FROM (
        SELECT unnest(['hours_used_per_day', 'cost', 'user_age', 'primary_usage',
                       'brand', 'computer_age_months', 'needs_replacement']) AS column_name,
               unnest([hours_used_per_day, cost, user_age, primary_usage,
                       brand, computer_age_months, needs_replacement]::DOUBLE[]) AS raw
        FROM computers
    )
),
tops AS (
    SELECT column_name, v AS top_value, count(*) AS top_count
    FROM cells
    WHERE v IS NOT NULL
    GROUP BY column_name, v
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, v) = 1
),
kinds AS (
    SELECT *, if(column_name IN ('primary_usage', 'brand', 'needs_replacement'), 'categorical', 'numeric') AS kind,
           if(kind = 'numeric', v, NULL) AS x
    FROM cells
)
SELECT column_name, kind, count(v) AS present_count, count(*) - count(v) AS missing_count,
       missing_count / count(*) AS missing_rate, count(DISTINCT v) AS distinct_count,
       min(v) AS min_value, max(v) AS max_value, min(top_value) AS top_value, coalesce(min(top_count), 0) AS top_count,
       avg(x) AS mean, stddev_samp(x) AS std,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75
FROM kinds LEFT JOIN tops USING (column_name)
GROUP BY column_name, kind
