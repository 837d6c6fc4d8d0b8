WITH cells AS (
    SELECT cohort, column_name, CASE WHEN isfinite(raw) THEN raw END AS v
    FROM (
        SELECT cohort,
               unnest(['hours_used_per_day', 'cost', 'user_age', 'primary_usage',
                       'brand', 'computer_age_months', 'needs_replacement']) AS column_name,
               unnest([hours_used_per_day, cost, user_age, primary_usage,
                       brand, computer_age_months, needs_replacement]::DOUBLE[]) AS raw
        FROM computers
    )
),
ranges(column_name, lo, hi) AS (
    VALUES ('hours_used_per_day', 1, 24), ('cost', 5000, 50000), ('user_age', 8, 65), ('computer_age_months', 1, 60)
),
buckets AS (
    SELECT column_name,
           if(lo IS NULL, v::INT, len([k FOR k IN range(1, 10) IF v >= (lo * (10 - k) + hi * k) / 10])::INT) AS bucket,
           count(*) FILTER (cohort = 'reference') AS n_reference, count(*) FILTER (cohort = 'current') AS n_current
    FROM cells LEFT JOIN ranges USING (column_name)
    WHERE v IS NOT NULL AND cohort IN ('reference', 'current')
    GROUP BY ALL
)
SELECT *, n_reference / nullif(sum(n_reference) OVER whole, 0) AS share_reference,
       n_current / nullif(sum(n_current) OVER whole, 0) AS share_current
FROM buckets
WINDOW whole AS (PARTITION BY column_name)
