WITH baseline AS (
    SELECT cohort, hours_used_per_day, cost, user_age, computer_age_months
    FROM computers
    WHERE cohort = 'reference' AND hours_used_per_day BETWEEN 1 AND 24 AND cost BETWEEN 5000 AND 50000
      AND user_age BETWEEN 8 AND 65 AND computer_age_months BETWEEN 1 AND 60
),
samples AS (
    SELECT * FROM baseline
    UNION ALL
    SELECT 'current', least(24, hours_used_per_day + 2.15), greatest(5000, cost - 3289), user_age, computer_age_months
    FROM baseline
),
cells AS (
    SELECT cohort, column_name, CASE WHEN isfinite(raw) THEN raw END AS v
    FROM (
        SELECT cohort,
               unnest(['hours_used_per_day', 'cost', 'user_age', 'computer_age_months']) AS column_name,
               unnest([hours_used_per_day, cost, user_age, computer_age_months]::DOUBLE[]) AS raw
        FROM samples
    )
),
steps AS (
    SELECT column_name, v, lead(v) OVER up - v AS width,
           abs(sum(r) OVER up / nullif(sum(r) OVER whole, 0) - sum(c) OVER up / nullif(sum(c) OVER whole, 0)) AS gap
    FROM (
        SELECT column_name, v, count(*) FILTER (cohort = 'reference') AS r, count(*) FILTER (cohort = 'current') AS c
        FROM cells
        WHERE v IS NOT NULL
        GROUP BY ALL
    )
    WINDOW whole AS (PARTITION BY column_name), up AS (PARTITION BY column_name ORDER BY v)
),
gaps AS (
    SELECT column_name, max(gap) AS statistic FROM steps GROUP BY ALL
),
shifts AS (
    SELECT column_name, count(*) // 2 AS n, column_name IN ('hours_used_per_day', 'cost') AS injected,
           if(injected, avg(v) FILTER (cohort = 'current') - avg(v) FILTER (cohort = 'reference'), 0) AS realised_shift
    FROM cells
    GROUP BY column_name
)
SELECT *, statistic > 1.358 * sqrt(2 / n) AS detected, detected = injected AS passed
FROM shifts JOIN gaps USING (column_name)
