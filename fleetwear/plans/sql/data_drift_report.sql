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
sizes AS (
    SELECT column_name, count(v) FILTER (cohort = 'reference') AS n_reference,
           count(v) FILTER (cohort = 'current') AS n_current
    FROM cells
    GROUP BY ALL
),
codes AS (
    SELECT column_name, v, count(*) FILTER (cohort = 'reference') AS r, count(*) FILTER (cohort = 'current') AS c
    FROM cells
    WHERE v IS NOT NULL AND cohort IN ('reference', 'current')
    GROUP BY ALL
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
areas AS (
    SELECT column_name, sum(gap * coalesce(width, 0)) AS area FROM steps GROUP BY ALL
),
spreads AS (
    SELECT column_name, stddev_pop(v) FILTER (cohort = 'reference') AS deviation FROM cells GROUP BY ALL
),
divergences AS (
    SELECT column_name,
           sum(if(a = 0, 0, a * ln(2 * a / (a + b))) + if(b = 0, 0, b * ln(2 * b / (a + b)))) / 2 AS divergence
    FROM (
        SELECT column_name, r / nullif(n_reference, 0) AS a, c / nullif(n_current, 0) AS b
        FROM codes JOIN sizes USING (column_name)
    )
    GROUP BY ALL
),
scored AS (
    SELECT column_name,
           if(column_name IN ('primary_usage', 'brand', 'needs_replacement'), 'jensen_shannon', 'wasserstein')
               AS method,
           n_reference, n_current,
           if(method = 'wasserstein', area / greatest(0.001, deviation), sqrt(abs(divergence))) AS score,
           coalesce(score >= 0.1, false) AS drifted
    FROM sizes
    JOIN spreads USING (column_name)
    LEFT JOIN areas USING (column_name)
    LEFT JOIN divergences USING (column_name)
)
SELECT *, avg(drifted::INT) OVER () AS drift_share, avg(drifted::INT) OVER () >= 0.5 AS dataset_drift
FROM scored
