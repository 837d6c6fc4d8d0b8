WITH cells AS (
    SELECT cohort, column_name, CASE WHEN isfinite(raw) THEN raw END AS v
    FROM (
        SELECT cohort,
               unnest(['hours_used_per_day', 'cost', 'user_age', 'computer_age_months']) AS column_name,
               unnest([hours_used_per_day, cost, user_age, computer_age_months]::DOUBLE[]) AS raw
        FROM computers
    )
),
sizes AS (
    SELECT column_name, count(v) FILTER (cohort = 'reference') AS n_reference,
           count(v) FILTER (cohort = 'current') AS n_current
    FROM cells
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
gaps AS (
    SELECT column_name, max(gap) AS statistic FROM steps GROUP BY ALL
),
tails AS (
    SELECT * EXCLUDE (scaled), if(scaled < 0.2, 1, 2 * list_sum(list_transform(
        range(1, 200), lambda k: pow(-1, k - 1) * exp(-2 * k * k * scaled * scaled)
    ))) AS tail
    FROM (
        SELECT *, statistic * sqrt(n_reference * n_current / (n_reference + n_current)) AS scaled
        FROM sizes LEFT JOIN gaps USING (column_name)
    )
)
SELECT * EXCLUDE (tail), CASE WHEN tail < 1e-12 THEN 0 ELSE tail END AS p_value, coalesce(tail < 0.05, false) AS drifted
FROM tails
