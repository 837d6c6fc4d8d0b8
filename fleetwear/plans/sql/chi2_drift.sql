WITH cells AS (
    SELECT cohort, column_name, CASE WHEN isfinite(raw) THEN raw END AS v
    FROM (
        SELECT cohort,
               unnest(['primary_usage', 'brand', 'needs_replacement']) AS column_name,
               unnest([primary_usage, brand, needs_replacement]::DOUBLE[]) AS raw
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
expectations AS (
    SELECT *, r / sum(r) OVER whole * nullif(sum(c) OVER whole, 0) AS expected
    FROM codes
    WHERE r > 0
    WINDOW whole AS (PARTITION BY column_name)
),
tested AS (
    SELECT column_name, n_reference, coalesce(sum(c), 0)::BIGINT AS n_current,
           (sizes.n_current - coalesce(sum(c), 0))::BIGINT AS n_unseen,
           if(count(r) > 1, sum(pow(c - expected, 2) / expected), NULL) AS statistic,
           greatest(count(r) - 1, 0)::INT AS dof
    FROM sizes LEFT JOIN expectations USING (column_name)
    GROUP BY column_name, n_reference, sizes.n_current
),
tails AS (
    -- One minus the series of the regularised lower incomplete gamma function.
    SELECT *, CASE WHEN statistic = 0 THEN 1 WHEN statistic > 1000 + 2 * dof THEN 0 ELSE 1 - list_sum(list_transform(
        range(3000), lambda k: exp((dof / 2 + k) * ln(statistic / 2) - statistic / 2 - lgamma(dof / 2 + k + 1))
    )) END AS tail
    FROM tested
)
SELECT * EXCLUDE (tail), CASE WHEN tail < 1e-12 THEN 0 ELSE tail END AS p_value, coalesce(tail < 0.05, false) AS drifted
FROM tails
