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
ranges(column_name, lo, hi) AS (
    VALUES ('hours_used_per_day', 1, 24), ('cost', 5000, 50000), ('user_age', 8, 65), ('computer_age_months', 1, 60)
),
shares AS (
    SELECT cohort, column_name, bin,
           (count(v) + 0.5) / (sum(count(v)) OVER (PARTITION BY cohort, column_name) + 5) AS share
    FROM (SELECT DISTINCT cohort, column_name, unnest(range(10)) AS bin FROM cells WHERE v IS NOT NULL)
    LEFT JOIN (
        SELECT *, len([k FOR k IN range(1, 10) IF v >= (lo * (10 - k) + hi * k) / 10])::INT AS bin
        FROM cells JOIN ranges USING (column_name)
    ) USING (cohort, column_name, bin)
    GROUP BY cohort, column_name, bin
),
pairs AS (
    SELECT column_name, cur.share AS c, ref.share AS r, (c + r) / 2 AS m
    FROM shares cur JOIN shares ref USING (column_name, bin)
    WHERE cur.cohort = 'current' AND ref.cohort = 'reference'
)
SELECT column_name, n_reference, n_current, sum(c * ln(c / r)) AS kl, sum((c - r) * ln(c / r)) AS psi,
       sqrt(abs(sum(c * ln(c / m) + r * ln(r / m)) / 2)) AS js_distance
FROM sizes LEFT JOIN pairs USING (column_name)
GROUP BY ALL
