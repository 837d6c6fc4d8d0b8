WITH served AS (
    SELECT DISTINCT *, requested_at::DATE AS request_date FROM served_predictions
),
cells AS (
    SELECT column_name, CASE WHEN isfinite(raw) THEN raw END AS v
    FROM (
        SELECT unnest(['hours_used_per_day', 'cost', 'user_age', 'computer_age_months']) AS column_name,
               unnest([hours_used_per_day, cost, user_age, computer_age_months]::DOUBLE[]) AS raw
        FROM computers
    )
),
sent AS (
    SELECT request_date, column_name, CASE WHEN isfinite(raw) THEN raw END AS v
    FROM (
        SELECT request_date,
               unnest(['hours_used_per_day', 'cost', 'user_age', 'computer_age_months']) AS column_name,
               unnest([hours_used_per_day, cost, user_age, computer_age_months]::DOUBLE[]) AS raw
        FROM served
    )
),
ranges(column_name, lo, hi) AS (
    VALUES ('hours_used_per_day', 1, 24), ('cost', 5000, 50000), ('user_age', 8, 65), ('computer_age_months', 1, 60)
),
baseline AS (
    SELECT column_name, bin, (count(v) + 0.5) / (sum(count(v)) OVER (PARTITION BY column_name) + 5) AS share
    FROM (SELECT DISTINCT column_name, unnest(range(10)) AS bin FROM cells WHERE v IS NOT NULL)
    LEFT JOIN (
        SELECT *, len([k FOR k IN range(1, 10) IF v >= (lo * (10 - k) + hi * k) / 10])::INT AS bin
        FROM cells JOIN ranges USING (column_name)
    ) USING (column_name, bin)
    GROUP BY column_name, bin
),
daily AS (
    SELECT request_date, column_name, bin,
           (count(v) + 0.5) / (sum(count(v)) OVER (PARTITION BY request_date, column_name) + 5) AS share
    FROM (SELECT DISTINCT request_date, column_name, unnest(range(10)) AS bin FROM sent WHERE v IS NOT NULL)
    LEFT JOIN (
        SELECT *, len([k FOR k IN range(1, 10) IF v >= (lo * (10 - k) + hi * k) / 10])::INT AS bin
        FROM sent JOIN ranges USING (column_name)
    ) USING (request_date, column_name, bin)
    GROUP BY request_date, column_name, bin
),
stability AS (
    SELECT request_date, column_name, sum((d.share - b.share) * ln(d.share / b.share)) AS psi
    FROM daily d JOIN baseline b USING (column_name, bin)
    GROUP BY ALL
)
SELECT request_date, column_name, count(v) AS n, avg(v) AS mean, psi, psi >= 0.1 AS alert
FROM sent JOIN stability USING (request_date, column_name)
GROUP BY request_date, column_name, psi
