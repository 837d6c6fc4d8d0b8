WITH cells AS (
    SELECT column_name, CASE WHEN isfinite(raw) THEN raw END AS v
    FROM (
        SELECT unnest(['hours_used_per_day', 'cost', 'user_age', 'computer_age_months']) AS column_name,
               unnest([hours_used_per_day, cost, user_age, computer_age_months]::DOUBLE[]) AS raw
        FROM computers
    )
),
spans AS (
    SELECT column_name, min(v) AS lo, max(v) AS hi, count(v) AS total FROM cells GROUP BY ALL HAVING total > 0
),
counts AS (
    SELECT column_name, if(hi = lo, 0, least(19, floor(20 * (v - lo) / (hi - lo)))) AS bin, count(*) AS n
    FROM cells JOIN spans USING (column_name)
    WHERE v IS NOT NULL
    GROUP BY ALL
)
SELECT column_name, bin::INT AS bin, lo + bin * (hi - lo) / 20 AS bin_low, lo + (bin + 1) * (hi - lo) / 20 AS bin_high,
       coalesce(n, 0) AS n, coalesce(n, 0) / total AS share
FROM (SELECT *, unnest(range(20)) AS bin FROM spans) LEFT JOIN counts USING (column_name, bin)
