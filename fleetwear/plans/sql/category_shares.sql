WITH cells AS (
    SELECT needs_replacement, column_name, CASE WHEN isfinite(raw) THEN raw END AS v
    FROM (
        SELECT needs_replacement,
               unnest(['primary_usage', 'brand', 'needs_replacement']) AS column_name,
               unnest([primary_usage, brand, needs_replacement]::DOUBLE[]) AS raw
        FROM computers
    )
)
SELECT column_name, v::INT AS code, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
       avg(needs_replacement) FILTER (needs_replacement IN (0, 1)) AS positive_rate
FROM cells
WHERE v IS NOT NULL
GROUP BY column_name, v
