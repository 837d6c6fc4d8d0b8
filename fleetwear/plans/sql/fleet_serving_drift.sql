WITH served AS (
    SELECT DISTINCT * FROM served_predictions
),
samples AS (
    SELECT false AS is_served, fleet_id, hours_used_per_day, cost, user_age, computer_age_months FROM computers
    UNION ALL
    SELECT true, fleet_id, hours_used_per_day, cost, user_age, computer_age_months FROM served
),
cells AS (
    SELECT is_served, fleet_id, column_name, CASE WHEN isfinite(raw) THEN raw END AS v
    FROM (
        SELECT is_served, fleet_id,
               unnest(['hours_used_per_day', 'cost', 'user_age', 'computer_age_months']) AS column_name,
               unnest([hours_used_per_day, cost, user_age, computer_age_months]::DOUBLE[]) AS raw
        FROM samples
    )
),
steps AS (
    SELECT fleet_id, column_name, v, lead(v) OVER up - v AS width,
           abs(sum(r) OVER up / nullif(sum(r) OVER whole, 0) - sum(c) OVER up / nullif(sum(c) OVER whole, 0)) AS gap
    FROM (
        SELECT fleet_id, column_name, v, count(*) FILTER (NOT is_served) AS r, count(*) FILTER (is_served) AS c
        FROM cells
        WHERE v IS NOT NULL
        GROUP BY ALL
    )
    WINDOW whole AS (PARTITION BY fleet_id, column_name), up AS (PARTITION BY fleet_id, column_name ORDER BY v)
),
areas AS (
    SELECT fleet_id, column_name, sum(gap * coalesce(width, 0)) AS distance FROM steps GROUP BY ALL
)
SELECT fleet_id, column_name, count(v) FILTER (NOT is_served) AS n_training, count(v) FILTER (is_served) AS n_serving,
       distance, distance / greatest(0.001, stddev_pop(v) FILTER (NOT is_served)) AS score, score >= 0.1 AS drifted
FROM cells JOIN areas USING (fleet_id, column_name)
GROUP BY fleet_id, column_name, distance
HAVING n_training > 0 AND n_serving > 0
