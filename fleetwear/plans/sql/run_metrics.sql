WITH scores AS (
    SELECT DISTINCT run_id, computer_id, needs_replacement AS y, probability AS p
    FROM holdout_scores
    WHERE needs_replacement IN (0, 1) AND probability BETWEEN 0 AND 1
),
ranked AS (
    SELECT *, sum(y) OVER (PARTITION BY run_id ORDER BY p DESC) AS positives_from,
           count(y) OVER (PARTITION BY run_id ORDER BY p DESC) AS rows_from,
           sum(y) OVER (PARTITION BY run_id, p) AS positives_level
    FROM scores
)
SELECT run_id, count(*) AS n, sum(y)::BIGINT AS positives,
       avg(positives_from - positives_level / 2) FILTER (y = 0) / nullif(sum(y), 0) AS roc_auc,
       avg(positives_from / rows_from) FILTER (y = 1) AS avg_precision, avg_precision / avg(y) AS lift,
       coalesce(2 * count(*) FILTER (y = 1 AND p >= 0.5) / nullif(sum(y) + count(y) FILTER (p >= 0.5), 0), 0) AS f1
FROM ranked
GROUP BY run_id
