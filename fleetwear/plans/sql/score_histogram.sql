WITH scores AS (
    SELECT DISTINCT run_id, computer_id, needs_replacement AS y, probability AS p
    FROM holdout_scores
    WHERE needs_replacement IN (0, 1) AND probability BETWEEN 0 AND 1
)
SELECT run_id, bin::INT AS bin, count(*) FILTER (y = 0) AS negatives, count(*) FILTER (y = 1) AS positives,
       avg(p) AS mean_probability, avg(y) AS positive_rate
FROM (SELECT DISTINCT run_id, unnest(range(10)) AS bin FROM scores)
LEFT JOIN (SELECT *, least(9, floor(10 * p)) AS bin FROM scores) USING (run_id, bin)
GROUP BY run_id, bin
