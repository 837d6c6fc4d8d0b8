WITH scores AS (
    SELECT DISTINCT run_id, computer_id, needs_replacement AS y, probability AS p
    FROM holdout_scores
    WHERE needs_replacement IN (0, 1) AND probability BETWEEN 0 AND 1
),
points AS (
    SELECT run_id, p AS threshold, pos, (sum(pos) OVER down)::BIGINT AS tp, (sum(neg) OVER down)::BIGINT AS fp,
           nullif(sum(pos) OVER whole, 0) AS positives, nullif(sum(neg) OVER whole, 0) AS negatives
    FROM (SELECT run_id, p, sum(y) AS pos, sum(1 - y) AS neg FROM scores GROUP BY ALL)
    WINDOW whole AS (PARTITION BY run_id), down AS (PARTITION BY run_id ORDER BY p DESC)
),
standard AS (
    SELECT run_id,
           coalesce(2 * count(*) FILTER (y = 1 AND p >= 0.5) / nullif(sum(y) + count(y) FILTER (p >= 0.5), 0), 0)
               AS f1_at_half
    FROM scores
    GROUP BY run_id
)
SELECT run_id, threshold, tp / (tp + fp) AS "precision", tp / positives AS recall,
       2 * tp / (tp + fp + positives) AS f1, f1_at_half
FROM points JOIN standard USING (run_id)
WHERE positives > 0
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold DESC) = 1
