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
SELECT run_id, count(*) AS n,
       count(*) FILTER (y = 1 AND p >= 0.5) AS tp, count(*) FILTER (y = 0 AND p >= 0.5) AS fp,
       count(*) FILTER (y = 1 AND p < 0.5) AS fn, count(*) FILTER (y = 0 AND p < 0.5) AS tn,
       (tp + tn) / n AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       avg(positives_from - positives_level / 2) FILTER (y = 0) / nullif(sum(y), 0) AS roc_auc,
       avg(-ln(greatest(if(y = 1, p, 1 - p), 1e-15))) AS log_loss
FROM ranked
GROUP BY run_id
