WITH scores AS (
    SELECT DISTINCT run_id, computer_id, needs_replacement AS y, probability AS p
    FROM holdout_scores
    WHERE needs_replacement IN (0, 1) AND probability BETWEEN 0 AND 1
)
SELECT run_id, class_label, count(*) FILTER (y = class_label) AS support,
       count(*) FILTER (guess = class_label) AS predicted, count(*) FILTER (y = class_label AND guess = y) AS correct,
       coalesce(correct / nullif(predicted, 0), 0) AS "precision", coalesce(correct / nullif(support, 0), 0) AS recall,
       coalesce(2 * correct / nullif(support + predicted, 0), 0) AS f1
FROM (SELECT *, (p >= 0.5)::INT AS guess, unnest([0, 1]) AS class_label FROM scores)
GROUP BY run_id, class_label
