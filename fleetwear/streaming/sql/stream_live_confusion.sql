WITH served AS (
    SELECT DISTINCT * FROM served_predictions WHERE probability BETWEEN 0 AND 1
),
pairs AS (
    SELECT requested_at::DATE AS request_date, probability AS p, needs_replacement AS y
    FROM served JOIN (SELECT DISTINCT * FROM label_reports WHERE needs_replacement IN (0, 1)) USING (computer_id)
    WHERE observed_at BETWEEN requested_at AND requested_at + INTERVAL 7 DAY
)
SELECT request_date,
       count(*) FILTER (y = 1 AND p >= 0.5) AS tp, count(*) FILTER (y = 0 AND p >= 0.5) AS fp,
       count(*) FILTER (y = 1 AND p < 0.5) AS fn, count(*) FILTER (y = 0 AND p < 0.5) AS tn,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM pairs
GROUP BY request_date
