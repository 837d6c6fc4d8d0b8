SELECT fleet_id, count(*) AS n, count(*) FILTER (needs_replacement = 0) AS negatives,
       count(*) FILTER (needs_replacement = 1) AS positives,
       n / nullif(2 * negatives, 0) AS weight_negative, n / nullif(2 * positives, 0) AS weight_positive,
       negatives / nullif(positives, 0) AS imbalance_ratio
FROM computers
WHERE needs_replacement IN (0, 1)
GROUP BY fleet_id
