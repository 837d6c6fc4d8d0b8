SELECT CASE grouping(cohort, fleet_id) WHEN 0 THEN 'fleet' WHEN 1 THEN 'cohort' ELSE 'all' END AS level,
       cohort, fleet_id, count(*) AS num_rows, count(*) FILTER (needs_replacement IN (0, 1)) AS num_labelled,
       count(*) FILTER (needs_replacement = 1) AS num_positives, count(*) FILTER (cohort = 'current') AS current_rows,
       num_positives / nullif(num_labelled, 0) AS positive_rate
FROM computers
GROUP BY ROLLUP (cohort, fleet_id)
