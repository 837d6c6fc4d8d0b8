SELECT run_id, computer_id, hours_used_per_day, cost, user_age, primary_usage, brand, computer_age_months,
       h.needs_replacement, probability,
       CASE WHEN probability BETWEEN 0 AND 1 THEN (probability >= 0.5)::INT END AS predicted,
       CASE WHEN h.needs_replacement IN (0, 1) THEN
           ['tn', 'fn', 'fp', 'tp'][1 + 2 * predicted + h.needs_replacement]
       END AS outcome
FROM (SELECT DISTINCT * FROM holdout_scores) h LEFT JOIN computers USING (computer_id)
