WITH folds AS (
    SELECT DISTINCT run_id, computer_id FROM holdout_scores
),
complete AS (
    SELECT *
    FROM computers
    WHERE isfinite(hours_used_per_day) AND isfinite(cost) AND isfinite(user_age) AND isfinite(computer_age_months)
      AND primary_usage IS NOT NULL AND brand IS NOT NULL
),
leaks AS (
    SELECT DISTINCT f.run_id, f.computer_id, true AS leaked
    FROM folds f
    JOIN complete own USING (computer_id)
    JOIN complete twin USING (hours_used_per_day, cost, user_age, primary_usage, brand, computer_age_months)
    WHERE NOT EXISTS (SELECT 1 FROM folds g WHERE g.run_id = f.run_id AND g.computer_id = twin.computer_id)
)
SELECT run_id, count(*) AS test_rows, count(*) - count(cohort) AS unknown_rows, count(leaked) AS leaked_rows,
       leaked_rows / test_rows AS leaked_share, leaked_rows = 0 AS is_clean
FROM folds LEFT JOIN leaks USING (run_id, computer_id) LEFT JOIN computers USING (computer_id)
GROUP BY run_id
