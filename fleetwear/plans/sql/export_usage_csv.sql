SELECT cohort, hours_used_per_day, cost, user_age, needs_replacement, primary_usage, brand, computer_age_months
FROM computers
