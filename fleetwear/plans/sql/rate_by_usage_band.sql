WITH factors AS (
    SELECT *,
           CASE WHEN NOT isfinite(hours_used_per_day) THEN NULL WHEN hours_used_per_day < 12 THEN 0.002e0
                WHEN hours_used_per_day < 16 THEN 0.07e0 WHEN hours_used_per_day >= 16 THEN 0.11e0 END AS base_rate,
           CASE WHEN isfinite(cost) THEN 2 - 1.8 * (cost - 5000) / 45000 END AS cost_factor,
           CASE WHEN isfinite(user_age) THEN 1 + 0.01 * greatest(0, user_age - 40) END AS age_factor
    FROM computers
)
SELECT cohort,
       CASE WHEN hours_used_per_day < 12 THEN 'under_12' WHEN hours_used_per_day < 16 THEN '12_to_16'
            ELSE '16_plus' END AS band,
       count(*) AS n, sum(needs_replacement)::BIGINT AS positives, avg(needs_replacement) AS observed_rate,
       avg(least(0.85, greatest(0, base_rate * cost_factor * age_factor))) AS expected_rate
FROM factors
WHERE base_rate * cost_factor * age_factor IS NOT NULL AND needs_replacement IN (0, 1)
GROUP BY ALL
