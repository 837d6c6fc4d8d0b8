WITH trainable AS (
    SELECT *
    FROM computers
    WHERE isfinite(hours_used_per_day) AND isfinite(cost) AND isfinite(user_age) AND isfinite(computer_age_months)
      AND primary_usage IS NOT NULL AND brand IS NOT NULL AND needs_replacement IN (0, 1)
),
scaled AS (
    SELECT *,
           coalesce(nullif(stddev_pop(hours_used_per_day) OVER (), 0), 1) AS hours_used_per_day_scale,
           coalesce(nullif(stddev_pop(cost) OVER (), 0), 1) AS cost_scale,
           coalesce(nullif(stddev_pop(user_age) OVER (), 0), 1) AS user_age_scale,
           coalesce(nullif(stddev_pop(primary_usage) OVER (), 0), 1) AS primary_usage_scale,
           coalesce(nullif(stddev_pop(brand) OVER (), 0), 1) AS brand_scale,
           coalesce(nullif(stddev_pop(computer_age_months) OVER (), 0), 1) AS computer_age_months_scale
    FROM trainable
),
minority AS (
    SELECT *
    FROM scaled
    WHERE needs_replacement = (SELECT (2 * sum(needs_replacement) <= count(*))::INT FROM trainable)
),
pairs AS (
    -- The definition by brute force, which is only fit for test data.
    SELECT a.computer_id, b.computer_id AS neighbour_id, sqrt(
        pow((a.hours_used_per_day - b.hours_used_per_day) / a.hours_used_per_day_scale, 2)
        + pow((a.cost - b.cost) / a.cost_scale, 2)
        + pow((a.user_age - b.user_age) / a.user_age_scale, 2)
        + pow((a.primary_usage - b.primary_usage) / a.primary_usage_scale, 2)
        + pow((a.brand - b.brand) / a.brand_scale, 2)
        + pow((a.computer_age_months - b.computer_age_months) / a.computer_age_months_scale, 2)
    ) AS distance
    FROM minority a JOIN minority b ON a.computer_id <> b.computer_id
)
SELECT computer_id,
       (row_number() OVER (PARTITION BY computer_id ORDER BY distance, neighbour_id))::INT AS neighbour_rank,
       neighbour_id, distance
FROM pairs
QUALIFY neighbour_rank <= 5
