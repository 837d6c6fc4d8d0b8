WITH served AS (
    SELECT DISTINCT * FROM served_predictions WHERE probability BETWEEN 0 AND 1
)
SELECT prediction_id, if(probability >= 0.5, 'Replacement Recommended', 'No Replacement Needed') AS verdict,
       printf('%.1f', abs(probability) * 100) || '%' AS probability_text,
       CASE WHEN list_bool_and(list_transform(
           [hours_used_per_day, cost, user_age, computer_age_months], lambda v: coalesce(isfinite(v) AND v >= 0, false)
       )) THEN format(
           '{:.1f}h/day · ${:,} · {:d}yo · {:d} months old', abs(hours_used_per_day),
           round_even(cost, 0)::BIGINT, round_even(user_age, 0)::BIGINT, round_even(computer_age_months, 0)::BIGINT
       ) END AS inputs_text
FROM served
