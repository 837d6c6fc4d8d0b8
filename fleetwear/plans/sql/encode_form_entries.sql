SELECT entry_id, hours_used_per_day, cost, user_age, u.code::INT AS primary_usage, b.code::INT AS brand,
       computer_age_months, u.code IS NOT NULL AND b.code IS NOT NULL AS encoded
FROM form_entries
LEFT JOIN category_labels u ON u.feature = 'primary_usage' AND u.label_text = primary_usage_label
LEFT JOIN category_labels b ON b.feature = 'brand' AND b.label_text = brand_label
