SELECT computer_id, primary_usage, u.label_text AS primary_usage_label, brand, b.label_text AS brand_label,
       (primary_usage IS NOT NULL AND u.code IS NULL) OR (brand IS NOT NULL AND b.code IS NULL) AS has_unknown_code
FROM computers
LEFT JOIN category_labels u ON u.feature = 'primary_usage' AND u.code = primary_usage
LEFT JOIN category_labels b ON b.feature = 'brand' AND b.code = brand
