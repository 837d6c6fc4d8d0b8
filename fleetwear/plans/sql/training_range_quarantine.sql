SELECT computer_id,
       concat_ws(
           ',',
           if(hours_used_per_day BETWEEN 1 AND 24, NULL, 'hours_used_per_day'),
           if(cost BETWEEN 5000 AND 50000, NULL, 'cost'),
           if(user_age BETWEEN 8 AND 65, NULL, 'user_age'),
           if(primary_usage BETWEEN 1 AND 4, NULL, 'primary_usage'),
           if(brand BETWEEN 1 AND 5, NULL, 'brand'),
           if(computer_age_months BETWEEN 1 AND 60, NULL, 'computer_age_months'),
           if(needs_replacement IN (0, 1), NULL, 'needs_replacement')
       ) AS strict_failures,
       concat_ws(
           ',',
           if(hours_used_per_day BETWEEN 0 AND 24, NULL, 'hours_used_per_day'),
           if(cost >= 0 AND isfinite(cost), NULL, 'cost'),
           if(user_age BETWEEN 0 AND 120, NULL, 'user_age'),
           if(primary_usage IN (1, 2, 3, 4), NULL, 'primary_usage'),
           if(brand IN (1, 2, 3, 4, 5), NULL, 'brand'),
           if(computer_age_months >= 0 AND isfinite(computer_age_months), NULL, 'computer_age_months')
       ) AS serving_failures,
       if(strict_failures = '', 'clean', 'quarantine') AS destination
FROM computers
