WITH split_lines AS (
    SELECT *, list_transform(
        string_split(line_text, ','),
        lambda field: regexp_replace(regexp_replace(field, '^\s+|\s+$', '', 'g'), '^"(.*)"$', '\1')
    ) AS f
    FROM usage_file_lines
    WHERE line_no > 1 AND regexp_matches(line_text, '\S')
),
checked AS (
    SELECT *, len(f) = 7 AND list_bool_and(list_transform(f, lambda field, place: field = '' OR CASE
        WHEN place BETWEEN 4 AND 6 THEN regexp_full_match(field, '[+-]?\d{1,9}')
        ELSE regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND coalesce(isfinite(try_cast(field AS DOUBLE)), false)
    END)) AS ok
    FROM split_lines
)
SELECT delivery_id, file_kind, line_no, if(ok, 'ok', 'malformed') AS status,
       if(ok, try_cast(f[1] AS DOUBLE), NULL) AS hours_used_per_day,
       if(ok, try_cast(f[2] AS DOUBLE), NULL) AS cost,
       if(ok, try_cast(f[3] AS DOUBLE), NULL) AS user_age,
       if(ok, try_cast(f[4] AS INT), NULL) AS needs_replacement,
       if(ok, try_cast(f[5] AS INT), NULL) AS primary_usage,
       if(ok, try_cast(f[6] AS INT), NULL) AS brand,
       if(ok, try_cast(f[7] AS DOUBLE), NULL) AS computer_age_months
FROM checked
