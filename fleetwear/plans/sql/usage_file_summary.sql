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
),
files AS (
    SELECT delivery_id, file_kind, count(line_no) AS num_lines, count(*) FILTER (ok) AS num_rows,
           count(*) FILTER (ok AND try_cast(f[4] AS INT) = 1) AS num_positives,
           num_positives / nullif(count(*) FILTER (ok AND try_cast(f[4] AS INT) IN (0, 1)), 0) AS positive_rate
    FROM (SELECT DISTINCT delivery_id, file_kind FROM usage_file_lines) LEFT JOIN checked USING (delivery_id, file_kind)
    GROUP BY delivery_id, file_kind
)
SELECT f.*, if(f.file_kind = 'augmented', f.num_rows - o.num_rows, NULL) AS synthetic_rows
FROM files f LEFT JOIN files o ON o.delivery_id = f.delivery_id AND o.file_kind = 'original'
