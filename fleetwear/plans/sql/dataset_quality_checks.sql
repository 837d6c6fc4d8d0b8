WITH cells AS (
    SELECT computer_id, cohort, column_name, CASE WHEN isfinite(raw) THEN raw END AS v
    FROM (
        SELECT computer_id, cohort,
               unnest(['hours_used_per_day', 'cost', 'user_age', 'primary_usage',
                       'brand', 'computer_age_months', 'needs_replacement']) AS column_name,
               unnest([hours_used_per_day, cost, user_age, primary_usage,
                       brand, computer_age_months, needs_replacement]::DOUBLE[]) AS raw
        FROM computers
    )
),
records AS (
    SELECT cohort, list(v ORDER BY column_name) AS record, 7 - count(v) AS gaps FROM cells GROUP BY cohort, computer_id
),
copies AS (
    SELECT cohort, max(n) AS largest_group
    FROM (SELECT cohort, count(*) AS n FROM records GROUP BY cohort, record)
    GROUP BY ALL
),
variety AS (
    SELECT cohort, count(*) FILTER (n = 1)::INT AS constant_columns, count(*) FILTER (n = 0)::INT AS empty_columns
    FROM (SELECT cohort, count(DISTINCT v) AS n FROM cells GROUP BY cohort, column_name)
    GROUP BY ALL
),
totals AS (
    SELECT cohort, count(*) AS num_rows, sum(gaps)::BIGINT AS missing_cells,
           count(*) FILTER (gaps > 0) AS rows_with_missing,
           count(*) FILTER (gaps = 7) AS empty_rows, count(*) - count(DISTINCT record) AS duplicate_rows
    FROM records
    GROUP BY ALL
)
SELECT * FROM totals JOIN copies USING (cohort) JOIN variety USING (cohort)
