WITH records AS (
    SELECT *, row_number() OVER (PARTITION BY delivery_id, file_kind ORDER BY line_no) AS record_no,
           count(*) FILTER (file_kind = 'original') OVER (PARTITION BY delivery_id) AS originals
    FROM usage_file_lines
    WHERE line_no > 1 AND regexp_matches(line_text, '\S')
)
SELECT delivery_id, record_no, if(file_kind = 'original', 'reference', 'current') AS cohort, line_no, line_text
FROM records
WHERE (file_kind = 'original' OR file_kind = 'augmented' AND record_no > originals)
  AND delivery_id IN (SELECT delivery_id FROM usage_file_lines WHERE file_kind = 'original')
  AND delivery_id IN (SELECT delivery_id FROM usage_file_lines WHERE file_kind = 'augmented')
