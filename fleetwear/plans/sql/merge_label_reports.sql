WITH newest AS (
    SELECT *
    FROM label_reports
    WHERE needs_replacement IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY computer_id ORDER BY observed_at DESC, report_id DESC) = 1
),
decided AS (
    SELECT computer_id, cohort, c.needs_replacement AS own, r.needs_replacement AS reported,
           recorded_at, observed_at, report_id,
           CASE WHEN cohort IS NULL THEN 'inserted' WHEN observed_at >= recorded_at THEN 'updated' ELSE 'kept' END
               AS action
    FROM computers c FULL JOIN newest r USING (computer_id)
)
SELECT computer_id, cohort, if(action = 'kept', own, reported) AS needs_replacement,
       if(action = 'kept', recorded_at, observed_at) AS labelled_at,
       if(action = 'kept', NULL, report_id) AS report_id, action
FROM decided
