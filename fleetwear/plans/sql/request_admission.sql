WITH shaped AS (
    SELECT *, CASE
        WHEN endpoint NOT IN ('/predict', '/predict/batch') THEN 'not_scoring'
        WHEN NOT coalesce(json_valid(request_body), false) THEN 'bad_json'
        WHEN json_type(request_body) <> if(endpoint = '/predict', 'OBJECT', 'ARRAY') THEN 'wrong_shape'
    END AS fault
    FROM (SELECT DISTINCT * FROM score_requests)
),
items AS (
    SELECT request_id, (generate_subscripts(items, 1) - 1)::INT AS record_index, unnest(items) AS item
    FROM (
        SELECT request_id, CASE WHEN fault IS NULL THEN
            json_extract(if(endpoint = '/predict', '[' || request_body || ']', request_body), '$[*]')
        END AS items
        FROM shaped
    )
),
numbers AS (
    SELECT request_id, record_index,
           try_cast(fields ->> 'hours_used_per_day' AS DOUBLE) AS hours_used_per_day,
           try_cast(fields ->> 'cost' AS DOUBLE) AS cost,
           try_cast(fields ->> 'user_age' AS DOUBLE) AS user_age,
           try_cast(fields ->> 'primary_usage' AS DOUBLE) AS primary_usage,
           try_cast(fields ->> 'brand' AS DOUBLE) AS brand,
           try_cast(fields ->> 'computer_age_months' AS DOUBLE) AS computer_age_months
    FROM (SELECT *, if(json_type(item) = 'OBJECT', item, NULL) AS fields FROM items)
),
records AS (
    SELECT *, concat_ws(
        ',',
        if(hours_used_per_day BETWEEN 0 AND 24, NULL, 'hours_used_per_day'),
        if(cost >= 0 AND isfinite(cost), NULL, 'cost'),
        if(user_age BETWEEN 0 AND 120, NULL, 'user_age'),
        if(primary_usage IN (1, 2, 3, 4), NULL, 'primary_usage'),
        if(brand IN (1, 2, 3, 4, 5), NULL, 'brand'),
        if(computer_age_months >= 0 AND isfinite(computer_age_months), NULL, 'computer_age_months')
    ) AS failed_fields
    FROM numbers
),
admissions AS (
    SELECT request_id, received_at, endpoint,
           coalesce(fault, if(count(*) FILTER (failed_fields <> '') > 0, 'invalid_record', 'accepted')) AS outcome,
           if(fault IS NULL, count(record_index), NULL)::INT AS n_records,
           if(fault IS NULL, count(*) FILTER (failed_fields <> ''), NULL)::INT AS n_invalid
    FROM shaped LEFT JOIN records USING (request_id)
    GROUP BY request_id, received_at, endpoint, fault
)
SELECT request_id, outcome, n_records, n_invalid FROM admissions
