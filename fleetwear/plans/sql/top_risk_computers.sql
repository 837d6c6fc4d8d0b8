WITH served AS (
    SELECT DISTINCT * FROM served_predictions WHERE probability BETWEEN 0 AND 1
),
latest AS (
    SELECT *
    FROM served
    WHERE computer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fleet_id, computer_id ORDER BY requested_at DESC, prediction_id DESC) = 1
)
SELECT fleet_id, (row_number() OVER (PARTITION BY fleet_id ORDER BY probability DESC, computer_id))::INT AS risk_rank,
       computer_id, prediction_id, probability
FROM latest
QUALIFY risk_rank <= 10
