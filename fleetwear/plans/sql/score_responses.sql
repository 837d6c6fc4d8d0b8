WITH served AS (
    SELECT DISTINCT * FROM served_predictions WHERE probability BETWEEN 0 AND 1
),
versioned AS (
    SELECT s.*, v.registry_version, v.model_name
    FROM served s LEFT JOIN model_versions v ON v.fleet_id = s.fleet_id AND v.registered_at <= s.requested_at
    QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY registry_version DESC) = 1
)
SELECT prediction_id, probability >= 0.5 AS needs_replacement, printf('%.4f', probability)::DOUBLE AS probability,
       model_name || ' v' || registry_version AS model_version
FROM versioned
