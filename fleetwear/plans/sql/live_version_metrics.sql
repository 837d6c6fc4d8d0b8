WITH served AS (
    SELECT DISTINCT * FROM served_predictions WHERE probability BETWEEN 0 AND 1
),
versioned AS (
    SELECT s.*, v.registry_version, v.model_name
    FROM served s LEFT JOIN model_versions v ON v.fleet_id = s.fleet_id AND v.registered_at <= s.requested_at
    QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY registry_version DESC) = 1
),
with_truth AS (
    SELECT fleet_id, registry_version, probability AS p, r.needs_replacement AS y
    FROM versioned s
    LEFT JOIN (SELECT * FROM label_reports WHERE needs_replacement IN (0, 1)) r
        ON r.computer_id = s.computer_id AND r.observed_at >= s.requested_at
    WHERE registry_version IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY observed_at, report_id DESC) = 1
),
ranked AS (
    SELECT *, sum(y) OVER (PARTITION BY fleet_id, registry_version ORDER BY p DESC) AS positives_from,
           count(y) OVER (PARTITION BY fleet_id, registry_version ORDER BY p DESC) AS rows_from,
           sum(y) OVER (PARTITION BY fleet_id, registry_version, p) AS positives_level
    FROM with_truth
)
SELECT fleet_id, registry_version, count(*) AS n, count(y) AS labelled, count(*) FILTER (y = 1) AS positives,
       avg(positives_from - positives_level / 2) FILTER (y = 0) / nullif(sum(y), 0) AS roc_auc,
       coalesce(2 * count(*) FILTER (y = 1 AND p >= 0.5) / nullif(sum(y) + count(y) FILTER (p >= 0.5), 0), 0) AS f1
FROM ranked
GROUP BY fleet_id, registry_version
