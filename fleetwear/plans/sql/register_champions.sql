WITH candidates AS (
    SELECT * FROM training_runs WHERE run_status = 'FINISHED' AND isfinite(metrics.avg_precision)
),
winners AS (
    SELECT *
    FROM candidates
    WHERE cycle_id NOT IN (SELECT cycle_id FROM model_versions)
    QUALIFY row_number() OVER (
        PARTITION BY cycle_id ORDER BY metrics.avg_precision DESC, model_name <> 'RandomForest', run_id
    ) = 1
),
registry AS (
    SELECT fleet_id, registry_version, cycle_id, run_id, model_name, false AS is_new FROM model_versions
    UNION ALL
    SELECT fleet_id,
           (SELECT coalesce(max(registry_version), 0) FROM model_versions v WHERE v.fleet_id = w.fleet_id)
               + row_number() OVER (PARTITION BY fleet_id ORDER BY started_at, cycle_id),
           cycle_id, run_id, model_name, true
    FROM winners w
)
SELECT *, registry_version = max(registry_version) OVER (PARTITION BY fleet_id) AS is_champion FROM registry
