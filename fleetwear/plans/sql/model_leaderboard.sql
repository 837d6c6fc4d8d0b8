WITH candidates AS (
    SELECT * FROM training_runs WHERE run_status = 'FINISHED' AND isfinite(metrics.avg_precision)
)
SELECT run_id, fleet_id, cycle_id, model_name, metrics.avg_precision AS avg_precision,
       (rank() OVER (PARTITION BY fleet_id ORDER BY metrics.avg_precision DESC))::INT AS fleet_rank,
       (rank() OVER (PARTITION BY cycle_id ORDER BY metrics.avg_precision DESC))::INT AS cycle_rank,
       max(metrics.avg_precision) OVER (PARTITION BY fleet_id) - metrics.avg_precision AS gap_to_best
FROM candidates
