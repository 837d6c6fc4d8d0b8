WITH candidates AS (
    SELECT * FROM training_runs WHERE run_status = 'FINISHED' AND isfinite(metrics.avg_precision)
),
per_model AS (
    SELECT cycle_id, model_name, run_id, metrics,
           CASE WHEN isfinite(metrics.roc_auc) THEN metrics.roc_auc END AS roc_auc,
           metrics.avg_precision AS avg_precision, CASE WHEN isfinite(metrics.f1) THEN metrics.f1 END AS f1
    FROM candidates
    QUALIFY row_number() OVER (PARTITION BY cycle_id, model_name ORDER BY metrics.avg_precision DESC, run_id) = 1
)
SELECT cycle_id, model_name AS winner, run_id, roc_auc, avg_precision, f1,
       list_sort(list(struct_pack(model_name, roc_auc, avg_precision, f1)) OVER (PARTITION BY cycle_id)) AS all_metrics
FROM per_model
QUALIFY row_number() OVER (
    PARTITION BY cycle_id ORDER BY metrics.avg_precision DESC, model_name <> 'RandomForest', run_id
) = 1
