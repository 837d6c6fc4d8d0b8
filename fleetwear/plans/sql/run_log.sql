WITH settings AS (
    SELECT run_id, generate_subscripts(params, 1) AS place, unnest(params) AS param FROM training_runs
),
measures AS (
    SELECT run_id, unnest(['roc_auc', 'avg_precision', 'f1']) AS name,
           unnest([metrics.roc_auc, metrics.avg_precision, metrics.f1]) AS v
    FROM training_runs
)
SELECT run_id, 'param' AS kind, param.param_name AS name, param.param_value AS text_value, NULL::DOUBLE AS number_value
FROM settings
WHERE param.param_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, param.param_name ORDER BY place DESC) = 1
UNION ALL
SELECT run_id, 'metric', name, NULL, v FROM measures WHERE isfinite(v)
