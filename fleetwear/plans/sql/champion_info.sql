WITH champions AS (
    SELECT fleet_id, registry_version,
           CASE WHEN json_valid(summary_json) THEN if(json_type(summary_json) = 'OBJECT', summary_json, NULL) END AS doc
    FROM model_versions
    QUALIFY registry_version = max(registry_version) OVER (PARTITION BY fleet_id)
)
SELECT fleet_id, registry_version, doc IS NOT NULL AS available,
       CASE WHEN available THEN
           if(NOT json_exists(doc, '$.winner') OR (doc ->> 'winner') = 'BoostedTrees', 'BoostedTrees', 'RandomForest')
       END AS model_to_load,
       CASE WHEN available THEN
           coalesce(doc ->> 'winner', 'None') || ' v' || coalesce(doc ->> 'registry_version', 'None')
       END AS model_version,
       CASE WHEN json_type(doc, '$.metrics.roc_auc') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> '$.metrics.roc_auc')::DOUBLE END AS roc_auc,
       CASE WHEN json_type(doc, '$.metrics.avg_precision') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> '$.metrics.avg_precision')::DOUBLE END AS avg_precision,
       CASE WHEN json_type(doc, '$.metrics.f1') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> '$.metrics.f1')::DOUBLE END AS f1
FROM champions
