"""DuckDB reference SQL for the ``registry`` queries with exact expected results."""

from coppice.plans.shared_sql import (
    IS_COMPLETE,
    PRODUCTION,
    VALID_REQUESTS,
    FEATURE_VALUES,
    TREE_TRAVERSAL,
)

REGISTER_MODEL_VERSIONS = """
SELECT model_name, version_no, run_id, current_stage, false AS is_new FROM model_versions
UNION ALL
SELECT run_name,
       coalesce((SELECT max(version_no) FROM model_versions WHERE model_name = run_name), 0)
           + row_number() OVER (PARTITION BY run_name ORDER BY started_at, run_id),
       run_id, 'None', true
FROM runs SEMI JOIN tree_nodes USING (run_id) ANTI JOIN model_versions USING (run_id)
WHERE run_name IS NOT NULL"""

PROMOTE_NEWEST_VERSIONS = """
SELECT model_name, version_no, current_stage AS old_stage,
       CASE WHEN version_no = max(version_no) OVER (PARTITION BY model_name) THEN 'production'
            WHEN lower(current_stage) = 'production' THEN 'archived'
            ELSE current_stage END AS new_stage
FROM model_versions"""

APPLY_STAGE_REQUESTS = f"""
WITH {VALID_REQUESTS},
last_requested AS (
    SELECT model_name, version_no AS serving_no FROM valid_requests
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY requested_at DESC, request_id DESC) = 1)
SELECT model_name, version_no,
       CASE WHEN serving_no IS NULL THEN current_stage
            WHEN version_no = serving_no THEN 'production'
            WHEN count(request_id) > 0 OR lower(current_stage) = 'production' THEN 'archived'
            ELSE current_stage END AS new_stage,
       count(request_id) AS promotions, max(requested_at)::TIMESTAMP AS last_promoted_at
FROM model_versions LEFT JOIN valid_requests USING (model_name, version_no)
LEFT JOIN last_requested USING (model_name)
GROUP BY model_name, version_no, current_stage, serving_no"""

PRODUCTION_HISTORY = f"""
WITH {VALID_REQUESTS},
changes AS (
    SELECT model_name, requested_at, arg_max(version_no, request_id) AS chosen,
           lag(arg_max(version_no, request_id)) OVER (PARTITION BY model_name ORDER BY requested_at) AS previous
    FROM valid_requests GROUP BY model_name, requested_at)
SELECT model_name, requested_at::TIMESTAMP AS valid_from, chosen AS version_no,
       (lead(requested_at) OVER (PARTITION BY model_name ORDER BY requested_at))::TIMESTAMP AS valid_to,
       coalesce(chosen < previous, false) AS is_rollback
FROM changes WHERE chosen IS DISTINCT FROM previous"""

PUBLISH_PRODUCTION_MODELS = f"""
WITH {PRODUCTION},
models AS (
    SELECT model_name, count(*) FILTER (lower(current_stage) = 'production') AS production_versions
    FROM model_versions GROUP BY model_name)
SELECT model_name, production_versions, version_no, run_id,
       CASE WHEN version_no IS NULL THEN 'no_production' WHEN nodes IS NULL THEN 'no_tree' ELSE 'published' END
           AS outcome,
       nodes
FROM models LEFT JOIN production USING (model_name)
LEFT JOIN (SELECT run_id, count(*) AS nodes FROM tree_nodes GROUP BY run_id) USING (run_id)"""

SERVE_FROM_PRODUCTION_JOB = f"""
WITH RECURSIVE {PRODUCTION}, {VALID_REQUESTS},
requested AS (
    SELECT model_name, version_no, run_id FROM valid_requests
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY requested_at DESC, request_id DESC) = 1),
in_service AS (
    FROM (SELECT *, 1 AS step FROM production UNION ALL SELECT *, 2 FROM requested) SEMI JOIN tree_nodes USING (run_id)
    QUALIFY step = max(step) OVER (PARTITION BY model_name)),
messages AS (
    SELECT DISTINCT message_id AS id, model_name, version_no, run_id, {FEATURE_VALUES} AS vals,
           CASE WHEN run_id IS NULL THEN 'not_published' WHEN {IS_COMPLETE} THEN 'scored' ELSE 'incomplete' END outcome
    FROM parcel_feed LEFT JOIN in_service USING (model_name)),
routed AS (SELECT * FROM messages WHERE outcome = 'scored'), {TREE_TRAVERSAL},
paths AS (SELECT id, list(node_no ORDER BY depth) AS node_path FROM visits GROUP BY id)
SELECT id AS message_id, model_name, version_no, run_id, outcome, prediction, node_path
FROM messages LEFT JOIN (SELECT id, prediction FROM scored) USING (id) LEFT JOIN paths USING (id)"""
