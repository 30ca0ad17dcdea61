"""DuckDB reference SQL for the ``scoring`` queries."""

from coppice.plans.shared_sql import (
    IS_COMPLETE,
    PRODUCTION,
    ROUTED_MESSAGES,
    VALID_REQUESTS,
    FEATURE_VALUES,
    TREE_TRAVERSAL,
    build_unpivot_sql,
)
from coppice.schema import MEASURES

DEPLOY_BATCH_SCORING = f"""
WITH RECURSIVE {ROUTED_MESSAGES}, {TREE_TRAVERSAL},
explained AS (
    SELECT id AS message_id, scored.prediction, [n / raw_count FOR n IN class_counts] AS probability, node_path
    FROM scored JOIN deployed USING (node_no)
    JOIN (SELECT id, list(node_no ORDER BY depth) AS node_path FROM visits GROUP BY id) USING (id))
SELECT message_id, parcel_id, (SELECT max(run_id) FROM deployed) AS run_id, prediction, probability, node_path
FROM (SELECT DISTINCT message_id, parcel_id FROM parcel_feed) LEFT JOIN explained USING (message_id)
WHERE EXISTS (FROM deployed)"""

DEPLOY_STREAM_SCORING = f"""
WITH RECURSIVE {ROUTED_MESSAGES}, {TREE_TRAVERSAL},
leaves AS (SELECT node_no, row_number() OVER (ORDER BY node_no) - 1 AS leaf_no FROM deployed WHERE left_child < 0)
SELECT id AS message_id, parcel_id, measured_at::TIMESTAMP AS measured_at, run_id, prediction,
       leaf_no::INT AS leaf_id
FROM scored JOIN leaves USING (node_no)"""

SCHEDULED_SCORING_UPSERT = f"""
WITH RECURSIVE {ROUTED_MESSAGES}, {TREE_TRAVERSAL}
SELECT parcel_id, id AS message_id, measured_at::TIMESTAMP AS measured_at, prediction,
       count(*) OVER (PARTITION BY parcel_id) AS messages
FROM scored QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY measured_at DESC NULLS LAST, id DESC) = 1"""

SCORE_BY_REGISTERED_MODEL = f"""
WITH RECURSIVE {PRODUCTION},
messages AS (
    SELECT DISTINCT message_id AS id, model_name, version_no, run_id, {FEATURE_VALUES} AS vals,
           CASE WHEN version_no IS NULL THEN 'no_model'
                WHEN run_id IS NULL OR run_id NOT IN (SELECT run_id FROM tree_nodes) THEN 'no_tree'
                WHEN {IS_COMPLETE} THEN 'scored' ELSE 'incomplete' END AS outcome
    FROM parcel_feed LEFT JOIN production USING (model_name)),
routed AS (SELECT * FROM messages WHERE outcome = 'scored'), {TREE_TRAVERSAL}
SELECT id AS message_id, model_name, version_no, run_id, outcome, prediction
FROM messages LEFT JOIN (SELECT id, prediction FROM scored) USING (id)"""

SCORE_AS_OF_PROMOTION = f"""
WITH RECURSIVE {PRODUCTION}, {VALID_REQUESTS},
messages AS (
    SELECT DISTINCT message_id AS id, model_name, received_at, {FEATURE_VALUES} AS vals
    FROM parcel_feed WHERE {IS_COMPLETE}),
decided AS (
    SELECT id, request_id, version_no, run_id FROM messages JOIN valid_requests USING (model_name)
    WHERE requested_at <= received_at
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY requested_at DESC, request_id DESC) = 1),
routed AS (
    SELECT id, model_name, coalesce(decided.version_no, production.version_no) AS chosen_no, request_id, vals,
           IF(request_id IS NULL, production.run_id, decided.run_id) AS run_id
    FROM messages LEFT JOIN decided USING (id) LEFT JOIN production USING (model_name)
    WHERE chosen_no IS NOT NULL), {TREE_TRAVERSAL}
SELECT id AS message_id, model_name, chosen_no AS version_no, request_id, prediction
FROM routed LEFT JOIN (SELECT id, prediction FROM scored) USING (id)"""

PROMOTION_IMPACT = f"""
WITH RECURSIVE {PRODUCTION},
pairs AS (
    SELECT model_name, production.version_no AS old_version_no, production.run_id AS old_run,
           newest.version_no AS new_version_no, newest.run_id AS new_run
    FROM production JOIN model_versions newest USING (model_name)
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY newest.version_no DESC) = 1),
routed AS (
    SELECT DISTINCT message_id AS id, pairs.*, unnest([old_run, new_run]) AS run_id, {FEATURE_VALUES} AS vals
    FROM parcel_feed JOIN pairs USING (model_name) WHERE {IS_COMPLETE}), {TREE_TRAVERSAL}
SELECT model_name, prediction AS old_prediction, new_prediction, old_version_no, new_version_no,
       count(*) AS messages, count(*) / sum(count(*)) OVER (PARTITION BY model_name) AS model_share
FROM scored JOIN (SELECT id, prediction AS new_prediction FROM scored WHERE run_id = new_run) USING (id)
WHERE run_id = old_run GROUP BY model_name, prediction, new_prediction, old_version_no, new_version_no"""

STREAM_PREDICTION_MIX = f"""
WITH RECURSIVE {ROUTED_MESSAGES}, {TREE_TRAVERSAL}
SELECT (measured_at AT TIME ZONE 'UTC')::DATE AS measured_day, prediction, count(*) AS messages,
       count(*) / sum(count(*)) OVER (PARTITION BY measured_day) AS day_share,
       (SELECT [n / raw_count FOR n IN class_counts] FROM deployed WHERE node_no = 0)[prediction]
           AS training_share
FROM scored WHERE measured_at IS NOT NULL GROUP BY measured_day, prediction"""

STREAM_FEATURE_SUMMARY = f"""
WITH training AS (
    SELECT feature_name, avg(value) AS training_mean FROM (SELECT {build_unpivot_sql(MEASURES)} FROM parcels) GROUP BY ALL),
measured AS (
    SELECT DISTINCT message_id, (measured_at AT TIME ZONE 'UTC')::DATE AS measured_day, {build_unpivot_sql(MEASURES)}
    FROM parcel_feed WHERE measured_at IS NOT NULL)
SELECT measured_day, feature_name, count(value) AS value_count, count(*) - count(value) AS null_count,
       avg(value) AS mean, min(value) AS min_value, max(value) AS max_value, training_mean
FROM measured LEFT JOIN training USING (feature_name) GROUP BY ALL"""

STREAM_FIELD_CHECK_CONFUSION = f"""
WITH RECURSIVE {ROUTED_MESSAGES}, {TREE_TRAVERSAL}
SELECT date_trunc('week', checked_at AT TIME ZONE 'UTC')::DATE AS week_start, cover_type, prediction,
       count(*) AS pairs
FROM (SELECT DISTINCT * FROM field_checks WHERE cover_type BETWEEN 1 AND 7) JOIN scored USING (parcel_id)
WHERE measured_at BETWEEN checked_at - INTERVAL 336 HOURS AND checked_at GROUP BY ALL"""
