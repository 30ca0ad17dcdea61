"""Shared DuckDB SQL fragments. Constants interpolated into a WITH clause define CTEs."""

from coppice.schema import CLASSES, FEATURES, MEASURES, SOIL_FLAGS, WILDERNESS_FLAGS

IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)
HAS_CLASS = "cover_type BETWEEN 1 AND 7"
FEATURE_LIST = ", ".join(FEATURES)
MEASURE_LIST = ", ".join(MEASURES)
WILDERNESS_INDEX = f"(list_position([{', '.join(WILDERNESS_FLAGS)}], 1) - 1)"
SOIL_INDEX = f"(list_position([{', '.join(SOIL_FLAGS)}], 1) - 1)"
FEATURE_VALUES = f"[{FEATURE_LIST}, {WILDERNESS_INDEX}, {SOIL_INDEX}]"
CLASS_COUNTS = (
    "["
    + ", ".join(f"count(*) FILTER (cover_type = {label})" for label in CLASSES)
    + "]"
)

DEPLOYED_TREE = """deployed AS (
    SELECT * FROM tree_nodes
    WHERE run_id = (
        SELECT run_id FROM runs WHERE run_name = 'best_tree' AND run_id IN (SELECT run_id FROM tree_nodes)
        ORDER BY experiment_id, started_at DESC, run_id LIMIT 1))"""

# Both define the ``routed`` CTE: rows with an ``id``, the ``run_id`` of their tree and feature values in ``vals``.
ROUTED_PARCELS = f"""{DEPLOYED_TREE}, routed AS (
    SELECT parcel_id AS id, tract_id, cover_type, (SELECT max(run_id) FROM deployed) AS run_id, {FEATURE_VALUES} AS vals
    FROM parcels WHERE {IS_COMPLETE} AND {HAS_CLASS})"""
ROUTED_MESSAGES = f"""{DEPLOYED_TREE}, routed AS (
    SELECT DISTINCT message_id AS id, parcel_id, measured_at, (SELECT max(run_id) FROM deployed) AS run_id,
           {FEATURE_VALUES} AS vals
    FROM parcel_feed WHERE {IS_COMPLETE})"""

# Traverses the tree for each ``routed`` row: ``visits`` holds every visited node and ``scored`` each row's leaf.
TREE_TRAVERSAL = """visits AS (
    SELECT id, run_id, vals, 0 AS node_no, 0 AS depth FROM routed WHERE run_id IS NOT NULL
    UNION ALL
    SELECT id, run_id, vals,
           CASE WHEN split_rule.num_categories < 0 AND vals[split_rule.feature_no + 1] <= split_rule.left_values[1]
                  OR split_rule.num_categories > 0
                     AND list_contains(split_rule.left_values, vals[split_rule.feature_no + 1]::DOUBLE)
                THEN left_child ELSE right_child END,
           depth + 1
    FROM visits JOIN tree_nodes USING (run_id, node_no) WHERE left_child >= 0),
scored AS (
    SELECT routed.* EXCLUDE (vals), node_no, prediction::INT AS prediction
    FROM visits JOIN tree_nodes USING (run_id, node_no) JOIN routed USING (id, run_id) WHERE left_child < 0)"""

# Every stored node with its depth, parent and path from the root.
NODE_HIERARCHY = """descent AS (
    SELECT run_id, node_no, 0 AS depth, NULL::INT AS parent_no, NULL::VARCHAR AS branch,
           []::STRUCT(node_no INT, turn VARCHAR)[] AS way
    FROM tree_nodes WHERE node_no = 0
    UNION ALL
    SELECT run_id, child, depth + 1, node_no, turn, list_append(way, {'node_no': node_no, 'turn': turn})
    FROM descent JOIN (
        SELECT run_id, node_no, unnest([left_child, right_child]) AS child, unnest(['left', 'right']) AS turn
        FROM tree_nodes WHERE left_child >= 0) USING (run_id, node_no))"""

PRODUCTION = """production AS (
    SELECT model_name, version_no, run_id FROM model_versions WHERE lower(current_stage) = 'production'
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY version_no DESC) = 1)"""

VALID_REQUESTS = """valid_requests AS (
    SELECT DISTINCT request_id, model_name, version_no, requested_at, run_id
    FROM stage_requests JOIN model_versions USING (model_name, version_no))"""

TRIAL_ROWS = f"""scored AS (
    SELECT run_id, cover_type::INT AS cover_type, prediction::INT AS prediction FROM trial_predictions
    WHERE cover_type IN {CLASSES} AND prediction IN {CLASSES})"""


def build_score_ctes(group_key: str, source_table: str = "scored") -> str:
    """Build the metric CTEs ``by_class`` (seven rows per key) and ``scores`` (one) from labels and predictions."""
    return f"""by_class AS (
    SELECT {group_key}, class::INT AS cover_type,
           count(*) FILTER (truth = class) AS true_rows,
           count(*) FILTER (prediction = class) AS predicted_rows,
           count(*) FILTER (truth = class AND prediction = class) AS hits,
           coalesce(hits / nullif(predicted_rows, 0), 0) AS class_precision,
           coalesce(hits / nullif(true_rows, 0), 0) AS class_recall,
           coalesce(2 * hits / nullif(true_rows + predicted_rows, 0), 0) AS class_f1
    FROM (SELECT {group_key}, cover_type AS truth, prediction, unnest(range(1, 8)) AS class FROM {source_table})
    GROUP BY {group_key}, class),
scores AS (
    SELECT {group_key}, sum(true_rows)::BIGINT AS scored_rows, sum(hits) / scored_rows AS accuracy,
           sum(class_f1 * true_rows) / scored_rows AS weighted_f1, avg(class_f1) AS macro_f1,
           sum(true_rows ** 2) / scored_rows ** 2 AS baseline_f1
    FROM by_class GROUP BY {group_key})"""


def build_unpivot_sql(names: tuple[str, ...], values_sql: str | None = None) -> str:
    """Build SELECT expressions that unpivot to one (``feature_name``, ``value``) row per name."""
    return f"unnest({list(names)}) AS feature_name, unnest({values_sql or '[' + ', '.join(names) + ']'}) AS value"
