"""DuckDB reference SQL for the queries in ``inspection``."""

from coppice.plans.shared_sql import (
    CLASS_COUNTS,
    NODE_HIERARCHY,
    ROUTED_MESSAGES,
    ROUTED_PARCELS,
    TREE_TRAVERSAL,
    build_score_ctes,
)

_FEATURE_NAME_JOIN = "LEFT JOIN feature_catalog ON feature_no = split_rule.feature_no"
_THRESHOLD = (
    "CASE WHEN split_rule.num_categories < 0 THEN split_rule.left_values[1] END"
)

_IMPORTANCES = f"""importances AS (
    SELECT run_id, feature_name, count(*) AS splits,
           sum(gain * raw_count) / sum(sum(gain * raw_count)) OVER (PARTITION BY run_id) AS importance
    FROM tree_nodes {_FEATURE_NAME_JOIN} WHERE left_child >= 0
    GROUP BY run_id, feature_name HAVING sum(gain * raw_count) > 0)"""

FEATURE_IMPORTANCES = f"""
WITH {_IMPORTANCES}
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY round(importance, 9) DESC, feature_name DESC)::INT
              AS importance_rank
FROM importances"""

IMPORTANCE_ACROSS_MODELS = f"""
WITH {_IMPORTANCES},
placed AS (
    SELECT experiment_id, feature_name, importance,
           count(DISTINCT run_id) OVER (PARTITION BY experiment_id) AS trees
    FROM importances JOIN runs USING (run_id))
SELECT experiment_id, feature_name, trees, count(*) AS trees_using, sum(importance) / trees AS mean_importance,
       max(importance) AS max_importance
FROM placed GROUP BY experiment_id, feature_name, trees"""

_LEAF_STEPS = """steps AS (
    SELECT run_id, node_no AS leaf_no, prediction::INT AS leaf_class, raw_count AS leaf_rows, unnest(way) AS step
    FROM descent JOIN tree_nodes USING (run_id, node_no) WHERE left_child < 0)"""

TREE_DESCRIPTION = f"""
WITH RECURSIVE {NODE_HIERARCHY}, {_LEAF_STEPS},
below AS (SELECT run_id, step.node_no AS node_no, count(*) AS leaves FROM steps GROUP BY ALL)
SELECT run_id, node_no, depth, parent_no, branch, feature_name, {_THRESHOLD} AS threshold,
       CASE WHEN split_rule.num_categories > 0 THEN list_sort(split_rule.left_values::INT[]) END
           AS left_categories,
       prediction::INT AS prediction,
       CASE WHEN left_child < 0
            THEN row_number() OVER (PARTITION BY run_id, left_child < 0 ORDER BY node_no) - 1 END::INT AS leaf_id,
       coalesce(leaves, 1) AS leaves_below
FROM descent JOIN tree_nodes USING (run_id, node_no) LEFT JOIN below USING (run_id, node_no) {_FEATURE_NAME_JOIN}"""

LEAF_RULES = f"""
WITH RECURSIVE {NODE_HIERARCHY}, {_LEAF_STEPS},
rules AS (
    SELECT steps.run_id, leaf_no, feature_name, leaf_class, leaf_rows, count(*)::INT AS tests,
           max({_THRESHOLD}) FILTER (step.turn = 'right') AS above,
           min({_THRESHOLD}) FILTER (step.turn = 'left') AS at_most,
           max(split_rule.num_categories) AS choices,
           flatten(list([c FOR c IN range(split_rule.num_categories)
                         IF list_contains(split_rule.left_values, c) <> (step.turn = 'left')])) AS turned_away
    FROM steps JOIN tree_nodes ON tree_nodes.run_id = steps.run_id AND tree_nodes.node_no = step.node_no {_FEATURE_NAME_JOIN}
    GROUP BY steps.run_id, leaf_no, feature_name, leaf_class, leaf_rows)
SELECT run_id, leaf_no AS node_no, feature_name, tests, above, at_most,
       CASE WHEN choices > 0 THEN [c::INT FOR c IN range(choices) IF NOT list_contains(turned_away, c)] END
           AS categories,
       leaf_class AS prediction, leaf_rows AS raw_count
FROM rules"""

PRUNE_BY_MIN_GAIN = """
WITH RECURSIVE kept AS (
    SELECT run_id, node_no FROM tree_nodes WHERE node_no = 0
    UNION ALL
    SELECT run_id, unnest([left_child, right_child]) FROM kept JOIN tree_nodes USING (run_id, node_no)
    WHERE gain >= 0.05),
numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY run_id ORDER BY node_no) - 1)::INT AS new_no
    FROM kept JOIN tree_nodes USING (run_id, node_no))
SELECT node.run_id, node.new_no AS node_no, node.node_no AS old_node_no,
       coalesce(lefts.new_no, -1) AS left_child, coalesce(rights.new_no, -1) AS right_child,
       IF(node.gain >= 0.05, node.split_rule.feature_no, -1) AS feature_no,
       node.prediction::INT AS prediction, node.raw_count
FROM numbered node
LEFT JOIN numbered lefts ON lefts.run_id = node.run_id AND lefts.node_no = node.left_child
LEFT JOIN numbered rights ON rights.run_id = node.run_id AND rights.node_no = node.right_child"""

LEAF_STATS = f"""
WITH RECURSIVE {ROUTED_PARCELS}, {TREE_TRAVERSAL},
leaves AS (SELECT node_no, prediction::INT AS prediction FROM deployed WHERE left_child < 0)
SELECT (row_number() OVER (ORDER BY node_no) - 1)::INT AS leaf_id, node_no, prediction, count(id) AS parcels,
       {CLASS_COUNTS} AS class_counts,
       CASE WHEN count(id) > 0 THEN list_position(class_counts, list_max(class_counts)) END AS majority_class,
       avg((cover_type = prediction)::INT) AS accuracy
FROM leaves LEFT JOIN scored USING (node_no, prediction) GROUP BY node_no, prediction"""

DECISION_PATHS = f"""
WITH RECURSIVE {ROUTED_MESSAGES}, {TREE_TRAVERSAL}
SELECT id AS message_id, depth, node_no, feature_name, vals[feature_no + 1] AS feature_value,
       {_THRESHOLD} AS threshold,
       CASE lead(node_no) OVER (PARTITION BY id ORDER BY depth)
            WHEN left_child THEN 'left' WHEN right_child THEN 'right' END AS turn,
       prediction::INT AS prediction
FROM visits JOIN deployed USING (node_no) {_FEATURE_NAME_JOIN}"""

NODE_TRAFFIC = f"""
WITH RECURSIVE {ROUTED_MESSAGES}, {TREE_TRAVERSAL}, {NODE_HIERARCHY}
SELECT node_no, descent.depth, count(id) AS messages,
       count(id) / nullif((SELECT count(*) FROM routed), 0) AS feed_share,
       raw_count / (SELECT raw_count FROM deployed WHERE node_no = 0) AS training_share
FROM deployed JOIN descent USING (run_id, node_no) LEFT JOIN visits USING (run_id, node_no)
GROUP BY node_no, descent.depth, raw_count"""

DEPTH_CUTOFF_SCORES = f"""
WITH RECURSIVE {ROUTED_PARCELS}, {TREE_TRAVERSAL}, {NODE_HIERARCHY},
cut_leaves AS (
    SELECT node_no, prediction, unnest(range(greatest(depth, 1), IF(left_child < 0, 20, depth) + 1)) AS max_depth
    FROM deployed JOIN descent USING (run_id, node_no)),
cut_rows AS (SELECT max_depth, cover_type, prediction FROM visits JOIN cut_leaves USING (node_no)
             JOIN routed USING (id)),
{build_score_ctes("max_depth", "cut_rows")}
SELECT max_depth::INT AS max_depth, leaves, accuracy, weighted_f1, macro_f1
FROM (SELECT max_depth, count(*) AS leaves FROM cut_leaves GROUP BY max_depth)
LEFT JOIN scores USING (max_depth)"""

MODEL_VS_BASELINE = f"""
WITH RECURSIVE {ROUTED_PARCELS}, {TREE_TRAVERSAL}, {build_score_ctes("run_id")}
SELECT run_id, scored_rows, (SELECT count(*) FROM parcels) - scored_rows AS skipped_rows, accuracy, weighted_f1,
       macro_f1, baseline_f1, weighted_f1 / baseline_f1 AS lift
FROM scores"""

DEPLOYED_CLASS_METRICS = f"WITH RECURSIVE {ROUTED_PARCELS}, {TREE_TRAVERSAL}, {build_score_ctes('run_id')} FROM by_class"

TRACT_MODEL_QUALITY = f"""
WITH RECURSIVE {ROUTED_PARCELS}, {TREE_TRAVERSAL}, {build_score_ctes("tract_id")},
mistakes AS (
    SELECT tract_id, cover_type AS mistaken_class, prediction AS mistaken_for
    FROM scored WHERE cover_type <> prediction GROUP BY tract_id, cover_type, prediction
    QUALIFY row_number() OVER (PARTITION BY tract_id ORDER BY count(*) DESC, cover_type, prediction) = 1)
SELECT tract_id, scored_rows, accuracy, weighted_f1, mistaken_class, mistaken_for
FROM scores LEFT JOIN mistakes USING (tract_id) WHERE tract_id IS NOT NULL"""
