"""DuckDB reference SQL for the ``tracker`` queries."""

from coppice.plans.shared_sql import TRIAL_ROWS, build_score_ctes
from coppice.schema import CLASSES

LATEST_METRICS_UPSERT = """
SELECT run_id, metric_name, metric_value, logged_at::TIMESTAMP AS logged_at
FROM run_metrics WHERE isfinite(metric_value)
QUALIFY row_number() OVER (PARTITION BY run_id, metric_name ORDER BY logged_at DESC, metric_value DESC) = 1"""

_TRIALS = f"""latest AS ({LATEST_METRICS_UPSERT}),
trials AS (
    SELECT run_id, parent_run_id AS search_id, started_at, metric_value AS f1_score
    FROM runs LEFT JOIN (SELECT * FROM latest WHERE metric_name = 'f1_score') USING (run_id)
    WHERE run_status = 'FINISHED' AND parent_run_id IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY f1_score DESC, started_at, run_id) AS place,
           f1_score = max(f1_score) OVER (PARTITION BY search_id) AS wins
    FROM trials WHERE f1_score IS NOT NULL)"""

_SETTINGS = r"""texts AS (
    SELECT run_id, param_name, lower(trim(param_value, ' ')) AS text,
           CASE WHEN regexp_full_match(text, '[0-9]+(\.[0-9]+)?') THEN try_cast(text AS DECIMAL(38, 30)) END AS n
    FROM run_params),
settings AS (
    SELECT run_id,
           max(floor(n)) FILTER (param_name = 'max_depth' AND floor(n) BETWEEN 1 AND 20)::INT AS max_depth,
           max(CASE WHEN text IN ('best', '0') THEN 'best' WHEN text IN ('random', '1') THEN 'random' END)
               FILTER (param_name = 'splitter') AS splitter,
           max(CASE WHEN text IN ('gini', '0') THEN 'gini' WHEN text IN ('entropy', '1') THEN 'entropy' END)
               FILTER (param_name = 'criterion') AS criterion,
           max(round(n, 2)) FILTER (param_name = 'min_impurity_decrease' AND round(n, 2) <= 0.1)::DOUBLE
               AS min_impurity_decrease
    FROM texts GROUP BY run_id)"""

TRIALS_TABLE = f"""
WITH {_TRIALS}, {_SETTINGS}
SELECT run_id, search_id, max_depth, splitter, criterion, min_impurity_decrease, f1_score, -f1_score AS loss
FROM trials LEFT JOIN settings USING (run_id)"""

BEST_TRIAL_PER_SEARCH = f"""
WITH {_TRIALS}
SELECT search_id, max(run_id) FILTER (place = 1) AS run_id, max(f1_score) AS f1_score, count(*) AS scored_trials,
       count(*) FILTER (wins) AS tied_trials, max(f1_score) FILTER (place = 2) AS runner_up_f1
FROM ranked GROUP BY search_id"""

SEARCH_PROGRESS = f"""
WITH {_TRIALS},
steps AS (
    SELECT run_id, search_id, row_number() OVER in_order::INT AS trial_no, -f1_score AS loss,
           min(-f1_score) OVER in_order AS best_loss,
           coalesce(f1_score > max(f1_score) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                    true) AS improved
    FROM ranked WINDOW in_order AS (PARTITION BY search_id ORDER BY started_at, run_id))
SELECT *, trial_no - max(trial_no) FILTER (improved) OVER (PARTITION BY search_id ORDER BY trial_no)
              AS trials_since_best
FROM steps"""

PARAMETER_EFFECTS = f"""
WITH {_TRIALS}, {_SETTINGS}
SELECT max_depth, criterion, count(*) AS trials, count(DISTINCT search_id) AS searches, avg(f1_score) AS mean_f1,
       max(f1_score) AS best_f1, count(*) FILTER (wins) AS wins
FROM ranked JOIN settings USING (run_id) WHERE max_depth IS NOT NULL AND criterion IS NOT NULL
GROUP BY max_depth, criterion"""

LATEST_RUN_BY_NAME = f"""
WITH tested AS (SELECT * FROM ({LATEST_METRICS_UPSERT}) WHERE metric_name = 'f1_score_in_evaluation')
SELECT experiment_id, run_name, run_id, run_status, started_at::TIMESTAMP AS started_at,
       count(*) OVER named AS runs_named, metric_value AS test_f1,
       run_id IN (SELECT run_id FROM tree_nodes) AS has_tree
FROM runs LEFT JOIN tested USING (run_id) WHERE run_name IS NOT NULL
WINDOW named AS (PARTITION BY experiment_id, run_name)
QUALIFY row_number() OVER (named ORDER BY started_at DESC, run_id) = 1"""

_CONFUSION_CELLS = ", ".join(
    f"count(*) FILTER (cover_type = {actual} AND prediction = {predicted})"
    for actual in CLASSES
    for predicted in CLASSES
)

STREAM_RUNNING_METRICS = f"""
WITH {TRIAL_ROWS}, {build_score_ctes("run_id")}
SELECT run_id, scored_rows, confusion, accuracy, weighted_f1, macro_f1
FROM scores JOIN (SELECT run_id, [{_CONFUSION_CELLS}] AS confusion FROM scored GROUP BY run_id) USING (run_id)"""

STREAM_TRIAL_LEADERBOARD = f"""
WITH {_TRIALS} SELECT search_id, place::INT AS place, run_id, f1_score FROM ranked WHERE place <= 3"""
