"""DuckDB reference SQL for the queries in ``metrics`` that have exact results."""

from coppice.plans.shared_sql import TRIAL_ROWS, build_score_ctes
from coppice.schema import CLASSES

CONFUSION_COUNTS = f"""
WITH {TRIAL_ROWS}
SELECT run_id, cover_type, prediction, count(*) AS scored_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id, cover_type) AS class_share
FROM scored GROUP BY run_id, cover_type, prediction"""

_PREDICTION_COUNT_COLUMNS = ", ".join(
    f"count(*) FILTER (prediction = {label}) AS pred_{label}" for label in CLASSES
)

CONFUSION_PIVOT = f"WITH {TRIAL_ROWS} SELECT run_id, cover_type, {_PREDICTION_COUNT_COLUMNS} FROM scored GROUP BY ALL"

PER_CLASS_METRICS = (
    f"WITH {TRIAL_ROWS}, {build_score_ctes('run_id')} SELECT * FROM by_class"
)

WEIGHTED_F1_ACCURACY = f"""
WITH {TRIAL_ROWS}, {build_score_ctes("run_id")}
SELECT run_id, scored_rows, weighted_f1, accuracy, 1 - accuracy AS hamming_loss FROM scores"""

MACRO_METRICS = f"""
WITH {TRIAL_ROWS}, {build_score_ctes("run_id")}
SELECT run_id, count(*) FILTER (true_rows > 0)::INT AS classes_seen, avg(class_precision) AS macro_precision,
       avg(class_recall) AS macro_recall, avg(class_f1) AS macro_f1, -macro_f1 AS loss
FROM by_class GROUP BY run_id"""

LOG_LOSS = f"""
WITH chances AS (
    SELECT run_id,
           CASE WHEN cover_type IN {CLASSES} AND len(probability) = 7 THEN probability[cover_type::INT] END AS p,
           coalesce(p BETWEEN 0 AND 1, false) AS usable
    FROM trial_predictions)
SELECT run_id, count(*) FILTER (usable) AS scored_rows, count(*) FILTER (NOT usable) AS skipped_rows,
       avg(-ln(greatest(p, 1e-15))) FILTER (usable) AS log_loss
FROM chances GROUP BY run_id"""
