"""Column names, class labels and the declared schema of every input table."""

from collections.abc import Iterable

# The fields of a raw input line, in file order: ten numeric features, two one-hot groups and the label.
MEASURES = (
    "elevation",
    "aspect",
    "slope",
    "horizontal_distance_to_hydrology",
    "vertical_distance_to_hydrology",
    "horizontal_distance_to_roadways",
    "hillshade_9am",
    "hillshade_noon",
    "hillshade_3pm",
    "horizontal_distance_to_fire_points",
)
WILDERNESS_FLAGS = tuple(f"wilderness_area_{code}" for code in range(1, 5))
SOIL_FLAGS = tuple(f"soil_type_{code}" for code in range(1, 41))
LABEL = "cover_type"

FLAG_GROUPS = {"wilderness": WILDERNESS_FLAGS, "soil": SOIL_FLAGS}
FLAGS = WILDERNESS_FLAGS + SOIL_FLAGS
FEATURES = MEASURES + FLAGS
LINE_FIELDS = (*FEATURES, LABEL)

# The features after each one-hot group is decoded to a category index.
DECODED_FEATURES = (*MEASURES, *FLAG_GROUPS)

# All features a stored tree can split on, ordered by feature index.
CATALOG_FEATURES = (*FEATURES, *FLAG_GROUPS)

CLASSES = (1, 2, 3, 4, 5, 6, 7)
CLASS_COUNT = len(CLASSES)
CLASS_COLUMNS = tuple(f"class_{label}" for label in CLASSES)

# The training depth limit bounds the size of a fitted model regardless of data volume.
MAX_TREE_DEPTH = 20
MAX_TREE_NODES = 2 ** (MAX_TREE_DEPTH + 1) - 1

# An imported tree may be as deep as Spark ML allows.
MAX_STORED_DEPTH = 30

# During training and in leaf rules, category sets are stored as bitmasks in a positive 64-bit integer.
MAX_SPLIT_CATEGORIES = 63


def typed(columns: Iterable[str], data_type: str) -> str:
    """Build a DDL schema string for columns that share one data type."""
    return ", ".join(f"{column} {data_type}" for column in columns)


LINE_SCHEMA = typed(LINE_FIELDS, "int")

TABLE_SCHEMAS = {
    "parcels": f"parcel_id bigint, tract_id bigint, {LINE_SCHEMA}",
    "parcel_lines": "line_id bigint, file_name string, line_no bigint, line_text string",
    "parcel_feed": (
        "message_id bigint, parcel_id bigint, tract_id bigint, model_name string, "
        f"measured_at timestamp, received_at timestamp, {typed(FEATURES, 'int')}"
    ),
    "field_checks": (
        "check_id bigint, parcel_id bigint, checked_at timestamp, "
        "wilderness_area int, soil_type int, cover_type int, remark string"
    ),
    "runs": (
        "run_id bigint, experiment_id bigint, parent_run_id bigint, run_name string, "
        "run_status string, started_at timestamp, ended_at timestamp"
    ),
    "run_params": "run_id bigint, param_name string, param_value string",
    "run_metrics": "run_id bigint, metric_name string, metric_value double, logged_at timestamp",
    "trial_predictions": (
        "run_id bigint, parcel_id bigint, cover_type double, prediction double, probability array<double>"
    ),
    "tree_nodes": (
        "run_id bigint, node_no int, prediction double, impurity double, class_counts array<bigint>, "
        "raw_count bigint, gain double, left_child int, right_child int, "
        "split_rule struct<feature_no: int, left_values: array<double>, num_categories: int>"
    ),
    "model_versions": (
        "model_name string, version_no bigint, run_id bigint, current_stage string, created_at timestamp"
    ),
    "stage_requests": "request_id bigint, model_name string, version_no bigint, requested_at timestamp",
    "feature_catalog": (
        "feature_no bigint, feature_name string, feature_kind string, unit_name string, "
        "lowest int, highest int"
    ),
}
