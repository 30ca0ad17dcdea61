"""Small versions of all input tables with a high proportion of edge cases.

All data is synthetic and exists only for tests, including the deliberately malformed CSV lines and parameter values.
"""

import math
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from coppice.schema import (
    CATALOG_FEATURES,
    CLASSES,
    FEATURES,
    FLAGS,
    LINE_FIELDS,
    MEASURES,
    TABLE_SCHEMAS,
)
from tests.support import arrow_table, at, make_feature_row, make_tree_node_rows

MODEL_NAMES = [
    "best_tree",
    "best_tree",
    "BEST_TREE",
    "best_tree ",
    "forêt",
    "forêt",
    'it\'s/a "tree"',
    "",
]
STAGES = [
    "Production",
    "production",
    "PRODUCTION",
    "Production ",
    "Staging",
    "Archived",
    "None",
    None,
]
LABELS = [*CLASSES, *CLASSES, None, 0, 8, -1]
RAW_PARAM_VALUES = {
    "max_depth": [
        "7",
        "7.0",
        " 20.9 ",
        "0007",
        "21",
        "0.5",
        "-1",
        "7.",
        "1e1",
        "9" * 50,
        "٧",
        "7\n",
        "None",
        None,
    ],
    "min_impurity_decrease": [
        "0.07",
        "0.070000000000000007",
        "0.005",
        "0.00499999",
        "0.1049",
        "0.105",
        "0",
        ".1",
        "",
    ],
    "criterion": ["gini", " ENTROPY ", "0", "1", "2", "\tgini", "nan"],
    "splitter": ["best", "Random", "0", "1", "1.0", None],
}


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    rng.shuffle(rows)
    return rows


def _generate_features(rng: Random) -> dict:
    values = {name: rng.randrange(60) for name in MEASURES} | {
        "slope": rng.choice([-1, 0, 5, 9])
    }
    features = make_feature_row(
        rng.randint(1, 4), rng.choice([1, 2, 10, 39, 40]), **values
    )
    corruption_type = rng.randrange(12)
    if corruption_type == 0:
        features[rng.choice(FEATURES)] = None
    elif corruption_type == 1:
        features[rng.choice(FLAGS)] = rng.choice([1, 2, -1])
    elif corruption_type == 2:
        features.update(
            dict.fromkeys(rng.choice([FLAGS[:4], FLAGS[4:]]), rng.choice([0, 0, None]))
        )
    elif corruption_type == 3:
        features[rng.choice(MEASURES)] = rng.choice([-9999, 99999, -(2**31), 2**31 - 1])
    return features


def _generate_csv_line(rng: Random) -> str:
    fields = [
        "" if value is None else str(value)
        for value in [*_generate_features(rng).values(), rng.choice(LABELS)]
    ]
    well_formed = ",".join(fields)
    fields[rng.choice([0, 20, 54])] = rng.choice(
        [" 5", "5 m", "+5", "-", "1.0", '"5"', "٥", "-0", "007"]
    )
    malformed = [
        "",
        "  ",
        "\t",
        ",".join(LINE_FIELDS),
        "," * 54,
        well_formed[:40],
        well_formed + ",",
        well_formed + "\n",
        well_formed * 300,
    ]
    return rng.choice(
        [well_formed, well_formed, ",".join(fields), rng.choice(malformed)]
    )


def _generate_tree_shape(rng: Random, depth: int):
    if depth == 0:
        return rng.choice(CLASSES)
    feature_no = rng.choice([0, 0, 1, 2, 10, 53, 54, 55])
    split_rules = {
        54: rng.sample(range(4), 2),
        55: rng.sample([0, 1, 9, 38, 39], 2),
        10: 0.5,
        53: 0.5,
    }
    subtrees = [
        _generate_tree_shape(rng, depth - 1),
        _generate_tree_shape(rng, rng.randrange(min(depth, 3))),
    ]
    rng.shuffle(subtrees)
    gain = rng.choice([0.0, 0.01, 0.05, 0.25, 0.25, 0.5])
    return (
        feature_no,
        split_rules.get(feature_no, rng.randrange(120) / 2),
        gain,
        *subtrees,
    )


def _generate_parcel_tables(rng: Random) -> dict[str, list[dict]]:
    def sample_timestamp():
        return at(rng.choice([-1, 0, 23.99, 24, 168, 336, 336.01, 360, 700]))

    parcels = [
        dict(
            parcel_id=parcel_id,
            tract_id=rng.choice([1, 1, 2, -3, None]),
            cover_type=rng.choice(LABELS),
        )
        | _generate_features(rng)
        for parcel_id in [-(2**63), *range(-5, 300), 2**63 - 1]
    ]
    feed = [
        dict(
            message_id=message_id,
            parcel_id=rng.choice([1, message_id % 30]),
            model_name=rng.choice([*MODEL_NAMES, "x", None]),
        )
        | dict(
            measured_at=rng.choice(
                [sample_timestamp(), sample_timestamp(), sample_timestamp(), None]
            ),
            received_at=sample_timestamp(),
        )
        | _generate_features(rng)
        for message_id in range(-5, 200)
    ]
    checks = [
        dict(
            check_id=check_id,
            parcel_id=rng.choice([1, check_id % 40, None]),
            checked_at=sample_timestamp(),
        )
        | dict(
            wilderness_area=rng.choice([1, 4, 0, None]),
            soil_type=rng.choice([1, 10, 40, 41, None]),
        )
        | dict(cover_type=rng.choice(LABELS))
        for check_id in range(80)
    ]
    lines = [
        dict(
            line_id=line_id,
            file_name=rng.choice(["a.csv", "A.csv", ""]),
            line_no=line_id + 1,
            line_text=_generate_csv_line(rng),
        )
        for line_id in range(300)
    ]
    return dict(
        parcels=parcels,
        parcel_lines=lines,
        parcel_feed=_with_duplicates(rng, feed),
        field_checks=_with_duplicates(rng, checks),
    )


def _generate_tracker_tables(rng: Random) -> dict[str, list[dict]]:
    def make_run(
        run_id: int, run_name: str | None, parent_run_id: int | None = None
    ) -> dict:
        status = rng.choice(["FINISHED"] * 6 + ["finished", "KILLED", "RUNNING"])
        metadata = dict(
            experiment_id=rng.randrange(3),
            started_at=at(rng.randrange(4)),
            run_status=status,
        )
        return dict(
            run_id=run_id, run_name=run_name, parent_run_id=parent_run_id, **metadata
        )

    runs = [
        make_run(0, "best_tree") | dict(experiment_id=-1),
        *[
            make_run(run_id, rng.choice([*MODEL_NAMES, None]))
            for run_id in range(1, 40)
        ],
        *[
            make_run(run_id, "tree_search") | dict(run_status=status)
            for run_id, status in [(40, "KILLED"), (41, "FINISHED")]
        ],
        *[
            make_run(run_id, None, rng.choice([40, 40, 41, 999, run_id]))
            for run_id in range(50, 200)
        ],
    ]
    params = [
        dict(run_id=run_id, param_name=name, param_value=rng.choice(raw_values))
        for run_id in range(50, 205)
        for name, raw_values in RAW_PARAM_VALUES.items()
        if rng.random() < 0.9
    ]
    metrics = [
        dict(run_id=rng.randrange(205), logged_at=at(rng.randrange(3)))
        | dict(
            metric_name=rng.choice(
                ["f1_score", "f1_score", "F1_score", "f1_score_in_evaluation"]
            )
        )
        | dict(
            metric_value=rng.choice(
                [0.0, 0.25, 0.5, 0.75, -2.0, None, math.nan, math.inf, -math.inf]
            )
        )
        for _ in range(900)
    ]
    probabilities = [
        [0.4] + [0.1] * 6,
        [0.0] * 6 + [1.0],
        [math.nan, None, 1.5, -0.1, 0.5, 0.5, 0.5],
        [0.5, 0.5],
        [],
        None,
    ]
    predictions = [
        dict(
            run_id=rng.choice([1, 1, 2, 3, i]),
            parcel_id=i % 50,
            probability=rng.choice(probabilities),
        )
        | {
            name: rng.choice([*LABELS, 2.5, math.nan, 1e300])
            for name in ("cover_type", "prediction")
        }
        for i in range(300)
    ]
    return dict(
        runs=runs,
        run_params=_with_duplicates(rng, params),
        run_metrics=_with_duplicates(rng, metrics),
        trial_predictions=_with_duplicates(rng, predictions),
    )


def _generate_registry_tables(rng: Random) -> dict[str, list[dict]]:
    depths = {0: 20, 1: 0, 900: 3} | {
        run_id: rng.randrange(7) for run_id in range(2, 34)
    }
    versions = [
        dict(
            model_name=name,
            version_no=version_no,
            run_id=rng.choice([*range(0, 38, 2), None]),
            created_at=at(-version_no),
        )
        | dict(current_stage=rng.choice(STAGES if name else ["Staging"]))
        for name in sorted(set(MODEL_NAMES))
        for version_no in rng.sample(range(1, 9), 5)
    ]
    requests = [
        dict(request_id=request_id, model_name=rng.choice([*MODEL_NAMES[:5], "x"]))
        | dict(
            version_no=rng.choice([*range(1, 9), None]),
            requested_at=at(rng.choice([0, 24, 100, 336, 500])),
        )
        for request_id in range(70)
    ]
    return dict(
        tree_nodes=[
            node
            for run_id, depth in depths.items()
            for node in make_tree_node_rows(run_id, _generate_tree_shape(rng, depth))
        ],
        model_versions=versions,
        stage_requests=_with_duplicates(rng, requests),
    )


def build_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every table except the feature catalog."""
    rng = Random(seed)
    return (
        _generate_parcel_tables(rng)
        | _generate_tracker_tables(rng)
        | _generate_registry_tables(rng)
    )


def write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write the feature catalog and all other tables as Parquet; those missing from ``tables`` are written empty."""
    catalog = [
        dict(
            feature_no=feature_no,
            feature_name=name,
            feature_kind="any",
            lowest=0,
            highest=1 if name in FLAGS else 55,
        )
        for feature_no, name in enumerate(CATALOG_FEATURES)
    ]
    for name in TABLE_SCHEMAS:
        rows = catalog if name == "feature_catalog" else tables.get(name, [])
        pq.write_table(arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)
