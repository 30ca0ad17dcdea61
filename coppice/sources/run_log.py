"""Log runs using the tracker's table schemas, so that existing reports also work on new runs."""

import secrets
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, fields, replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from coppice.learning.settings import TreeSettings
from coppice.operators.tracking import (
    FINISHED,
    SEARCH_RUN_NAME,
    TRIAL_METRIC,
    find_deployed_run,
)
from coppice.schema import CATALOG_FEATURES, TABLE_SCHEMAS
from coppice.session import run_concurrently
from coppice.sources.models import load_model, save_model, read_saved_trees
from coppice.sources.tables import append_rows, read_or_empty, create_literal_table
from coppice.trees.model import Model

# Low bits reserved for trial IDs, which are offsets from the parent search's run ID.
_TRIAL_BITS = 20


def _new_run_id() -> int:
    return secrets.randbits(62 - _TRIAL_BITS) << _TRIAL_BITS


def _now() -> datetime:
    return datetime.now(timezone.utc)


@dataclass(frozen=True)
class RunLog:
    """Logs runs to the ``runs``, ``run_params``, ``run_metrics`` and ``tree_nodes`` tables in a directory.

    The ``runs`` row is written last, so readers only see complete runs. Each run's start time is the time the
    log was opened.
    """

    spark: SparkSession
    folder: str
    experiment_id: int = 0
    opened_at: datetime = field(default_factory=_now)

    def log_search(self, trials: DataFrame) -> int:
        """Log a search run and a child run per trial with its hyperparameters and score. Return the search ID."""
        search_id = _new_run_id()
        search_run = self._run(search_id, SEARCH_RUN_NAME)
        trials = trials.withColumn(
            "run_id", col("trial_no") + lit(search_id).cast("bigint")
        )
        param_names = [
            param.name for param in fields(TreeSettings) if param.name in trials.columns
        ]
        string_params = trials.select(
            "run_id", *[col(name).cast("string") for name in param_names]
        )
        self._append(
            run_params=string_params.unpivot(
                "run_id", param_names, "param_name", "param_value"
            ),
            run_metrics=trials.selectExpr(
                "run_id",
                f"'{TRIAL_METRIC}' AS metric_name",
                "f1_score AS metric_value",
                "now() AS logged_at",
            ),
        )
        common_values = (
            self.experiment_id,
            search_id,
            None,
            FINISHED,
            self.opened_at,
            _now(),
        )
        self._append(
            runs=search_run.union(trials.select("run_id", *map(lit, common_values)))
        )
        return search_id

    def log_fit(
        self,
        run_name: str,
        model: Model,
        settings: TreeSettings,
        metrics: Mapping[str, float] | None = None,
    ) -> Model:
        """Log a final fit as a new run and save its model. Return the model with the new run ID."""
        if tuple(model.feature_order) != CATALOG_FEATURES[: len(model.feature_order)]:
            raise ValueError(
                "Logged trees are served together, so they must number their features like the catalog."
            )
        run_id = _new_run_id()
        model = replace(
            model,
            run_id=run_id,
            nodes=model.nodes.withColumn("run_id", expr(f"{run_id}L")),
        )
        params = {**asdict(settings), "feature_list": ",".join(model.feature_order)}
        rows_by_table = {
            "run_params": [
                (run_id, name, str(value))
                for name, value in params.items()
                if value is not None
            ],
            "run_metrics": [
                (run_id, name, value, _now()) for name, value in (metrics or {}).items()
            ],
        }
        tables = {
            name: create_literal_table(
                self.spark, rows_by_table[name], TABLE_SCHEMAS[name]
            )
            for name in rows_by_table
        }
        run_concurrently(
            self.spark,
            partial(save_model, model, self.folder),
            partial(self._append, **tables),
        )
        self._append(runs=self._run(run_id, run_name))
        return model

    def find_model(self, run_name: str) -> Model | None:
        """Load the saved model of the latest run with the given name, or return None if there is none."""
        runs = read_or_empty(self.spark, self.folder, "runs", TABLE_SCHEMAS["runs"])
        run_id = find_deployed_run(
            runs, read_saved_trees(self.spark, self.folder), run_name
        )
        return None if run_id is None else load_model(self.spark, self.folder, run_id)

    def _run(self, run_id: int, run_name: str) -> DataFrame:
        row = (
            run_id,
            self.experiment_id,
            None,
            run_name,
            FINISHED,
            self.opened_at,
            _now(),
        )
        return create_literal_table(self.spark, [row], TABLE_SCHEMAS["runs"])

    def _append(self, **tables: DataFrame) -> None:
        """Append a single file to each table, since a run produces few rows."""
        append_tasks = [
            partial(append_rows, df.coalesce(1), self.folder, name)
            for name, df in tables.items()
        ]
        run_concurrently(self.spark, *append_tasks)
