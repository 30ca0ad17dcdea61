"""End-to-end training jobs that load raw files, train and evaluate a tree, and write a report."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from coppice.functions import scores
from coppice.functions.draws import DEFAULT_SEED
from coppice.jobs.ingest import load_for_training
from coppice.learning.fitting import fit_categorical_model, fit_model, fit_shallow_model
from coppice.learning.growth import TreeGrower
from coppice.learning.settings import Fit, Learner
from coppice.operators import profile
from coppice.operators.baseline import Baseline
from coppice.operators.categories import CategoryIndexer, learn_category_maps
from coppice.operators.evaluation import (
    class_metrics,
    compute_confusion_matrices,
    with_confusion_matrix,
)
from coppice.operators.examples import (
    assemble_feature_array,
    filter_decodable,
    decoded_examples,
)
from coppice.operators.splits import hold_out_twice, filter_subsets, subset_sizes
from coppice.operators.tracking import DEPLOYED_RUN_NAME
from coppice.schema import LABEL
from coppice.search.grid import (
    GRID_COLUMNS,
    GRID_SCHEMA,
    SearchResult,
    grid_values,
    search_grid,
)
from coppice.search.trials import Holdout
from coppice.session import run_concurrently
from coppice.sources.run_log import RunLog
from coppice.sources.tables import create_literal_table, write_table, write_tables
from coppice.trees import explain
from coppice.trees.model import Model

_VALIDATION_HOLDOUT = Holdout(("fit",), "validation")
_TRAINING_SUBSETS = ("fit", "validation")


def _predict_test_set(model: Model, test_df: DataFrame) -> DataFrame:
    predictions = model.with_probabilities(model.predict(test_df))
    return predictions.select("line_id", LABEL, "prediction", "probability", "leaf_id")


def _row_count_columns(examples: DataFrame) -> dict:
    subset_counts = subset_sizes(examples)
    row_counts = {
        "used_rows": subset_counts.total(),
        "train_rows": sum(subset_counts[subset] for subset in _TRAINING_SUBSETS),
    }
    return {name: lit(count).cast("bigint") for name, count in row_counts.items()}


def _write_data_profile(parcels: DataFrame, output: str) -> None:
    write_tables(
        output,
        preview=profile.preview(parcels, "line_id"),
        column_summary=profile.summarize_columns(parcels),
    )


def _fit_and_describe_shallow(
    examples: DataFrame, output: str, learner: Learner
) -> Model:
    model = fit_shallow_model(examples, _TRAINING_SUBSETS, learner)
    write_tables(
        output,
        shallow_description=explain.render_trees(
            explain.describe_nodes(model.nodes, model.feature_names())
        ),
        shallow_importances=explain.rank_features(model.nodes, model.feature_names()),
    )
    return model


def _tune_and_refit(
    examples: DataFrame, learner: Learner
) -> tuple[SearchResult, Model]:
    search_result = search_grid(examples, [_VALIDATION_HOLDOUT], learner=learner)
    return search_result, fit_model(
        examples, Fit(search_result.best, _TRAINING_SUBSETS), learner
    )


def train_on_flags(
    spark: SparkSession, input_path: str, output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train a shallow and a grid-searched tree on all 54 features and compare both with the baseline on one test set.

    Writes ``examples``, ``quarantined_lines``, ``preview``, ``column_summary``, ``shallow_description``,
    ``shallow_importances``, ``validation_scores``, ``test_predictions``, ``class_metrics`` (with each class's
    true-positive rate as ``class_recall``) and the returned ``report``, which has one row per model. The tuned
    tree is logged as a run, so ``output`` can be used as the tracker directory for deployment.
    """
    run_log = RunLog(spark, output)
    parcels = load_for_training(spark, input_path, output)
    examples = hold_out_twice(
        assemble_feature_array(parcels, "line_id"), "line_id", seed=seed
    )
    with TreeGrower(_TRAINING_SUBSETS) as grower:
        (search_result, tuned_model), shallow_model, baseline, row_count_columns, _ = (
            run_concurrently(
                spark,
                partial(_tune_and_refit, examples, grower),
                partial(_fit_and_describe_shallow, examples, output, grower),
                partial(Baseline.fit, parcels, seed),
                partial(_row_count_columns, examples),
                partial(_write_data_profile, parcels, output),
            )
        )

    test_df = filter_subsets(examples, "test")
    predictions_by_model = {
        "baseline": baseline.predict(test_df.select("line_id", LABEL), "line_id"),
        "shallow": _predict_test_set(shallow_model, test_df),
        "tuned": _predict_test_set(tuned_model, test_df),
    }
    prediction_dfs = [
        df.withColumn("model", lit(name)) for name, df in predictions_by_model.items()
    ]
    predictions = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), prediction_dfs
    )
    output_tables, _ = run_concurrently(
        spark,
        partial(
            write_tables,
            output,
            test_predictions=predictions,
            validation_scores=search_result.trials,
        ),
        partial(run_log.log_fit, DEPLOYED_RUN_NAME, tuned_model, search_result.best),
    )

    null_settings = (None,) * len(GRID_COLUMNS)
    settings_rows = [
        (name, *(grid_values(search_result.best) if name == "tuned" else null_settings))
        for name in predictions_by_model
    ]
    models_df = create_literal_table(
        spark, settings_rows, f"model string, {GRID_SCHEMA}"
    ).withColumns(row_count_columns)
    report = with_confusion_matrix(
        models_df, output_tables["test_predictions"], "model"
    ).withColumns(
        {
            "weighted_f1": scores.weighted_f1(),
            "macro_precision": scores.macro_precision(),
            "macro_recall": scores.macro_recall(),
        }
    )
    report = write_table(report, output, "report")
    write_table(class_metrics(report, "model"), output, "class_metrics")
    return report


def train_on_categories(
    spark: SparkSession, input_path: str, output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Grid-search and evaluate a tree that treats wilderness, soil and other low-cardinality features as unordered.

    Each fit learns its category maps from its own training data, and rows with unseen categories are excluded
    from its evaluation. Writes ``examples``, ``quarantined_lines``, ``category_maps``,
    ``validation_scores``, ``test_predictions`` and the returned one-row ``report``. The tree is logged as a run
    together with its maps, so ``output`` can be used as the tracker directory for deployment.
    """
    run_log = RunLog(spark, output)
    parcels = filter_decodable(load_for_training(spark, input_path, output))
    assign_subsets = partial(hold_out_twice, id_column="line_id", seed=seed)

    def tune(examples: DataFrame) -> SearchResult:
        indexer = CategoryIndexer.fit(
            filter_subsets(examples, *_VALIDATION_HOLDOUT.train)
        )
        return search_grid(
            indexer.index(examples),
            [_VALIDATION_HOLDOUT],
            categories=indexer.category_counts,
        )

    def fit_final_indexer(examples: DataFrame) -> CategoryIndexer:
        category_maps = learn_category_maps(
            filter_subsets(examples, *_TRAINING_SUBSETS)
        )
        return CategoryIndexer.from_maps(
            write_table(category_maps, output, "category_maps")
        )

    with decoded_examples(parcels, "line_id") as decoded_df:
        examples = assign_subsets(decoded_df).drop("line_id")
        tasks = [
            partial(fn, examples)
            for fn in (tune, fit_final_indexer, _row_count_columns)
        ]
        search_result, indexer, row_count_columns = run_concurrently(spark, *tasks)
        model = fit_categorical_model(
            examples, indexer, search_result.best, _TRAINING_SUBSETS
        )
    predictions = _predict_test_set(
        model,
        model.examples(
            filter_subsets(assign_subsets(parcels), "test"), "line_id", LABEL
        ),
    )
    output_tables, _ = run_concurrently(
        spark,
        partial(
            write_tables,
            output,
            test_predictions=predictions,
            validation_scores=search_result.trials,
        ),
        partial(run_log.log_fit, DEPLOYED_RUN_NAME, model, search_result.best),
    )

    report = (
        compute_confusion_matrices(output_tables["test_predictions"])
        .withColumns(
            {
                name: lit(value)
                for name, value in zip(GRID_COLUMNS, grid_values(search_result.best))
            }
        )
        .withColumns(row_count_columns)
        .withColumn(
            "skipped_rows", col("used_rows") - col("train_rows") - scores.scored_rows()
        )
        .withColumn("weighted_f1", scores.weighted_f1())
        .select(
            *GRID_COLUMNS,
            "used_rows",
            "train_rows",
            "skipped_rows",
            "confusion",
            "weighted_f1",
        )
    )
    return write_table(report, output, "report")
