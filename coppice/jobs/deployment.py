"""Jobs for model deployment and batch scoring."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from coppice.functions import scores
from coppice.functions.draws import DEFAULT_SEED
from coppice.functions.features import is_complete, is_decodable
from coppice.learning.fitting import STANDARD_TREE, fit_categorical_model, fit_model
from coppice.learning.settings import Fit
from coppice.operators.categories import CategoryIndexer
from coppice.operators.evaluation import compute_confusion_matrices
from coppice.operators.examples import (
    assemble_feature_array,
    label_parcels_from_checks,
    filter_decodable,
    filter_trainable,
)
from coppice.operators.skew import join_lookup
from coppice.operators.splits import assign_holdout, filter_subsets, subset_sizes
from coppice.operators.staging import production_versions
from coppice.operators.tracking import DEPLOYED_RUN_NAME, TEST_METRIC, find_deployed_run
from coppice.schema import DECODED_FEATURES, LABEL
from coppice.session import run_concurrently
from coppice.sources.models import model_from_saved_trees, read_saved_trees
from coppice.sources.production import Production
from coppice.sources.registry import Registry
from coppice.sources.run_log import RunLog
from coppice.sources.tables import (
    materialize,
    read_as,
    read_table,
    create_literal_table,
    write_table,
    write_tables,
)
from coppice.trees.explain import rank_features
from coppice.trees.model import Model

_CHALLENGE_SCHEMA = "model string, old_rows bigint, new_rows bigint, confusion array<bigint>, macro_f1 double, is_winner boolean"


def load_deployed_model(
    spark: SparkSession, tracker_dir: str, run_name: str = DEPLOYED_RUN_NAME
) -> Model:
    """Load the saved model for a run name. If none exists, the returned model scores no rows.

    The model's nodes are materialized once to avoid rescanning the table of all saved trees.
    """
    saved_trees = read_saved_trees(spark, tracker_dir)
    run_id = find_deployed_run(
        read_table(spark, tracker_dir, "runs"), saved_trees, run_name
    )
    return model_from_saved_trees(
        materialize(saved_trees.where(col("run_id") == lit(run_id)), "deployed_tree"),
        run_id,
    )


def score_batch(
    spark: SparkSession,
    tracker_dir: str,
    input_path: str,
    output: str,
    run_name: str = DEPLOYED_RUN_NAME,
) -> DataFrame:
    """Load the model deployed under a run name and run ``score_and_explain`` on a batch."""
    return score_and_explain(
        load_deployed_model(spark, tracker_dir, run_name), input_path, output
    )


def score_and_explain(model: Model, input_path: str, output: str) -> DataFrame:
    """Score the messages in a Parquet file or directory.

    Writes the model's ``feature_importances`` and the returned ``predictions``, which include class probabilities
    and decision paths. Messages that the model cannot score are kept with a null prediction.
    """
    feed = read_as(model.nodes.sparkSession, input_path, "parcel_feed")
    columns = ["message_id", "parcel_id", "run_id", "prediction"]
    scored_df = model.predict(
        feed.select("message_id", "parcel_id", model.features()), traced=True
    )
    explained_df = model.with_probabilities(
        scored_df.select(*columns, "node_no", "node_path").distinct()
    )
    output_tables = write_tables(
        output,
        predictions=explained_df.select(*columns, "probability", "node_path"),
        feature_importances=rank_features(model.nodes, model.feature_names()),
    )
    return output_tables["predictions"]


def publish_models(
    versions: DataFrame, saved_trees: DataFrame, production: Production
) -> DataFrame:
    """Publish each model's production version with a copy of its saved tree, and return the outcome per model."""
    prod_versions = production_versions(versions)
    production.publish(prod_versions, saved_trees)
    node_counts = materialize(
        production.trees().groupBy("run_id").agg(count("*").alias("nodes")),
        "published_trees",
    )
    return join_lookup(
        prod_versions, node_counts, "run_id", spread_by="model_name"
    ).selectExpr(
        *prod_versions.columns,
        "CASE WHEN version_no IS NULL THEN 'no_production' WHEN nodes IS NULL THEN 'no_tree'"
        " ELSE 'published' END AS outcome",
        "nodes",
    )


def _ensure_released(
    fit_fn: Callable[[], Model], run_log: RunLog, registry: Registry, name: str
) -> tuple[int | None, Model]:
    """Idempotently fit, log and release the standard tree, then load it from production.

    If there is no training data, nothing is released and the returned model scores no rows.
    """
    logged_model = run_log.find_model(name)
    if logged_model is None:
        fitted_model = fit_fn()
        if fitted_model.nodes.isEmpty():
            return None, Model(None, fitted_model.nodes)
        logged_model = run_log.log_fit(name, fitted_model, STANDARD_TREE)
    registry.release(name, logged_model)
    return registry.production.load(name)


def train_and_release(
    parcels: DataFrame,
    feed: DataFrame,
    registry: Registry,
    output: str,
    model_name: str = DEPLOYED_RUN_NAME,
) -> DataFrame:
    """Train, log and release the standard tree, then write ``predictions`` from the released model.

    Rerunning with the same ``output`` reuses the logged run instead of training or registering the model
    again. If there are no trainable parcels, nothing is released or scored.
    """

    def fit() -> Model:
        return fit_model(
            assemble_feature_array(filter_trainable(parcels)), Fit(STANDARD_TREE)
        )

    version_no, model = _ensure_released(
        fit, RunLog(parcels.sparkSession, output), registry, model_name
    )
    scored_df = model.score(feed, "message_id", "parcel_id").drop("features").distinct()
    predictions = model.with_probabilities(scored_df).select(
        "message_id",
        "parcel_id",
        lit(version_no).cast("bigint").alias("version_no"),
        "probability",
        "prediction",
    )
    return write_table(predictions, output, "predictions")


def train_and_release_categorical(
    parcels: DataFrame,
    feed: DataFrame,
    registry: Registry,
    output: str,
    model_name: str = "categorical_tree",
) -> DataFrame:
    """Like ``train_and_release``, but with unordered categorical features that the model decodes from raw rows.

    ``predictions`` has one row per training parcel and per message. Its ``outcome`` is ``incomplete`` if a feature
    is null or a one-hot group has no flag set, ``unseen`` if a category was absent from the training data, and
    ``scored`` otherwise.
    """
    train_df = filter_decodable(filter_trainable(parcels))

    def fit() -> Model:
        examples = assemble_feature_array(train_df, features=DECODED_FEATURES)
        return fit_categorical_model(
            examples, CategoryIndexer.fit(examples), STANDARD_TREE
        )

    _, model = _ensure_released(
        fit, RunLog(parcels.sparkSession, output), registry, model_name
    )

    def score_rows(df: DataFrame, source: str, id_column: str) -> DataFrame:
        has_valid_features = (is_complete() & is_decodable()).alias("is_whole")
        return model.predict(
            df.select(id_column, has_valid_features, model.features())
        ).selectExpr(
            f"'{source}' AS source",
            f"{id_column} AS row_id",
            "CASE WHEN NOT is_whole THEN 'incomplete' WHEN node_no IS NULL THEN 'unseen' ELSE 'scored' END AS outcome",
            "node_no",
            "leaf_id",
            "prediction",
        )

    scored_df = score_rows(train_df, "train", "parcel_id").union(
        score_rows(feed, "feed", "message_id").distinct()
    )
    predictions = model.with_probabilities(scored_df).selectExpr(
        "source",
        "row_id",
        "outcome",
        "leaf_id",
        "raw_prediction AS class_counts",
        "prediction",
    )
    return write_table(predictions, output, "predictions")


def retrain_and_compare(
    champion: Model,
    parcels: DataFrame,
    feed: DataFrame,
    field_checks: DataFrame,
    output: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Retrain with parcels labelled by field checks, holding out 10% of them to compare with the deployed champion.

    Writes ``new_examples`` and logs the retrained challenger with its score. The challenger is published to
    ``production`` only if its macro F1 is strictly higher. Returns an empty DataFrame if no model is deployed.
    """
    spark = parcels.sparkSession
    if champion.run_id is None:
        return create_literal_table(spark, [], _CHALLENGE_SCHEMA)
    run_log = RunLog(spark, output)
    new_examples = write_table(
        assign_holdout(
            label_parcels_from_checks(feed, field_checks), "parcel_id", seed=seed
        ),
        output,
        "new_examples",
    )
    examples = assemble_feature_array(
        filter_trainable(parcels).withColumn("subset", lit("old")), "subset"
    ).union(assemble_feature_array(new_examples, "subset"))

    def evaluate(model: Model):
        confusion_df = compute_confusion_matrices(
            model.score(filter_subsets(new_examples, "test"), LABEL)
        )
        return confusion_df.withColumn("macro_f1", scores.macro_f1()).first()

    retrain = partial(fit_model, examples, Fit(STANDARD_TREE, ("old", "train")))
    challenger, champion_metrics, subset_counts = run_concurrently(
        spark, retrain, partial(evaluate, champion), partial(subset_sizes, examples)
    )
    challenger_metrics = evaluate(challenger)
    logged_model = run_log.log_fit(
        "retrained_tree",
        challenger,
        STANDARD_TREE,
        {TEST_METRIC: challenger_metrics.macro_f1},
    )
    is_improved = challenger_metrics.macro_f1 > champion_metrics.macro_f1
    if is_improved:
        Production(spark, f"{output}/production").publish_model(
            DEPLOYED_RUN_NAME, logged_model
        )
    row_counts = subset_counts["old"], subset_counts["train"] + subset_counts["test"]
    results = [
        ("deployed", *row_counts, *champion_metrics, not is_improved),
        ("retrained", *row_counts, *challenger_metrics, is_improved),
    ]
    return create_literal_table(spark, results, _CHALLENGE_SCHEMA)
