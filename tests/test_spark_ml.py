"""Tests that predictions, feature importances, category maps and metrics match Spark ML."""

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array

from coppice.functions import scores
from coppice.learning.settings import Fit, TreeSettings
from coppice.learning.spark_ml import (
    fit_spark_ml_trees,
    import_saved_tree,
    predict_with_forest,
)
from coppice.operators import evaluation
from coppice.operators.categories import CategoryIndexer
from coppice.operators.examples import (
    assemble_feature_array,
    filter_decodable,
    filter_trainable,
)
from coppice.plans import fits
from coppice.schema import DECODED_FEATURES, FEATURES
from coppice.sources.tables import read_table
from coppice.trees.explain import rank_features
from coppice.trees.model import Model
from tests.support import assert_same_rows, make_examples_df, collect_sorted_rows


@pytest.fixture(scope="module")
def parcels(spark, small_dir):
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="vector")
    return assembler.transform(
        filter_trainable(read_table(spark, small_dir, "parcels"))
    )


@pytest.fixture(scope="module")
def fitted(parcels):
    return DecisionTreeClassifier(
        featuresCol="vector", labelCol="cover_type", leafCol="leaf_id"
    ).fit(parcels)


@pytest.fixture(scope="module")
def imported(spark, fitted, tmp_path_factory) -> Model:
    path = str(tmp_path_factory.mktemp("saved") / "tree")
    fitted.save(path)
    return Model(5, import_saved_tree(spark, path, 5), FEATURES)


@pytest.fixture(scope="module")
def predicted(fitted, parcels):
    """Return Spark ML's predictions, dropping the probability of the unused class 0."""
    df = fitted.transform(parcels).withColumn(
        "probability", vector_to_array("probability")
    )
    return df.selectExpr(
        "parcel_id",
        "cover_type",
        "prediction",
        "leaf_id",
        "slice(probability, 2, 7) probability",
    )


def test_imported_tree_predictions_match_spark_ml(imported, parcels, predicted):
    scored_df = imported.with_probabilities(
        imported.score(parcels, "parcel_id", "cover_type")
    )
    assert_same_rows(
        collect_sorted_rows(scored_df, *predicted.columns),
        collect_sorted_rows(predicted),
    )


def test_feature_importances_match_spark_ml(imported, fitted):
    expected = [
        (name, importance)
        for name, importance in zip(
            FEATURES, fitted.featureImportances.toArray().tolist()
        )
        if importance
    ]
    ranked_df = rank_features(imported.nodes, imported.feature_names())
    assert_same_rows(
        collect_sorted_rows(ranked_df, "feature_name", "importance"), expected
    )


def test_metrics_match_spark_ml(fitted, parcels, predicted):
    def expected_metric(metric: str, label: int = 1):
        evaluator = MulticlassClassificationEvaluator(
            labelCol="cover_type", metricName=metric, metricLabel=label
        )
        return pytest.approx(evaluator.evaluate(fitted.transform(parcels)))

    confusion_df = evaluation.compute_confusion_matrices(predicted)
    overall_metrics = confusion_df.select(
        scores.weighted_f1(), scores.accuracy(), scores.hamming_loss()
    ).first()
    assert list(overall_metrics) == [
        expected_metric("f1"),
        expected_metric("accuracy"),
        expected_metric("hammingLoss"),
    ]
    assert evaluation.compute_log_loss(predicted).first().log_loss == expected_metric(
        "logLoss"
    )

    class_3_metrics = (
        evaluation.class_metrics(confusion_df).where("cover_type = 3").first()
    )
    assert class_3_metrics.class_precision == expected_metric("precisionByLabel", 3)
    assert class_3_metrics.class_recall == expected_metric("truePositiveRateByLabel", 3)


def test_category_maps_match_vector_indexer(spark, odd_dir):
    examples = assemble_feature_array(
        filter_decodable(filter_trainable(read_table(spark, odd_dir, "parcels"))),
        features=DECODED_FEATURES,
    )
    vectors = examples.select(array_to_vector("features").alias("vector"))
    expected = (
        VectorIndexer(maxCategories=40, inputCol="vector", outputCol="indexed")
        .fit(vectors)
        .categoryMaps
    )
    actual = CategoryIndexer.fit(examples).values
    assert {
        feature_index: sorted(mapping, key=mapping.get)
        for feature_index, mapping in expected.items()
    } == actual


def test_both_learners_have_similar_holdout_f1(spark, medium_dir):
    level_wise, spark_ml = sorted(fits.learner_agreement(spark, medium_dir).collect())
    assert (level_wise.train_rows, sum(level_wise.confusion)) == (
        spark_ml.train_rows,
        sum(spark_ml.confusion),
    )
    assert level_wise.weighted_f1 == pytest.approx(spark_ml.weighted_f1, abs=0.02)
    assert level_wise.weighted_f1 > 0.6


def test_fits_are_independent_of_partitioning(spark, medium_dir):
    examples = assemble_feature_array(
        filter_trainable(read_table(spark, medium_dir, "parcels")), "parcel_id"
    )
    settings = TreeSettings(3, 32)

    def fit_and_collect(train_df) -> tuple:
        predictions_df = predict_with_forest(
            train_df, examples, settings, trees=3, features_per_node=8
        )
        return collect_sorted_rows(
            fit_spark_ml_trees(train_df, [Fit(settings)])
        ), collect_sorted_rows(predictions_df, "parcel_id", "prediction")

    assert fit_and_collect(examples) == fit_and_collect(examples.repartition(5))


def test_rejects_settings_unsupported_by_spark_ml(spark):
    with pytest.raises(ValueError, match="Spark ML needs max_bins"):
        fit_spark_ml_trees(
            make_examples_df(spark, [([1], 1)]), [Fit(TreeSettings(splitter="random"))]
        )
