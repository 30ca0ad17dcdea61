"""Evaluation metrics for stored trial predictions, and a baseline for comparison."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from coppice.functions import scores
from coppice.operators import evaluation
from coppice.operators.baseline import Baseline
from coppice.operators.examples import filter_labelled
from coppice.schema import LABEL
from coppice.sources.folders import new_scratch_path
from coppice.sources.tables import read_table, write_table


def _read_trial_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trial_predictions")


def _confusion_matrices_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.compute_confusion_matrices(
        _read_trial_predictions(spark, data_dir), "run_id"
    )


def confusion_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count each run's rows by true and predicted class. Counts of rows missing either are written separately."""
    output = output or new_scratch_path(spark, "confusion")
    predictions = _read_trial_predictions(spark, data_dir)
    write_table(evaluation.count_excluded_rows(predictions), output, "left_out_rows")
    return evaluation.with_class_share(
        evaluation.count_confusion_cells(predictions, "run_id"), "run_id"
    )


def confusion_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's confusion matrix, with one column per predicted class."""
    return evaluation.pivot_confusion(
        _read_trial_predictions(spark, data_dir), "run_id"
    )


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per run and class."""
    return evaluation.class_metrics(
        _confusion_matrices_by_run(spark, data_dir), "run_id"
    )


def weighted_f1_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's weighted F1, accuracy and Hamming loss."""
    return _confusion_matrices_by_run(spark, data_dir).select(
        "run_id",
        scores.scored_rows().alias("scored_rows"),
        scores.weighted_f1().alias("weighted_f1"),
        scores.accuracy().alias("accuracy"),
        scores.hamming_loss().alias("hamming_loss"),
    )


def macro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's macro-averaged metrics over all seven classes, and the loss that searches minimize."""
    averages = _confusion_matrices_by_run(spark, data_dir).select(
        "run_id",
        size(
            F.filter(
                scores.class_scores(), lambda class_score: class_score.true_rows > 0
            )
        ).alias("classes_seen"),
        scores.macro_precision().alias("macro_precision"),
        scores.macro_recall().alias("macro_recall"),
        scores.macro_f1().alias("macro_f1"),
    )
    return averages.withColumn("loss", -col("macro_f1"))


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss of each run's class probabilities."""
    return evaluation.compute_log_loss(
        _read_trial_predictions(spark, data_dir), "run_id"
    )


def baseline_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a class for every labelled parcel by sampling from the class distribution."""
    parcels = filter_labelled(read_table(spark, data_dir, "parcels")).select(
        "parcel_id", LABEL
    )
    return Baseline.fit(parcels).predict(parcels, "parcel_id")


def trials_vs_baseline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare each run's weighted F1 with the baseline's on the same rows, and write the baseline confusion counts."""
    output = output or new_scratch_path(spark, "baseline")
    baseline = Baseline.fit(read_table(spark, data_dir, "parcels"))
    trial_confusion = evaluation.count_confusion_cells(
        _read_trial_predictions(spark, data_dir), "run_id"
    )
    baseline_confusion = write_table(
        baseline.draw_cells(trial_confusion, "run_id"), output, "baseline_confusion"
    )
    return baseline.compare(trial_confusion, baseline_confusion, "run_id")
