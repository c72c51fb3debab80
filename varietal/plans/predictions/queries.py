"""Prediction metric queries that read from a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from varietal.plans.predictions import curves
from varietal.sources.tables import read_table


def accuracy_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test accuracy and loss per run and epoch."""
    return curves.compute_accuracy_curve(_load_predictions(spark, data_dir))


def batch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-entropy loss of each training batch, numbered in training order."""
    return curves.compute_batch_losses(_load_predictions(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's test-set confusion matrix for its last evaluated epoch."""
    return curves.compute_final_confusion_matrix(_load_predictions(spark, data_dir))


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.deduplicate_predictions(
        curves.score_predictions(read_table(spark, data_dir, "prediction_log"))
    )
