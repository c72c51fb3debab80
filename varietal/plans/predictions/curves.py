"""Evaluate logged predictions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, desc, rank

from varietal.functions.scores import all_finite, argmax, cross_entropy
from varietal.operators.confusion import confusion_matrix
from varietal.operators.ordering import with_row_number

NUM_CLASSES = 10
CURVE_KEY = ("run_id", "epoch_no", "split_name")
CURVE_SCHEMA = """
    run_id bigint, epoch_no int, split_name string, image_count bigint, accuracy double,
    mean_loss double"""


def score_predictions(
    prediction_log: DataFrame, num_classes: int = NUM_CLASSES
) -> DataFrame:
    """Drop invalid log rows and replace the logits with ``predicted_label`` and ``loss``."""
    logits, label = col("logits"), col("label")
    valid_rows = prediction_log.filter(
        label.between(0, num_classes - 1) & all_finite(logits, num_classes)
    )
    return valid_rows.select(
        *CURVE_KEY,
        "batch_no",
        "image_id",
        "label",
        argmax(logits).alias("predicted_label"),
        cross_entropy(logits, label, num_classes).alias("loss"),
    )


def deduplicate_predictions(scored_predictions: DataFrame) -> DataFrame:
    """Deduplicate batch or streaming predictions for use in the metric functions below."""
    return scored_predictions.dropDuplicates([*CURVE_KEY, "image_id"])


def compute_accuracy_curve(predictions: DataFrame) -> DataFrame:
    """Compute accuracy and mean loss per run, epoch and split, weighting all images equally."""
    is_correct = (col("predicted_label") == col("label")).cast("double")
    return predictions.groupBy(*CURVE_KEY).agg(
        count("*").alias("image_count"),
        avg(is_correct).alias("accuracy"),
        avg("loss").alias("mean_loss"),
    )


def compute_batch_losses(predictions: DataFrame) -> DataFrame:
    """Compute the mean loss per training batch and number each run's steps in training order."""
    step_cols = ["epoch_no", "batch_no"]
    batches = (
        predictions.filter(col("split_name") == "train")
        .groupBy("run_id", *step_cols)
        .agg(count("*").alias("image_count"), avg("loss").alias("mean_loss"))
    )
    numbered = with_row_number(batches, ["run_id"], step_cols, "step_no")
    return numbered.select("run_id", *step_cols, "step_no", "image_count", "mean_loss")


def compute_final_confusion_matrix(
    predictions: DataFrame, num_classes: int = NUM_CLASSES
) -> DataFrame:
    """Compute each run's test-set confusion matrix for the latest epoch with test predictions."""
    epoch_key = ["run_id", "epoch_no"]
    test_predictions = predictions.filter(col("split_name") == "test")
    cells = confusion_matrix(
        test_predictions, epoch_key, "label", "predicted_label", num_classes
    )
    epoch_rank = rank().over(Window.partitionBy("run_id").orderBy(desc("epoch_no")))
    latest_cells = cells.withColumn("recency", epoch_rank).filter(col("recency") == 1)
    return latest_cells.select(
        *epoch_key, "label", "predicted_label", "cell_count", "cell_share"
    )
