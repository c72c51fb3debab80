"""Image queries that run directly on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from varietal.operators.confusion import confusion_matrix
from varietal.plans.images import classifier, preparation, scoring
from varietal.sources.folders import new_work_folder
from varietal.sources.tables import read_table, repartition_if_needed


def tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete image as a channels-first tensor with channel means and class name."""
    return preparation.to_tensors(_load_images(spark, data_dir))


def augmented(
    spark: SparkSession, data_dir: str, seed: int = 0, epoch: int = 1
) -> DataFrame:
    """Return the training images, randomly flipped and cropped for the given epoch."""
    return preparation.augment(_load_images(spark, data_dir), seed, epoch)


def epoch_batches(
    spark: SparkSession, data_dir: str, seed: int = 0, epoch: int = 1
) -> DataFrame:
    """Assign images to batches of 64 for one epoch: training images shuffled, test images by ID."""
    return preparation.assign_epoch_batches(
        read_table(spark, data_dir, "labelled_images"), seed, epoch
    )


def network_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute logits for every complete image using the supplied gated network."""
    images = _load_images(spark, data_dir).select("image_id", "pixels")
    return scoring.score_images(images, read_table(spark, data_dir, "network_weights"))


def network_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and accuracy of the supplied gated network for each split."""
    weights = read_table(spark, data_dir, "network_weights")
    scored_df = scoring.score_images(
        preparation.filter_valid_images(_load_images(spark, data_dir)), weights
    )
    num_classes = len(preparation.CLASS_NAMES)
    return confusion_matrix(
        scored_df, ["split_name"], "label", "predicted_label", num_classes
    )


def classifier_curve(
    spark: SparkSession, data_dir: str, checkpoint_dir: str | None = None
) -> DataFrame:
    """Compute accuracy and loss on both splits before training and after each of 45 epochs."""
    work_dir = checkpoint_dir or new_work_folder(spark, "training-progress")
    return classifier.compute_learning_curve(
        read_table(spark, data_dir, "labelled_images"), work_dir
    )


def trained_predictions(
    spark: SparkSession, data_dir: str, checkpoint_dir: str | None = None
) -> DataFrame:
    """Train a classifier on the augmented training images and predict on both splits."""
    work_dir = checkpoint_dir or new_work_folder(spark, "training-progress")
    return classifier.train_and_predict(_load_images(spark, data_dir), work_dir)


def _load_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, data_dir, "labelled_images"))
