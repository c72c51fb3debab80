"""Train a ten-class multilayer perceptron with MLlib, re-augmenting the images every epoch.

The features are mean colours and edge strengths over a coarse grid. MLlib aggregates the
cross-entropy gradient across the cluster, so every step uses the full training set.
"""

import logging
import sys
from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, get, greatest, lit, struct, transform

from varietal.functions.scores import argmax
from varietal.operators.batches import map_chunks
from varietal.plans.images import preparation
from varietal.sources.folders import materialize
from varietal.sources.tables import create_local_table

log = logging.getLogger(__name__)

CURVE_SCHEMA = """
    epoch_no int, split_name string, image_count bigint, accuracy double, mean_loss double"""
PROGRESS_SCHEMA = f"{CURVE_SCHEMA}, step_losses array<double>"

_IMAGE_COLUMNS = ("image_id", "split_name", "label")
_NUM_CLASSES = len(preparation.CLASS_NAMES)
_GRID_SIZE = 2
_CELL_SIZE = preparation.IMAGE_SIZE // _GRID_SIZE
# Right, down and the two diagonals.
_EDGE_DIRECTIONS = ((0, 1), (1, 0), (1, 1), (1, -1))
_NUM_FEATURES = _GRID_SIZE * _GRID_SIZE * (3 + len(_EDGE_DIRECTIONS))
# Cell sums for this many epochs take about half the space of the raw pixels.
_EPOCHS_PER_SCAN = 12
# Small enough for a chunk's image planes to fit in the CPU cache.
_CHUNK_ROWS = 64


class TrainingConfig(NamedTuple):
    """Hyperparameters for model size and training length."""

    hidden_units: int = 24
    epochs: int = 3
    steps_per_epoch: int = 10
    seed: int = 0


DEFAULT_TRAINING_CONFIG = TrainingConfig()
LONG_TRAINING_CONFIG = TrainingConfig(epochs=45, steps_per_epoch=2)


def train_and_predict(
    images_df: DataFrame,
    progress_dir: str,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Fit on the training split and predict class probabilities for every valid image.

    Per-epoch metrics (see `compute_learning_curve`) are appended to Parquet in ``progress_dir``.
    """
    uniform_df = _predict(
        preparation.filter_valid_images(images_df),
        lit([1 / _NUM_CLASSES] * _NUM_CLASSES),
    )
    *_, final_df = uniform_df, *_train(images_df, progress_dir, config)
    return final_df


def compute_learning_curve(
    images_df: DataFrame,
    progress_dir: str,
    config: TrainingConfig = LONG_TRAINING_CONFIG,
) -> DataFrame:
    """Compute accuracy and cross-entropy on both full splits per epoch; epoch 0 is untrained.

    After each epoch, its metrics and per-step losses are appended to a new table in
    ``progress_dir``. The result is empty if there are no training images.
    """
    spark = images_df.sparkSession
    if not list(_train(images_df, progress_dir, config)):
        return create_local_table(spark, [], CURVE_SCHEMA)
    return spark.read.schema(CURVE_SCHEMA).parquet(progress_dir)


def _train(
    images_df: DataFrame, progress_dir: str, config: TrainingConfig
) -> Iterator[DataFrame]:
    """Train the model, yielding predictions before training and after each epoch."""
    train_df = preparation.filter_training_images(images_df)
    if train_df.isEmpty():
        log.warning(
            "There is no usable training image, so all classes stay equally likely."
        )
        return
    features_df = materialize(
        _extract_features(preparation.filter_valid_images(images_df)), "image-features"
    )
    scaler = StandardScaler(inputCol="grid", outputCol="features", withMean=True).fit(
        features_df.filter(col("split_name") == "train")
    )
    estimator = MultilayerPerceptronClassifier(
        layers=[_NUM_FEATURES, config.hidden_units, _NUM_CLASSES],
        maxIter=0,
        seed=config.seed,
    )
    with closing(_iter_augmented_epochs(train_df, config)) as epoch_dfs:
        for epoch, augmented_df in enumerate(epoch_dfs):
            model = estimator.fit(scaler.transform(augmented_df))
            estimator.setInitialWeights(model.weights).setMaxIter(
                config.steps_per_epoch
            )
            scored_df = model.transform(scaler.transform(features_df))
            predictions_df = _predict(scored_df, vector_to_array(col("probability")))
            _record_progress(
                predictions_df, epoch, model.summary().objectiveHistory, progress_dir
            )
            yield predictions_df


def _iter_augmented_epochs(
    train_df: DataFrame, config: TrainingConfig
) -> Iterator[DataFrame]:
    """Yield training labels and features with new random augmentations per epoch, starting at 0.

    Reading the pixels costs far more than augmenting them, so one scan serves several epochs.
    """
    epochs = range(config.epochs + 1)
    for start_epoch in epochs[::_EPOCHS_PER_SCAN]:
        scan_epochs = epochs[start_epoch : start_epoch + _EPOCHS_PER_SCAN]
        sums_df = _compute_augmented_sums(train_df, config.seed, scan_epochs).persist()
        try:
            for epoch in scan_epochs:
                yield sums_df.select("label", _to_feature_vector(f"epoch_{epoch}"))
        finally:
            sums_df.unpersist()


def _compute_augmented_sums(train_df: DataFrame, seed: int, epochs: range) -> DataFrame:
    """Return each image's label and, as ``epoch_<n>``, its cell sums after that epoch's flip and crop."""
    epoch_cols = [f"epoch_{epoch}" for epoch in epochs]

    def process_chunk(chunk: pa.RecordBatch) -> list[np.ndarray]:
        params = [chunk[name].flatten() for name in epoch_cols]
        return [
            *map(
                _compute_cell_sums,
                preparation.iter_augmentations(
                    preparation.decode_images(chunk), params
                ),
            )
        ]

    params_df = train_df
    for epoch, name in zip(epochs, epoch_cols, strict=True):
        params_df = preparation.with_augmentation_params(params_df, seed, epoch)
        params_df = params_df.withColumn(
            name, struct(*preparation.AUGMENTATION_COLUMNS)
        )
    sums_schema = ", ".join(f"{name} array<int>" for name in epoch_cols)
    return map_chunks(
        params_df.drop(*preparation.AUGMENTATION_COLUMNS),
        process_chunk,
        ["label"],
        sums_schema,
        _CHUNK_ROWS,
    )


def _predict(images_df: DataFrame, probabilities: Column) -> DataFrame:
    probabilities_df = images_df.select(
        *_IMAGE_COLUMNS, probabilities.alias("probabilities")
    )
    return probabilities_df.withColumn("predicted_label", argmax(col("probabilities")))


def _extract_features(images_df: DataFrame) -> DataFrame:
    def process_chunk(chunk: pa.RecordBatch) -> list[np.ndarray]:
        return [_compute_cell_sums(preparation.decode_images(chunk))]

    sums_df = map_chunks(
        images_df, process_chunk, _IMAGE_COLUMNS, "sums array<int>", _CHUNK_ROWS
    )
    return sums_df.select(*_IMAGE_COLUMNS, _to_feature_vector("sums"))


def _to_feature_vector(sums_col: str) -> Column:
    """Convert cell sums to a vector of cell means, with pixel values scaled to [0, 1]."""
    means = transform(sums_col, lambda total: total / (255 * _CELL_SIZE * _CELL_SIZE))
    return array_to_vector(means).alias("grid")


def _compute_cell_sums(pictures: np.ndarray) -> np.ndarray:
    """Sum each image's colour channels and edge strengths within every grid cell."""
    # Move the batch axis last so every operation runs over long contiguous blocks of memory.
    channels = pictures.transpose(3, 1, 2, 0).astype(np.int16, order="C")
    brightness = channels.sum(axis=0, dtype=np.int16)
    edges = [
        np.abs(brightness - np.roll(brightness, shift, (0, 1)))
        for shift in _EDGE_DIRECTIONS
    ]
    cells = [
        plane.reshape(_GRID_SIZE, _CELL_SIZE, _GRID_SIZE, _CELL_SIZE, -1)
        for plane in (*channels, *edges)
    ]
    # The sum of one cell column fits in int16, but the sum of a whole cell needs int32.
    sums = [
        plane.sum(axis=1, dtype=np.int16).sum(axis=2, dtype=np.int32) for plane in cells
    ]
    return np.moveaxis(np.stack(sums), -1, 0)


def _record_progress(
    predictions_df: DataFrame, epoch: int, losses: list[float], progress_dir: str
) -> None:
    is_correct = (col("predicted_label") == col("label")).cast("double")
    likelihood = greatest(get("probabilities", "label"), lit(sys.float_info.min))
    metric_aggs = [count("*"), avg(is_correct), avg(-F.log(likelihood))]
    split_metrics = predictions_df.groupBy("split_name").agg(*metric_aggs).collect()
    log.info(
        "epoch %d: training loss %.4f, %s",
        epoch,
        losses[-1],
        [*map(tuple, split_metrics)],
    )
    rows = [(epoch, *metrics, losses) for metrics in split_metrics]
    progress_df = create_local_table(predictions_df.sparkSession, rows, PROGRESS_SCHEMA)
    progress_df.coalesce(1).write.parquet(
        progress_dir, mode="append" if epoch else "errorifexists"
    )
