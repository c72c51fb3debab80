"""Preprocess stored images for training: tensor conversion, augmentation and batching.

All randomness is derived from a hash of the seed, the epoch and the image ID. Results are therefore
deterministic across task retries after executor loss and independent of input order.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, length, lit, pmod, when, xxhash64

from varietal.functions.scores import class_name
from varietal.operators.batches import to_byte_matrix, map_chunks
from varietal.operators.ordering import with_row_number

# Class names, indexed by label.
CLASS_NAMES = (
    "airplane",
    "automobile",
    "bird",
    "cat",
    "deer",
    "dog",
    "frog",
    "horse",
    "ship",
    "truck",
)
IMAGE_SIZE = 32
IMAGE_SHAPE = (IMAGE_SIZE, IMAGE_SIZE, 3)
PADDING = 4
BATCH_SIZE = 64
AUGMENTATION_COLUMNS = ("flipped", "row_offset", "column_offset")


def filter_complete_images(images: DataFrame) -> DataFrame:
    """Return the images whose pixel buffer has the expected length."""
    return images.filter(length("pixels") == math.prod(IMAGE_SHAPE))


def filter_valid_images(images: DataFrame) -> DataFrame:
    """Return the complete images with a valid label in the 'train' or 'test' split."""
    has_valid_label = col("label").between(0, len(CLASS_NAMES) - 1)
    return filter_complete_images(images).filter(
        has_valid_label & col("split_name").isin("train", "test")
    )


def filter_training_images(images: DataFrame) -> DataFrame:
    """Return the valid images in the 'train' split."""
    return filter_valid_images(images).filter(col("split_name") == "train")


def to_tensors(images: DataFrame) -> DataFrame:
    """Convert each complete image to a CHW tensor scaled to [0, 1], with per-channel means."""

    def convert_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        channels_first = np.ascontiguousarray(
            decode_images(batch).transpose(0, 3, 1, 2)
        )
        return [
            channels_first / np.float32(255),
            *channels_first.mean(axis=(2, 3)).T / 255,
        ]

    class_name_col = class_name(col("label"), CLASS_NAMES).alias("class_name")
    input_df = filter_complete_images(images).select(
        "image_id", class_name_col, "pixels"
    )
    added_schema = (
        "tensor array<float>, mean_red double, mean_green double, mean_blue double"
    )
    return map_chunks(
        input_df, convert_batch, ["image_id", "class_name"], added_schema, 512
    )


def seeded_hash(salt: str, seed: int, epoch: int) -> Column:
    """Return a pseudorandom 64-bit value per image, independent across salts and epochs."""
    return xxhash64(lit(f"{salt}/{seed}/{epoch}"), "image_id")


def with_augmentation_params(images: DataFrame, seed: int, epoch: int) -> DataFrame:
    """Add the epoch's flip and crop parameters, which ``decode_images`` applies."""
    offsets = {
        name: pmod(seeded_hash(name, seed, epoch), lit(2 * PADDING + 1)).cast("int")
        for name in ("row_offset", "column_offset")
    }
    return images.withColumns(
        {"flipped": seeded_hash("flipped", seed, epoch) < 0, **offsets}
    )


def augment(images: DataFrame, seed: int = 0, epoch: int = 1) -> DataFrame:
    """Apply a random horizontal flip and a random padded crop to each training image."""
    passthrough_cols = ["image_id", "label", *AUGMENTATION_COLUMNS]
    input_df = with_augmentation_params(
        filter_training_images(images), seed, epoch
    ).select(*passthrough_cols, "pixels")
    return map_chunks(
        input_df,
        lambda batch: [decode_images(batch)],
        passthrough_cols,
        "pixels binary",
        1024,
    )


def assign_epoch_batches(
    images: DataFrame, seed: int = 0, epoch: int = 1, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Assign each valid image a batch and slot: training images shuffled, test images by ID."""
    shuffle_key = when(
        col("split_name") == "train", seeded_hash("order", seed, epoch)
    ).alias("key")
    ids_df = filter_valid_images(images).select("image_id", "split_name", shuffle_key)
    position = col("position") - 1
    return with_row_number(
        ids_df, ["split_name"], ["key", "image_id"], "position"
    ).select(
        "image_id",
        "split_name",
        floor(position / batch_size).alias("batch_no"),
        (position % batch_size).cast("int").alias("slot_no"),
    )


def decode_images(batch: pa.RecordBatch) -> np.ndarray:
    """Decode a batch to an NHWC array, augmenting it if it has augmentation columns."""
    images = to_byte_matrix(batch["pixels"], IMAGE_SHAPE)
    if "flipped" not in batch.column_names:
        return images
    return next(
        iter_augmentations(images, [batch.select(AUGMENTATION_COLUMNS).columns])
    )


def iter_augmentations(
    images: np.ndarray, param_sets: Iterable[Sequence[pa.Array]]
) -> Iterator[np.ndarray]:
    """Yield the images flipped and cropped according to each set of ``AUGMENTATION_COLUMNS``.

    Flipping and padding are done once up front, so each crop only copies contiguous rows.
    """
    pad_indices = np.pad(np.arange(IMAGE_SIZE), PADDING, mode="reflect")
    padded = (
        images.take([pad_indices, IMAGE_SIZE - 1 - pad_indices], axis=2)
        .take(pad_indices, axis=1)
        .swapaxes(1, 2)
    )
    crops = sliding_window_view(padded, IMAGE_SHAPE, axis=(2, 3, 4))
    for params in param_sets:
        flipped, row_offset, column_offset = (
            np.asarray(column, np.intp) for column in params
        )
        yield crops[np.arange(len(images)), flipped, row_offset, column_offset, 0]


def decode_tensors(batch: pa.RecordBatch) -> np.ndarray:
    """Return the output of ``decode_images`` as model input: NCHW, scaled to [0, 1]."""
    return decode_images(batch).transpose(0, 3, 1, 2) / np.float32(255)
