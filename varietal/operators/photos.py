"""Resize RGB photos of any size and extract texture features.

A photo table has ``height``, ``width`` and ``pixels`` (uint8 in row, column, channel order).
Both operators run in a single pass without a shuffle.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from varietal.operators.batches import map_chunks

# RGB-to-greyscale weights, scaled by 10,000.
GREY_WEIGHTS = (2125, 7154, 721)

_PHOTO_COLUMNS = ("height", "width", "pixels")


def resize_to_square(photos: DataFrame, keep: Sequence[str], size: int) -> DataFrame:
    """Pad each photo to a square with black on the right or bottom, then resize it bilinearly."""

    def resize_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [
            np.array(
                [
                    np.dstack(_resize_channels(photo, size))
                    for photo in _iter_photos(batch)
                ]
            )
        ]

    return map_chunks(
        photos.select(*keep, *_PHOTO_COLUMNS), resize_batch, keep, "pixels binary", 32
    )


def extract_texture_features(
    photos: DataFrame,
    keep: Sequence[str],
    size: int,
    angles: Sequence[int],
    frequency: float,
    sigma: float,
    distance: int,
) -> DataFrame:
    """Extract texture features from each photo after padding, resizing and greyscale conversion.

    The preprocessed photos are not stored. ``gabor_<angle>`` is the mean response to a real Gabor
    filter at that angle in degrees. ``dissimilarity`` and ``correlation`` are grey-level
    co-occurrence (GLCM) features at a horizontal offset of ``distance`` pixels.
    """
    masks = np.array(
        [_gabor_mask(size, angle, frequency, sigma).ravel() for angle in angles]
    )
    feature_names = [
        *(f"gabor_{angle}" for angle in angles),
        "dissimilarity",
        "correlation",
    ]

    def extract_features(photo: np.ndarray) -> list[float]:
        grey = sum(
            map(np.multiply, np.int32(GREY_WEIGHTS), _resize_channels(photo, size))
        )
        responses = masks @ grey.ravel().astype(float) / (10_000 * 255)
        return [*responses, *_co_occurrence_features(grey // 10_000, distance)]

    def process_batch(batch: pa.RecordBatch) -> np.ndarray:
        return np.array([extract_features(photo) for photo in _iter_photos(batch)]).T

    feature_schema = ", ".join(f"{name} double" for name in feature_names)
    return map_chunks(
        photos.select(*keep, *_PHOTO_COLUMNS), process_batch, keep, feature_schema, 256
    )


def _iter_photos(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for height, width, pixels in zip(
        *(batch[name] for name in _PHOTO_COLUMNS), strict=True
    ):
        yield np.frombuffer(pixels.as_buffer(), np.uint8).reshape(
            height.as_py(), width.as_py(), 3
        )


def _resize_channels(photo: np.ndarray, size: int) -> list[np.ndarray]:
    """Return the three resized channels, matching exact arithmetic with half-up rounding."""
    side = max(photo.shape[:2])
    denominator = (2 * size) ** 2
    (rows, row_weights), (columns, column_weights) = (
        _interpolation_weights(n, side, size) for n in photo.shape[:2]
    )
    sampled = photo.take(rows, axis=0).take(columns, axis=1)
    width_resized = (
        sampled.transpose(2, 0, 1).astype(float, order="C")
        @ column_weights.T
        / denominator
    )
    # Exact values are multiples of 1 / denominator, so half a step absorbs floating-point error.
    rounding_offset = 0.5 + 0.5 / denominator
    return [
        (row_weights @ channel + rounding_offset).astype(np.uint8)
        for channel in width_resized
    ]


def _interpolation_weights(
    length: int, side: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return source pixel indices along one axis and their weights in units of 1 / (2 * size).

    Padding is implicit: indices outside the photo are omitted.
    """
    scale = 2 * size
    positions = np.clip((2 * np.arange(size) + 1) * side - size, 0, (side - 1) * scale)
    indices = np.union1d(positions // scale, positions // scale + 1)
    indices = indices[indices < length]
    return indices, np.maximum(
        scale - np.abs(positions[:, None] - float(scale) * indices), 0
    )


def _gabor_mask(size: int, angle: int, frequency: float, sigma: float) -> np.ndarray:
    """Return each pixel's weight in the mean Gabor filter response, using symmetric padding.

    The mean of a convolution is linear in the pixels, so no per-photo convolution is needed.
    """
    direction = np.array([np.sin(np.radians(angle)), np.cos(np.radians(angle))])
    radius = int(np.ceil(3 * sigma * np.abs(direction).max()))
    offsets = np.arange(-radius, radius + 1)
    source_indices = np.pad(np.arange(size), radius, mode="symmetric")
    weights = np.zeros((2, size), complex)
    for axis_weights, component in zip(weights, direction, strict=True):
        kernel = np.exp(
            -(offsets**2) / (2 * sigma**2)
            + 2j * np.pi * frequency * component * offsets
        )
        np.add.at(axis_weights, source_indices, np.convolve(np.ones(size), kernel))
    return np.outer(*weights).real / (2 * np.pi * sigma**2 * size**2)


def _co_occurrence_features(
    grey_levels: np.ndarray, distance: int
) -> tuple[float, float]:
    transposed = grey_levels.T.astype(float, order="C")
    left = transposed[:-distance].ravel()
    right = transposed[distance:].ravel()
    count = 2 * len(left)
    total = int(left.sum() + right.sum())
    scaled_variance = count * int(left @ left + right @ right) - total * total
    scaled_covariance = count * 2 * int(left @ right) - total * total
    return abs(left - right).mean(), (
        scaled_covariance / scaled_variance if scaled_variance else 1.0
    )
