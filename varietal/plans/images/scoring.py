"""Score images with a gated convolutional network whose weights are stored in a table.

Each block sums three branches (3x3 convolution, the block's shared normalization, 3x3 max pooling
and ReLU), each weighted by a gate computed from the input's channel means.
The weights table has one row per ``tensor_name``, with its ``shape`` and row-major ``weights``.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from varietal.functions.scores import argmax
from varietal.operators.batches import map_chunks
from varietal.plans.images.preparation import (
    BATCH_SIZE,
    filter_complete_images,
    decode_tensors,
)

# Every task holds the full model in memory; at 4 bytes per weight, this limit is 200 MB.
MAX_WEIGHTS = 50_000_000
BLOCKS = BRANCHES = (1, 2, 3)
NORM_EPSILON = 1e-5


class _FusedBlock(NamedTuple):
    """A block's three convolutions and normalization fused into one matrix, plus its gate."""

    kernels: np.ndarray
    biases: np.ndarray
    gate_weight: np.ndarray
    gate_bias: np.ndarray


def score_with_model(
    images: DataFrame,
    model: Callable[[np.ndarray], np.ndarray],
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Add ``logits`` and ``predicted_label`` to each complete image and drop ``pixels``.

    ``model`` is any callable that maps a batch of channels-first tensors to logits.
    """
    scored_df = map_chunks(
        filter_complete_images(images),
        lambda batch: [model(decode_tensors(batch))],
        keep=images.drop("pixels").columns,
        adds="logits array<double>",
        chunk_rows=batch_size,
    )
    return scored_df.withColumn("predicted_label", argmax(col("logits")))


def score_images(images: DataFrame, weights: DataFrame) -> DataFrame:
    """Score images with the gated network in ``weights``, in batches that fit the CPU cache."""
    tensors = _load_weights(weights)
    blocks = [_fuse_block(tensors, f"block{block_no}") for block_no in BLOCKS]
    head_weight = tensors["head.weight"]
    head_bias = tensors["head.bias"]

    def forward(x: np.ndarray) -> np.ndarray:
        for block in blocks:
            x = _apply_block(x, block)
        return x.mean(axis=(2, 3), dtype=float) @ head_weight.T + head_bias

    return score_with_model(images, forward, batch_size=4)


def im2col(x: np.ndarray) -> np.ndarray:
    """Unfold zero-padded 3x3 patches into columns so that convolution becomes a matrix product."""
    batch_size, channels, height, width = x.shape
    padded = np.zeros((batch_size, channels, height + 2, width + 2), x.dtype)
    padded[:, :, 1:-1, 1:-1] = x
    windows = sliding_window_view(padded, (height, width), axis=(2, 3))
    return windows.reshape(batch_size, -1, height * width)


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(x / 2)


def _load_weights(weights: DataFrame) -> dict[str, np.ndarray]:
    num_weights = weights.agg(F.sum(size("weights") + 1)).first()[0] or 0
    if num_weights > MAX_WEIGHTS:
        raise ValueError(
            f"A network of {num_weights} weights is too large to send to every task."
        )
    rows = weights.toArrow().to_pandas().itertuples()
    return {row.tensor_name: row.weights.reshape(row.shape) for row in rows}


def _fuse_block(tensors: Mapping[str, np.ndarray], block_name: str) -> _FusedBlock:
    def get_tensor(name: str) -> np.ndarray:
        return tensors[f"{block_name}.{name}"]

    scale = get_tensor("norm.weight") / np.sqrt(get_tensor("norm.var") + NORM_EPSILON)
    kernels = np.array(
        [get_tensor(f"conv{k}.weight").reshape(len(scale), -1) for k in BRANCHES]
    )
    biases = np.array([get_tensor(f"conv{k}.bias") for k in BRANCHES])
    return _FusedBlock(
        np.concatenate(kernels * scale[:, None]),
        ((biases - get_tensor("norm.mean")) * scale + get_tensor("norm.bias")).reshape(
            -1, 1
        ),
        get_tensor("gate.weight"),
        get_tensor("gate.bias"),
    )


def _apply_block(x: np.ndarray, block: _FusedBlock) -> np.ndarray:
    """Apply a block to an NCHW batch, reducing its height and width by two."""
    batch_size, _, height, width = x.shape
    gates = sigmoid(x.mean(axis=(2, 3)) @ block.gate_weight.T + block.gate_bias)
    y = block.kernels @ im2col(x)
    # Max pooling runs on the flattened buffer. Windows that cross an edge are cropped below.
    flat = y.reshape(-1)
    for stride in (1, width):
        pairwise_max = np.maximum(flat[:-stride], flat[stride:])
        np.maximum(
            pairwise_max[:-stride], pairwise_max[stride:], out=flat[: -2 * stride]
        )
    y += block.biases
    branches = y.clip(0, np.inf, out=y).reshape(batch_size, len(BRANCHES), -1)
    return (gates[:, None] @ branches).reshape(batch_size, -1, height, width)[
        :, :, :-2, :-2
    ]
