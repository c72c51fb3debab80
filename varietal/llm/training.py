"""Shared text classifier utilities: training on a bounded sample, scoring and optimization."""

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    ifnull,
    lit,
    make_valid_utf8,
    md5,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)

from varietal.llm.text_batches import map_texts
from varietal.sources.folders import scratch_tables


@dataclass(frozen=True)
class TrainingSample:
    """Untruncated texts with binary labels, and the log odds of label 1 before sampling."""

    texts: pa.Array
    labels: np.ndarray
    prior_logit: float

    @property
    def has_both_labels(self) -> bool:
        """Whether the sample contains both positive and negative examples."""
        return 0 < self.labels.sum() < len(self.labels)

    def batches(
        self, steps: int, batch_size: int, rng: np.random.Generator
    ) -> Iterator[np.ndarray]:
        """Yield the row indices of a class-balanced mini-batch for each training step."""
        class_indices = [np.flatnonzero(self.labels == label) for label in (0, 1)]
        for _ in range(steps):
            yield np.concatenate(
                [rng.choice(indices, batch_size // 2) for indices in class_indices]
            )


class Network(Protocol):
    """Interface for a trained model that runs on executors."""

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""


@dataclass(frozen=True)
class Classifier:
    """A serialized network and the ids of the documents it was trained on.

    The network is only deserialized on executors; the driver holds and ships the compressed bytes.
    """

    packed: bytes
    fitted_ids: list[int]

    @cached_property
    def network(self) -> Network:
        """The network, deserialized on first access."""
        return cloudpickle.loads(zlib.decompress(self.packed))

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1 for text of any length, treating null as empty."""
        worker_model = Classifier(self.packed, [])
        return map_texts(
            text, lambda texts: worker_model.network.probabilities(texts), "double"
        )


def clean_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate to one ``label`` per ``doc_id``, resolving conflicts to 1.

    Rows with a null id or a label other than 0 or 1 are dropped.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    fit_network: Callable[[TrainingSample], Network],
    max_rows: int,
    max_bytes: int,
) -> Classifier:
    """Train in a single task on a sample of at most ``max_rows`` texts and ``max_bytes``.

    Each class gets half of both limits. Rows are sampled by a hash of their id, so the sample is
    independent of partitioning. Texts that exceed the remaining byte budget are skipped rather
    than truncated. Identical texts with the same label are deduplicated.
    """
    with scratch_tables(docs.sparkSession, "sample") as write_scratch:
        matched_labels = write_scratch(
            clean_labels(labels).join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        n_positive, n_negative = matched_labels.agg(
            *(count_if(col("label") == label) for label in (1, 0))
        ).first()
        negatives, positives = (
            matched_labels.filter(col("label") == label)
            .orderBy(xxhash64("doc_id"))
            .limit(max_rows // 2)
            for label in (0, 1)
        )
        texts = docs.select(
            "doc_id", make_valid_utf8(ifnull("text", lit(""))).alias("text")
        )
        candidates = write_scratch(
            texts.join(broadcast(negatives.union(positives)), "doc_id").withColumn(
                "row_id", monotonically_increasing_id()
            )
        )
        selected_ids = _select_within_byte_budget(candidates, max_rows, max_bytes)
        sample = candidates.join(broadcast(selected_ids), "row_id")
        return _fit_in_task(
            sample,
            fit_network,
            prior_logit=math.log((n_positive + 1) / (n_negative + 1)),
        )


def _fit_in_task(
    sample: DataFrame,
    fit_network: Callable[[TrainingSample], Network],
    prior_logit: float,
) -> Classifier:
    def fit_and_serialize(batch: pa.RecordBatch) -> pa.RecordBatch:
        network = fit_network(
            TrainingSample(batch["text"], batch["label"].to_numpy(), prior_logit)
        )
        serialized = zlib.compress(cloudpickle.dumps(network))
        doc_ids = pa.array([batch["doc_id"].to_numpy()], pa.list_(pa.int64()))
        return pa.record_batch({"packed": [serialized], "fitted_ids": doc_ids})

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield fit_and_serialize(pa.concat_batches(batches).drop_null().sort_by("place"))
        pa.default_memory_pool().release_unused()

    # Add an all-null row so that the task runs even if the sample is empty.
    null_row = sample.sparkSession.range(1).select()
    padded = sample.unionByName(null_row, allowMissingColumns=True).coalesce(1)
    (model_row,) = padded.mapInArrow(
        train_partition, "packed binary, fitted_ids array<bigint>"
    ).collect()
    return Classifier(bytes(model_row.packed), model_row.fitted_ids)


def _select_within_byte_budget(
    candidates: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return ``(row_id, place)`` for the distinct texts that fit in ``max_bytes / 2`` per class."""
    sizes = candidates.select(
        "row_id", "label", md5("text").alias("digest"), octet_length("text")
    )
    remaining_bytes = [max_bytes // 2] * 2
    selected = {}
    for row_id, label, digest, size in (
        sizes.orderBy(xxhash64("doc_id"), "digest").limit(max_rows).collect()
    ):
        if size <= remaining_bytes[label] and (label, digest) not in selected:
            remaining_bytes[label] -= size
            selected[label, digest] = row_id
    row_ids = np.fromiter(selected.values(), np.int64)
    return candidates.sparkSession.createDataFrame(
        pa.table({"row_id": row_ids, "place": np.arange(len(row_ids))})
    )


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015) with linear learning rate decay to zero."""

    def __init__(
        self, weights: dict[str, np.ndarray], learning_rate: float, steps: int
    ):
        self._weights = weights
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0
        self._mean = {name: np.zeros_like(array) for name, array in weights.items()}
        self._square = {name: np.zeros_like(array) for name, array in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        """Apply one update to each weight array named in ``gradients``."""
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= math.sqrt(1 - 0.999**self._taken) / (1 - 0.9**self._taken)
        for name, gradient in gradients.items():
            self._mean[name] += 0.1 * (gradient - self._mean[name])
            self._square[name] += 0.001 * (gradient**2 - self._square[name])
            self._weights[name] -= (
                step_size * self._mean[name] / (np.sqrt(self._square[name]) + 1e-8)
            )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
