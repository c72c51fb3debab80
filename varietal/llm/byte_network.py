"""A small byte-level convolutional network for text classification."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from varietal.llm.text_batches import to_utf8_bytes
from varietal.llm.training import Adam, TrainingSample, sigmoid

CHUNK_BYTES, FILTER_BYTES = 128, 5
# Adjacent chunks overlap so that every window of FILTER_BYTES is fully contained in one chunk.
CHUNK_STRIDE = CHUNK_BYTES - FILTER_BYTES + 1
_EMBEDDING, _FILTERS, _HIDDEN = 4, 32, 16
_PADDING = b"\xff"  # This byte never occurs in valid UTF-8.
_CHUNKS_PER_BATCH = 32


@dataclass(frozen=True)
class ByteNetwork:
    """Binary classifier: per-chunk convolution, max pooling and a dense layer, then mean pooling
    across chunks. Texts are never truncated, and length alone does not affect the logit.
    """

    weights: dict[str, np.ndarray]

    @classmethod
    def fit(cls, sample: TrainingSample, steps: int, seed: int) -> "ByteNetwork":
        """Train with cross-entropy loss. If a class is missing, the model predicts the prior."""
        rng = np.random.default_rng(seed)
        fan_in = FILTER_BYTES * _EMBEDDING
        weights = {
            "embedding": rng.normal(0, 1, (_EMBEDDING, 256)),
            "filters": rng.normal(0, fan_in**-0.5, (_FILTERS, fan_in)),
            "filter_bias": np.full(_FILTERS, -2.0),
            "dense": rng.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN)),
            "dense_bias": np.zeros(_HIDDEN),
            "head": np.zeros(_HIDDEN),
            "head_bias": np.zeros(1),
        }
        network = cls(
            {name: array.astype(np.float32) for name, array in weights.items()}
        )
        if sample.has_both_labels:
            texts = to_utf8_bytes(sample.texts)
            optimizer = Adam(network.weights, 0.02, steps)
            for indices in sample.batches(steps, 32, rng):
                optimizer.step(
                    network.gradients(texts[indices], sample.labels[indices])
                )
        # Correct for the class prior: training batches are class-balanced, unlike the corpus.
        network.weights["head_bias"] += sample.prior_logit
        return network

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the positive-class probability for each text."""
        chunks, counts = split_into_chunks(to_utf8_bytes(texts))
        batches = np.split(
            chunks, range(_CHUNKS_PER_BATCH, len(chunks), _CHUNKS_PER_BATCH)
        )
        pooled = np.concatenate(
            [self._responses(batch).max(axis=2).T for batch in batches]
        )
        return sigmoid(self._combine(pooled, counts)[-1].astype(np.float64))

    def gradients(self, texts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss for a batch of byte strings."""
        weights = self.weights
        chunks, counts = split_into_chunks(texts)
        batches = np.split(
            chunks, range(_CHUNKS_PER_BATCH, len(chunks), _CHUNKS_PER_BATCH)
        )
        max_idx = np.concatenate(
            [self._responses(batch).argmax(axis=2).T for batch in batches]
        )
        windows = sliding_window_view(chunks, FILTER_BYTES, axis=1)
        max_windows = windows[np.arange(len(chunks))[:, None], max_idx]
        inputs = (
            weights["embedding"].T.take(max_windows, axis=0).reshape(*max_idx.shape, -1)
        )
        pooled = np.einsum("cft,ft->cf", inputs, weights["filters"])
        hidden, mean_hidden, logits = self._combine(pooled, counts)

        d_logits = ((sigmoid(logits) - labels) / len(labels)).astype(logits.dtype)
        d_chunk_logits = np.repeat(d_logits / counts, counts).astype(logits.dtype)
        d_hidden = np.outer(d_chunk_logits, weights["head"]) * (hidden > 0)
        d_pooled = d_hidden @ weights["dense"].T
        # Aggregate by (filter, tap, byte) first, since the result is much smaller than the inputs.
        bins = max_windows + 256 * np.arange(_FILTERS * FILTER_BYTES).reshape(
            _FILTERS, -1
        )
        bin_sums = np.bincount(
            bins.ravel(), d_pooled.repeat(FILTER_BYTES), _FILTERS * FILTER_BYTES * 256
        )
        return {
            "embedding": weights["filters"].reshape(-1, _EMBEDDING).T
            @ bin_sums.reshape(-1, 256),
            "filters": np.einsum("cf,cft->ft", d_pooled, inputs),
            "filter_bias": d_pooled.sum(axis=0),
            "dense": (pooled + weights["filter_bias"]).T @ d_hidden,
            "dense_bias": d_hidden.sum(axis=0),
            "head": d_logits @ mean_hidden,
            "head_bias": d_logits.sum(keepdims=True),
        }

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Compute the convolution outputs, with shape (filters, chunks, positions)."""
        embedded = self.weights["embedding"].take(chunks, axis=1)
        taps = np.stack(
            [embedded[:, :, tap : tap + CHUNK_STRIDE] for tap in range(FILTER_BYTES)]
        )
        responses = self.weights["filters"] @ taps.reshape(
            FILTER_BYTES * _EMBEDDING, -1
        )
        return responses.reshape(_FILTERS, len(chunks), CHUNK_STRIDE)

    def _combine(
        self, pooled: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the hidden activations per chunk, their mean per text, and the logit per text."""
        weights = self.weights
        dense = (pooled + weights["filter_bias"]) @ weights["dense"] + weights[
            "dense_bias"
        ]
        hidden = np.maximum(dense, 0)
        mean_hidden = np.add.reduceat(hidden, counts.cumsum() - counts)
        mean_hidden /= counts[:, None]
        return hidden, mean_hidden, mean_hidden @ weights["head"] + weights["head_bias"]


def split_into_chunks(texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split byte strings into chunks; return the chunks (one per row) and the count per string.

    The last chunk is aligned to the end of the text. Only texts shorter than a chunk are padded.
    """
    padded = [text.ljust(CHUNK_BYTES, _PADDING) for text in texts]
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    counts = 1 - (CHUNK_BYTES - lengths) // CHUNK_STRIDE
    indices = np.arange(counts.sum()) - np.repeat(counts.cumsum() - counts, counts)
    ends = np.repeat(lengths.cumsum(), counts)
    starts = np.minimum(
        ends - lengths.repeat(counts) + indices * CHUNK_STRIDE, ends - CHUNK_BYTES
    )
    data = np.frombuffer(b"".join(padded), np.uint8)
    return sliding_window_view(data, CHUNK_BYTES)[starts], counts
