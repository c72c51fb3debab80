"""A convolutional network over hashed word embeddings (Kim, 2014)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from varietal.llm.text_batches import hash_strings, split_words, iter_text_slices
from varietal.llm.training import Adam, TrainingSample, sigmoid

FILTER_WIDTHS = (1, 2, 3)
# A word vector is the sum of the embeddings of the word and its prefixes of these lengths, so
# inflected forms share most of it and a single hash collision affects only one component.
STEM_LENGTHS = (3, 4, 5, 6)
_BUCKETS = 1 << 20
_EMBEDDING = 8
_FILTERS_PER_WIDTH = 8
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_WINDOWS_PER_BATCH = 8192
_ENCODE_BATCH_SIZE = 1 << 20
_SMOOTHING_TEXTS = 12
_EMBEDDING_LEARNING_RATE = 4.0
# Kept low: dropping the few toxic words of a text trains the network to flag its benign words.
_WORD_DROPOUT = 0.03


@dataclass(frozen=True)
class WordNetwork:
    """A text CNN with filters of several widths, global max pooling and a linear head.

    Max pooling lets it detect a single toxic phrase regardless of the length of the text.
    """

    embedding: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(cls, sample: TrainingSample, steps: int, seed: int) -> "WordNetwork":
        """Train with cross-entropy loss. If a class is absent, the model predicts the class prior.

        Max pooling only propagates gradients to the words with the highest activation, so a random
        initialization would seldom learn rare words. The first embedding dimension is therefore
        initialized to the log-count ratio (Wang and Manning, 2012), and the filters start with a
        positive weight on that dimension.
        """
        rng = np.random.default_rng(seed)
        filters = rng.normal(0, 0.1, _tap_mask().shape)
        filters[:, 0] = 0.3
        weights = {
            "filters": filters * _tap_mask(),
            "head": np.full(len(filters), 0.05),
            "head_bias": np.zeros(1),
        }
        network = cls(
            np.zeros((_BUCKETS, _EMBEDDING), np.float32),
            {name: array.astype(np.float32) for name, array in weights.items()},
        )
        if sample.has_both_labels:
            network._train(sample, steps, rng)
        # Training batches are class-balanced, so correct the bias for the corpus's class prior.
        network.weights["head_bias"] += sample.prior_logit
        return network

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        buckets, sequences = encode(texts)
        vectors = self._vectors(buckets)
        pooled = np.array(
            [self._peaks(vectors.take(word_ids, axis=0))[0] for word_ids in sequences]
        )
        return sigmoid(
            pooled.astype(np.float64) @ self.weights["head"] + self.weights["head_bias"]
        )

    def gradients(
        self, texts: list[np.ndarray], labels: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
        """Compute gradients of the mean cross-entropy for texts given as per-word hash buckets.

        Returns the weight gradients, the indices of the affected embedding rows, and the gradients
        of those rows.
        """
        filters = self.weights["filters"]
        head = self.weights["head"]
        peak_positions = (self._peaks(self._vectors(text))[1] for text in texts)
        rows = np.array(
            [
                text[pos[:, None] + np.arange(_MAX_FILTER_WIDTH)]
                for text, pos in zip(texts, peak_positions)
            ]
        )
        inputs = self._vectors(rows).reshape(len(texts), *filters.shape)
        pooled = np.einsum("dft,ft->df", inputs, filters)
        grad_logits = (
            sigmoid(pooled @ head + self.weights["head_bias"]) - labels
        ) / len(labels)
        grad_pooled = np.outer(grad_logits, head)
        grad_words = (grad_pooled[:, :, None] * filters).reshape(-1, _EMBEDDING)
        grad_weights = {
            "filters": np.einsum("df,dft->ft", grad_pooled, inputs) * _tap_mask(),
            "head": grad_logits @ pooled,
            "head_bias": grad_logits.sum(keepdims=True),
        }
        return grad_weights, rows.ravel(), grad_words.repeat(rows.shape[-1], axis=0)

    def _train(
        self, sample: TrainingSample, steps: int, rng: np.random.Generator
    ) -> None:
        encoded_slices = map(encode, iter_text_slices(sample.texts, _ENCODE_BATCH_SIZE))
        examples = [
            (buckets, word_ids)
            for buckets, sequences in encoded_slices
            for word_ids in sequences
        ]
        self.embedding[:, 0] = _log_count_ratios(examples, sample.labels)
        optimizer = Adam(self.weights, 0.02, steps)
        for batch in sample.batches(steps, 32, rng):
            texts = [
                buckets.take(
                    word_ids * (rng.random(len(word_ids)) >= _WORD_DROPOUT), axis=0
                )
                for buckets, word_ids in (examples[i] for i in batch)
            ]
            grad_weights, rows, grad_rows = self.gradients(texts, sample.labels[batch])
            optimizer.step(grad_weights)
            np.subtract.at(
                self.embedding,
                rows,
                (_EMBEDDING_LEARNING_RATE * grad_rows).astype(np.float32),
            )
            self.embedding[0] = 0

    def _vectors(self, buckets: np.ndarray) -> np.ndarray:
        return sum(
            self.embedding.take(rows, axis=0) for rows in np.moveaxis(buckets, -1, 0)
        )

    def _peaks(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum activation on one text and the start index of its window."""
        filters = self.weights["filters"]
        pooled = np.zeros(len(filters), filters.dtype)
        positions = np.zeros(len(filters), np.int64)
        n_windows = len(vectors) - _MAX_FILTER_WIDTH + 1
        for start in range(0, n_windows, _WINDOWS_PER_BATCH):
            stop = min(start + _WINDOWS_PER_BATCH, n_windows)
            windows = np.hstack(
                [
                    vectors[start + offset : stop + offset]
                    for offset in range(_MAX_FILTER_WIDTH)
                ]
            )
            activations = filters @ windows.T
            batch_argmax = activations.argmax(axis=1)
            batch_max = activations[np.arange(len(filters)), batch_argmax]
            positions = np.where(batch_max > pooled, start + batch_argmax, positions)
            pooled = np.maximum(pooled, batch_max)
        return pooled, positions


def encode(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the hash buckets of each distinct word, and each text as padded word ids.

    Case and punctuation are ignored. Word id 0 is the padding, whose embedding stays zero.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " "
    )
    words = split_words(normalized)
    stems = (
        pc.utf8_slice_codeunits(words.distinct, 0, length) for length in STEM_LENGTHS
    )
    hashes = np.column_stack(
        [hash_strings(strings) for strings in (words.distinct, *stems)]
    )
    hashes += np.arange(hashes.shape[1], dtype=np.uint64)
    buckets = np.pad((1 + hashes % (_BUCKETS - 1)).astype(np.int32), ((1, 0), (0, 0)))
    padding = np.zeros(_MAX_FILTER_WIDTH, np.int32)
    return buckets, [
        np.concatenate([padding, word_ids + 1, padding]) for word_ids in words.texts
    ]


def _tap_mask() -> np.ndarray:
    """Return the mask of active filter weights. Narrow filters are zero-padded to the max width."""
    widths = np.repeat(FILTER_WIDTHS, _FILTERS_PER_WIDTH)
    return np.arange(_MAX_FILTER_WIDTH * _EMBEDDING) < widths[:, None] * _EMBEDDING


def _log_count_ratios(examples: list[tuple], labels: np.ndarray) -> np.ndarray:
    """Return each bucket's smoothed log-count ratio of label 1 to label 0, clipped at zero."""
    doc_counts = np.zeros((2, _BUCKETS), np.float32)
    for (buckets, word_ids), label in zip(examples, labels):
        doc_counts[label, buckets[word_ids].ravel()] += 1
    frequencies = doc_counts / np.bincount(labels)[:, None] + _SMOOTHING_TEXTS / len(
        labels
    )
    return np.maximum(np.log(frequencies[1] / frequencies[0]), 0)
