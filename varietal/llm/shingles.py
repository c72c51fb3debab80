"""Executor-side helpers for the Jaccard join: shingling, signatures and exact overlap counts."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from varietal.llm.text_batches import hash_strings, split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and threshold settings for the Jaccard similarity join.

    Two texts match when their sets of ``shingle_words``-grams have a Jaccard similarity of at
    least ``percent`` percent. A token is the 64-bit hash of a shingle. Tokens whose document
    frequency exceeds the first of the ``class_bounds`` are indexed in pairs, those above the
    second in triples, and so on.
    """

    shingle_words: int = 5
    percent: int = 80
    class_bounds: tuple[int, ...] = (16, 4096)

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the percentage must be in 1..100."
            )

    def links(self, overlap, size, other_size):
        """Check whether two sets meet the Jaccard threshold. Accepts scalars or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def may_miss(self, size: int) -> int:
        """Return the maximum number of a set's tokens that a matching set can lack."""
        return size * (100 - self.percent) // 100

    def token_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted distinct tokens of each text.

        A non-empty text with fewer than ``shingle_words`` words forms a single shingle.
        """
        words = split_words(pc.ascii_lower(texts))
        hashes = hash_strings(words.distinct)
        return [
            _distinct_shingles(hashes[word_ids], self.shingle_words)
            for word_ids in words.texts
        ]

    def signatures(
        self, size: int, tokens: Sequence[int], frequencies: Sequence[int]
    ) -> dict[int, int]:
        """Map each prefix-filter signature of a set to the maximum size of a candidate match.

        The size bound applies to candidates for which this is the first shared signature.
        ``tokens`` holds the tokens that also occur in other sets, in ascending frequency. Tokens
        unique to this set sort before them and always count as misses.

        Matching sets share at least one signature (Wang et al., 2016). Tokens are partitioned into
        groups, each indexed by its k-combinations, so a set with no shared signature has fewer
        than k tokens from each group. The prefix is extended until that implies too many misses.
        The number of groups depends on the size of the smaller set, rounded down to a power of
        two, which keeps the number of combinations proportional to the prefix length.
        """
        size_bounds: dict[int, int] = {}
        max_misses = self.may_miss(size)
        for size_bits in range((size - max_misses).bit_length(), size.bit_length() + 1):
            n_groups = self._groups_per_class(1 << (size_bits - 1))
            groups = defaultdict(list)
            misses = size - len(tokens)
            for token, frequency in zip(tokens, frequencies):
                if misses > max_misses:
                    break
                n_extra_tokens = (
                    bisect_left(self.class_bounds, frequency) if n_groups else 0
                )
                group = (
                    groups[n_extra_tokens, token % n_groups] if n_extra_tokens else []
                )
                size_bound = (100 + self.percent) * (
                    size - misses
                ) // self.percent - size
                for extra_tokens in combinations(group, n_extra_tokens):
                    signature = reduce(xor, extra_tokens, token)
                    size_bounds[signature] = max(
                        size_bound, size_bounds.get(signature, 0)
                    )
                misses += len(group) >= n_extra_tokens
                group.append(token)
        return size_bounds

    def _groups_per_class(self, size: int) -> int:
        """Return about one group per allowed miss, capped so the prefix always fits in the set."""
        slack_per_group = max(sum(range(len(self.class_bounds) + 1)), 1)
        return min(
            self.may_miss(size) + 1, (size - self.may_miss(size) - 1) // slack_per_group
        )

    def linked_sets(
        self, sets: pa.ListArray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Compare all pairs of sets, which must be non-empty.

        Yields a set's index, the indices of the later sets that match it, and their overlap sizes.
        """
        sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
        starts = sizes.cumsum() - sizes
        tokens = sets.flatten().dictionary_encode().indices.to_numpy().astype(np.intp)
        mask = np.zeros(len(tokens), np.int32)
        for i in range(len(sets) - 1):
            current, remaining = np.split(tokens[starts[i] :], [sizes[i]])
            mask[current] = 1
            overlaps = np.add.reduceat(
                mask[remaining], starts[i + 1 :] - starts[i + 1], dtype=np.int64
            )
            mask[current] = 0
            matches = np.flatnonzero(self.links(overlaps, sizes[i], sizes[i + 1 :]))
            yield i, i + 1 + matches, overlaps[matches]


def _distinct_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    if not len(word_hashes):
        return np.empty(0, np.int64)
    n_shingles = max(len(word_hashes) - width + 1, 1)
    tokens = np.ones(n_shingles, np.uint64)
    for offset in range(min(width, len(word_hashes))):
        tokens = (tokens + word_hashes[offset : offset + n_shingles]) * _HASH_MULTIPLIER
        tokens ^= tokens >> np.uint64(32)
    sorted_tokens = np.sort(tokens.view(np.int64))
    return sorted_tokens[np.append(True, sorted_tokens[1:] != sorted_tokens[:-1])]
