"""Compute the exact BPE token count of every prefix of a text using dynamic programming.

Dropping the last token of an encoding yields the encoding of a shorter prefix, and a token sequence
is a valid encoding if and only if no adjacent pair would be merged differently. Of the tokens that
end at a position, exactly one is therefore compatible with the last token of the preceding prefix,
and the count at that position is that prefix's count plus one.
"""

import json
import math
from array import array
from collections.abc import Callable, Hashable
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

# A base character and the combining marks that normalization may compose with it or reorder.
_COMBINING_SEQUENCE = r"[^ ]?[\P{NFC_Quick_Check=Yes}\P{Canonical_Combining_Class=0}]+"
_WORDS_PER_BATCH = 500
_MAX_CACHE_SIZE = 1 << 19
# Adjacent token IDs are packed into one integer. The unused ID -1 marks the start of a piece.
_PAIR_BITS = 24
_START = -1 << _PAIR_BITS


class _BoundedCache(dict):
    """A memoization cache that is cleared when full; much lower overhead than ``lru_cache``."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: Hashable):
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class PrefixTokenCounter:
    """Count prefix tokens for a ``tokenizers`` BPE that marks word ends and drops whitespace.

    The tokenizer's normalizer and pre-tokenizer split the text into pieces; its encoder is not used.
    """

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer.to_str())
        model = spec["model"]
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        if not (
            model.get("end_of_word_suffix") and self._normalizer and self._pre_tokenizer
        ):
            raise ValueError(
                "Expected a BPE that normalizes, splits and marks word ends."
            )
        self._word_end = model["end_of_word_suffix"]
        self._ids = model["vocab"]
        self._specials = [token["content"] for token in spec["added_tokens"]]
        vocab = self._ids
        self._ranks = {
            (vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(model["merges"])
        }
        self._origins = {
            vocab[a + b]: (rank, vocab[a], vocab[b])
            for rank, (a, b) in enumerate(model["merges"])
        }
        stripped_tokens = (token.removesuffix(self._word_end) for token in vocab)
        self._beginnings = {
            token[:end] for token in stripped_tokens for end in range(len(token) + 1)
        }

    def tables(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's token counts for every prefix length, from 0 to the full text.

        Special tokens and combining character sequences are atomic: positions inside them hold
        the count at their end.
        """
        words = pc.split_pattern(texts, " ").flatten().dictionary_encode()
        deltas = self._steps(words.dictionary.to_numpy(zero_copy_only=False))
        word_ends = (pc.utf8_length(words.dictionary).to_numpy() + 1).cumsum()
        deltas_by_word = pa.LargeListArray.from_arrays(np.append(0, word_ends), deltas)
        all_deltas = deltas_by_word.take(words.indices).flatten().to_numpy()
        text_ends = (pc.utf8_length(texts).to_numpy() + 1).cumsum()
        return [
            part.cumsum(dtype=np.int32) for part in np.split(all_deltas, text_ends)[:-1]
        ]

    def _steps(self, words: np.ndarray) -> np.ndarray:
        """Return the token count delta of each character, with a space prepended to each word."""
        batches = np.split(words, range(_WORDS_PER_BATCH, len(words), _WORDS_PER_BATCH))
        raw_texts = [" " + " ".join(batch) for batch in batches]
        special_pattern = regex.compile(
            "|".join(map(regex.escape, self._specials)) or "(?!)"
        )
        masked_texts = [
            special_pattern.sub(lambda match: " " * len(match[0]), text)
            for text in raw_texts
        ]
        pieces = list(chain.from_iterable(map(self._pieces, masked_texts)))
        deltas_by_piece = self._piece_steps(sorted(set(pieces)))
        symbol_deltas = np.frombuffer(
            b"".join([bytes(2), *map(deltas_by_piece.get, pieces)]), np.int16
        )
        deltas = np.diff(
            symbol_deltas.cumsum()[self._widths("".join(masked_texts)).cumsum()],
            prepend=0,
        )
        deltas[
            [match.start() for match in special_pattern.finditer("".join(raw_texts))]
        ] += 1
        return deltas.astype(np.int16)

    def _pieces(self, text: str) -> list[str]:
        normalized = self._normalizer.normalize_str(text)
        return [piece for piece, _ in self._pre_tokenizer.pre_tokenize_str(normalized)]

    def _widths(self, text: str) -> np.ndarray:
        """Return the number of symbols each character yields after normalization and splitting."""
        width_cache = _BoundedCache(lambda chars: sum(map(len, self._pieces(chars))))
        code_points = np.frombuffer(text.encode("utf-32-le"), np.int32)
        by_code_point = np.bincount(code_points)
        unique_chars = "".join(map(chr, np.flatnonzero(by_code_point)))
        by_code_point[by_code_point > 0] = [width_cache[char] for char in unique_chars]
        widths = by_code_point[code_points]
        if regex.search(_COMBINING_SEQUENCE, unique_chars):
            for match in regex.finditer(_COMBINING_SEQUENCE, text):
                widths[match.start() : match.end()] = 0
                widths[match.start()] = width_cache[match[0]]
        return widths

    def _piece_steps(self, pieces: list[str]) -> dict[str, bytes]:
        """Compute each piece's token count deltas, as 16-bit integers, by dynamic programming.

        A prefix has two encodings. As the start of a longer piece it has a ``last_token`` and a
        ``count``; as a complete piece it must end in an end-of-word token and has a ``total``.
        The pieces are sorted, so each reuses the states of its common prefix with the previous one.
        """
        suffix_cache, is_valid_pair = self._memos
        states, deltas = [(_START, 0, 0, "")], array("h")
        result, prev_piece = {}, ""
        for piece in pieces:
            prefix_len = 0
            for prev_symbol, symbol in zip(prev_piece, piece):
                if prev_symbol != symbol:
                    break
                prefix_len += 1
            del states[prefix_len + 1 :], deltas[prefix_len:]
            _, _, total, suffix = states[-1]
            for symbol in piece[prefix_len:]:
                suffix, candidate_groups = suffix_cache[suffix + symbol]
                counts = []
                for candidates in candidate_groups:
                    for length, token in candidates:
                        last_token, count, _, _ = states[-length]
                        if is_valid_pair[last_token | token]:
                            counts.append(count + 1)
                            break
                deltas.append(counts[0] - total)
                total, count = counts
                states.append((token << _PAIR_BITS, count, total, suffix))
            result[piece], prev_piece = deltas.tobytes(), piece
        return result

    @cached_property
    def _memos(self) -> tuple[_BoundedCache, _BoundedCache]:
        pair_cache = _BoundedCache(
            lambda pair: self._stay_apart(*divmod(pair, 1 << _PAIR_BITS))
        )
        return _BoundedCache(self._endings), pair_cache

    def _endings(self, text: str) -> tuple[str, tuple]:
        """Return the longest suffix of ``text`` that is a token prefix, and the ``(length, id)`` of
        tokens matching its suffixes, longest first: end-of-word tokens, then word-internal ones.
        """
        while text not in self._beginnings:
            text = text[1:]
        suffixes = [text[start:] for start in range(len(text))]
        return text, tuple(
            tuple(
                (len(suffix), self._ids[suffix + marker])
                for suffix in suffixes
                if suffix + marker in self._ids
            )
            for marker in (self._word_end, "")
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether encoding the concatenated text of two tokens yields the same two tokens.

        Their merges are undone in reverse order. The pair at the boundary must never have a merge
        that takes priority over the one just undone; ties go to the leftmost merge.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_end = self._origins.get(left, (-1, None, None))
            right_rank, right_start, _ = self._origins.get(right, (-1, None, None))
            if left_rank > right_rank:
                left, rank_limit = left_end, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_start, right_rank + 1
            else:
                return True
        return False
