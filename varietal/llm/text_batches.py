"""Executor-side helpers for slicing, tokenizing and hashing Arrow batches of text."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array | np.ndarray | list],
    return_type: str,
    slice_bytes: int = 1 << 20,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one size-bounded slice at a time.

    ``func`` must return one value of the SQL type ``return_type`` per text. It receives nulls as
    empty strings, and invalid UTF-8 sequences as replacement characters.
    """
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = (
            func(chunk) for chunk in iter_text_slices(texts.fill_null(""), slice_bytes)
        )
        arrays = [pa.array(result, arrow_type) for result in results]
        # Python workers are reused, so release memory that Arrow would hold while they are idle.
        pa.default_memory_pool().release_unused()
        return pa.chunked_array(arrays, arrow_type).combine_chunks()

    return arrow_udf(process_batch, data_type)(make_valid_utf8(text))


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words: the ``distinct`` vocabulary, and each text as indices into it."""

    distinct: pa.Array
    texts: list[np.ndarray]


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    splits = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(splits.flatten()), 0)
    words = splits.flatten().filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(splits).filter(is_word).to_numpy()
    end_offsets = np.bincount(text_indices, minlength=len(texts)).cumsum()
    return EncodedWords(
        words.dictionary, np.split(words.indices.to_numpy(), end_offsets)[:-1]
    )


def to_utf8_bytes(strings: pa.Array) -> np.ndarray:
    """Convert strings to a NumPy object array of UTF-8 ``bytes``."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, deterministic across machines."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_utf8_bytes(strings)), np.uint64, len(strings)
    )


def to_list_array(arrays: list[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list array with one row per NumPy array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate(
        [np.empty(0, dtype), *arrays], dtype=dtype, casting="unsafe"
    )
    return pa.ListArray.from_arrays(offsets, values)


def iter_text_slices(texts: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each one text plus up to ``slice_bytes`` more."""
    end_offsets = pc.binary_length(texts).to_numpy().cumsum()
    start = 0
    while start < len(texts):
        stop = int(
            np.searchsorted(end_offsets, end_offsets[start] + slice_bytes, side="right")
        )
        yield texts[start:stop]
        start = stop
