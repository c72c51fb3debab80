"""Token counting and truncation to a token budget, based on per-prefix token counts.

These are column expressions, so they need no shuffle and do not affect ids, duplicate rows or
other columns. Null is treated as an empty string, which has no tokens, and texts of any length are
counted in full. No BOS or EOS token is added; a special token inside a text counts as one token.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_max, coalesce, left, lit, transform, when

from varietal.llm.prefix_bpe import PrefixTokenCounter
from varietal.llm.text_batches import to_list_array, map_texts

# Each distinct word is tokenized once per slice, so larger slices are faster but use more memory.
_SLICE_BYTES = 8 << 20


def load_token_counter(
    filename: str = "word_bpe_49k.json", directory: str | None = None
) -> PrefixTokenCounter:
    """Load a tokenizer file, by default from ``TOKENIZER_DIR``. Only the driver needs the file."""
    path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
    return PrefixTokenCounter(path.read_text(encoding="utf-8"))


def prefix_token_counts(
    counter: PrefixTokenCounter, text: Column | str = "text"
) -> Column:
    """Return an array whose element i is the token count of the first i characters, encoded alone.

    Persist it to apply any budget later with `chars_within` or `truncate_to_budget`. The counts
    are not monotonic, since a whole word may need fewer tokens than one of its prefixes.
    """
    return map_texts(
        text,
        lambda texts: to_list_array(counter.tables(texts), np.int32),
        "array<int>",
        _SLICE_BYTES,
    )


def chars_within(prefix_counts: Column | str, budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens.

    ``prefix_counts`` is the output of `prefix_token_counts`.
    """
    return array_max(
        transform(prefix_counts, lambda count, n_chars: when(count <= budget, n_chars))
    )


def truncate_to_budget(
    text: Column | str, prefix_counts: Column | str, budget: Column | int
) -> Column:
    """Truncate text to the longest prefix within the token budget.

    Never splits a special token or separates a character from its combining marks.
    """
    return left(coalesce(text, lit("")), chars_within(prefix_counts, budget))


def budget_report(
    counter: PrefixTokenCounter, budget: int, text: Column | str = "text"
) -> Column:
    """Return a struct of ``n_tokens`` and ``chars_within`` for a single budget.

    The per-prefix counts never leave the Python worker.
    """

    def summarize(texts: pa.Array) -> list[tuple[int, int]]:
        return [
            (counts[-1], np.flatnonzero(counts <= budget)[-1])
            for counts in counter.tables(texts)
        ]

    return map_texts(
        text, summarize, "struct<n_tokens bigint, chars_within bigint>", _SLICE_BYTES
    )
