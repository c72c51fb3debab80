"""Tests for prefix token counts, using the ``tokenizers`` library as the reference."""

import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    documents,
    random_text,
    run_text_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_tuples
from varietal.llm import queries, token_counts

FRAGMENTS = [
    "'",
    "'s",
    "'re",
    "'LL",
    "'ve",
    " ",
    "\n",
    "aaa",
    "ab",
    "the",
    "ing",
    "İ",
    "ΟΣ",
    "é",
]
FRAGMENTS += [
    "12",
    "!!",
    ".",
    "\u00a0",
    "\x1c",
    "\x00",
    "語",
    "😀",
    "</w>",
    "<|",
    "ß",
    "Å",
]


@pytest.fixture(scope="module")
def counter():
    return token_counts.load_token_counter()


@pytest.fixture(scope="module")
def encoded_length():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_prefix_counts_match_reference_tokenizer(counter, encoded_length, texts):
    for text, prefix_counts in zip(texts, counter.tables(pa.array(texts)), strict=True):
        assert list(prefix_counts) == [
            encoded_length(text[:end]) for end in range(len(text) + 1)
        ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text(max_size=4)
        | st.sampled_from(
            ["<|endoftext|>", "\u0301", "\u0323", "\u0338", "ᄒ", "ᅡ", "ᆫ", "e", " "]
        )
    ).map("".join),
    st.integers(0, 20),
)
def test_full_and_truncated_counts_are_exact_for_arbitrary_text(
    counter, encoded_length, text, budget
):
    (prefix_counts,) = counter.tables(pa.array([text]))
    cutoff = max(end for end, count in enumerate(prefix_counts) if count <= budget)
    assert (prefix_counts[-1], prefix_counts[cutoff]) == (
        encoded_length(text),
        encoded_length(text[:cutoff]),
    )


def test_counts_very_long_words_and_texts(counter, encoded_length):
    words = random_text(random.Random(0), 30_000)
    texts = ["a" * 50_001, "ab" * 20_000, "=" * 9_999, words, words.replace(" ", "")]
    assert [counts[-1] for counts in counter.tables(pa.array(texts))] == [
        *map(encoded_length, texts)
    ]


def test_precomputed_counts_support_truncation_to_any_budget(spark, counter):
    rows = [
        (1, "Hello wonderful world"),
        (1, "Hello wonderful world"),
        (None, None),
        (2, ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (3, "a<|endoftext|>b")]), "n_tokens"
    )
    with_counts = docs.withColumn("counts", token_counts.prefix_token_counts(counter))
    truncated_cols = [
        token_counts.truncate_to_budget("text", "counts", n).alias(f"cut{n}")
        for n in (0, 2, 9)
    ]
    expected = [(1, "", "Hello wonderful ", rows[0][1])] * 2 + [
        (None, "", "", ""),
        (2, "", "", ""),
    ]
    expected.append((3, "", "a<|endoftext|>", "a<|endoftext|>b"))
    assert_same_rows(with_counts.select("doc_id", *truncated_cols), expected)
    assert (
        documents(spark, []).select(token_counts.prefix_token_counts(counter)).collect()
        == []
    )


def test_unsupported_tokenizer_raises():
    with pytest.raises(ValueError, match="word ends"):
        token_counts.load_token_counter("byte_bpe_50k.json")


def test_sample_counts_match_reference_tokenizer(spark, sample_dir, encoded_length):
    texts = to_tuples(run_text_sql(sample_dir, "SELECT doc_id, text FROM documents"))
    counts = (
        (doc_id, len(text.encode()), encoded_length(text)) for doc_id, text in texts
    )
    result = queries.document_tokens(spark, sample_dir).drop("chars_within")
    assert_same_rows(result, [(*row, row[-1] > 2048) for row in counts])
