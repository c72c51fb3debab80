"""Tests for source mixing: target sizes, slot scheduling and block contents."""

import random
from collections import Counter

import pytest

from tests.llm.support import documents, with_conflicting_columns
from tests.support import assert_same_rows
from varietal.llm import mixing, queries
from varietal.sources.tables import create_local_table


def numbered_words(doc_id, count: int) -> str:
    return " ".join(f"{doc_id}.{n}" for n in range(count))


def test_redistributes_shortfall_from_capped_sources(spark):
    sizes = {"Z": 9000, "a": 10, "b": 1000, "é": 0, None: 1990}
    rows = [
        (n, numbered_words(n, sizes[source]), None, source)
        for n, source in enumerate(sizes)
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (9, None, None, "a")]), "size", "target"
    )
    doc_sizes = mixing.compute_doc_sizes(docs)
    usage = mixing.mix_sources(
        doc_sizes, mixing.cyclic_weights(doc_sizes), block_words=64
    ).usage()
    assert_same_rows(
        usage.select("doc_key.doc_id", "size", "source_size", "target", "taken"),
        [
            (0, 9000, 9000, 3000.0, 3000),
            (1, 10, 10, 30.0, 30),
            (2, 1000, 1000, 3000.0, 3000),
            (3, 0, 0, 0.0, 0),
            (4, 1990, 1990, 5970.0, 5970),
            (9, 0, 10, 30.0, 0),
        ],
    )


def test_every_schedule_prefix_approximates_target_proportions(spark):
    shares = {"a": 1500, "b": 700, None: 99, "d": 1}
    targets = create_local_table(spark, shares.items(), "source string, target double")
    slots = mixing.build_slot_schedule(targets, block_words=1).orderBy("slot").collect()
    block_counts = Counter()
    for count, (_, source, block) in enumerate(slots, 1):
        assert block == block_counts[source]
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - count * n / len(slots)) < 6
            for name, n in shares.items()
        )
    assert block_counts == shares


def test_blocks_are_full_and_independent_of_row_order_and_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (n, numbered_words(n, rng.randrange(40)), None, "hhc"[n % 3]) for n in range(60)
    ]
    rows += [
        rows[1],
        (None, numbered_words(None, 700), None, "c"),
        (99, "unweighted", None, "x"),
    ]
    weight_rows = [("h", 1), ("c", 1), ("c", 1), ("y", 5)]
    weights = create_local_table(spark, weight_rows, "source string, weight int")

    def build_mix(docs):
        return mixing.mix_sources(
            mixing.compute_doc_sizes(docs), weights, block_words=50
        ).texts(docs)

    segments = build_mix(documents(spark, rows, 1)).orderBy("slot", "place").collect()
    assert_same_rows(build_mix(documents(spark, rows[::-1], 5)), segments)
    words_by_slot = Counter()
    words_by_source = Counter()
    for slot, offset, doc_id, source, n_words, text in segments:
        assert offset == words_by_slot[slot] and len(text.split()) == n_words
        assert text in numbered_words(doc_id, 701)
        words_by_slot[slot] += n_words
        words_by_source[source] += n_words
    total_words = sum(len(row[1].split()) for row in rows)
    assert words_by_source == {
        "h": round(total_words / 3),
        "c": round(2 * total_words / 3),
    }
    assert sum(words != 50 for words in words_by_slot.values()) <= 2


def test_empty_input_returns_empty_mix(spark):
    sizes = mixing.compute_doc_sizes(documents(spark, []))
    assert mixing.mix_sources(sizes, mixing.cyclic_weights(sizes)).usage().isEmpty()


def test_sample_mix_meets_source_targets(spark, sample_dir):
    usage = queries.source_mix(spark, sample_dir).toPandas()
    sources = usage.groupby("source").agg(
        target=("target", "first"), taken=("taken", "sum")
    )
    assert (sources.taken - sources.target).abs().max() <= 0.5
    assert sources.target.sum() == pytest.approx(usage["size"].sum())
    assert (usage.taken <= 3 * usage["size"]).all()
