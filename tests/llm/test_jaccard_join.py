"""Tests for the n-gram Jaccard similarity join against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_matches_text_sql,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from varietal.llm import jaccard_join, queries, sql
from varietal.llm.shingles import SimilarityConfig


def shingle_set(text: str | None, width: int) -> frozenset:
    words = re.findall(rb"\S+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_links(sets: dict, percent: int) -> list[tuple]:
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    return [
        (a, b, n)
        for a, b, n in overlaps
        if n and 100 * n >= percent * len(sets[a] | sets[b])
    ]


@pytest.fixture(scope="module")
def tangled_texts() -> list[str | None]:
    """Generate chains of edited copies, texts dominated by a shared passage, and edge cases."""
    rng = random.Random(0)
    texts = [random_text(rng, n).split() for n in (4, 12, 33, 66, 130)]
    for _ in range(220):
        words = list(rng.choice(texts))
        for _ in range(rng.choice([0, 1, 1, 2, 4])):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 2)] = random_text(
                rng, rng.randint(0, 2)
            ).split()
        texts.append(words)
    passage = random_text(rng, 60)
    shared_prefix_texts = [
        f"{passage} {random_text(rng, rng.randint(4, 20))}" for _ in range(40)
    ]
    edge_cases = [
        None,
        "",
        " \n",
        "One",
        "one\t",
        "ONE two",
        "one\ntwo",
        "É",
        "é",
        "a " * 50,
        "a a a",
    ]
    return [*map(" ".join, texts), *shared_prefix_texts, *edge_cases]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(3, 80, (2, 12)), SimilarityConfig(1, 50, (1, 4))]
)
def test_groups_match_brute_force_connected_components(
    spark, tangled_texts, similarity
):
    sets = {
        n: shingle_set(text, similarity.shingle_words)
        for n, text in enumerate(tangled_texts)
    }
    group = {n: n for n in sets}
    for a, b, _ in brute_force_links(sets, similarity.percent):
        low, high = sorted((group[a], group[b]))
        group = {n: low if label == high else label for n, label in group.items()}
    docs = documents(spark, enumerate(tangled_texts))
    actual = jaccard_join.near_duplicate_groups(docs, similarity, block_tokens=1500)
    assert_same_rows(
        actual.select("doc_key.doc_id", "n_shingles", "group_key.doc_id", "is_first"),
        [(n, len(sets[n]), group[n], group[n] == n) for n in sets],
    )


def test_join_finds_all_similar_pairs_of_distinct_sets(spark, tangled_texts):
    docs = documents(spark, enumerate(tangled_texts))
    pairs, members = jaccard_join.find_similar_pairs(
        docs, SimilarityConfig(2, 85, (2, 12)), block_tokens=1500
    )
    nodes = members.select("node", "doc_key.doc_id").collect()
    sets = {node: shingle_set(tangled_texts[doc_id], 2) for node, doc_id in nodes}
    assert all(
        sets[node] == shingle_set(tangled_texts[doc_id], 2) for node, doc_id in nodes
    )
    assert_same_rows(pairs, brute_force_links(sets, 85))


@settings(max_examples=300, deadline=None, database=None)
@given(st.integers(1, 300), st.integers(30, 100), st.integers(0, 2**32))
def test_sets_at_threshold_share_a_signature_within_size_bounds(
    n_common, percent, seed
):
    rng = random.Random(seed)
    similarity = SimilarityConfig(percent=percent, class_bounds=(2, 4))
    n_different = 100 * n_common // percent - n_common
    tokens = [rng.getrandbits(63) for _ in range(n_common + n_different)]
    order = {token: (rng.randint(2, 6), token) for token in tokens[:n_common]}
    order |= {token: (rng.randint(2, 3), token) for token in tokens[n_common:]}
    split = n_common + rng.randint(0, n_different)
    x, y = (
        sorted(subset, key=order.get)
        for subset in (tokens[:split], tokens[:n_common] + tokens[split:])
    )
    x_sigs, y_sigs = (
        similarity.signatures(len(s), s, [order[t][0] for t in s]) for s in (x, y)
    )
    assert any(
        x_sigs[sig] >= len(y) and y_sigs[sig] >= len(x)
        for sig in x_sigs.keys() & y_sigs.keys()
    )


def test_large_near_duplicate_group_does_not_require_tiling(spark, monkeypatch):
    base = random_text(random.Random(1), 200).split()
    edited = ([*base[: n % 200], f"edit{n}", *base[n % 200 + 1 :]] for n in range(1500))
    copies = enumerate(map(" ".join, edited))
    monkeypatch.delattr(jaccard_join, "_tiles")
    groups = jaccard_join.near_duplicate_groups(
        documents(spark, [*copies, (-1, " ".join(base))])
    )
    assert_same_rows(
        groups.select("group_key.doc_id", "group_size").distinct(), [(-1, 1501)]
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    rng = random.Random(2)
    long_text, dup_text, null_id_text, other_text = random_text(rng, 100_000), *(
        random_text(rng, 30) for _ in range(3)
    )
    kept_rows = [
        (1, long_text + " end"),
        (3, dup_text),
        (None, null_id_text),
        (3, other_text),
        (8, None),
        (9, ""),
    ]
    dropped_rows = [
        (2, long_text),
        (3, dup_text),
        (None, dup_text),
        (None, null_id_text),
        (4, other_text.replace(" ", "\n")),
    ]
    docs = with_conflicting_columns(
        documents(spark, kept_rows + dropped_rows), "node", "size", "doc_key"
    )
    expected = [
        (*row, None, None, "own node", "own size", "own doc_key") for row in kept_rows
    ]
    assert_same_rows(jaccard_join.drop_near_duplicates(docs), expected)


def test_empty_input_returns_no_groups(spark):
    assert jaccard_join.near_duplicate_groups(documents(spark, [])).isEmpty()


def test_sample_matches_reference_sql(spark, sample_dir):
    result = queries.jaccard_components(spark, sample_dir)
    assert_matches_text_sql(result, sql.JACCARD_COMPONENTS, sample_dir)
