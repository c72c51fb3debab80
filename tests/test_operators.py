"""Test generic operators against brute-force results, using hot keys that span several tasks."""

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import avg, col, lit

from tests.support import assert_same_rows, physical_plan, to_tuples
from varietal.functions.terms import STATEMENT_SCHEMA, has_property
from varietal.operators import (
    histogram,
    joins,
    ordering,
    pairs,
    pca,
    regression,
    salting,
    series,
)
from varietal.operators.batches import deduplicate_within_batches
from varietal.operators.components import connected_components
from varietal.operators.confusion import confusion_matrix
from varietal.operators.scaling import standardize_features
from varietal.operators.triples import match_subjects
from varietal.sources.folders import materialize
from varietal.sources.tables import create_local_table

pytestmark = pytest.mark.usefixtures("as_if_large")


def skewed_rows(num_rows=600):
    """Generate (group, position, value) rows with one hot key and null groups and values."""
    rng = random.Random(1)
    groups = ["hot"] * 6 + [None, None, "a", "z"]
    rows = [
        (rng.choice(groups), 7 * i, i if rng.random() < 0.02 else None)
        for i in range(num_rows)
    ]
    return rng.sample(rows, num_rows)


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    rows = skewed_rows()
    df = create_local_table(spark, rows, "g string, t int, v int")
    expected = [(*r, sum(o[0] == r[0] and o[1] <= r[1] for o in rows)) for r in rows]
    assert_same_rows(ordering.with_row_number(df, ["g"], ["t"], "n"), expected)


def test_forward_fill_spans_all_null_partitions(spark):
    rows = skewed_rows()
    last_value_by_group, expected = {}, []
    for group, position, value in sorted(rows, key=lambda row: row[1]):
        if value is not None:
            last_value_by_group[group] = value
        expected.append((group, position, value, last_value_by_group.get(group)))
    df = create_local_table(spark, rows, "g string, t int, v int")
    assert_same_rows(
        ordering.with_forward_fill(df, col("v"), ["g"], "t", "last"), expected
    )


def test_rank_handles_ties_and_orders_nulls_last(spark):
    values = [float(i % 37) for i in range(200)] + [5.0] * 150 + [None] * 3
    df = create_local_table(spark, [(value,) for value in values], "x double")
    non_null_values = [value for value in values if value is not None]
    expected = [
        (v, 1 + sum(v is None or other > v for other in non_null_values))
        for v in values
    ]
    assert_same_rows(ordering.with_rank(df, "x"), expected)


def test_salting_splits_only_large_groups(spark):
    rows = [("hot", i) for i in range(1000)] + [("cold", i) for i in range(50)]
    df = create_local_table(spark, rows, "g string, i int")
    salted_rows = salting.with_salt_block(df, ["g"], ["i"], 100).collect()
    assert {(row.g, row.blocks) for row in salted_rows} == {("hot", 10), ("cold", 1)}
    assert max(Counter((row.g, row.block) for row in salted_rows).values()) < 150
    with_mean_df = salting.with_group_aggregates(
        df, ["g"], {"mean": avg("i")}, ["i"], 100
    )
    assert_same_rows(
        with_mean_df, [(g, i, {"hot": 499.5, "cold": 24.5}[g]) for g, i in rows]
    )


def test_pairs_are_complete_and_unique_when_groups_are_salted(spark):
    groups = {
        ("x", 1): range(40),
        ("x", 2): range(35, 45),
        ("y", 1): range(3),
        ("y", 9): [7],
    }
    rows = [(*key, f"m{i}") for key, members in groups.items() for i in members]
    df = create_local_table(spark, rows, "kind string, g int, member string")
    expected = {
        (kind, f"m{a}", f"m{b}")
        for (kind, _), members in groups.items()
        for a, b in permutations(members, 2)
    }
    assert_same_rows(
        pairs.partner_pairs(df, "kind", ["g"], "member", block_size=6), expected
    )


def test_filter_with_partner_excludes_self_matches(spark):
    rows = [
        (1, "a", True),
        (1, "b", False),
        (2, "c", True),
        (2, "d", True),
        (3, "e", None),
    ]
    df = create_local_table(spark, rows, "g int, member string, fit boolean")
    result_df = pairs.filter_with_partner(df, ["g"], "member", col("fit"))
    assert sorted(row.member for row in result_df.collect()) == ["b", "c", "d"]


@pytest.mark.parametrize("edges_at_once", [5, 1000])
def test_connected_components_on_chain_cycle_and_star_graphs(spark, edges_at_once):
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(150)]
    cycle = [(f"r{i}", f"r{(i + 1) % 9}") for i in range(9)]
    star = [("hub", f"h{i:03}") for i in range(120)]
    edges = chain + cycle + cycle + star + [("é", "é"), ("", "豆")]
    random.Random(2).shuffle(edges)
    expected = []
    for component in (chain, cycle, star, [("é", "é")], [("", "豆")]):
        nodes = {node for edge in component for node in edge}
        expected += [(node, min(nodes), len(nodes)) for node in nodes]
    edges_df = create_local_table(spark, edges, "a string, b string")
    assert_same_rows(connected_components(edges_df, edges_at_once), expected)


@pytest.mark.parametrize("block_size", [1, 1000])
def test_match_subjects_returns_all_combinations_for_any_block_size(spark, block_size):
    counts = {
        "hot": (1, 2, 30),
        "wide": (2, 25, 0),
        "untyped": (0, 1, 1),
        "unnamed": (1, 0, 3),
    }
    rows = [
        (subject, predicate, "literal", str(i), "", "")
        for subject, sizes in counts.items()
        for predicate, size in zip(("type", "name", "city"), sizes, strict=True)
        for i in range(size)
    ]
    matches_df = match_subjects(
        create_local_table(spark, rows + rows, STATEMENT_SCHEMA),
        having=[has_property("type")],
        required={"name": has_property("name")},
        optional={"city": has_property("city")},
        block_size=block_size,
    )
    expected = [
        ("hot", str(name), str(city)) for name in range(2) for city in range(30)
    ]
    expected += [("wide", str(name), None) for name in range(25)]
    assert_same_rows(
        matches_df.selectExpr("s", "name.o_lex AS a", "city.o_lex AS b"), expected
    )


def test_histogram_matches_numpy_and_uses_one_bin_for_constant_values(spark):
    values = np.random.default_rng(3).standard_t(2, 300)
    rows = [("wide", value) for value in values] + [("flat", 4.0)] * 3
    df = histogram.with_group_range(
        create_local_table(spark, rows, "g string, x double"), "x", ["g"]
    )
    counts, edges = np.histogram(values, 20)
    density = np.histogram(values, 20, density=True)[0]
    expected = [
        ("wide", i, *edges[i : i + 2], int(counts[i]), density[i]) for i in range(20)
    ]
    expected.append(("flat", 0, 4.0, 4.0, 3, None))
    assert_same_rows(histogram.histogram(df, "x", ["g"], lit(20)), expected)


def test_linear_regression_handles_constant_and_null_values(spark):
    rows = [("line", float(x), float(y)) for x, y in enumerate([1, 2, 2, 3, 10], 1)]
    rows += [("line", 9.0, None), ("single", 1.0, 1.0)]
    rows += [("same x", 0.1, i / 7) for i in range(50)]
    rows += [("same y", i / 7, 0.1) for i in range(50)]
    df = create_local_table(spark, rows, "g string, x double, y double").repartition(7)
    fits_df = regression.fit_linear_regression(df, "x", "y", ["g"])
    assert_same_rows(
        fits_df.select("g", "n", "slope", "intercept", "r_squared"),
        [
            ("line", 5, 1.9, -2.1, 19 / 28),
            ("single", 1, None, None, None),
            ("same x", 50, None, None, None),
            ("same y", 50, 0.0, 0.1, None),
        ],
    )


def test_sse_is_numerically_stable_for_near_perfect_fit(spark):
    noise = [1e-3, -2e-3, 1e-3]
    rows = [("close", float(x), 30.0 * x + noise[x]) for x in range(3)]
    rows += [("exact", float(x), 0.1 * x) for x in range(5)]
    df = create_local_table(spark, rows, "g string, x double, y double")
    (fit,) = regression.fit_regression_with_sse(df, "x", "y", ["g"]).collect()
    assert (fit.g, fit.sse) == ("close", pytest.approx(6e-6, rel=1e-10, abs=0))


@pytest.mark.parametrize("size", [1, 7, 16])
def test_rolling_mean_is_accurate_after_outlier_leaves_window(spark, size):
    values = [0.1, 1e18, *np.random.default_rng(4).normal(size=40)]
    rows = [("s", t, value) for t, value in enumerate(values)]
    df = create_local_table(spark, rows, "g string, t int, x double")
    means_df = series.with_rolling_mean(
        df, "x", Window.partitionBy("g").orderBy("t"), size, "mean"
    )
    expected = [
        (t, np.mean(values[t + 1 - size : t + 1]) if t + 1 >= size else None)
        for t in range(len(values))
    ]
    assert_same_rows(means_df.select("t", "mean"), expected)


def test_confusion_matrix_includes_unobserved_classes(spark):
    rows = [("m", 0, 0), ("m", 0, 0), ("m", 0, 1), ("m", 1, 1)]
    df = create_local_table(spark, rows, "g string, label int, guess int")
    matrix_df = confusion_matrix(df, ["g"], "label", "guess", 3)
    cells = {row[1:3]: row[3:] for row in to_tuples(matrix_df)}
    assert len(cells) == 9
    assert cells[0, 0] == (3, 2, pytest.approx(2 / 3), 0.75)
    assert cells[1, 0] == (1, 0, 0.0, 0.75)
    assert cells[2, 2] == (0, 0, None, 0.75)


def test_constant_features_are_centered_but_not_scaled(spark):
    train_df = create_local_table(
        spark, [([1.0, 0.1],), ([3.0, 0.1],)] * 9, "f array<double>"
    )
    test_df = create_local_table(spark, [([4.0, 2.1],)], "f array<double>")
    assert_same_rows(
        test_df.select(standardize_features(train_df, "f", 2)), [([2.0, 2.0],)]
    )


def sparse_vectors(spark, matrix):
    rows = [
        (i, [(j, row[j]) for j in np.flatnonzero(row)]) for i, row in enumerate(matrix)
    ]
    return create_local_table(
        spark, rows, "id int, entries array<struct<index: int, value: double>>"
    )


@pytest.mark.parametrize("max_dense", [100, 0], ids=["covariance", "iteration"])
@pytest.mark.parametrize(("count", "rank"), [(150, 4), (3, 2), (1, 0)])
def test_pca_matches_numpy_svd(spark, max_dense, count, rank):
    matrix = (
        np.random.default_rng(5)
        .poisson(4 / np.arange(1, 81), (count, 80))
        .astype(float)
    )
    matrix[1:2] = 0
    vectors_df = sparse_vectors(spark, matrix)
    model = pca.fit_pca(vectors_df, "id", 80, 4, max_dense)
    projected_rows = model.project(vectors_df, "id").sort("id").collect()
    scores = np.array([row.scores for row in projected_rows])
    u, singular_values, _ = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    expected = u[:, :rank] * singular_values[:rank]
    signs = np.sign((expected * scores[:, :rank]).sum(axis=0))
    np.testing.assert_allclose(scores[:, :rank], expected * signs, atol=1e-4)
    assert model.variances[:rank] == pytest.approx(
        singular_values[:rank] ** 2 / max(count - 1, 1)
    )
    assert not scores[:, rank:].any() and not any(model.variances[rank:])


def test_only_small_tables_are_broadcast_or_collected(spark):
    fact_df = spark.range(100)
    lookup_df = spark.range(10)
    assert "Broadcast" in physical_plan(
        fact_df.join(joins.broadcast_if_small(lookup_df, 80), "id")
    )
    assert "Broadcast" not in physical_plan(
        fact_df.join(joins.broadcast_if_small(lookup_df, 79), "id")
    )
    assert len(joins.collect_bounded(lookup_df, 10, "rows")) == 10
    with pytest.raises(ValueError, match="at most 9 rows"):
        joins.collect_bounded(lookup_df, 9, "rows")


def test_filter_by_keys_uses_pushdown_within_limit_and_join_above_it(spark):
    df = materialize(spark.range(100).selectExpr("string(id) AS k"), "test-rows")
    keys_df = create_local_table(
        spark, [("3",), ("7",), ("absent",), (None,)], "k string"
    )
    filtered_df, joined_df = (
        joins.filter_by_keys(df, keys_df, limit) for limit in (4, 3)
    )
    assert "PushedFilters: [In(k" in physical_plan(
        filtered_df
    ) and "Join" in physical_plan(joined_df)
    for result_df in (filtered_df, joined_df):
        assert_same_rows(result_df, [("3",), ("7",)])


@pytest.mark.parametrize("max_rows", [9, 10])
def test_materialize_lookup_keeps_all_rows_and_broadcasts_only_within_limit(
    spark, max_rows
):
    joined_df = spark.range(100).join(
        joins.materialize_lookup(spark.range(10), max_rows), "id"
    )
    assert joined_df.count() == 10
    assert ("Broadcast" in physical_plan(joined_df)) == (max_rows == 10)


def test_deduplicate_within_batches_drops_only_in_batch_duplicates(spark):
    df = spark.range(0, 70, numPartitions=1).selectExpr("if(id < 63, NULL, id) AS k")
    assert_same_rows(
        deduplicate_within_batches(df), [(None,)] * 9 + [(k,) for k in range(63, 70)]
    )


def test_iterative_pca_converges_on_flat_spectrum(spark):
    matrix = np.random.default_rng(6).poisson(0.05, (600, 150)).astype(float)
    model = pca.fit_pca(sparse_vectors(spark, matrix), "id", 150, 3, max_dense=0)
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(matrix.T))[:-4:-1]
    )
