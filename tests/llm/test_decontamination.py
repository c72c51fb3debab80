"""Tests for benchmark contamination detection and removal."""

import random

from tests.llm.support import (
    assert_matches_text_sql,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from varietal.llm import decontamination, queries, sql
from varietal.sources.tables import create_local_table

TWELVE_WORDS = "a b c d e f g h i j k l"


def benchmark(spark, rows):
    return create_local_table(spark, rows, "item_id bigint, text string")


def select_contamination_results(report):
    spans = "transform(spans, span -> array(span.start, span.stop))"
    return report.selectExpr("doc_key.doc_id", "n_words", "n_hit", spans, "item_ids")


def test_reports_exact_spans_for_windows_and_short_items(spark):
    items = [
        (10, TWELVE_WORDS),
        (10, TWELVE_WORDS),
        (9, "B c d e f g h i j k"),
        (2, "Été 42"),
        (None, "zed"),
    ]
    long_text = random_text(random.Random(0), 100_000)
    docs = [
        (1, "x A-b c, d_e f g h i j k l! y"),
        (2, "a b c d e f g h i"),
        (3, "c d e f g h i j k l x Été 42 été 42"),
        (4, f"{long_text} zed"),
        (4, "the same id"),
        (None, "zed zed"),
        (None, "zed zed"),
        (5, None),
        (6, "?!"),
    ]
    report = decontamination.find_contamination(
        with_conflicting_columns(documents(spark, docs), "words", "window", "item_id"),
        benchmark(spark, [*items, (3, None), (4, "...")]),
    )
    assert_same_rows(
        select_contamination_results(report),
        [
            (1, 14, 12, [[1, 13]], [9, 10]),
            (2, 9, 0, [], []),
            (3, 15, 12, [[0, 10], [11, 13]], [2, 10]),
            (4, 100_001, 1, [[100_000, 100_001]], []),
            (4, 3, 0, [], []),
            *[(None, 2, 2, [[0, 2]], [])] * 2,
            (5, 0, 0, [], []),
            (6, 0, 0, [], []),
        ],
    )


def test_lower_containment_threshold_allows_partial_matches(spark, as_if_large):
    texts = [
        "a b c d X f g h i j",
        "a b X d e f X h i j",
        "X b c d e f g h i X",
        TWELVE_WORDS[2:19],
    ]
    report = decontamination.find_contamination(
        documents(spark, enumerate(texts)),
        benchmark(spark, [(1, TWELVE_WORDS[:19])]),
        shingle_words=2,
        min_containment=0.75,
    )
    assert_same_rows(
        report.select("doc_key.doc_id", "n_hit"), [(0, 10), (1, 0), (2, 10), (3, 0)]
    )


def test_drops_only_contaminated_rows(spark):
    rows = [(1, TWELVE_WORDS), (1, "clean"), (None, TWELVE_WORDS), (None, None)]
    docs = with_conflicting_columns(documents(spark, rows), "n_hit")
    filtered = decontamination.drop_contaminated(
        docs, benchmark(spark, [(1, TWELVE_WORDS)])
    )
    assert_same_rows(filtered, [(*row, None, None, "own n_hit") for row in rows[1::2]])


def test_handles_empty_documents_or_benchmark(spark):
    find = decontamination.find_contamination
    report = find(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert_same_rows(select_contamination_results(report), [(1, 2, 0, [], [])])
    assert find(documents(spark, []), benchmark(spark, [(1, TWELVE_WORDS)])).isEmpty()


def test_sample_matches_reference_sql(spark, sample_dir):
    result = queries.benchmark_contamination(spark, sample_dir)
    assert_matches_text_sql(result, sql.BENCHMARK_CONTAMINATION, sample_dir)
