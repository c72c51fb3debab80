"""Tests for text statistics (against a brute-force reference) and per-group quality thresholds."""

import random
import re
from collections import Counter

import pytest

from tests.llm.support import (
    documents,
    random_text,
    run_text_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_tuples
from varietal.llm import quality_rules, queries


def brute_force_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    n_symbols, n_duplicate_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated),
        failed,
    )


def test_edge_case_statistics_match_brute_force(spark):
    rng = random.Random(0)
    ngram = "a b c d e f g h"
    texts = [
        None,
        "",
        " \n \n",
        "a " * 8,
        "a " * 9,
        f"{ngram} x {ngram}",
        "😀\u00a0<#>\x0b|",
        "x",
    ]
    texts += ["x\nx\nx \n\n\nx", f"{ngram} {random_text(rng, 100_000)} {ngram}"]
    texts += [" ".join(rng.choices("ab", k=40)) for _ in range(20)]
    rows = [*enumerate(texts), (7, "x"), (None, "no id")]
    docs = with_conflicting_columns(documents(spark, rows), "n_words", "words", "kept")
    evaluated = quality_rules.evaluate_quality_rules(docs).drop(
        "doc_key", "failed_rules"
    )
    counts = [(doc_id, *brute_force_counts(text)) for doc_id, text in rows]
    # Most texts have one-letter words, so the long document (ID 9) is a word-length outlier.
    assert_same_rows(evaluated, [(*row, not row[-1] and row[0] != 9) for row in counts])


def test_thresholds_adapt_to_each_source(spark):
    rng = random.Random(1)

    def make_table_text():
        return random_text(rng, 60).replace(" ", " | ")

    rows = [(n, random_text(rng, 60), None, "books") for n in range(200)]
    rows += [(n, make_table_text(), None, None) for n in range(200, 255)]
    rows += [
        (-1, make_table_text(), None, "books"),
        (-2, make_table_text(), None, "tiny source"),
    ]
    rows += [
        (-3, random_text(rng, 60).upper(), None, "books"),
        (-4, make_table_text(), "rare", "books"),
    ]
    filtered = quality_rules.filter_by_rules(documents(spark, rows))
    assert_same_rows(filtered, [row for row in rows if row[0] >= 0])


@pytest.mark.parametrize("n_common", [10, 100])
def test_rare_languages_fall_back_to_corpus_thresholds(spark, n_common):
    rng = random.Random(2)
    clean = [(n, random_text(rng, 60), "en") for n in range(n_common)] + [
        (500, random_text(rng, 60), "de")
    ]
    # Synthetic low-quality text.
    junk = [
        (-1, random_text(rng, 60).replace(" ", "$ "), "de"),
        (-2, random_text(rng, 60).upper(), None),
    ]
    evaluated = quality_rules.evaluate_quality_rules(documents(spark, clean + junk))
    rejected = evaluated.filter("NOT kept").selectExpr(
        "doc_id", "array_join(failed_rules, ',')"
    )
    assert_same_rows(rejected, [(-1, "symbols"), (-2, "capitals")])


def test_reports_rows_when_all_documents_fail_hard_limits(spark):
    evaluated = quality_rules.evaluate_quality_rules(
        documents(spark, [(1, "too short"), (2, None)])
    )
    assert_same_rows(evaluated.select("doc_id", "kept"), [(1, False), (2, False)])


def test_empty_input_returns_no_rows(spark):
    assert quality_rules.evaluate_quality_rules(documents(spark, [])).isEmpty()


def test_sample_results_agree_with_quality_labels(spark, sample_dir):
    results_by_id = {
        row[0]: row[1:] for row in to_tuples(queries.rule_verdicts(spark, sample_dir))
    }
    labelled_sql = (
        "SELECT doc_id, text, quality FROM documents LEFT JOIN labels USING (doc_id)"
    )
    confusion_matrix = Counter()
    for doc_id, text, quality in to_tuples(run_text_sql(sample_dir, labelled_sql)):
        *counts, kept, _ = results_by_id[doc_id]
        assert tuple(counts) == brute_force_counts(text)
        confusion_matrix[quality, kept] += not counts[-1]
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
