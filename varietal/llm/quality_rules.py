"""Quality rules with adaptive thresholds per language and source, using only SQL functions.

Document statistics are computed row by row. Quantile sketches (Greenwald and Khanna, 2001) are
built in each task and merged by group, so a source of any size is summarized in bounded memory.
A document fails a rule when it lies outside Tukey's fences around its group's quartiles. Unlike a
percentile cutoff, this drops nothing from a group that has no outliers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    greatest,
    grouping,
    least,
    lit,
    percentile_approx,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from varietal.llm.corpus import doc_key, anti_join_docs
from varietal.llm.text_columns import evaluate_once, ngrams, tokenize
from varietal.operators.joins import broadcast_if_small
from varietal.sources.folders import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A threshold on the ratio of two counts.

    ``min_spread`` is a floor on the interquartile range (IQR). Most clean documents contain no
    symbols, so without it a single symbol would make a document an outlier.
    """

    name: str
    count: str
    per: str
    min_spread: float
    has_lower_limit: bool = False

    def ratio(self) -> Column:
        """Return ``count / per``, or null for a text without words."""
        return try_divide(self.count, self.per)


RULES = (
    Rule("word_length", "word_chars", "n_words", 0.5, has_lower_limit=True),
    Rule("symbols", "n_symbols", "n_words", 0.02),
    Rule("capitals", "n_capitals", "word_chars", 0.04),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.1),
)


def evaluate_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    fence: float = 5.0,
    min_group: int = 50,
) -> DataFrame:
    """Return the counts, ``base_failed``, ``kept`` and ``failed_rules`` for each row of
    ``docs(doc_id, text, lang, source)``.

    Texts that are too short or too repetitive fail the base check and are excluded when computing
    limits. This includes null and empty texts, whose counts are all zero. Limits are inclusive and
    lie ``fence`` times the IQR beyond the quartiles. A (language, source) group with fewer than
    ``min_group`` documents falls back to its language's limits, and a language that small falls
    back to the corpus limits, regardless of corpus size. Null is a regular language or source.
    Texts are never truncated. Duplicate rows are preserved, extra columns are ignored, and empty
    input produces empty output.
    """
    doc_stats = materialize(compute_document_stats(docs), "text-measures")
    limits = materialize(
        compute_adaptive_limits(doc_stats, rules, fence, min_group), "quality-limits"
    )
    corpus_limits = limits.filter(col("level") == "corpus").select("limits")
    joined = doc_stats.withColumn("corpus", corpus_limits.scalar())
    for level, key_columns in (("group", ["lang", "source"]), ("language", ["lang"])):
        join_key = struct(*key_columns)
        lookup = limits.filter(col("level") == level).select(
            join_key.alias(f"{level}_key"), col("limits").alias(level)
        )
        joined = joined.join(
            broadcast_if_small(lookup), join_key == col(f"{level}_key"), "left"
        )
    bounds = coalesce("group", "language", "corpus")
    failures = (
        when(
            ~rule.ratio().between(bounds[rule.name]["low"], bounds[rule.name]["high"]),
            rule.name,
        )
        for rule in rules
    )
    failed_rules = array_compact(array(*failures))
    passed = ~col("base_failed") & (size(failed_rules) == 0)
    result_columns = [passed.alias("kept"), failed_rules.alias("failed_rules")]
    return joined.select(
        "doc_key", "doc_id", *COUNT_COLUMNS, "base_failed", *result_columns
    )


def filter_by_rules(docs: DataFrame, **kwargs) -> DataFrame:
    """Keep the rows that pass `evaluate_quality_rules`, preserving all columns."""
    return anti_join_docs(
        docs, evaluate_quality_rules(docs, **kwargs).filter(~col("kept"))
    )


def compute_document_stats(docs: DataFrame) -> DataFrame:
    """Compute the counts used by the rules over the full text of each row."""
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    nested_stats = docs.select(
        doc_key().alias("doc_key"),
        "doc_id",
        "lang",
        "source",
        regexp_count(text, lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        regexp_count(text, lit(r"\p{Lu}")).cast("bigint").alias("n_capitals"),
        evaluate_once(tokenize(text), _word_counts).alias("words"),
        evaluate_once(lines, _line_counts).alias("lines"),
    )
    doc_stats = nested_stats.select("*", "words.*", "lines.*").drop("words", "lines")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return doc_stats.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def compute_adaptive_limits(
    doc_stats: DataFrame, rules: Sequence[Rule], fence: float, min_group: int
) -> DataFrame:
    """Return ``(level, lang, source, limits)`` for the corpus and each large enough group or language."""
    sketches = (
        percentile_approx(rule.ratio(), [0.25, 0.75]).alias(rule.name) for rule in rules
    )
    level = (
        when(grouping("lang") == 1, "corpus")
        .when(grouping("source") == 1, "language")
        .otherwise("group")
    )
    quartiles = (
        doc_stats.filter(~col("base_failed"))
        .groupingSets([["lang", "source"], ["lang"], []], "lang", "source")
        .agg(level.alias("level"), F.count("*").alias("documents"), *sketches)
    )

    def compute_fences(rule: Rule) -> Column:
        q1, q3 = col(rule.name)[0], col(rule.name)[1]
        margin = fence * greatest(q3 - q1, lit(rule.min_spread))
        low = q1 - margin if rule.has_lower_limit else lit(0.0)
        return struct(low.alias("low"), (q3 + margin).alias("high")).alias(rule.name)

    limits = struct(*map(compute_fences, rules)).alias("limits")
    eligible_groups = quartiles.filter(
        (col("documents") >= min_group) | (col("level") == "corpus")
    )
    return eligible_groups.select("level", "lang", "source", limits)


def _word_counts(words: Column) -> Column:
    return struct(
        size(words).cast("bigint").alias("n_words"),
        F.length(array_join(words, "")).cast("bigint").alias("word_chars"),
        _count_repeated_words(words).cast("bigint").alias("n_repeat_words"),
    )


def _line_counts(lines: Column) -> Column:
    n_duplicates = size(lines) - size(array_distinct(lines))
    return struct(
        size(lines).alias("n_lines"), n_duplicates.cast("bigint").alias("n_dup_lines")
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text."""

    def with_position(ngram: Column, position: Column) -> Column:
        return struct(array_join(ngram, " ").alias("text"), position.alias("at"))

    sorted_ngrams = sort_array(transform(ngrams(words, REPEAT_WINDOW), with_position))
    starts = sort_array(evaluate_once(sorted_ngrams, _duplicate_positions))
    # Most texts have no duplicate n-grams, and a hash check rules them out far more cheaply.
    may_have_duplicates = size(
        array_distinct(_ngram_hashes(words, REPEAT_WINDOW))
    ) < size(words)
    return when(
        may_have_duplicates, evaluate_once(starts, _count_covered_words)
    ).otherwise(0)


def _ngram_hashes(words: Column, length: int) -> Column:
    """Hash the n-gram starting at each word. ``length`` must be a power of two."""
    if length == 1:
        return words

    def combine_halves(half_hashes: Column) -> Column:
        shifted = F.slice(half_hashes, length // 2 + 1, size(half_hashes))
        return zip_with(half_hashes, shifted, lambda left, right: xxhash64(left, right))

    return evaluate_once(_ngram_hashes(words, length // 2), combine_halves)


def _duplicate_positions(ordered: Column) -> Column:
    def is_duplicate(ngram: Column, index: Column) -> Column:
        prev_text, next_text = (
            get(ordered, index + offset)["text"] for offset in (-1, 1)
        )
        return ngram["text"].eqNullSafe(prev_text) | ngram["text"].eqNullSafe(next_text)

    return F.filter(ordered, is_duplicate)["at"]


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, index: Column) -> Column:
        return least(get(starts, index + 1) - start, lit(REPEAT_WINDOW))

    return aggregate(
        transform(starts, count_newly_covered), lit(0), lambda acc, x: acc + x
    )
