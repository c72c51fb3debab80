"""Toxicity classification with a word-level CNN and per-language thresholds.

The score depends only on the text. Thresholds are calibrated per language because the model is
less confident on languages with few training examples.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    floor,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
)

from varietal.llm.corpus import doc_key, anti_join_docs
from varietal.llm.training import Classifier, fit_classifier, clean_labels
from varietal.llm.word_network import WordNetwork
from varietal.operators.joins import broadcast_if_small
from varietal.sources.folders import materialize
from varietal.sources.tables import create_local_table

DEFAULT_THRESHOLD = 0.7
_THRESHOLD_STEPS = 100


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 48 << 20,
    steps: int = 400,
    seed: int = 0,
) -> Classifier:
    """Train a classifier on ``docs(doc_id, text)`` and ``labels(doc_id, label)``, 1 meaning toxic.

    The training sample is limited to ``max_rows`` untruncated texts and ``max_bytes`` in total.
    About 10% of the labels are always held out for calibration. Null ids and null labels are
    ignored. If either class is absent, as with empty tables, every text is scored with the
    smoothed toxic rate, which is 0.5 when there are no labels.
    """
    train_labels = labels.filter(pmod(F.hash("doc_id"), 10) > 0)
    fit_network = partial(WordNetwork.fit, steps=steps, seed=seed)
    return fit_classifier(docs, train_labels, fit_network, max_rows, max_bytes)


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, model: Classifier
) -> DataFrame:
    """Return ``(doc_key, doc_id, lang, score, threshold, toxic)`` for each row of ``docs``.

    Texts are scored without truncation, and null is treated as an empty string. Duplicate rows are
    preserved and extra columns are ignored. Thresholds are calibrated on all labelled documents
    outside the training sample; a language with too few of them falls back to the threshold pooled
    across all languages. A score equal to its threshold counts as toxic.
    """
    score = model.score().alias("score")
    scored = materialize(
        docs.select(doc_key().alias("doc_key"), "doc_id", "lang", score), "scores"
    )
    train_ids = create_local_table(
        docs.sparkSession, zip(model.fitted_ids), "doc_id bigint"
    )
    holdout_labels = clean_labels(labels).join(
        broadcast(train_ids), "doc_id", "left_anti"
    )
    holdout = scored.join(holdout_labels, "doc_id")
    thresholds = materialize(calibrate_thresholds(holdout), "thresholds")
    lookup = broadcast_if_small(thresholds.withColumnRenamed("lang", "calibrated"))
    threshold = coalesce("threshold", lit(calibrate_pooled_threshold(holdout)))
    return scored.join(
        lookup, col("lang").eqNullSafe(col("calibrated")), "left"
    ).select(
        *scored.columns,
        threshold.alias("threshold"),
        (col("score") >= threshold).alias("toxic"),
    )


def calibrate_thresholds(scored: DataFrame, min_examples: int = 10) -> DataFrame:
    """Return the ``(lang, threshold)`` that minimizes errors on ``scored(lang, score, label)``.

    Thresholds are searched in steps of 0.01, and ties go to the one closest to the default.
    Languages with fewer than ``min_examples`` of either class are omitted. A null language forms
    its own group.
    """
    score_bin = floor(col("score") * _THRESHOLD_STEPS).alias("step")
    histogram = scored.groupBy("lang", score_bin).agg(
        count_if(col("label") == 1).alias("toxic"),
        count_if(col("label") == 0).alias("clean"),
    )
    bins_by_lang = histogram.groupBy("lang").agg(
        collect_list(struct("step", "toxic", "clean")).alias("bins"),
        least(F.sum("toxic"), F.sum("clean")).alias("examples"),
    )

    def evaluate_cutoff(cutoff: Column) -> Column:
        errors = aggregate(
            "bins",
            lit(0).cast("bigint"),
            lambda acc, b: acc
            + when(b["step"] < cutoff, b["toxic"]).otherwise(b["clean"]),
        )
        distance = F.abs(cutoff - round(DEFAULT_THRESHOLD * _THRESHOLD_STEPS))
        return struct(
            errors.alias("errors"), distance.alias("distance"), cutoff.alias("cut")
        )

    best = array_min(
        transform(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)), evaluate_cutoff)
    )
    return bins_by_lang.filter(col("examples") >= min_examples).select(
        "lang", (best["cut"] / _THRESHOLD_STEPS).alias("threshold")
    )


def calibrate_pooled_threshold(scored: DataFrame) -> float:
    """Calibrate one threshold across all languages, or return the default if a class is absent."""
    pooled = calibrate_thresholds(
        scored.withColumn("lang", lit("all")), min_examples=1
    ).collect()
    return pooled[0].threshold if pooled else DEFAULT_THRESHOLD


def drop_toxic(docs: DataFrame, labels: DataFrame, model: Classifier) -> DataFrame:
    """Return the rows that score below their language's threshold, preserving all columns."""
    return anti_join_docs(docs, classify_toxicity(docs, labels, model).filter("toxic"))
