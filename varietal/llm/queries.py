"""Table-level queries built on the text operators. Each takes a SparkSession and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    ifnull,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from varietal.llm import (
    decontamination,
    html_extraction,
    jaccard_join,
    mixing,
    quality_classifier,
    quality_rules,
    token_counts,
    toxicity,
)
from varietal.llm.corpus import read_corpus
from varietal.llm.shingles import SimilarityConfig

# Per label, the (modulus, remainder) of the doc_id hash that selects documents held out of training.
HELD_OUT_FOLDS = {"toxic": (3, 1), "quality": (5, 0)}


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and classify it using its language's threshold."""
    docs = read_corpus(spark, data_dir, "documents")
    labels = training_labels(spark, data_dir, "toxic")
    classified = toxicity.classify_toxicity(
        docs, labels, toxicity.fit_toxicity_model(docs, labels)
    )
    return classified.select(
        *_evaluation_columns("toxic", toxicity.DEFAULT_THRESHOLD), "threshold", "toxic"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability that each document is of good quality."""
    docs = read_corpus(spark, data_dir, "documents")
    model = quality_classifier.fit_quality_model(
        docs, training_labels(spark, data_dir, "quality")
    )
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.select(
        *_evaluation_columns("quality", quality_classifier.MIN_QUALITY_SCORE)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document in a mix with source weights 1, 2, 3, 1, ..."""
    sizes = mixing.compute_doc_sizes(read_corpus(spark, data_dir, "documents"))
    usage = mixing.mix_sources(sizes, mixing.cyclic_weights(sizes)).usage()
    return usage.select(
        "doc_key.doc_id", "size", "source_size", "target", "taken", "source"
    )


def document_tokens(spark: SparkSession, data_dir: str, limit: int = 2048) -> DataFrame:
    """Return each document's byte and token counts, and how many characters fit the token limit."""
    report = token_counts.budget_report(token_counts.load_token_counter(), limit)
    doc_counts = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        ifnull(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        report.alias("report"),
    )
    over_limit = (col("report.n_tokens") > limit).alias("over_limit")
    return doc_counts.select(
        "doc_id", "n_bytes", "report.n_tokens", over_limit, "report.chars_within"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark passages and the items it matches."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_key.doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.9 on three-word shingles."""
    docs = read_corpus(spark, data_dir, "documents")
    groups = jaccard_join.near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=3, percent=90)
    )
    component_id = col("group_key.doc_id").alias("component_id")
    return groups.select("doc_key.doc_id", "n_shingles", component_id, "group_size")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus(spark, data_dir, "pages")
    texts = pages.select(
        "page_id", "url", html_extraction.extract_main_text().alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and quality rule results for its language and source."""
    results = quality_rules.evaluate_quality_rules(
        read_corpus(spark, data_dir, "documents")
    )
    return results.drop("doc_key").withColumn(
        "failed_rules", array_join("failed_rules", ",")
    )


def training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Return ``(doc_id, label)`` for the given label column, excluding held-out documents."""
    labels = read_corpus(spark, data_dir, "labels")
    return labels.filter(~_is_held_out(label)).select(
        "doc_id", col(label).alias("label")
    )


def _is_held_out(label: str) -> Column:
    modulus, remainder = HELD_OUT_FOLDS[label]
    return crc32(col("doc_id").cast("string")) % modulus == remainder


def _evaluation_columns(label: str, threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        "doc_id",
        _is_held_out(label).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
