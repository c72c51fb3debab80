"""Build a training mix: filter by quality and toxicity, deduplicate, decontaminate, mix sources.

Each stage takes a session, the previous stage's output and the data directory containing the
labels and benchmark tables. The four filter stages return input rows unchanged, including any
extra columns. Null text is treated as empty, long text is processed without truncation, IDs may
be null or duplicated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from varietal.llm import (
    decontamination,
    jaccard_join,
    mixing,
    quality_classifier,
    toxicity,
)
from varietal.llm.corpus import read_corpus
from varietal.llm.queries import training_labels
from varietal.llm.shingles import SimilarityConfig
from varietal.sources.folders import (
    materialize,
    save_result_and_clean_up,
    new_work_folder,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the byte-level quality classifier."""
    model = quality_classifier.fit_quality_model(
        docs, training_labels(spark, sf_dir, "quality")
    )
    return quality_classifier.filter_by_quality(docs, model)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    labels = training_labels(spark, sf_dir, "toxic")
    return toxicity.drop_toxic(docs, labels, toxicity.fit_toxicity_model(docs, labels))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return jaccard_join.drop_near_duplicates(
        docs, SimilarityConfig(shingle_words=5, percent=80)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or all of a shorter item."""
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix as ``(slot, place, doc_id, source, n_words, text)``.

    Sort by ``slot`` and ``place`` when reading. Source weights cycle through 1, 2, 3. Each slot
    is a 2,048-word block from one source, so a document may be omitted, cut at a block boundary,
    or used up to three times.
    """
    sizes = mixing.compute_doc_sizes(docs)
    return mixing.mix_sources(sizes, mixing.cyclic_weights(sizes)).texts(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing each stage's output as Parquet.

    Intermediate tables are deleted; only the final table remains in the shared folder.
    """

    def run_stages() -> DataFrame:
        docs = read_corpus(spark, sf_dir, "documents")
        *filter_stages, (_, mix_stage) = STAGES
        for name, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return mix_stage(spark, docs, sf_dir)

    return save_result_and_clean_up(
        spark, run_stages, new_work_folder(spark, "training-mix")
    )
