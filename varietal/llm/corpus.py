"""Schemas, reader and document join key for the corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64

from varietal.operators.joins import broadcast_if_small

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with the declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def doc_key() -> Column:
    """Build the key for joining results back to documents, even with null or duplicate ids.

    The join is null-safe: the struct itself is never null, and null struct fields compare equal.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def semi_join_docs(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep documents whose key is in the ``doc_key`` column of the materialized ``keys_df``."""
    return _join_on_doc_key(docs, keys_df, "left_semi")


def anti_join_docs(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop documents whose key is in the ``doc_key`` column of the materialized ``keys_df``."""
    return _join_on_doc_key(docs, keys_df, "left_anti")


def packed(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct(df["*"]).alias("row")


def _join_on_doc_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    keyed = docs.select(packed(docs), doc_key().alias("doc_key"))
    return keyed.join(
        broadcast_if_small(keys_df.select("doc_key")), "doc_key", how
    ).select("row.*")
