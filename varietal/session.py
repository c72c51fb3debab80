"""SparkSession setup for the CLI. Every job can also run on a user-provided session."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Streams accept arbitrarily late data, so their state must be able to grow beyond the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # With version 3, a stream-stream join needs one RocksDB store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle to the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterations and micro-batches repeat the same plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def object_store_settings(environment: Mapping[str, str]) -> dict[str, str]:
    """Return S3A settings for the S3-compatible store at ``AWS_ENDPOINT_URL``, if it is set.

    The S3A connector reads ``AWS_ACCESS_KEY_ID`` and ``AWS_SECRET_ACCESS_KEY`` automatically.
    """
    endpoint = environment.get("AWS_ENDPOINT_URL")
    if not endpoint:
        return {}
    ssl_enabled = not endpoint.startswith("http://")
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(ssl_enabled).lower(),
    }


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, use the one set by spark-submit."""
    config = {
        **DEFAULT_SETTINGS,
        **object_store_settings(os.environ),
        **(settings or {}),
    }
    builder = SparkSession.builder.appName("varietal").config(map=config)
    return (builder.master(master) if master else builder).getOrCreate()
