"""Helpers for joining to lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, min_by, octet_length, struct, to_json

from varietal.sources.folders import materialize

MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def broadcast_if_small(
    lookup_df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the table's JSON-serialized size is at most ``max_bytes``.

    A broadcast join doesn't shuffle the large side, so key skew is harmless. Larger tables fall
    back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    (size_bytes,) = lookup_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    return broadcast(lookup_df) if (size_bytes or 0) <= max_bytes else lookup_df


def materialize_lookup(lookup_df: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Evaluate an expensive lookup table and broadcast it if it has at most ``max_rows`` rows.

    The table is expected to be small. If it isn't, it is materialized for a shuffle join, where
    Spark can split skewed partitions.
    """
    arrow_table = lookup_df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return materialize(lookup_df, "lookup")
    return broadcast(
        lookup_df.sparkSession.createDataFrame(arrow_table, lookup_df.schema)
    )


def prepare_skew_join_lookup(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance a table with few rows per key before joining it to a table with skewed keys.

    Spark splits skewed partitions only when both join sides come directly from a shuffle, which
    isn't true of a table just grouped by the join key. Rebalancing also gives Spark its true size.
    """
    return aggregated_df.hint("rebalance")


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, max_isin_keys: int = 500
) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, which must have one column of distinct values.

    Small key sets use an ``isin`` filter, which lets the scan skip most of a sorted table. Larger
    ones use a left semi join.
    """
    (key_col,) = keys_df.columns
    key_values = [key for (key,) in keys_df.limit(max_isin_keys + 1).collect()]
    if len(key_values) <= max_isin_keys:
        return df.filter(col(key_col).isin(key_values))
    return df.join(keys_df, key_col, "left_semi")


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a job configuration table, raising instead of truncating if it is too large."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"Expected at most {max_rows} {description}, but there are more."
        )
    return rows


def join_dimension(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    foreign_key: str,
    dimension_key: str,
    role: str,
    how: str,
) -> DataFrame:
    """Join a role-playing dimension, renaming its columns to ``<role>_<column>``."""
    prefixed_df = dimension_df.toDF(
        *[f"{role}_{name}" for name in dimension_df.columns]
    )
    return fact_df.join(
        prefixed_df, col(foreign_key) == col(f"{role}_{dimension_key}"), how
    )


def deduplicate_keep_first(
    df: DataFrame, key_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Keep the first row per key by ``order_col``, so the result is safe for a lookup join."""
    value_cols = [name for name in df.columns if name not in (*key_cols, order_col)]
    first_entry = min_by(struct(*value_cols), order_col).alias("entry")
    return df.groupBy(*key_cols).agg(first_entry).select(*key_cols, "entry.*")
