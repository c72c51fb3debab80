"""Salt skewed groups so that no large group is processed by a single task.

A first pass uses partial aggregation to find the groups above a size threshold. Only those are
hashed into blocks, so other groups incur no salting overhead. The input is read twice, and group
keys must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import ceil, coalesce, col, count, lit, pmod, xxhash64

from varietal.operators.joins import materialize_lookup


def with_salt_block(
    df: DataFrame,
    group_cols: Sequence[str],
    salt: Sequence[str],
    block_size: int,
    *hot_key_aggs: Column,
) -> DataFrame:
    """Hash each group into ``blocks`` of up to about ``block_size`` rows; add each row's ``block``.

    The ``salt`` columns must be unique within a group. ``hot_key_aggs`` are joined onto the rows of
    salted groups and are null for all other groups.
    """
    required_blocks = ceil(count("*") / block_size).alias("blocks")
    hot_keys = (
        df.groupBy(*group_cols)
        .agg(required_blocks, *hot_key_aggs)
        .filter(col("blocks") > 1)
    )
    joined = df.join(materialize_lookup(hot_keys), list(group_cols), "left")
    num_blocks = coalesce("blocks", lit(1))
    return joined.withColumns(
        {"blocks": num_blocks, "block": pmod(xxhash64(*salt), num_blocks)}
    )


def with_group_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    aggregates: Mapping[str, Column],
    salt: Sequence[str],
    block_size: int = 20_000,
) -> DataFrame:
    """Add group aggregates to each row, as a skew-safe equivalent of a window on ``group_cols``."""
    hot_key_aggs = [column.alias(f"_{name}") for name, column in aggregates.items()]
    block_window = Window.partitionBy(*group_cols, "block")
    return with_salt_block(df, group_cols, salt, block_size, *hot_key_aggs).select(
        *df.columns,
        *[
            coalesce(f"_{name}", column.over(block_window)).alias(name)
            for name, column in aggregates.items()
        ],
    )
