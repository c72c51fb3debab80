"""Row numbers, running totals, forward fills and ranks for groups of any size.

A plain window processes a whole group in one task. These operators instead range-partition the
rows by group and sort order, run the window within each partition, and then apply the carry-over
from the group's preceding partitions. Only a partition's first group can start in an earlier one,
so there is at most one carry-over value per partition, and that table is safe to broadcast.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from varietal.sources.folders import materialize

_RANGE_PARTITION_KEYS = ["_group", "_range"]


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group. The ordering must have no ties."""
    return with_running_total(df, lit(1), group_cols, order_cols, output_col)


def with_running_total(
    df: DataFrame,
    amount: Column,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add each group's inclusive running sum of a non-null amount. The order must have no ties."""
    scanned_df = _scan(
        df.withColumn("_value", amount), group_cols, order_cols, F.sum("_value"), F.sum
    )
    total = col("_local") + coalesce("_carried", lit(0))
    return scanned_df.select(*df.columns, total.alias(output_col))


def with_forward_fill(
    df: DataFrame,
    value: Column,
    group_cols: Sequence[str],
    order_col: str,
    output_col: str,
) -> DataFrame:
    """Forward-fill the last non-null value within each group, as needed for an as-of join."""
    last_in_partition = max_by(
        "_value", when(col("_value").isNotNull(), col(order_col))
    )
    scanned_df = _scan(
        df.withColumn("_value", value),
        group_cols,
        [order_col],
        last_in_partition,
        lambda column: last(column, ignorenulls=True),
    )
    return scanned_df.select(
        *df.columns, coalesce("_local", "_carried").alias(output_col)
    )


def with_rank(df: DataFrame, measure_col: str) -> DataFrame:
    """Add ``place``, the SQL ``RANK`` by ``measure_col`` in descending order with nulls last.

    Ties are aggregated before sorting, so a very common value doesn't skew the sort. The input is
    read twice; materialize it if it is expensive to compute.
    """
    tie_counts = df.groupBy(col(measure_col).alias("_measure")).agg(
        count("*").alias("_ties")
    )
    cumulative_counts = with_running_total(
        tie_counts, col("_ties"), [], [desc_nulls_last("_measure")], "_rows"
    )
    rank = col("_rows") - col("_ties") + 1
    joined_df = df.join(cumulative_counts, col(measure_col).eqNullSafe(col("_measure")))
    return joined_df.select(*df.columns, rank.alias("place"))


def _scan(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    partition_agg: Column,
    accumulate: Callable[[str], Column],
) -> DataFrame:
    """Run a prefix scan of ``_value`` within each group.

    Adds ``_local``, accumulated within the partition, and ``_carried``, from preceding partitions.
    """
    # Struct equality is null-safe for fields, so null group keys join like any other value.
    group_key = struct(*group_cols) if group_cols else lit(0)
    partitioned_df = df.repartitionByRange(*group_cols, *order_cols)
    materialized_df = materialize(
        partitioned_df.withColumns(
            {"_group": group_key, "_range": spark_partition_id()}
        ),
        "ranges",
    )
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        materialized_df.groupBy(*_RANGE_PARTITION_KEYS)
        .agg(partition_agg.alias("_value"))
        .select(
            *_RANGE_PARTITION_KEYS,
            accumulate("_value").over(preceding_window).alias("_carried")
        )
        .filter(col("_carried").isNotNull())
    )
    running_window = (
        Window.partitionBy(*_RANGE_PARTITION_KEYS)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_df = materialized_df.withColumn(
        "_local", accumulate("_value").over(running_window)
    )
    return local_df.join(broadcast(carryover_df), _RANGE_PARTITION_KEYS, "left")
