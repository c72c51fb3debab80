"""Percent returns, moving averages and sample means of ordered series.

These operators use window functions, so each series is processed by a single task and parallelism
comes from the number of series. They are intended for series of bounded length, such as one row
per day in a date range. For unbounded groups, see ``ordering``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    floor,
    lag,
    lit,
    row_number,
    sqrt,
    try_divide,
    var_samp,
    when,
)


def percent_return(value_col: str, window: WindowSpec) -> Column:
    """Return the percent change from the previous row, or 0 for the first row."""
    previous = lag(value_col).over(window)
    return when(previous.isNull(), 0.0).otherwise(
        100 * (try_divide(value_col, previous) - 1)
    )


def expanding_mean(value_col: str, window: WindowSpec) -> Column:
    """Return the cumulative mean up to and including the current row."""
    return avg(value_col).over(window.rowsBetween(Window.unboundedPreceding, 0))


def with_rolling_mean(
    df: DataFrame, value_col: str, window: WindowSpec, size: int, output_col: str
) -> DataFrame:
    """Add the rolling mean of the last ``size`` non-null values, null until the frame is full.

    Spark recomputes the sum of a sliding frame for every row. Summing short blocks instead takes
    about 2 * sqrt(size) steps per row and, unlike a difference of cumulative sums, loses no
    precision to an outlier that has left the frame.
    """
    block_size = math.isqrt(size)
    rows_in_blocks = size - size % block_size
    terms = [
        lag("_block", offset).over(window)
        for offset in range(0, rows_in_blocks, block_size)
    ]
    terms += [
        lag(value_col, offset).over(window) for offset in range(rows_in_blocks, size)
    ]
    is_frame_full = lag(value_col, size - 1).over(window).isNotNull()
    return (
        df.withColumn(
            "_block", F.sum(value_col).over(window.rowsBetween(1 - block_size, 0))
        )
        .withColumn(output_col, when(is_frame_full, sum(terms) / size))
        .drop("_block")
    )


def compute_sample_means(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    order_col: str,
    sample_sizes: Sequence[int],
) -> DataFrame:
    """Split each series into consecutive samples of each size and compute each ``sample_mean``.

    An incomplete final sample is dropped. ``expected_mean`` and ``expected_sd`` are the central
    limit theorem's predictions, based on the full series.
    """
    series_window = Window.partitionBy(*group_cols)
    numbered = df.withColumns(
        {
            "_position": row_number().over(series_window.orderBy(order_col)) - 1,
            "_mean": avg(value_col).over(series_window),
            "_variance": var_samp(value_col).over(series_window),
        }
    )
    sample_size = col("sample_size")
    return (
        numbered.withColumn("sample_size", explode(lit(list(sample_sizes))))
        .groupBy(
            *group_cols,
            "sample_size",
            floor(col("_position") / sample_size).alias("sample_no")
        )
        .agg(
            count("*").alias("_rows"),
            avg(value_col).alias("sample_mean"),
            F.max("_mean").alias("expected_mean"),
            sqrt(F.max("_variance") / sample_size).alias("expected_sd"),
        )
        .filter(col("_rows") == sample_size)
        .drop("_rows")
    )
