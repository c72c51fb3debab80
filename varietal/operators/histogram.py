"""Per-group density histograms and evenly spaced grids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from varietal.operators.joins import prepare_skew_join_lookup

BIN_COLUMNS = ("bin_no", "bin_low", "bin_high", "value_count", "density")


def with_group_range(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Add each group's min (``low``), max (``high``) and count (``total``), for any group size."""
    aggregates = [
        column.alias(name) for name, column in _range_aggregates(value_col).items()
    ]
    return df.join(
        prepare_skew_join_lookup(df.groupBy(*group_cols).agg(*aggregates)),
        list(group_cols),
    )


def with_series_range(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Add the same columns as ``with_group_range``, for groups of bounded size.

    Uses a single window pass, which preserves the partitioning.
    """
    window = Window.partitionBy(*group_cols)
    return df.withColumns(
        {
            name: column.over(window)
            for name, column in _range_aggregates(value_col).items()
        }
    )


def histogram(
    df: DataFrame, value_col: str, group_cols: Sequence[str], num_bins: Column
) -> DataFrame:
    """Compute an equal-width histogram for each group.

    ``df`` must have non-null values and the columns added by ``with_group_range``. Empty bins are
    included, the last bin includes its upper edge, and the densities integrate to 1. A constant
    group has one bin with a null density. ``num_bins`` may differ between groups.
    """
    low = col("low")
    high = col("high")
    bins = col("bins")
    grouping_keys = [*group_cols, "low", "high", "total", "bins"]
    raw_bin_no = floor(try_divide(col(value_col) - low, high - low) * bins)
    counts_df = (
        df.withColumn("bins", when(high > low, num_bins).otherwise(1).cast("int"))
        .groupBy(
            *grouping_keys, least(raw_bin_no, bins - 1).cast("int").alias("bin_no")
        )
        .count()
        .groupBy(*grouping_keys)
        .agg(map_from_entries(collect_list(struct("bin_no", "count"))).alias("counts"))
    )
    bin_no = col("bin_no")
    value_count = coalesce(try_element_at("counts", bin_no), lit(0))
    return counts_df.withColumn("bin_no", explode(sequence(lit(0), bins - 1))).select(
        *group_cols,
        bin_no,
        _grid_point(low, high, bin_no, bins).alias("bin_low"),
        _grid_point(low, high, bin_no + 1, bins).alias("bin_high"),
        value_count.alias("value_count"),
        try_divide(value_count / col("total"), (high - low) / bins).alias("density"),
    )


def with_grid(df: DataFrame, low: Column, high: Column, num_points: int) -> DataFrame:
    """Explode each row into ``num_points`` evenly spaced ``x`` values, including both endpoints."""
    exploded_df = df.withColumn(
        "point_no", explode(sequence(lit(0), lit(num_points - 1)))
    )
    return exploded_df.withColumn(
        "x", _grid_point(low, high, col("point_no"), lit(num_points - 1))
    )


def _range_aggregates(value_col: str) -> dict[str, Column]:
    return {
        "low": F.min(value_col),
        "high": F.max(value_col),
        "total": count(value_col),
    }


def _grid_point(low: Column, high: Column, index: Column, steps: Column) -> Column:
    return when(index == steps, high).otherwise(low + (high - low) * index / steps)
