"""Normal Q-Q quantiles and normality tests for groups of bounded size."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    pandas_udf,
    row_number,
    stddev_pop,
    when,
)

from varietal.functions.distributions import normal_cdf, normal_quantile

# Maximum number of Kolmogorov matrices (one per group) processed at once, to bound task memory.
_MATRICES_PER_BATCH = 256


def with_normal_quantiles(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Add each value's ascending rank (``place``) and its ``normal_quantile`` for a Q-Q plot.

    The plotting positions are the order statistic medians of Filliben (1975).
    """
    window = Window.partitionBy(*group_cols)
    rank, count = col("place"), col("_count")
    max_probability = F.pow(0.5, 1 / count)
    probability = (
        when(rank == count, max_probability)
        .when(rank == 1, 1 - max_probability)
        .otherwise((rank - 0.3175) / (count + 0.365))
    )
    ranked_df = df.withColumns(
        {
            "place": row_number().over(window.orderBy(value_col)),
            "_count": F.count("*").over(window),
        }
    )
    return ranked_df.withColumn("normal_quantile", normal_quantile(probability)).drop(
        "_count"
    )


def ks_normality(
    df: DataFrame, value_col: str, group_cols: Sequence[str], min_sd: float = 0.0
) -> DataFrame:
    """Run a Kolmogorov-Smirnov test of each group against its fitted normal distribution.

    Returns ``n``, ``mean``, the population ``sd``, the two-sided ``ks_statistic`` and its exact
    ``p_value``, for groups with at least three values and a standard deviation above ``min_sd``.
    """
    window = Window.partitionBy(*group_cols)
    stats_df = df.withColumns(
        {
            "n": F.count("*").over(window),
            "mean": avg(value_col).over(window),
            "sd": stddev_pop(value_col).over(window),
            "place": row_number().over(window.orderBy(value_col)),
        }
    )
    ks_df = (
        stats_df.where((col("n") >= 3) & (col("sd") > min_sd))
        .withColumn("cdf", normal_cdf((col(value_col) - col("mean")) / col("sd")))
        .groupBy(*group_cols, "n", "mean", "sd")
        .agg(
            expr(
                "max(greatest(place / n - cdf, cdf - (place - 1) / n)) AS ks_statistic"
            )
        )
    )
    p_value = pandas_udf(_exact_p_values, "double")("n", "ks_statistic")
    return ks_df.withColumn("p_value", p_value)


def _exact_p_values(counts: pd.Series, distances: pd.Series) -> pd.Series:
    params = pd.DataFrame({"n": counts, "scaled": counts * distances})
    params["k"] = params["scaled"].astype(int) + 1
    params["chunk"] = params.groupby(["n", "k"]).cumcount() // _MATRICES_PER_BATCH
    p_values = pd.Series(np.nan, index=params.index)
    for (n, k, _), chunk in params.groupby(["n", "k", "chunk"]):
        p_values[chunk.index] = 1 - _kolmogorov_cdf(
            n, k, k - chunk["scaled"].to_numpy()
        )
    return p_values.clip(0.0, 1.0)


def _kolmogorov_cdf(n: int, k: int, h: np.ndarray) -> np.ndarray:
    """Compute P(D < (k - h) / n) using the matrix formula of Marsaglia, Tsang and Wang (2003)."""
    size = 2 * k - 1
    offsets = np.subtract.outer(np.arange(size), np.arange(size)) + 1
    inverse_factorials = np.concatenate(
        [[1.0], np.cumprod(1.0 / np.arange(1, size + 1))]
    )
    powers = h[:, None] ** np.arange(1, size + 1)
    matrices = np.ones((len(h), size, size))
    matrices[:, :, 0] -= powers
    matrices[:, -1, :] -= powers[:, ::-1]
    matrices[:, -1, 0] += np.maximum(2 * h - 1, 0) ** size
    # Divide by e to avoid overflow in the n-th power; the factor below undoes the scaling.
    matrices *= (
        np.where(offsets >= 0, inverse_factorials[offsets.clip(0)], 0.0) / math.e
    )
    factor = math.exp(math.lgamma(n + 1) + n - n * math.log(n))
    return np.linalg.matrix_power(matrices, n)[:, k - 1, k - 1] * factor
