"""Daily return statistics per index: moments, rolling means and distribution fits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    max_by,
    percentile,
    row_number,
    stddev_samp,
    var_samp,
    when,
)

from varietal.functions.moments import sample_kurtosis, sample_skewness
from varietal.operators import student_t
from varietal.operators.histogram import histogram, with_series_range
from varietal.operators.series import expanding_mean, with_rolling_mean
from varietal.plans.markets.prices import trade_date_window

RETURN_COLUMN = "daily_return"
ROLLING_WINDOW_DAYS = (100, 400)


def summary(returns: DataFrame) -> DataFrame:
    """Compute the date range, min, max and first four moments of each symbol's returns."""
    return returns.groupBy("symbol").agg(
        count("*").alias("n"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        max_by("close_price", "trade_date").alias("last_close"),
        F.min(RETURN_COLUMN).alias("min_return"),
        F.max(RETURN_COLUMN).alias("max_return"),
        avg(RETURN_COLUMN).alias("mean_return"),
        var_samp(RETURN_COLUMN).alias("variance"),
        sample_skewness(RETURN_COLUMN).alias("skewness"),
        sample_kurtosis(RETURN_COLUMN).alias("kurtosis"),
    )


def compute_mean_convergence(returns: DataFrame, min_days: int = 100) -> DataFrame:
    """Compute the expanding mean return and its interquartile band, excluding the last day."""
    symbol_window = Window.partitionBy("symbol")
    means_df = returns.select(
        "symbol",
        row_number().over(trade_date_window()).alias("n"),
        expanding_mean(RETURN_COLUMN, trade_date_window()).alias("expanding_mean"),
        count("*").over(symbol_window).alias("days"),
        avg(RETURN_COLUMN).over(symbol_window).alias("overall_mean"),
    ).filter(col("n").between(min_days, col("days") - 1))
    quartiles_df = means_df.withColumn(
        "band", percentile("expanding_mean", [0.25, 0.75]).over(symbol_window)
    )
    return quartiles_df.selectExpr(
        "symbol",
        "n",
        "expanding_mean",
        "band[0] AS band_low",
        "band[1] AS band_high",
        "overall_mean",
    )


def with_rolling_means(
    returns: DataFrame, window_sizes: Sequence[int] = ROLLING_WINDOW_DAYS
) -> DataFrame:
    """Add a trailing mean column, ``mean_<size>``, for each window size in trading days."""
    for size in window_sizes:
        returns = with_rolling_mean(
            returns, RETURN_COLUMN, trade_date_window(), size, f"mean_{size}"
        )
    return returns


def compute_histograms(
    returns: DataFrame,
    window_sizes: Sequence[int] = ROLLING_WINDOW_DAYS,
    return_bins: int = 50,
    mean_bins: int = 30,
) -> DataFrame:
    """Compute density histograms of each symbol's returns and their trailing means."""
    group_cols = ["symbol", "measure"]
    measure_cols = {"return": RETURN_COLUMN} | {
        f"mean_{size}": f"mean_{size}" for size in window_sizes
    }
    # Unlike unpivot, explode preserves the partitioning by symbol, which avoids a shuffle.
    measure_map = map_from_arrays(
        lit(list(measure_cols)), array(*measure_cols.values())
    )
    values_df = (
        with_rolling_means(returns, window_sizes)
        .select("symbol", explode(measure_map).alias("measure", "x"))
        .filter(col("x").isNotNull())
    )
    num_bins = when(col("measure") == "return", return_bins).otherwise(mean_bins)
    return histogram(
        with_series_range(values_df, "x", group_cols), "x", group_cols, num_bins
    )


def compute_initial_likelihood(returns: DataFrame, dof: float = 2.0) -> DataFrame:
    """Compute each symbol's Student-t negative log-likelihood at location=mean, scale=stddev."""
    symbol_window = Window.partitionBy("symbol")
    initial_params_df = returns.withColumns(
        {
            "t_dof": lit(dof),
            "t_location": avg(RETURN_COLUMN).over(symbol_window),
            "t_scale": stddev_samp(RETURN_COLUMN).over(symbol_window),
        }
    )
    return student_t.neg_log_likelihood(
        initial_params_df, RETURN_COLUMN, ["symbol"]
    ).drop("t_dof")


def fit_return_distribution(returns: DataFrame) -> DataFrame:
    """Fit a Student-t distribution to each symbol's returns by maximum likelihood."""
    fits_df = student_t.fit_student_t(returns, RETURN_COLUMN, ["symbol"])
    return fits_df.select("symbol", "n", *student_t.PARAMETERS, "neg_log_likelihood")


def compute_fitted_density(returns: DataFrame, num_points: int = 1000) -> DataFrame:
    """Evaluate the fitted Student-t density over each symbol's return range, for histogram overlays."""
    fits_df = student_t.fit_student_t(returns, RETURN_COLUMN, ["symbol"])
    return student_t.tabulate_fitted_density(fits_df, ["symbol"], num_points)
