"""Compare multi-day mean returns with the predictions of the central limit theorem."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stddev_samp

from varietal.functions.distributions import normal_density
from varietal.operators.histogram import BIN_COLUMNS, histogram, with_series_range
from varietal.operators.normality import with_normal_quantiles
from varietal.operators.series import compute_sample_means

SAMPLE_SIZES = (5, 10, 30)
_GROUP_KEY = ("symbol", "sample_size")


def compute_mean_returns(
    returns: DataFrame, sample_sizes: Sequence[int] = SAMPLE_SIZES
) -> DataFrame:
    """Compute mean returns over non-overlapping windows, as input to the other functions here."""
    return compute_sample_means(
        returns, "daily_return", ["symbol"], "trade_date", sample_sizes
    )


def compute_dispersion(samples: DataFrame) -> DataFrame:
    """Compute the observed and expected standard deviation of the sample means."""
    return samples.groupBy(*_GROUP_KEY).agg(
        count("*").alias("sample_count"),
        avg("sample_mean").alias("mean_of_means"),
        stddev_samp("sample_mean").alias("observed_sd"),
        F.max("expected_sd").alias("expected_sd"),
    )


def histograms(samples: DataFrame, num_bins: int = 50) -> DataFrame:
    """Compute histograms of the sample means with the expected normal density at each bin centre."""
    expected_cols = ("expected_mean", "expected_sd")
    values_df = with_series_range(samples, "sample_mean", _GROUP_KEY)
    histogram_df = histogram(
        values_df, "sample_mean", [*_GROUP_KEY, *expected_cols], lit(num_bins)
    )
    expected_density = normal_density(
        (col("bin_low") + col("bin_high")) / 2, *map(col, expected_cols)
    )
    return histogram_df.select(
        *_GROUP_KEY, *BIN_COLUMNS, expected_density.alias("normal_density")
    )


def compute_qq_points(samples: DataFrame) -> DataFrame:
    """Compute normal Q-Q plot points; normally distributed sample means lie on a straight line."""
    points_df = with_normal_quantiles(samples, "sample_mean", _GROUP_KEY)
    return points_df.select(*_GROUP_KEY, "place", "sample_mean", "normal_quantile")
