"""Market queries that run directly on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from varietal.plans.markets import prices, returns, sampling
from varietal.plans.markets.prices import DEFAULT_DATE_RANGE, Period
from varietal.sources.tables import read_table


def daily_returns(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Compute the daily percent returns of each index."""
    downloads = read_table(spark, data_dir, "index_prices")
    return prices.daily_returns(prices.get_daily_closes(downloads, period))


def returns_report(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Compute the mean, variance, skewness and kurtosis of each index's returns."""
    return returns.summary(daily_returns(spark, data_dir, period))


def mean_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expanding mean return to show its convergence as days are added."""
    return returns.compute_mean_convergence(daily_returns(spark, data_dir))


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing mean returns over 100 and 400 trading days."""
    means_df = returns.with_rolling_means(daily_returns(spark, data_dir))
    return means_df.drop("close_price", "daily_return")


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density histograms of the returns and their trailing means."""
    return returns.compute_histograms(daily_returns(spark, data_dir))


def t_log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each index's negative log-likelihood under a Student-t with 2 degrees of freedom."""
    return returns.compute_initial_likelihood(daily_returns(spark, data_dir))


def student_t_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Student-t distribution to each index's returns by maximum likelihood."""
    return returns.fit_return_distribution(daily_returns(spark, data_dir))


def fitted_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each index's fitted Student-t density at 1,000 points."""
    return returns.compute_fitted_density(daily_returns(spark, data_dir))


def sample_mean_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed and expected standard deviation of 5-, 10- and 30-day mean returns."""
    return sampling.compute_dispersion(
        sampling.compute_mean_returns(daily_returns(spark, data_dir))
    )


def sample_mean_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of 5-, 10- and 30-day mean returns with the expected normal density."""
    return sampling.histograms(
        sampling.compute_mean_returns(daily_returns(spark, data_dir))
    )


def sample_mean_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points for 5-, 10- and 30-day mean returns."""
    return sampling.compute_qq_points(
        sampling.compute_mean_returns(daily_returns(spark, data_dir))
    )
