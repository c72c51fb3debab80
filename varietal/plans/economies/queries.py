"""Entry points for GDP queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from varietal.plans.economies import growth
from varietal.plans.economies.growth import DEFAULT_YEAR_RANGE, Years
from varietal.sources.tables import read_table


def growth_report(
    spark: SparkSession, data_dir: str, years: Years = DEFAULT_YEAR_RANGE
) -> DataFrame:
    """Return the exponential trend and long-run growth rate for each economy."""
    return growth.compute_growth_rates(_load_reported_gdp(spark, data_dir, years))


def trend_residuals(
    spark: SparkSession, data_dir: str, years: Years = DEFAULT_YEAR_RANGE
) -> DataFrame:
    """Return the fitted trend and residual for each economy and year."""
    return growth.compute_trend_residuals(_load_reported_gdp(spark, data_dir, years))


def residual_normality(
    spark: SparkSession, data_dir: str, years: Years = DEFAULT_YEAR_RANGE
) -> DataFrame:
    """Run a Kolmogorov-Smirnov normality test on each economy's trend residuals."""
    return growth.check_residual_normality(_load_reported_gdp(spark, data_dir, years))


def recent_years(
    spark: SparkSession, data_dir: str, years: Years = DEFAULT_YEAR_RANGE
) -> DataFrame:
    """Return the seven most recent reported years for each economy."""
    return growth.get_recent_years(_load_reported_gdp(spark, data_dir, years))


def _load_reported_gdp(spark: SparkSession, data_dir: str, years: Years) -> DataFrame:
    return growth.select_reported_years(
        read_table(spark, data_dir, "annual_gdp"), years
    )
