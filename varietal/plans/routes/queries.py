"""Route regression queries that read from a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from varietal.plans.routes import coefficients
from varietal.plans.trips.queries import enriched_trips


def profit_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of platform profit on trip length for each route."""
    return coefficients.fit_profit_regression(enriched_trips(spark, data_dir))


def coefficient_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each route's profit differs significantly from 0.5 per mile plus 2 per trip."""
    return coefficients.run_coefficient_tests(enriched_trips(spark, data_dir))


def coefficient_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of the slopes, intercepts and their t-statistics across routes."""
    return coefficients.compute_coefficient_histograms(enriched_trips(spark, data_dir))


def null_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected densities for the coefficient histograms under the null hypothesis."""
    return coefficients.compute_null_densities(enriched_trips(spark, data_dir))
