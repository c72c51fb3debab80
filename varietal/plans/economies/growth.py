"""Fit an exponential GDP trend per economy using log-linear regression.

Rows are deduplicated first, leaving at most one row per economy and year in the range.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expm1, log, max_by

from varietal.operators.normality import ks_normality
from varietal.operators.ranking import top_k_per_group
from varietal.operators.regression import fit_linear_regression, with_residuals

# Residual variation below this threshold is treated as rounding error around an exact fit.
_ROUNDING_TOLERANCE = 1e-9


class Years(NamedTuple):
    """Inclusive range of years to analyse."""

    first_year: int = 1960
    last_year: int = 2021


DEFAULT_YEAR_RANGE = Years()


def select_reported_years(
    gdp_df: DataFrame, years: Years = DEFAULT_YEAR_RANGE
) -> DataFrame:
    """Filter to the year range and deduplicate, producing the input for the other functions here."""
    return gdp_df.filter(col("obs_year").between(*years)).distinct()


def get_recent_years(gdp_df: DataFrame, k: int = 7) -> DataFrame:
    """Return the k most recent years per economy, regardless of the reported GDP value."""
    recent_df = top_k_per_group(gdp_df, ["economy"], [desc("obs_year")], k)
    return recent_df.select("economy", "place", "obs_year", "gdp")


def compute_growth_rates(gdp_df: DataFrame) -> DataFrame:
    """Fit a trend line per economy and convert its slope to an annual growth percentage."""
    summary_aggs = {
        "first_year": F.min("obs_year"),
        "last_year": F.max("obs_year"),
        "last_gdp": max_by("gdp", "obs_year"),
    }
    extra_aggs = [column.alias(name) for name, column in summary_aggs.items()]
    trends_df = fit_linear_regression(
        _prepare_observations(gdp_df), "obs_year", "log_gdp", ["economy"], *extra_aggs
    )
    growth_pct = (100 * expm1("slope")).alias("growth_pct")
    return trends_df.select(
        "economy", "n", *summary_aggs, "slope", "intercept", "r_squared", growth_pct
    )


def compute_trend_residuals(gdp_df: DataFrame) -> DataFrame:
    """Compute the fitted trend and log-scale residual for each economy and observed year."""
    fitted_df = with_residuals(
        _prepare_observations(gdp_df), "obs_year", "log_gdp", ["economy"]
    )
    return fitted_df.selectExpr(
        "economy",
        "obs_year",
        "gdp",
        "fitted AS fitted_log",
        "residual",
        "exp(fitted) AS trend_gdp",
    )


def check_residual_normality(
    gdp_df: DataFrame, significance: float = 0.005
) -> DataFrame:
    """Run a Kolmogorov-Smirnov normality test on each economy's trend residuals."""
    results_df = ks_normality(
        compute_trend_residuals(gdp_df), "residual", ["economy"], _ROUNDING_TOLERANCE
    )
    renamed_df = results_df.withColumnsRenamed(
        {"mean": "residual_mean", "sd": "residual_sd"}
    )
    return renamed_df.withColumn("rejected", col("p_value") < significance)


def _prepare_observations(gdp_df: DataFrame) -> DataFrame:
    valid_df = gdp_df.filter((col("gdp") > 0) & (col("gdp") < math.inf))
    return valid_df.withColumn("log_gdp", log("gdp"))
