"""Skewness and kurtosis aggregates with the small-sample corrections Spark's built-ins lack."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, kurtosis, skewness, sqrt, try_divide, when


def sample_skewness(col_name: str) -> Column:
    """Return bias-corrected skewness; null for fewer than three values or zero variance."""
    n = count(col_name).cast("double")
    corrected = try_divide(skewness(col_name) * sqrt(n * (n - 1)), n - 2)
    return when((n >= 3) & (F.min(col_name) < F.max(col_name)), corrected)


def sample_kurtosis(col_name: str) -> Column:
    """Return bias-corrected excess kurtosis; null for fewer than four values or zero variance."""
    n = count(col_name).cast("double")
    corrected = try_divide(
        ((n + 1) * kurtosis(col_name) + 6) * (n - 1), (n - 2) * (n - 3)
    )
    return when((n >= 4) & (F.min(col_name) < F.max(col_name)), corrected)
