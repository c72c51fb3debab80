"""Standardize feature arrays using training set statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col

# A standard deviation below this fraction of the mean is rounding noise from a constant feature.
_CONSTANT_FEATURE_TOLERANCE = 1e-12


def standardize_features(
    train_df: DataFrame, features_col: str, num_features: int
) -> Column:
    """Return a column that scales each feature to mean 0 and variance 1 on the training set.

    Uses the population variance. Features that are constant in the training set are only centred.
    """
    stat_exprs = [
        f"array(avg({features_col}[{i}]), stddev_pop({features_col}[{i}]))"
        for i in range(num_features)
    ]
    scaled = []
    for index, (mean, stddev) in enumerate(train_df.selectExpr(*stat_exprs).first()):
        has_variance = mean is not None and stddev > _CONSTANT_FEATURE_TOLERANCE * abs(
            mean
        )
        scaled.append(
            (col(features_col)[index] - (mean or 0.0))
            / (stddev if has_variance else 1.0)
        )
    return array(*scaled)
