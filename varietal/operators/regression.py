"""Per-group least-squares linear regression and t-tests on the coefficients."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    inline,
    regr_avgx,
    regr_avgy,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    try_divide,
    when,
)

from varietal.functions.distributions import t_two_sided_p
from varietal.operators.joins import broadcast_if_small
from varietal.sources.folders import materialize

# A fit is treated as exact when its fraction of unexplained variance is below this tolerance.
_EXACT_FIT_TOLERANCE = 1e-9
# Above this R-squared, computing SSE from moments loses three or more digits to cancellation.
_HIGH_R_SQUARED_THRESHOLD = 0.999


def fit_linear_regression(
    df: DataFrame, x: str, y: str, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per group with ``n``, ``slope``, ``intercept``, ``r_squared`` and the moments.

    Rows with a null x or y are skipped. The fit is a single aggregation of moments, so groups may
    be of any size; ``extra_aggs`` are computed in the same pass. If x is constant, the coefficients
    are null. If only y is constant, the slope is 0 and ``r_squared`` is null.
    """
    moments = [moment.alias(name) for name, moment in _moment_aggregates(x, y).items()]
    return _with_coefficients(
        df.groupBy(*group_cols).agg(*moments, *extra_aggs).filter(col("n") > 0)
    )


def with_residuals(
    df: DataFrame, x: str, y: str, group_cols: Sequence[str]
) -> DataFrame:
    """Add each row's ``fitted`` value and ``residual``. Groups must be of bounded size."""
    group_rows = collect_list(
        struct(*[name for name in df.columns if name not in group_cols])
    )
    fits = fit_linear_regression(df, x, y, group_cols, group_rows.alias("points"))
    fitted = _fitted_value(x)
    return fits.select(
        *group_cols, "mean_x", "mean_y", "slope", inline("points")
    ).select(*df.columns, fitted.alias("fitted"), (col(y) - fitted).alias("residual"))


def with_standard_errors(fits: DataFrame, noise_variance: Column) -> DataFrame:
    """Add ``slope_error`` and ``intercept_error`` for a known or estimated noise variance."""
    slope_error = sqrt(try_divide(noise_variance, col("sxx")))
    root_mean_square_x = expr("sqrt(sxx / n + mean_x * mean_x)")
    return fits.withColumns(
        {
            "slope_error": slope_error,
            "intercept_error": slope_error * root_mean_square_x,
        }
    )


def fit_regression_with_sse(
    df: DataFrame, x: str, y: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return the fits whose noise variance can be estimated, with their squared error sum ``sse``.

    SSE is derived from the moments by subtraction, which loses precision for near-perfect fits.
    For those few groups, a second pass sums the squared residuals directly.
    """
    candidates = fit_linear_regression(df, x, y, group_cols).filter(
        "n >= 3 AND r_squared IS NOT NULL"
    )
    fits = materialize(candidates, "lines")
    high_r2_fits = broadcast_if_small(
        fits.filter(col("r_squared") > _HIGH_R_SQUARED_THRESHOLD)
    )
    residual = col(y) - _fitted_value(x)
    direct_sse = (
        df.join(high_r2_fits, list(group_cols))
        .groupBy(*group_cols)
        .agg(F.sum(residual**2).alias("sse"))
    )
    return (
        fits.join(direct_sse, list(group_cols), "left")
        .withColumn("sse", expr("coalesce(sse, syy - slope * sxy)"))
        .filter(col("sse") > _EXACT_FIT_TOLERANCE * col("syy"))
    )


def with_t_statistics(
    fits: DataFrame, null_slope: float, null_intercept: float
) -> DataFrame:
    """Add t-statistics against the null hypotheses to the output of ``fit_regression_with_sse``."""
    return with_standard_errors(fits, try_divide("sse", col("n") - 2)).withColumns(
        {
            f"{name}_t": try_divide(col(name) - expected, col(f"{name}_error"))
            for name, expected in (("slope", null_slope), ("intercept", null_intercept))
        }
    )


def with_t_tests(t_statistics: DataFrame, significance: float) -> DataFrame:
    """Add each coefficient's two-sided p-value (``_p``) and test decision (``_rejected``)."""
    coefficients = ("slope", "intercept")
    with_p_values = t_statistics.withColumns(
        {
            f"{name}_p": t_two_sided_p(col(f"{name}_t"), col("n") - 2)
            for name in coefficients
        }
    )
    return with_p_values.withColumns(
        {f"{name}_rejected": col(f"{name}_p") < significance for name in coefficients}
    )


def _fitted_value(x: str) -> Column:
    return col("mean_y") + col("slope") * (col(x) - col("mean_x"))


def _moment_aggregates(x: str, y: str) -> dict[str, Column]:
    # Merging partial moments of a constant column can leave a rounding error above 0, so detect
    # constants with min and max, which are exact.
    paired_values = [
        when(col(other).isNotNull(), col(name)) for name, other in ((x, y), (y, x))
    ]
    x_varies, y_varies = (F.min(value) < F.max(value) for value in paired_values)
    return {
        "n": regr_count(y, x),
        "mean_x": regr_avgx(y, x),
        "mean_y": regr_avgy(y, x),
        "sxx": when(x_varies, regr_sxx(y, x)).otherwise(0.0),
        "syy": when(y_varies, regr_syy(y, x)).otherwise(0.0),
        "sxy": when(x_varies & y_varies, regr_sxy(y, x)).otherwise(0.0),
    }


def _with_coefficients(moments: DataFrame) -> DataFrame:
    return (
        moments.withColumn("slope", try_divide("sxy", "sxx"))
        .withColumn("intercept", expr("mean_y - slope * mean_x"))
        .withColumn("r_squared", expr("try_divide(slope * sxy, syy)"))
    )
