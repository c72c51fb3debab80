"""Fit, test and summarize per-route linear regressions of profit on trip length."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    floor,
    inline,
    lit,
    percentile_approx,
    sqrt,
    struct,
)

from varietal.functions import distributions
from varietal.operators import regression
from varietal.operators.histogram import histogram, with_group_range, with_grid
from varietal.sources.folders import materialize

ROUTE_KEY = ("pickup_location", "dropoff_location")
MEASURES = ("slope", "intercept", "slope_t", "intercept_t")
_STANDARD_ERROR_COLUMNS = ("slope_error", "intercept_error")

# Null hypothesis: profit is 0.5 per mile plus 2 per trip, with a noise variance of 0.2.
# It is tested at the 0.5% significance level.
NULL_SLOPE = 0.5
NULL_INTERCEPT = 2.0
NOISE_VARIANCE = 0.2
SIGNIFICANCE = 0.005


def fit_profit_regression(
    trips: DataFrame, noise_variance: float = NOISE_VARIANCE
) -> DataFrame:
    """Fit a linear regression per route, with standard errors based on a known noise variance."""
    fits = regression.fit_linear_regression(
        _select_regression_points(trips), "trip_length", "profit", ROUTE_KEY
    )
    return regression.with_standard_errors(fits, lit(noise_variance)).select(
        *ROUTE_KEY,
        "n",
        "slope",
        "intercept",
        "r_squared",
        "slope_error",
        "intercept_error",
    )


def run_coefficient_tests(
    trips: DataFrame,
    null_slope: float = NULL_SLOPE,
    null_intercept: float = NULL_INTERCEPT,
    significance: float = SIGNIFICANCE,
) -> DataFrame:
    """Run two-sided t-tests on slope and intercept for routes with an estimable noise variance."""
    t_statistics = _compute_t_statistics(trips, null_slope, null_intercept)
    return regression.with_t_tests(t_statistics, significance).select(
        *ROUTE_KEY,
        "n",
        *MEASURES,
        "slope_p",
        "intercept_p",
        "slope_rejected",
        "intercept_rejected",
    )


def compute_coefficient_histograms(
    trips: DataFrame,
    null_slope: float = NULL_SLOPE,
    null_intercept: float = NULL_INTERCEPT,
) -> DataFrame:
    """Compute coefficient and t-statistic histograms, using sqrt(m) bins for m tested routes."""
    t_statistics = _compute_t_statistics(trips, null_slope, null_intercept)
    route_stats = materialize(t_statistics.select(*MEASURES), "route-statistics")
    values = with_group_range(
        route_stats.unpivot([], list(MEASURES), "measure", "x"), "x", ["measure"]
    )
    return histogram(values, "x", ["measure"], floor(sqrt("total")))


def compute_null_densities(
    trips: DataFrame,
    null_slope: float = NULL_SLOPE,
    null_intercept: float = NULL_INTERCEPT,
    noise_variance: float = NOISE_VARIANCE,
    num_points: int = 101,
    tail_prob: float = 0.0001,
) -> DataFrame:
    """Compute the expected densities for ``compute_coefficient_histograms`` under the null.

    Under the null hypothesis, each route's coefficients are normally distributed around their null
    values and its t-statistics follow Student's t-distribution. ``density`` is averaged over all
    routes. The grid spans the ``tail_prob`` to ``1 - tail_prob`` quantiles of the median route.
    """
    fits = regression.fit_regression_with_sse(
        _select_regression_points(trips), "trip_length", "profit", ROUTE_KEY
    )
    with_errors = regression.with_standard_errors(fits, lit(noise_variance))
    route_errors = materialize(
        with_errors.selectExpr("n - 2 AS dof", *_STANDARD_ERROR_COLUMNS), "route-errors"
    )
    slope_error, intercept_error, dof = (
        col(name) for name in (*_STANDARD_ERROR_COLUMNS, "dof")
    )
    medians = route_errors.agg(
        *[percentile_approx(name, 0.5).alias(name) for name in route_errors.columns]
    )
    z = distributions.normal_quantile(lit(1 - tail_prob))
    slope_half_width, intercept_half_width, t_half_width = medians.select(
        z * slope_error,
        z * intercept_error,
        distributions.t_critical_value(2 * tail_prob, dof),
    ).first()

    def build_curve(measure: str, x: Column, density: Column) -> Column:
        mean_density = avg(density).alias("density")
        return struct(
            lit(measure).alias("measure"), "point_no", x.alias("x"), mean_density
        )

    def build_normal_curve(
        measure: str, mean: float, stddev: Column, half_width: float
    ) -> Column:
        x = mean + col("x") * half_width
        return build_curve(
            measure, x, distributions.normal_density(x, lit(mean), stddev)
        )

    t = col("x") * t_half_width
    zero = lit(0.0)
    one = lit(1.0)
    t_density = exp(col("log_peak") - distributions.t_log_neg_kernel(t, dof, zero, one))
    curves = array(
        build_normal_curve("slope", null_slope, slope_error, slope_half_width),
        build_normal_curve(
            "intercept", null_intercept, intercept_error, intercept_half_width
        ),
        *[build_curve(measure, t, t_density) for measure in ("slope_t", "intercept_t")],
    )
    with_normalizer = route_errors.withColumn(
        "log_peak", distributions.t_log_normalizer(dof, one)
    )
    densities = (
        with_grid(with_normalizer, -one, one, num_points)
        .groupBy("point_no", "x")
        .agg(curves.alias("curves"))
    )
    return densities.select(inline("curves"))


def _select_regression_points(trips: DataFrame) -> DataFrame:
    profit = col("rideshare_profit").cast("double").alias("profit")
    return trips.select(*ROUTE_KEY, "trip_length", profit)


def _compute_t_statistics(
    trips: DataFrame, null_slope: float, null_intercept: float
) -> DataFrame:
    fits = regression.fit_regression_with_sse(
        _select_regression_points(trips), "trip_length", "profit", ROUTE_KEY
    )
    return regression.with_t_statistics(fits, null_slope, null_intercept)
