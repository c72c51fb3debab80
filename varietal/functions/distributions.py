"""Column expressions for the normal and Student-t distributions.

Spark SQL has no error, gamma or beta function. These expressions call the Commons Math library
bundled with Spark, so evaluation stays in the JVM. The calls cannot be nested in an aggregate
expression; select them as columns first.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exp,
    java_method,
    lit,
    log,
    log1p,
    sequence,
    tan,
    try_divide,
    when,
)

_SPECIAL_FUNCTIONS = "org.apache.commons.math3.special"


def normal_density(x: Column, mean: Column, stddev: Column) -> Column:
    """Return the normal PDF at x, or null if the standard deviation is 0."""
    z = try_divide(x - mean, stddev)
    return try_divide(exp(-z * z / 2), stddev * math.sqrt(2 * math.pi))


def normal_cdf(z: Column) -> Column:
    """Return the standard normal CDF at z."""
    return _call_special_function("Erf", "erfc", -z / math.sqrt(2)) / 2


def normal_quantile(probability: Column) -> Column:
    """Return the standard normal quantile, the inverse of ``normal_cdf``."""
    return _call_special_function("Erf", "erfInv", 2 * probability - 1) * math.sqrt(2)


def t_log_normalizer(dof: Column, scale: Column) -> Column:
    """Return the log normalizing constant of the Student-t PDF, which is independent of x."""
    log_gamma_ratio = _call_special_function(
        "Gamma", "logGamma", (dof + 1) / 2
    ) - _call_special_function("Gamma", "logGamma", dof / 2)
    return log_gamma_ratio - log(dof * math.pi) / 2 - log(scale)


def t_log_neg_kernel(x: Column, dof: Column, location: Column, scale: Column) -> Column:
    """Return the negative Student-t log kernel at x: ``t_log_normalizer`` minus the log PDF."""
    z = try_divide(x - location, scale)
    return (dof + 1) / 2 * log1p(z * z / dof)


def t_two_sided_p(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of a t-statistic."""
    # Near t = 0 the usual argument dof / (dof + t^2) rounds to 1, so use its complement there.
    t_squared, half = t * t, lit(0.5)
    p_near_zero = 1 - _call_special_function(
        "Beta", "regularizedBeta", t_squared / (dof + t_squared), half, dof / 2
    )
    p_tail = _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t_squared), dof / 2, half
    )
    return when(t_squared < 1, p_near_zero).otherwise(p_tail)


def t_critical_value(two_sided_p: float, dof: Column) -> Column:
    """Return the positive critical t for a two-sided p-value, using bisection on arctan(t)."""

    def bisect_step(angle: Column, step: Column) -> Column:
        midpoint = angle + math.pi / F.pow(2, step)
        return when(
            t_two_sided_p(tan(midpoint), dof) > two_sided_p, midpoint
        ).otherwise(angle)

    return tan(aggregate(sequence(lit(2), lit(52)), lit(0.0), bisect_step))


def _call_special_function(java_class: str, method: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    result = java_method(
        lit(f"{_SPECIAL_FUNCTIONS}.{java_class}"), lit(method), *double_args
    )
    return when(sum(double_args).isNotNull(), result.cast("double"))
