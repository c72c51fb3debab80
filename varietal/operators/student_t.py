"""Per-group likelihood and maximum-likelihood fit of a location-scale Student-t distribution."""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    count,
    exp,
    pandas_udf,
    size,
    sort_array,
)

from varietal.functions.distributions import t_log_neg_kernel, t_log_normalizer
from varietal.operators.histogram import with_grid

PARAMETERS = ("t_dof", "t_location", "t_scale")
MIN_DOF, MAX_DOF = 1.0, 1000.0

_DOF_GRID_POINTS = 13
_DOF_BISECTION_STEPS = 14
_CONVERGENCE_TOLERANCE = 1e-8


class _FitResult(NamedTuple):
    neg_log_likelihood: float
    t_dof: float
    t_location: float
    t_scale: float


def neg_log_likelihood(df: DataFrame, x: str, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's negative log-likelihood under its ``PARAMETERS`` columns.

    The result is null if the scale is 0.
    """
    dof, location, scale = map(col, PARAMETERS)
    neg_log_kernel = F.sum(t_log_neg_kernel(col(x), dof, location, scale))
    totals = df.groupBy(*group_cols, *PARAMETERS).agg(
        count("*").alias("n"), neg_log_kernel.alias("falloff")
    )
    nll = col("falloff") - col("n") * t_log_normalizer(dof, scale)
    return totals.select(*group_cols, "n", *PARAMETERS, nll.alias("neg_log_likelihood"))


def fit_student_t(df: DataFrame, x: str, group_cols: Sequence[str]) -> DataFrame:
    """Return ``n``, ``low``, ``high``, fitted ``PARAMETERS`` and ``neg_log_likelihood`` per group.

    Groups must be of bounded size: each is fitted within a single task, which needs one table scan
    where iterative aggregation would need dozens. The fit is null when at least half of a group's
    values are identical, since the likelihood may then have no maximum.
    """
    samples = df.groupBy(*group_cols).agg(sort_array(collect_list(x)).alias("sample"))
    fit_udf = pandas_udf(
        _fit_samples, ", ".join(f"{name} double" for name in _FitResult._fields)
    )
    return samples.select(
        *group_cols,
        size("sample").cast("bigint").alias("n"),
        array_min("sample").alias("low"),
        array_max("sample").alias("high"),
        fit_udf("sample").alias("fit"),
    ).select(*group_cols, "n", "low", "high", "fit.*")


def tabulate_fitted_density(
    fits: DataFrame, group_cols: Sequence[str], num_points: int
) -> DataFrame:
    """Evaluate each non-null fit's density on a grid from its group's minimum to its maximum."""
    dof, location, scale = map(col, PARAMETERS)
    valid_fits = fits.withColumn("log_peak", t_log_normalizer(dof, scale)).where(
        dof.isNotNull()
    )
    density = exp(col("log_peak") - t_log_neg_kernel(col("x"), dof, location, scale))
    grid = with_grid(valid_fits, col("low"), col("high"), num_points)
    return grid.select(
        *group_cols, "point_no", "x", *PARAMETERS, density.alias("density")
    )


def _fit_samples(samples: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(
        [_fit_sample(sample) for sample in samples], columns=_FitResult._fields
    )


def _fit_sample(x: np.ndarray) -> _FitResult:
    """Fit one sample by grid search over the degrees of freedom, refining each local minimum.

    For fixed degrees of freedom, location and scale have a unique optimum.
    """
    value_counts = np.unique(x, return_counts=True)[1]
    if 2 * value_counts.max(initial=0) >= len(x) or not np.isfinite(x).all():
        return _FitResult(math.nan, math.nan, math.nan, math.nan)
    median = np.median(x)
    fit = _FitResult(math.inf, MIN_DOF, median, np.median(np.abs(x - median)))
    grid = []
    for dof in np.geomspace(MIN_DOF, MAX_DOF, _DOF_GRID_POINTS):
        fit = _fit_with_fixed_dof(x, dof, fit)
        grid.append(fit)
    local_minima = [
        fit for i, fit in enumerate(grid) if fit == min(grid[max(i - 1, 0) : i + 2])
    ]
    return min(
        _refine_dof(x, candidate, grid[1].t_dof / grid[0].t_dof)
        for candidate in local_minima
    )


def _refine_dof(x: np.ndarray, best: _FitResult, step_ratio: float) -> _FitResult:
    for _ in range(_DOF_BISECTION_STEPS):
        step_ratio = math.sqrt(step_ratio)
        for dof in (best.t_dof / step_ratio, best.t_dof * step_ratio):
            if (
                MIN_DOF <= dof <= MAX_DOF
                and (candidate := _fit_with_fixed_dof(x, dof, best)) < best
            ):
                best = candidate
                break
    return best


def _fit_with_fixed_dof(
    x: np.ndarray, dof: float, initial_fit: _FitResult
) -> _FitResult:
    """Optimize location and scale with Newton steps, falling back to slower but monotonic EM steps.

    The loop terminates because the likelihood is bounded and every step but the last increases it.
    """
    fit = _evaluate_fit(x, dof, initial_fit.t_location, initial_fit.t_scale)
    while True:
        z = (x - fit.t_location) / fit.t_scale
        weights = (dof + 1) / (dof + z * z)
        candidates = (
            _evaluate_fit(
                x, dof, fit.t_location + shift * fit.t_scale, scale_factor * fit.t_scale
            )
            for shift, scale_factor in _steps(z, weights, dof)
        )
        previous, fit = fit, next(
            (candidate for candidate in candidates if candidate < fit), fit
        )
        if (
            not previous.neg_log_likelihood - fit.neg_log_likelihood
            >= _CONVERGENCE_TOLERANCE
        ):
            return fit


def _steps(
    z: np.ndarray, weights: np.ndarray, dof: float
) -> Iterator[tuple[float, float]]:
    """Yield candidate (location shift, scale factor) updates for standardized values.

    The Newton step, taken in log scale, comes first if the Hessian is positive definite. The EM
    step follows.
    """
    weighted_z = weights * z
    hessian_factor = 2 * dof / (dof + 1)
    grad_location = weighted_z.sum()
    grad_log_scale = weighted_z @ z - len(z)
    h11, h12, h22 = hessian_factor * np.array(
        [weights @ weights, weights @ weighted_z, weighted_z @ weighted_z]
    )
    h11 -= weights.sum()
    if h11 > 0 and (determinant := h11 * h22 - h12 * h12) > 0:
        shift = (h22 * grad_location - h12 * grad_log_scale) / determinant
        log_scale_step = (h11 * grad_log_scale - h12 * grad_location) / determinant
        damping = max(abs(log_scale_step), 1.0)
        yield shift / damping, math.exp(log_scale_step / damping)
    shift = grad_location / weights.sum()
    yield shift, math.sqrt(weights @ (z - shift) ** 2 / weights.sum())


def _evaluate_fit(
    x: np.ndarray, dof: float, location: float, scale: float
) -> _FitResult:
    log_normalizer = (
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(dof * math.pi) / 2
    )
    neg_log_kernel = (dof + 1) / 2 * np.log1p(((x - location) / scale) ** 2 / dof).sum()
    return _FitResult(
        neg_log_kernel - len(x) * (log_normalizer - math.log(scale)),
        dof,
        location,
        scale,
    )
