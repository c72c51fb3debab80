"""A linear support vector machine with squared hinge loss.

MLlib's implementation uses the non-smooth hinge loss, which takes hundreds of passes over the data
to optimise. The squared loss is piecewise quadratic, so Newton's method reaches its exact minimum
in about ten (Keerthi and DeCoste, 2005). Each pass aggregates one small matrix over the rows that
violate the margin.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from varietal.operators.batches import to_float_matrix, sum_over_rows

_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-10


class LinearSvmModel(NamedTuple):
    """A fitted linear SVM. A positive score predicts label 1."""

    weights: list[float]
    intercept: float

    def score(self, features: Column) -> Column:
        """Evaluate the decision function on a feature array column."""
        return sum(
            (features[i] * w for i, w in enumerate(self.weights)), lit(self.intercept)
        )


def fit_linear_svm(
    df: DataFrame, features_col: str, label_col: str, c: float
) -> LinearSvmModel:
    """Fit an SVM to 0/1 labels by minimising ``||w||^2 / 2 + c * sum(squared hinge loss)``."""
    num_features = df.agg(F.max(F.size(features_col))).first()[0]
    if not num_features:
        return LinearSvmModel([], 0.0)
    training_df = df.select(features_col, label_col)
    penalty = np.diag([1.0] * num_features + [0.0])
    best_coefs = np.zeros(num_features + 1)
    best_objective = np.inf
    step = np.zeros(num_features + 1)
    for _ in range(_MAX_ITERATIONS):
        trial_coefs = best_coefs + step
        sums = _margin_sums(training_df, trial_coefs)
        objective = trial_coefs @ penalty @ trial_coefs / 2 + c * sums[-1, -1]
        if objective >= best_objective:
            step /= 2
        else:
            best_coefs = trial_coefs
            best_objective = objective
            gradient = penalty @ best_coefs + 2 * c * sums[:-1, -1]
            step = -np.linalg.lstsq(penalty + 2 * c * sums[:-1, :-1], gradient)[0]
        if -gradient @ step <= _CONVERGENCE_TOLERANCE * max(best_objective, 1.0):
            return LinearSvmModel(best_coefs[:-1].tolist(), float(best_coefs[-1]))
    raise RuntimeError(
        f"The support vector machine did not settle in {_MAX_ITERATIONS} passes."
    )


def _margin_sums(training_df: DataFrame, coefficients: np.ndarray) -> np.ndarray:
    """Sum ``v v^T`` over rows that violate the margin, where ``v = [features, 1, residual]``."""
    size = len(coefficients) + 1

    def accumulate(batch: pa.RecordBatch, sums: np.ndarray) -> None:
        x = np.c_[to_float_matrix(batch[0]), np.ones(len(batch))]
        target = 2 * batch[1].to_numpy() - 1
        score = x @ coefficients
        violations = np.c_[x, score - target][target * score < 1]
        sums += violations.T @ violations

    return sum_over_rows(training_df, accumulate, (size, size))
