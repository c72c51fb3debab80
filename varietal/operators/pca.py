"""Principal component analysis of sparse vectors, such as word counts.

Each row stores its vector in ``entries``, an array of ``(index, value)`` with distinct 0-based
indices. Up to ``MAX_DENSE_DIMENSIONS``, a single pass computes the covariance matrix, whose size
is independent of the row count. Above that, LOBPCG (Knyazev, 2001) finds the same components and
keeps all data that scales with the dimensionality in DataFrames.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    collect_list,
    expr,
    first,
    inline,
    inline_outer,
    lit,
    struct,
    zip_with,
)

from varietal.operators.batches import to_float_matrix, map_chunks, sum_over_rows
from varietal.sources.folders import materialize, scratch_tables

MAX_DENSE_DIMENSIONS = 5000

_PRODUCTS_PER_BATCH = 2_000_000
# Variances below this fraction of the largest second moment are treated as rounding error.
_ZERO_VARIANCE_TOLERANCE = 1e-11
# Extra directions iterated beyond the requested k; more directions converge in fewer passes.
_OVERSAMPLING_DIRECTIONS = 15
_RESIDUAL_TOLERANCE = 1e-6
# Unit vectors count as linearly dependent if a combination of them has a squared norm below this.
_LINEAR_DEPENDENCE_TOLERANCE = 1e-8


class PcaModel(NamedTuple):
    """A fitted PCA model: the loadings, the projected training mean and the explained variances.

    ``loadings`` is a matrix, or a DataFrame of ``(index, loading)`` for high-dimensional input.
    """

    loadings: np.ndarray | DataFrame
    centre: list[float]
    variances: list[float]

    def project(self, vectors: DataFrame, key_col: str) -> DataFrame:
        """Replace ``entries`` with ``scores``, the centred vector projected onto each component."""
        passthrough_cols = vectors.drop(key_col, "entries").columns
        if isinstance(self.loadings, DataFrame):
            passthrough_aggs = (first(name).alias(name) for name in passthrough_cols)
            return _project_vectors(
                vectors, key_col, self.loadings, self.centre, *passthrough_aggs
            )
        loadings = self.loadings
        centre = np.array(self.centre)

        def compute_scores(chunk: pa.RecordBatch) -> list[np.ndarray]:
            indices, values = (
                field.to_numpy() for field in chunk["entries"].flatten().flatten()
            )
            row_indices = np.repeat(
                np.arange(len(chunk)), chunk["entries"].value_lengths()
            )
            scores = np.zeros((len(chunk), len(centre)))
            np.add.at(scores, row_indices, values[:, None] * loadings[indices])
            return [scores - centre]

        return map_chunks(
            vectors,
            compute_scores,
            [key_col, *passthrough_cols],
            "scores array<double>",
            1000,
        )


def fit_pca(
    vectors: DataFrame,
    key_col: str,
    dimensions: int,
    k: int,
    max_dense: int = MAX_DENSE_DIMENSIONS,
) -> PcaModel:
    """Fit the top ``k`` principal components. Those beyond the rank of the data are all zero."""
    if dimensions > max_dense:
        return _fit_iteratively(vectors, key_col, k)
    gram = _augmented_gram_matrix(vectors, dimensions)
    count, sums = max(gram[-1, -1], 1), gram[-1, :-1]
    covariance = (gram[:-1, :-1] - np.outer(sums, sums / count)) / max(count - 1, 1)
    variances, components = _top_eigenpairs(covariance, k, gram.max() / count)
    return PcaModel(
        components, (sums / count @ components).tolist(), variances.tolist()
    )


def _augmented_gram_matrix(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Sum ``x x^T`` with a 1 appended to each x, which also gives the column sums and row count."""

    def accumulate(batch: pa.RecordBatch, sums: np.ndarray) -> None:
        lengths = batch["entries"].value_lengths().to_numpy()
        indices, values = (
            field.to_numpy() for field in batch["entries"].flatten().flatten()
        )
        starts = np.cumsum(lengths) - lengths
        for length in np.unique(lengths).tolist():
            offsets = starts[lengths == length, None] + np.arange(length)
            for chunk_offsets in np.array_split(
                offsets, 1 + offsets.size * length // _PRODUCTS_PER_BATCH
            ):
                index = indices[chunk_offsets]
                value = values[chunk_offsets]
                flat_indices = index[:, :, None] * (dimensions + 1) + index[:, None, :]
                products = value[:, :, None] * value[:, None, :]
                np.add.at(sums.reshape(-1), flat_indices.ravel(), products.ravel())

    constant_entry = struct(lit(dimensions).alias("index"), lit(1.0).alias("value"))
    augmented_df = vectors.select(
        array_append("entries", constant_entry).alias("entries")
    )
    return sum_over_rows(augmented_df, accumulate, (dimensions + 1, dimensions + 1))


def _fit_iteratively(vectors: DataFrame, key_col: str, k: int) -> PcaModel:
    """Fit PCA with LOBPCG, searching the span of the Ritz vectors, residuals and previous steps.

    The number of passes grows only with the square root of the inverse spectral gap. Each pass
    increases the explained variance, so iteration stops once the residuals are small or rounding
    error prevents further improvement.
    """
    count = vectors.count()
    block_size = k + _OVERSAMPLING_DIRECTIONS
    basis_size = 3 * block_size
    explained_variance = 0.0
    mean = (F.sum("value") / count).alias("mean")
    means = vectors.select(inline("entries")).groupBy("index").agg(mean)
    random_init = expr(
        f"transform(sequence(1, {basis_size}), j -> xxhash64(index, j) / pow(2, 63))"
    )
    with scratch_tables(vectors.sparkSession, "pca") as checkpoint:
        basis = checkpoint(means.withColumn("loading", random_init))
        while True:
            entries = collect_list(struct("index", "value")).alias("entries")
            image = (
                _project_vectors(
                    vectors, key_col, basis, _project_mean(basis, basis_size), entries
                )
                .select(inline("entries"), "scores")
                .groupBy("index")
                .agg(
                    _weighted_sum(
                        f"value / {max(count - 1, 1)}", "scores", basis_size
                    ).alias("image")
                )
            )
            basis_and_image = checkpoint(basis.join(image, "index"))
            variances, rotation, residuals = _rayleigh_ritz(basis_and_image, basis_size)
            if (
                variances[:k].sum() <= explained_variance
                or residuals[:k].max() <= _RESIDUAL_TOLERANCE * variances[0]
            ):
                break
            explained_variance = variances[:k].sum()
            basis = checkpoint(
                _combine_basis_and_image(
                    basis_and_image,
                    *_next_search_space(variances, rotation, block_size),
                )
            )
        ritz_coefs = rotation[:, :k]
        loadings = materialize(
            _combine_basis_and_image(
                basis_and_image, ritz_coefs, np.zeros_like(ritz_coefs)
            ),
            "pca-loadings",
        )
    return PcaModel(
        loadings.drop("mean"), _project_mean(loadings, k), variances[:k].tolist()
    )


def _next_search_space(
    variances: np.ndarray, rotation: np.ndarray, block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return basis and image coefficients for the top Ritz vectors, their residuals and steps."""
    ritz_coefs = rotation[:, :block_size]
    steps = np.vstack([np.zeros((block_size, block_size)), ritz_coefs[block_size:]])
    zeros = np.zeros_like(ritz_coefs)
    return np.hstack(
        [ritz_coefs, -ritz_coefs * variances[:block_size], steps]
    ), np.hstack([zeros, ritz_coefs, zeros])


def _rayleigh_ritz(
    basis_and_image: DataFrame, basis_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Ritz values, the rotation from basis to Ritz vectors, and the residual norms."""

    def accumulate(batch: pa.RecordBatch, sums: np.ndarray) -> None:
        basis = to_float_matrix(batch["loading"])
        image = to_float_matrix(batch["image"])
        sums += [basis.T @ basis, basis.T @ image, image.T @ image]

    basis_gram, covariance, image_gram = sum_over_rows(
        basis_and_image, accumulate, (3, basis_size, basis_size)
    )
    inverse_norms = _safe_reciprocal(np.sqrt(np.diag(basis_gram)))[:, None]
    gram_eigenvalues, gram_eigenvectors = _top_eigenpairs(
        inverse_norms * basis_gram * inverse_norms.T,
        basis_size,
        _LINEAR_DEPENDENCE_TOLERANCE / _ZERO_VARIANCE_TOLERANCE,
    )
    orthonormalizer = (
        inverse_norms * gram_eigenvectors * _safe_reciprocal(np.sqrt(gram_eigenvalues))
    )
    projected_covariance = orthonormalizer.T @ covariance @ orthonormalizer
    variances, eigenvectors = _top_eigenpairs(
        projected_covariance, basis_size, max(projected_covariance.max(), 1.0)
    )
    rotation = orthonormalizer @ eigenvectors
    squared_residuals = np.diag(rotation.T @ image_gram @ rotation) - variances**2
    return variances, rotation, np.sqrt(squared_residuals.clip(0))


def _project_vectors(
    vectors: DataFrame,
    key_col: str,
    loadings: DataFrame,
    centre: list[float],
    *extra_aggs: Column,
) -> DataFrame:
    raw_scores = _weighted_sum("value", "loading", len(centre))
    centred_scores = zip_with(raw_scores, lit(centre), lambda score, mean: score - mean)
    return (
        vectors.select("*", inline_outer("entries"))
        .join(loadings, "index", "left")
        .groupBy(key_col)
        .agg(*extra_aggs, centred_scores.alias("scores"))
    )


def _project_mean(basis: DataFrame, basis_size: int) -> list[float]:
    return basis.agg(_weighted_sum("mean", "loading", basis_size)).first()[0]


def _weighted_sum(weight_expr: str, vector_col: str, vector_size: int) -> Column:
    sum_exprs = ", ".join(
        f"coalesce(sum({weight_expr} * {vector_col}[{j}]), 0D)"
        for j in range(vector_size)
    )
    return expr(f"array({sum_exprs})")


def _combine_basis_and_image(
    basis_and_image: DataFrame, basis_coefs: np.ndarray, image_coefs: np.ndarray
) -> DataFrame:
    def compute_loadings(chunk: pa.RecordBatch) -> list[np.ndarray]:
        return [
            to_float_matrix(chunk["loading"]) @ basis_coefs
            + to_float_matrix(chunk["image"]) @ image_coefs
        ]

    return map_chunks(
        basis_and_image,
        compute_loadings,
        ["index", "mean"],
        "loading array<double>",
        10_000,
    )


def _top_eigenpairs(
    symmetric_matrix: np.ndarray, k: int, magnitude: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues and their eigenvectors, zeroing negligible ones."""
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric_matrix)
    top_indices = np.flatnonzero(eigenvalues > _ZERO_VARIANCE_TOLERANCE * magnitude)[
        ::-1
    ][:k]
    signs = [np.sign(max(eigenvectors[:, j], key=abs)) for j in top_indices]
    padding = (0, k - len(top_indices))
    return np.pad(eigenvalues[top_indices], padding), np.pad(
        eigenvectors[:, top_indices] * signs, [(0, 0), padding]
    )


def _safe_reciprocal(values: np.ndarray) -> np.ndarray:
    return np.divide(1.0, values, out=np.zeros_like(values), where=values > 0)
