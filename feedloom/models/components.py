"""Principal component analysis (PCA) of sparse document vectors.

Spark ML's PCA sends a dense covariance matrix from every task and runs a full decomposition, which
takes gigabytes and minutes for thousands of terms. A plot needs only two components, and block Krylov
iteration (Musco and Musco, 2015) finds them from a few products of the covariance with a thin
matrix. Each product takes one pass over the data, and each task returns one short row per term.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from feedloom.functions.arrays import typed_literal
from feedloom.operators import kernels
from feedloom.operators.terms import mean_features, sparse_dot, sparse_parts
from feedloom.storage.folders import materialize

_N_OVERSAMPLES = 30
_EPSILON = 1e-12


def principal_components(
    vectors: DataFrame,
    key: str,
    n_features: int,
    k: int = 2,
    tolerance: float = 0.01,
    seed: int = 42,
    max_passes: int = 30,
) -> DataFrame:
    """Project the centred sparse ``features`` onto the top ``k`` principal components.

    Returns ``key`` and the columns ``pc1`` to ``pc<k>``. A component with no variance is 0.
    ``tolerance`` bounds the relative error of the variances; a RuntimeError is raised if it is not
    reached within ``max_passes``.
    """
    sparse_df = materialize(vectors.select(key, *sparse_parts(col("features"))))
    n_rows = max(sparse_df.count(), 1)
    (mean,) = mean_features(sparse_df, lit(0), (1, n_features))

    def multiply_by_covariance(block: np.ndarray) -> np.ndarray:
        return _scatter_product(sparse_df, block) / n_rows - np.outer(
            block @ mean, mean
        )

    initial_block = np.random.default_rng(seed).standard_normal(
        (k + _N_OVERSAMPLES, n_features)
    )
    components = _top_eigenvectors(
        multiply_by_covariance, initial_block, k, tolerance, max_passes
    )
    projections = [
        (
            sparse_dot(typed_literal(component.tolist(), "array<double>"))
            - float(component @ mean)
        ).alias(f"pc{i}")
        for i, component in enumerate(components, start=1)
    ]
    return sparse_df.select(key, *projections)


def _top_eigenvectors(
    multiply: Callable[[np.ndarray], np.ndarray],
    block: np.ndarray,
    k: int,
    tolerance: float,
    max_passes: int,
) -> np.ndarray:
    basis = products = np.empty((0, block.shape[1]))
    for _ in range(max_passes):
        new_vectors = _orthonormalise_against(
            _orthonormalise_against(block, basis), basis
        )
        if not len(new_vectors):
            break
        block = multiply(new_vectors)
        basis = np.vstack([basis, new_vectors])
        products = np.vstack([products, block])
        eigenvalues, coefficients = np.linalg.eigh(products @ basis.T)
        eigenvalues = eigenvalues[::-1][:k]
        coefficients = coefficients.T[::-1][:k]
        eigenvectors = coefficients @ basis
        residuals = np.linalg.norm(
            coefficients @ products - eigenvalues[:, None] * eigenvectors, axis=1
        )
        if np.all(residuals <= tolerance * eigenvalues + _EPSILON):
            break
    else:
        raise RuntimeError(
            f"the components did not reach the tolerance in {max_passes} passes; allow more"
        )
    eigenvectors = eigenvectors[eigenvalues > _EPSILON]
    signs = np.sign([vector[np.abs(vector).argmax()] for vector in eigenvectors])
    return np.vstack(
        [
            eigenvectors * signs[:, None],
            np.zeros((k - len(eigenvectors), basis.shape[1])),
        ]
    )


def _orthonormalise_against(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalise the rows of ``block`` against ``basis``. Apply twice to reach machine precision."""
    _, singular_values, singular_vectors = np.linalg.svd(
        block - block @ basis.T @ basis, full_matrices=False
    )
    return singular_vectors[singular_values > _EPSILON]


def _scatter_product(df: DataFrame, block: np.ndarray) -> np.ndarray:
    product_cols = [f"product_{i}" for i in range(len(block))]

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = sum(
            (kernels.scatter_product(batch, block) for batch in batches),
            np.zeros_like(block),
        )
        yield pa.record_batch(
            [np.arange(block.shape[1]), *products], ["term", *product_cols]
        )

    schema = ", ".join(["term bigint", *(f"{name} double" for name in product_cols)])
    sums = (
        df.select("indices", "values")
        .mapInArrow(multiply_partition, schema)
        .groupBy("term")
        .sum(*product_cols)
        .toArrow()
    )
    products = np.zeros_like(block)
    products[:, sums["term"].to_numpy()] = [
        column.to_numpy() for column in sums.columns[1:]
    ]
    return products
