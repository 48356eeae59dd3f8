"""Document clustering with k-means."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, transform, xxhash64

from feedloom.functions.arrays import typed_literal, total
from feedloom.operators.frames import repartition_deterministically
from feedloom.operators.terms import mean_features, sparse_dot, sparse_parts
from feedloom.storage.folders import materialize


def cluster_documents(
    vectors: DataFrame,
    key: str,
    terms: list[str],
    k: int = 2,
    n_top_terms: int = 10,
    seed: int = 42,
    max_passes: int = 300,
) -> DataFrame:
    """Return the ``cluster``, squared ``distance`` to its centroid and the centroid's ``top_terms`` per ``key``.

    ``vectors`` holds sparse ``features`` over ``terms``. Centroids are recomputed as the exact means of their
    assigned rows, so distances reflect the final assignments rather than the previous iteration.
    Raises ``RuntimeError`` if k-means does not converge within ``max_passes`` iterations.
    """
    training_df = materialize(
        repartition_deterministically(
            vectors.select(key, "features"), key, rows_worth_a_task=10_000
        )
    )
    if _has_distinct_vectors(training_df):
        model = KMeans(
            k=k, seed=seed, maxIter=max_passes + 1, tol=1e-3, predictionCol="cluster"
        ).fit(training_df)
        if model.summary.numIter > max_passes:
            raise RuntimeError(
                f"the clusters did not settle in {max_passes} passes; allow more"
            )
        clustered_df = model.transform(training_df)
    else:
        clustered_df = training_df.withColumn("cluster", lit(0))
    assignments = clustered_df.select(key, "cluster", *sparse_parts(col("features")))
    centroids = mean_features(assignments, col("cluster"), (k, len(terms)))

    def lookup_by_cluster(values: list, data_type: str) -> Column:
        return typed_literal(values, f"array<{data_type}>")[col("cluster")]

    distance = (
        total(transform("values", lambda value: value * value))
        - 2 * sparse_dot(lookup_by_cluster(centroids.tolist(), "array<double>"))
        + lookup_by_cluster((centroids**2).sum(axis=1).tolist(), "double")
    )
    top_terms = lookup_by_cluster(
        [_get_top_terms(centroid, terms, n_top_terms) for centroid in centroids],
        "array<string>",
    )
    output_columns = {"distance": greatest(distance, lit(0.0)), "top_terms": top_terms}
    return assignments.withColumns(output_columns).select(
        key, "cluster", *output_columns
    )


def _has_distinct_vectors(df: DataFrame) -> bool:
    """Check for at least two distinct feature vectors, without which Spark's k-means fails."""
    features_hash = xxhash64("features")
    return bool(df.agg(F.min(features_hash) < F.max(features_hash)).first()[0])


def _get_top_terms(centroid: np.ndarray, terms: list[str], count: int) -> list[str]:
    return [
        term
        for neg_weight, term in sorted(zip(-centroid.round(12), terms))[:count]
        if neg_weight < 0
    ]
