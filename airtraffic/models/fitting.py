"""Shared model-fitting utilities."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtraffic.functions.columns import ColumnOrName, as_column, sum_of
from airtraffic.sources.scratch import materialize_with_metrics

SEED = 20240301


def linear_combination(
    features: Sequence[ColumnOrName], coefficients: Sequence[float]
) -> Column:
    return sum_of(
        as_column(feature) * float(coef)
        for feature, coef in zip(features, coefficients, strict=True)
    )


def squared_distance(
    features: Sequence[ColumnOrName], centre: Sequence[float]
) -> Column:
    return sum_of(
        (as_column(feature) - float(value)) ** 2
        for feature, value in zip(features, centre, strict=True)
    )


def fit_robust_linear(
    df: DataFrame,
    features: Sequence[Column],
    targets: Sequence[Column],
    typical_error: float,
    passes: int = 3,
) -> np.ndarray:
    """Fit one row of coefficients per target, using iteratively reweighted least squares with Cauchy weights.

    Residuals much larger than `typical_error` get little weight, so spikes and position outliers need no separate
    filtering. Coefficients start at zero, which suits targets that are corrections to a reasonable baseline, and
    remain zero for empty input. Each pass is one aggregation of the normal equations.
    """
    feature_cols = [f"x{index}" for index in range(len(features))]
    target_cols = [f"y{index}" for index in range(len(targets))]
    training_df = df.select(*features, *targets).toDF(*feature_cols, *target_cols)
    row_idx, col_idx = np.triu_indices(
        len(feature_cols), m=len(feature_cols) + len(target_cols)
    )
    all_cols = feature_cols + target_cols
    moments = [
        F.sum(F.col("weight") * F.col(all_cols[i]) * F.col(all_cols[j]))
        for i, j in zip(row_idx, col_idx)
    ]

    coefficients = np.zeros((len(target_cols), len(feature_cols)))
    for _ in range(passes):
        squared_error = sum_of(
            (F.col(target) - linear_combination(feature_cols, target_coefs)) ** 2
            for target, target_coefs in zip(target_cols, coefficients)
        )
        sums = (
            training_df.withColumn("weight", 1 / (1 + squared_error / typical_error**2))
            .agg(*moments)
            .first()
        )
        upper_triangle = np.zeros((len(feature_cols), len(all_cols)))
        upper_triangle[row_idx, col_idx] = [value or 0.0 for value in sums]
        gram, rhs = np.hsplit(upper_triangle, [len(feature_cols)])
        coefficients = np.linalg.lstsq(gram + np.triu(gram, 1).T, rhs, rcond=1e-10)[0].T
    return coefficients


def aggregate_to_grid(
    df: DataFrame, features: Sequence[Column], step: float, *keys: str
) -> DataFrame:
    """Aggregate to one row per non-empty grid cell and key, with a `features` vector and the row count as `weight`.

    An iterative learner then scans the input once and iterates over cells, whose count does not grow with the input.
    """
    feature_cols = [f"feature_{index}" for index in range(len(features))]
    binned_features = (
        (F.rint(feature / step) * step).alias(name)
        for feature, name in zip(features, feature_cols)
    )
    cells_df = df.groupBy(*keys, *binned_features).agg(
        F.count("*").cast("double").alias("weight")
    )
    return cells_df.select(
        *keys, array_to_vector(F.array(*feature_cols)).alias("features"), "weight"
    )


def fit_kmeans(
    points_df: DataFrame, num_clusters: int, max_iter: int = 15
) -> KMeansModel | None:
    """Fit weighted k-means on `features` and `weight`. Return None for empty input."""
    # Seeded initialisation depends on partitioning and row order, so partition and sort by a hash of the features.
    partitioned_df = points_df.select("features", "weight").repartition(
        F.xxhash64("features")
    )
    training_df, metrics = materialize_with_metrics(
        partitioned_df.sortWithinPartitions(F.xxhash64("features")), rows=F.count("*")
    )
    if not metrics["rows"]:
        return None
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    return KMeans(
        k=num_clusters,
        weightCol="weight",
        maxIter=max_iter,
        tol=0.01,
        seed=SEED,
        solver="row",
    ).fit(training_df)
