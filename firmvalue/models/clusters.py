"""K-means clustering of companies by mean excess return, volatility and size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmvalue.functions.aggregates import precise_sum
from firmvalue.sources.workspace import checkpoint

FEATURES = ("mean_ler", "sd_ler", "log_cap")

# Digits beyond this precision depend on summation order and must not affect the fit.
_DECIMALS = 8
# The fit has converged when no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.01


def build_company_profiles(company_years: DataFrame, min_years: int = 3) -> DataFrame:
    """Compute :data:`FEATURES` for each company with at least ``min_years`` years and a positive cap in any of them."""
    profiles = company_years.groupBy("gvkey").agg(
        F.expr("count(*) AS n_years"),
        F.expr("avg(ler) AS mean_ler"),
        F.expr("stddev_pop(ler) AS sd_ler"),
        F.expr("ln(max(mcend)) AS log_cap"),
    )
    return profiles.filter(
        (F.col("n_years") >= min_years) & F.col("log_cap").isNotNull()
    ).drop("n_years")


def _standardise(name: str, mean: float, stddev: float) -> Column:
    return F.rint((F.col(name) - mean) / stddev * 10**_DECIMALS) / 10**_DECIMALS


def _init_centroids(sample: np.ndarray, n_clusters: int, seed: int) -> np.ndarray:
    """Return up to ``n_clusters`` initial centroids by running k-means on a sample with k-means++ style seeding."""
    rng, centroids = np.random.default_rng(seed), sample[:1]

    def squared_distances() -> np.ndarray:
        return np.square(sample[:, None] - centroids).sum(axis=2)

    while (
        len(centroids) < n_clusters
        and (min_sq_distances := squared_distances().min(axis=1)).any()
    ):
        centroids = np.vstack(
            [centroids, rng.choice(sample, p=min_sq_distances / min_sq_distances.sum())]
        )
    while True:
        previous_centroids = centroids.copy()
        assignments = squared_distances().argmin(axis=1)
        for cluster in np.unique(assignments):
            centroids[cluster] = sample[assignments == cluster].mean(axis=0)
        if np.allclose(centroids, previous_centroids):
            return centroids


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the index of the centroid nearest to each row's ``point``."""
    # A single array literal lets the centroids change without Spark recompiling the expression.
    coords = F.lit(centroids.ravel())
    axes = range(centroids.shape[1])
    candidates = (
        F.struct(
            sum(
                (F.col("point")[axis] - coords[cluster * len(axes) + axis]) ** 2
                for axis in axes
            ),
            F.lit(cluster),
        )
        for cluster in range(len(centroids))
    )
    return F.array_min(F.array(*candidates))["col2"]


def _run_kmeans(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run k-means on all points until convergence, which is guaranteed because each iteration lowers the variance."""
    means = [
        precise_sum(f"point[{axis}]") / F.count("*")
        for axis in range(centroids.shape[1])
    ]
    while True:
        new_centroids = centroids.copy()
        for cluster, *mean in (
            points.groupBy(_nearest_centroid(centroids)).agg(*means).collect()
        ):
            new_centroids[cluster] = np.round(mean, _DECIMALS)
        if (
            np.linalg.norm(new_centroids - centroids, axis=1).max()
            <= _CONVERGENCE_TOLERANCE
        ):
            return new_centroids
        centroids = new_centroids


def cluster_companies(
    company_years: DataFrame, n_clusters: int = 6, seed: int = 0, init_size: int = 2000
) -> DataFrame:
    """Return company profiles with a ``cluster`` assigned by running k-means to convergence on standardised features.

    The initial centroids come from the ``init_size`` companies with the smallest id hashes, so the clusters do not
    depend on row order or partitioning.
    """
    profiles = checkpoint(build_company_profiles(company_years))
    agg_exprs = (
        F.array(*(F.round(moment(name), _DECIMALS) for moment in (F.avg, F.stddev_pop)))
        for name in FEATURES
    )
    moments = profiles.agg(*agg_exprs).first()
    varying_features = [
        (name, mean, stddev)
        for name, (mean, stddev) in zip(FEATURES, moments)
        if stddev
    ]
    if not varying_features:
        return profiles.withColumn("cluster", F.lit(0))
    points = profiles.withColumn(
        "point", F.array(*(_standardise(*feature) for feature in varying_features))
    )
    sample = points.orderBy(F.xxhash64(F.lit(seed), "gvkey"), "gvkey").take(init_size)
    centroids = _run_kmeans(
        points,
        _init_centroids(np.array([row.point for row in sample]), n_clusters, seed),
    )
    return points.withColumn("cluster", _nearest_centroid(centroids)).drop("point")
