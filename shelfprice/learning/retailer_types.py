"""Cluster retailers into types, such as discount or premium, using k-means on price profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.prices import SEGMENT_COLUMNS
from shelfprice.sources.storage import materialize

SHARE_COLUMNS = (*(f"{name}_share" for name in SEGMENT_COLUMNS.values()), "offer_share")


def build_retailer_profiles(daily: DataFrame) -> DataFrame:
    """Compute the share of each retailer's prices in each segment and the share on offer."""
    flags = [
        *(F.col("segment") == label for label in SEGMENT_COLUMNS),
        F.col("on_offer"),
    ]
    shares = [
        F.avg(flag.cast("int")).alias(name) for flag, name in zip(flags, SHARE_COLUMNS)
    ]
    return daily.groupBy("retailer").agg(*shares)


def _assign_clusters(profiles: DataFrame, centroids: list[tuple]) -> DataFrame:
    """Add the ``cluster_no`` of the nearest centroid and the squared ``distance`` to it."""
    candidates = [
        F.struct(
            sum(
                (F.col(name) - coord) ** 2
                for name, coord in zip(SHARE_COLUMNS, centroid)
            ).alias("distance"),
            F.lit(cluster_no).alias("cluster_no"),
        )
        for cluster_no, centroid in enumerate(centroids, 1)
    ]
    nearest = profiles.withColumn("nearest", F.array_min(F.array(*candidates)))
    return nearest.select(*profiles.columns, "nearest.*")


def _fit_centroids(profiles: DataFrame, num_clusters: int, seed: int) -> list[tuple]:
    """Return centroids of ``num_clusters`` non-empty clusters, or all distinct profiles if fewer."""
    distinct_profiles = (
        profiles.select(*SHARE_COLUMNS).distinct().take(num_clusters + 1)
    )
    if len(distinct_profiles) <= num_clusters:
        return [tuple(profile) for profile in distinct_profiles] or [
            (0.0,) * len(SHARE_COLUMNS)
        ]

    features = profiles.select(
        array_to_vector(F.array(*SHARE_COLUMNS)).alias("features")
    )
    model = KMeans(k=num_clusters, seed=seed, maxIter=50).fit(features)
    centroids = [tuple(centroid.tolist()) for centroid in model.clusterCenters()]
    # k-means can leave a cluster empty. Reseed it with the profile farthest from its own centroid.
    while True:
        farthest = F.max(F.struct("distance", *SHARE_COLUMNS)).alias("worst")
        clusters = (
            _assign_clusters(profiles, centroids)
            .groupBy("cluster_no")
            .agg(farthest)
            .collect()
        )
        if len(clusters) == num_clusters:
            return centroids
        new_centroid = max(cluster.worst for cluster in clusters)[1:]
        centroids = [centroids[cluster.cluster_no - 1] for cluster in clusters] + [
            new_centroid
        ]


def cluster_retailers(
    daily: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each retailer's profile and cluster. Cluster 1 has the largest cheap-wine share."""
    profiles = materialize(build_retailer_profiles(daily))
    centroids = sorted(_fit_centroids(profiles, num_clusters, seed), reverse=True)
    return _assign_clusters(profiles, centroids).drop("distance")
