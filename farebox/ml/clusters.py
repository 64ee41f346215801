"""Cluster pickup zones by their hourly demand profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.splits import DEFAULT_SEED
from farebox.sources.workspace import materialize

_HOURS = range(24)

# K-means samples its initial centroids per partition, so partitioning is fixed for reproducibility.
_PARTITIONS = 4
_MAX_ITERATIONS = 1000
_MAX_STARTS = 10


def build_hourly_profiles(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Return `trip_count` and a `profile` of 24 hourly shares per pickup zone with at least `min_trips`."""
    by_zone_hour = trips.filter(F.col("pulocationid").isNotNull()).groupBy(
        "pulocationid", "pickup_hour"
    )
    total = F.sum("count")
    shares = [
        F.expr(f"sum(if(pickup_hour = {hour}, count, 0))") / total for hour in _HOURS
    ]
    return (
        by_zone_hour.count()
        .groupBy("pulocationid")
        .agg(total.alias("trip_count"), F.array(*shares).alias("profile"))
        .filter(F.col("trip_count") >= min_trips)
    )


def cluster_zones(
    trips: DataFrame,
    num_clusters: int = 4,
    min_trips: int = 30,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each zone's cluster id (the cluster's lowest zone id) and distance to the centroid."""
    profiles = materialize(build_hourly_profiles(trips, min_trips), "zone_profiles")
    assignments = _assign_clusters(profiles, num_clusters, seed)
    centroids = assignments.groupBy("cluster").agg(
        F.min("pulocationid").alias("cluster_id"),
        F.array(*[F.expr(f"avg(profile[{hour}])") for hour in _HOURS]).alias("centre"),
    )
    squared_diffs = F.zip_with("profile", "centre", lambda x, y: (x - y) * (x - y))
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.join(centroids, "cluster").select(
        "pulocationid", "trip_count", "cluster_id", distance.alias("centre_distance")
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Add `cluster` by running k-means to convergence, retrying with a new seed if a cluster is empty."""
    if profiles.select("profile").distinct().count() <= num_clusters:
        return profiles.withColumn("cluster", F.col("profile"))
    features_df = profiles.withColumn("features", array_to_vector(F.col("profile")))
    partitioned_df = features_df.repartition(
        _PARTITIONS, "pulocationid"
    ).sortWithinPartitions("pulocationid")
    k_means = KMeans(
        k=num_clusters, maxIter=_MAX_ITERATIONS, tol=1e-10, predictionCol="cluster"
    )
    for attempt in range(_MAX_STARTS):
        model = k_means.setSeed(seed + attempt).fit(partitioned_df)
        assignments = model.transform(features_df).drop("features")
        if assignments.select("cluster").distinct().count() == num_clusters:
            return assignments
    raise RuntimeError(f"K-means left a cluster empty in each of {_MAX_STARTS} starts")
