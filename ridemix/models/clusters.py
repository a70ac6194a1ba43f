"""Cluster pickup zone and hour combinations by passenger mix."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    hour,
    isnotnull,
    lit,
)

from ridemix.functions.buckets import KNOWN_COUNT_BUCKETS
from ridemix.models.training import order_deterministically
from ridemix.plans.common import KNOWN_SHARES_AGG, filter_known_count_trips
from ridemix.sources.storage import materialize
from ridemix.sources.tables import PICKUP_COLUMN, load

_NUM_STARTS = 20


def cluster_mixes(trips: DataFrame, clusters: int = 4, seed: int = 0) -> DataFrame:
    """Return the five known buckets' shares and the k-means ``cluster`` per pickup zone and hour.

    Results are deterministic for the same trips and seed. If a run produces an empty cluster, it
    is retried with the next seed.
    """
    group_keys = ["pulocationid", "pickup_hour"]
    shares = {
        f"share_{bucket.label}": col(bucket.count_column) / col("trips")
        for bucket in KNOWN_COUNT_BUCKETS
    }
    trips_with_zone = filter_known_count_trips(trips).filter(isnotnull("pulocationid"))
    counts = KNOWN_SHARES_AGG.by(
        trips_with_zone, "pulocationid", hour(PICKUP_COLUMN).alias("pickup_hour")
    )
    points = materialize(
        counts.withColumns(shares).select(*group_keys, "trips", *shares)
    )
    num_points, num_distinct = points.agg(count("*"), count_distinct(*shares)).first()
    num_clusters = min(clusters, num_distinct)
    if num_clusters < 2:
        return points.withColumn("cluster", lit(0))

    features = array_to_vector(array(*shares))
    training_points = order_deterministically(
        points, group_keys, num_points
    ).withColumn("features", features)
    for attempt in range(_NUM_STARTS):
        k_means = KMeans(
            k=num_clusters,
            seed=seed + attempt,
            initSteps=num_clusters,
            maxIter=300,
            tol=1e-4,
            predictionCol="cluster",
        )
        model = k_means.fit(training_points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(points.withColumn("features", features)).drop(
                "features"
            )
    raise RuntimeError(
        f"none of {_NUM_STARTS} starts filled all {num_clusters} clusters"
    )


def zone_hour_mix_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pickup zone and hour to one of four passenger mix clusters."""
    return cluster_mixes(load(spark, data_dir, "trips"))
