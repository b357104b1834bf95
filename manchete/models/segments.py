"""Reader segmentation using k-means over latent factors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.functions import vectors
from manchete.functions.scores import TIE_SCALE
from manchete.operators.ranking import with_rank
from manchete.sources.scratch import stage

NUM_SEGMENTS = 8


def _with_segment_and_distance(clustered: DataFrame, width: int) -> DataFrame:
    """Add each reader's `segment`, numbered by descending size, and the `distance` to its centroid."""
    clusters = (
        clustered.withColumn("one", F.lit(1.0))
        .groupBy("cluster")
        .agg(
            F.count("*").alias("size"),
            F.min("user_id").alias("first"),
            vectors.weighted_sum("factors", "one", width).alias("sum"),
        )
    )
    clusters = with_rank(clusters, [], [F.desc("size"), "first"]).select(
        "cluster",
        F.col("rank").cast("int").alias("segment"),
        vectors.scale_vector(F.col("sum"), 1.0 / F.col("size")).alias("mean"),
    )
    joined = clustered.join(F.broadcast(clusters), "cluster")
    return joined.withColumn(
        "distance", vectors.distance(F.col("factors"), F.col("mean"))
    )


def _fill_empty_clusters(
    clustered: DataFrame, width: int, num_clusters: int
) -> DataFrame:
    """Fill each cluster that k-means left empty with the point farthest from its current centroid."""
    used_clusters = {
        row.cluster for row in clustered.select("cluster").distinct().collect()
    }
    for empty_cluster in sorted(set(range(num_clusters)) - used_clusters):
        farthest = (
            _with_segment_and_distance(clustered, width)
            .orderBy(F.desc("distance"), "user_id")
            .first()
        )
        if farthest.distance < 1.0 / TIE_SCALE:
            break
        should_reassign = F.col("factors") == vectors.literal_vector(farthest.factors)
        clustered = clustered.withColumn(
            "cluster",
            F.when(should_reassign, empty_cluster).otherwise(F.col("cluster")),
        )
    return clustered


def segment_readers(
    readers: DataFrame, width: int, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each `user_id` with its `segment` and its `distance` from the segment centroid."""
    # Round off floating-point noise so that readers with identical histories map to identical points.
    points = readers.withColumn(
        "factors", F.transform("factors", lambda x: F.rint(x * TIE_SCALE) / TIE_SCALE)
    )
    if width:
        points = points.withColumn("features", array_to_vector("factors"))
        model = KMeans(
            k=num_segments, maxIter=100, tol=1e-2, seed=42, predictionCol="cluster"
        ).fit(points)
        clustered = stage(model.transform(points).drop("features"), "clusters")
        clustered = _fill_empty_clusters(clustered, width, num_segments)
    else:
        clustered = points.withColumn("cluster", F.lit(0))
    return _with_segment_and_distance(clustered, width).select(
        "user_id", "segment", "distance"
    )
