"""Jobs on `embeddings`, a table of precomputed factor vectors.

Invalid vectors are ignored. Only vectors of the same dimension are compared, since different dimensions come from
different models.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manchete.functions import vectors
from manchete.operators.factors import z_scores
from manchete.operators.self_join import (
    find_nearest_neighbours,
    find_similar_pairs,
    build_neighbour_lists,
)
from manchete.plans.portal import Portal
from manchete.sources.tables import read_table, repartition_if_small

SIMILARITY_THRESHOLD = 0.3


def _load_valid_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    embeddings = repartition_if_small(read_table(spark, data_dir, "embeddings"))
    embeddings = embeddings.select(
        "vec_id", F.col("embedding").cast(vectors.VECTOR_TYPE).alias("factors")
    )
    return embeddings.filter(vectors.is_valid_vector(F.col("factors")))


def standardize_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each vector component to a z-score.

    One row per `vec_id` and `component`. `z` uses the population standard deviation and is 0 for a constant
    component.
    """
    return z_scores(_load_valid_vectors(spark, data_dir))


def pairwise_similarity(
    spark: SparkSession, data_dir: str, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find every pair of vectors whose dot product is at least `threshold`.

    Each pair appears once, with `left_id` < `right_id`.
    """
    return find_similar_pairs(_load_valid_vectors(spark, data_dir), "vec_id", threshold)


def factor_neighbours(spark: SparkSession, data_dir: str, depth: int = 5) -> DataFrame:
    """Find each vector's exact nearest neighbours by dot product.

    One row per `seed_id` and `rank`, with the neighbour's `vec_id` and `score`.
    """
    return find_nearest_neighbours(
        _load_valid_vectors(spark, data_dir), "vec_id", depth
    ).withColumnRenamed("seed", "seed_id")


def lookup_neighbours(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the result of `pairwise_similarity` to `similar_pairs` and look up neighbours in that table alone.

    Each `seed_id` gets its `partner_count` and its top five `neighbours`, which are null if it has none.
    """
    portal = Portal(spark, data_dir, work_dir)
    pairs = portal.write("similar_pairs", pairwise_similarity(spark, data_dir))
    return build_neighbour_lists(
        portal.table("embeddings").select(F.col("vec_id").alias("seed_id")), pairs, 5
    )
