"""Implicit-feedback ALS challenger that treats engagement as preference confidence (Hu, Koren and Volinsky, 2008)."""

import math

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.functions import vectors
from manchete.operators.dense_search import find_top_matches
from manchete.operators.relational import skew_join
from manchete.operators.running import number_values
from manchete.session import run_concurrently
from manchete.sources.scratch import stage

RANK = 20
CONFIDENCE = 5.0
REGULARIZATION = 0.1
ITERATIONS = 8

_CELLS_PER_BLOCK = 2_000_000
_ITERATIONS_PER_CHECKPOINT = 4


def _fit(ratings: DataFrame, size: int, rank: int) -> ALSModel:
    num_blocks = max(
        ratings.sparkSession.sparkContext.defaultParallelism,
        math.ceil(size / _CELLS_PER_BLOCK),
    )
    return ALS(
        rank=rank,
        maxIter=ITERATIONS,
        regParam=REGULARIZATION,
        implicitPrefs=True,
        alpha=CONFIDENCE,
        userCol="user_id_number",
        itemCol="page_number",
        ratingCol="evidence",
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        checkpointInterval=_ITERATIONS_PER_CHECKPOINT,
        seed=42,
    ).fit(ratings)


def recommend_with_implicit_als(
    matrix: DataFrame, depth: int = 5, rank: int = RANK
) -> DataFrame:
    """Fit ALS on a materialized engagement matrix and return the top `depth` pages for each reader.

    Weights are log-scaled to dampen outliers. Readers and pages with no positive weight get
    all-zero factors.
    """
    spark = matrix.sparkSession
    ratings = matrix.withColumn("evidence", F.log1p("weight").cast("float")).filter(
        F.col("evidence") > 0
    )

    def build_id_mapping(column: str) -> DataFrame:
        return stage(
            number_values(matrix.select(column).distinct(), column, f"{column}_number"),
            "numbers",
        )

    def join_factors(
        id_mapping: DataFrame, column: str, als_factors: DataFrame
    ) -> DataFrame:
        joined = id_mapping.join(
            als_factors, F.col(f"{column}_number") == F.col("id"), "left"
        )
        factors = F.coalesce(
            F.col("features").cast(vectors.VECTOR_TYPE), vectors.zeros(rank)
        )
        return stage(joined.select(column, factors.alias("factors")), "factors")

    readers, pages, num_ratings = run_concurrently(
        spark,
        lambda: build_id_mapping("user_id"),
        lambda: build_id_mapping("page"),
        ratings.count,
    )
    user_factors = item_factors = spark.createDataFrame(
        [], "id int, features array<float>"
    )
    if num_ratings:
        model = _fit(
            skew_join(skew_join(ratings, readers, "user_id"), pages, "page"),
            num_ratings,
            rank,
        )
        user_factors, item_factors = model.userFactors, model.itemFactors
    queries, candidates = run_concurrently(
        spark,
        lambda: join_factors(readers, "user_id", user_factors),
        lambda: join_factors(pages, "page", item_factors),
    )
    return find_top_matches(queries, candidates, "page", depth)
