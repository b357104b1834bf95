"""Exact nearest-neighbour search over sparse vectors where some features are shared by nearly all items.

A self-join on a feature pairs all items that have it, which is affordable only for rare features. Such a pair is kept
only if it could match the neighbours that a single rare feature already guarantees one of its items. For common
features the search prunes with additional bounds (following Anastasiu and Karypis, 2014):

1. Score a few promising candidates per seed. The k-th best score becomes the seed's threshold (`bar`).
2. Sort the common features by descending frequency and compute each vector's prefix norm (`reach`) at every feature.
   Two items that share no later feature score at most the product of their prefix norms, so a seed is joined only to
   the postings whose prefix norm is large enough to meet its threshold.
3. Items with identical prefixes up to a feature tie there, and only the first few of them can win the tie-break.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from manchete.functions.scores import TIE_TOLERANCE, score_sort_order
from manchete.operators.ranking import top_k
from manchete.operators.relational import find_outlier_keys, skew_join, union_all
from manchete.operators.running import running
from manchete.sources.scratch import stage

# A feature is rare if at most this many items have it.
MAX_RARE_FREQUENCY = 48

_SHORTLIST_FEATURES = 3
_REACH_BANDS = 256
_PAIR_KEYS = ["seed", "item"]
_RARE_SCORE_COLUMNS = ["rare_score", "rare_shared"]


def _as_seed(postings: DataFrame, *columns: str) -> DataFrame:
    """Rename posting columns for the seed side of a self-join."""
    seed_cols = [F.col(name).alias(f"seed_{name}") for name in columns]
    return postings.select(F.col("item").alias("seed"), "feature", *seed_cols)


def _compute_item_bounds(common_df: DataFrame, rare_df: DataFrame, k: int) -> DataFrame:
    """Return each item's common-feature count (`size`), their norm (`length`) and a score lower bound (`assured`).

    At least `k` other items reach that bound. It comes from a single rare feature, whose `k` + 1 highest-weighted
    postings include the item itself at most once. Each column is null if the item has no feature to derive it from.
    """
    window = Window.partitionBy("feature").orderBy(F.desc("weight"))
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lower_bounds = rare_df.withColumn(
        "offer", F.col("weight") * F.nth_value("weight", k + 1).over(window)
    )
    aggregates = (
        F.max("place").alias("size"),
        F.max("reach").alias("length"),
        F.max("offer").alias("assured"),
    )
    return union_all([common_df, lower_bounds]).groupBy("item").agg(*aggregates)


def _find_rare_pairs(
    rare_df: DataFrame, item_bounds: DataFrame, min_score: float
) -> DataFrame:
    """Return the pairs that share a rare feature and could enter the neighbour list of their `seed`.

    `rare_score` and `rare_shared` aggregate the rare features, and `headroom` is an upper bound on what the common
    features can add. Pairs that cannot reach the seed's threshold (`needs`) are pruned. Each pair is staged once and
    then expanded to both directions.
    """
    threshold = F.greatest("assured", F.lit(min_score)) - TIE_TOLERANCE
    bounds = item_bounds.select("item", "length", threshold.alias("needs")).fillna(
        0.0, ["length"]
    )
    # Repartition before renaming one side, so both sides of the self-join reuse the same shuffle.
    rare_df = skew_join(rare_df, bounds, "item").repartition("feature")
    matches = (
        _as_seed(rare_df, "weight", "length", "needs")
        .join(rare_df, "feature")
        .filter(F.col("seed") < F.col("item"))
    )
    pairs = matches.groupBy(*_PAIR_KEYS).agg(
        F.sum(F.col("seed_weight") * F.col("weight")).alias("rare_score"),
        F.count("*").alias("rare_shared"),
        F.max(F.col("seed_length") * F.col("length")).alias("headroom"),
        F.max("seed_needs").alias("seed_needs"),
        F.max("needs").alias("item_needs"),
    )
    pairs = stage(
        pairs.filter("rare_score + headroom >= least(seed_needs, item_needs)"),
        "rare-pairs",
    )
    both_directions = F.expr(
        "stack(2, seed, item, seed_needs, item, seed, item_needs) AS (seed, item, needs)"
    )
    return pairs.select(both_directions, *_RARE_SCORE_COLUMNS, "headroom").filter(
        "rare_score + headroom >= needs"
    )


def _with_prefix_norms(common_df: DataFrame) -> DataFrame:
    """Add each feature's position (`place`), exclusive (`before`) and inclusive (`reach`) prefix norms, and `prefix` hash."""
    squared_weight = F.col("weight") * F.col("weight")
    aggregates = {
        "place": (F.sum, F.lit(1)),
        "reach": (F.sum, squared_weight),
        "prefix": (F.bit_xor, F.xxhash64("feature", "weight")),
    }
    cumulative_df = running(
        common_df, ["item"], -F.col("size"), ["feature"], aggregates
    )
    prev_norm = F.sqrt(
        F.greatest(F.col("reach") - squared_weight, F.lit(0.0)) + 1e-15
    ).alias("before")
    return cumulative_df.select(
        "item",
        "feature",
        "weight",
        "place",
        "prefix",
        prev_norm,
        F.sqrt("reach").alias("reach"),
    )


def _score_pairs(
    pairs: DataFrame, common_df: DataFrame, item_bounds: DataFrame
) -> DataFrame:
    """Return each pair in both directions with `score` and `shared`: the common-feature part plus any given rare part.

    Each pair is scored once, regardless of the directions it is given in. Only the vector with fewer features is
    expanded, so pairs involving an item with very many features stay cheap.
    """
    rare_aggregates = [
        F.coalesce(F.max(name), F.lit(0)).alias(name) for name in _RARE_SCORE_COLUMNS
    ]
    id_cols = F.least(*_PAIR_KEYS).alias("seed"), F.greatest(*_PAIR_KEYS).alias("item")
    pairs = (
        pairs.filter(F.col("seed") != F.col("item"))
        .groupBy(*id_cols)
        .agg(*rare_aggregates)
    )
    sizes = item_bounds.select("item", "size").filter("size IS NOT NULL")
    for join_key in _PAIR_KEYS:
        pairs = skew_join(
            pairs, sizes.toDF(join_key, f"{join_key}_size"), join_key, "left"
        )
    # If either item has no common features, this is null, so `short` is null and nothing is expanded.
    seed_is_shorter = F.col("seed_size") <= F.col("item_size")
    joined_df = pairs.withColumns(
        {
            "short": F.when(seed_is_shorter, F.col("seed")).when(
                ~seed_is_shorter, F.col("item")
            ),
            "long": F.when(seed_is_shorter, F.col("item")).otherwise(F.col("seed")),
        }
    )
    postings = common_df.select("item", "feature", "weight", "place")
    joined_df = skew_join(
        joined_df,
        postings.toDF("short", "feature", "short_weight", "place"),
        "short",
        "left",
    )
    joined_df = skew_join(
        joined_df,
        postings.drop("place").toDF("long", "feature", "long_weight"),
        ["long", "feature"],
        "left",
    )
    # Unmatched features contribute nothing. Keep each pair's first row regardless, so that no pair is dropped.
    joined_df = joined_df.filter("long_weight IS NOT NULL OR coalesce(place, 1) = 1")
    product = F.coalesce(F.col("short_weight") * F.col("long_weight"), F.lit(0.0))
    scored_df = joined_df.groupBy(*_PAIR_KEYS, *_RARE_SCORE_COLUMNS).agg(
        (F.col("rare_score") + F.sum(product)).alias("score"),
        (F.col("rare_shared") + F.count("long_weight")).alias("shared"),
    )
    return scored_df.select(
        F.expr("stack(2, seed, item, item, seed) AS (seed, item)"),
        *_RARE_SCORE_COLUMNS,
        "score",
        "shared",
    )


def _shortlist_neighbours(
    rare_pairs: DataFrame, common_df: DataFrame, item_bounds: DataFrame, k: int
) -> DataFrame:
    """Return each seed's top `k` of a few promising candidates, where `score` is a lower bound on the true score."""
    top_postings = top_k(
        common_df, ["feature"], [F.desc("reach"), "item"], k + 1
    ).select("feature", "item")
    top_features = top_k(
        _as_seed(common_df, "weight"),
        ["seed"],
        [F.desc("seed_weight"), "feature"],
        _SHORTLIST_FEATURES,
    )
    top_rare_pairs = top_k(
        rare_pairs.filter("rare_score >= needs"),
        ["seed"],
        score_sort_order("rare_score", "item"),
        k,
    )
    candidates = union_all(
        [top_rare_pairs, skew_join(top_features, top_postings, "feature")]
    )
    return top_k(
        _score_pairs(candidates, common_df, item_bounds),
        ["seed"],
        score_sort_order("score", "item"),
        k,
    )


def _find_common_candidates(
    probes: DataFrame, common_df: DataFrame, k: int
) -> DataFrame:
    """Return the pairs that could reach the seed's threshold on common features alone."""
    banded_df = common_df.withColumn("band", F.floor(F.col("reach") * _REACH_BANDS))
    postings = top_k(banded_df, ["feature", "band", "prefix"], ["item"], k + 1)
    band_stats = banded_df.groupBy("feature", "band").agg(
        F.max("reach").alias("longest")
    )
    band_probes = skew_join(
        probes.filter(F.col("seed_reach") >= F.col("bar")), band_stats, "feature"
    )
    band_probes = band_probes.filter(
        F.col("seed_reach") * F.col("longest") >= F.col("bar")
    )
    upper_bound = F.col("seed_weight") * F.col("weight") + F.col("seed_before") * F.col(
        "before"
    )
    return skew_join(band_probes, postings, ["feature", "band"]).filter(
        upper_bound >= F.col("bar")
    )


def nearest_neighbours(
    cells: DataFrame,
    item: str,
    feature: str,
    weight: str,
    k: int,
    min_score: float = 0.0,
) -> DataFrame:
    """Return each item's (`seed`) top `k` neighbours by dot product, keeping scores of at least `min_score`.

    `cells` must have one row per item and feature, with positive weights and vector norms of at most 1. Only items
    that share a feature are neighbours. The result has `seed`, `rank`, `item`, `score` and the number of
    `shared` features. Ties are broken by the smaller item id.
    """
    postings = stage(
        cells.select(item, feature, weight).toDF("item", "feature", "weight"),
        "postings",
    )
    common_features = find_outlier_keys(
        postings, ["feature"], fewest=MAX_RARE_FREQUENCY + 1
    )
    common_df = stage(
        _with_prefix_norms(skew_join(postings, common_features, "feature")),
        "common-postings",
    )
    rare_df = skew_join(postings, common_features, "feature", "left_anti").filter(
        "item IS NOT NULL AND feature IS NOT NULL"
    )
    item_bounds = stage(_compute_item_bounds(common_df, rare_df, k), "outline")
    rare_pairs = _find_rare_pairs(rare_df, item_bounds, min_score)
    shortlist = stage(
        _shortlist_neighbours(rare_pairs, common_df, item_bounds, k), "shortlist"
    )
    thresholds = shortlist.filter(F.col("rank") == k).select(
        "seed", F.col("score").alias("bar")
    )

    def with_threshold(df: DataFrame) -> DataFrame:
        return skew_join(df, thresholds, "seed", "left").withColumn(
            "bar", F.greatest("bar", F.lit(min_score)) - TIE_TOLERANCE
        )

    # A pair with no headroom already has its exact score, so it is either on the shortlist or outside the top k.
    rare_candidates = with_threshold(rare_pairs.filter(F.col("headroom") > 0))
    rare_candidates = rare_candidates.filter(
        F.col("rare_score") + F.col("headroom") >= F.col("bar")
    )
    common_candidates = _find_common_candidates(
        with_threshold(_as_seed(common_df, "weight", "before", "reach")), common_df, k
    )
    scored_df = _score_pairs(
        union_all([shortlist, rare_candidates, common_candidates]),
        common_df,
        item_bounds,
    )
    neighbours = top_k(
        scored_df.filter(F.col("score") >= min_score),
        ["seed"],
        score_sort_order("score", "item"),
        k,
    )
    return neighbours.select(
        "seed", "rank", F.col("item").alias(item), "shared", "score"
    )
