"""Test generic operators against plain Python references, covering skewed keys, duplicates and nulls."""

import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from manchete.operators import relational
from manchete.operators.components import connected_components
from manchete.operators.factors import Scaler, z_scores
from manchete.operators.ranking import top_k, variable_top_k
from manchete.operators.relational import count_by, replicate_rows, skew_join
from manchete.operators.running import (
    exact_median,
    number_values,
    running,
    running_by_range,
    with_range_buckets,
)
from manchete.operators.sampling import allocate_quotas, stratified_split
from manchete.reading.interactions import pages_in_reading_order
from tests.support import assert_same_rows, physical_plan, collect_sorted_tuples


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_equi_join(spark, how):
    df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("", 3), (None, 4), ("z", 5)], "key string, row int"
    )
    lookup_df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("", 3), (None, 4)], "key string, value int"
    )
    assert_same_rows(
        skew_join(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_lets_aqe_split_skewed_partitions(spark, how):
    session = spark.newSession()
    for setting, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.autoBroadcastJoinThreshold": "-1",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
    }.items():
        session.conf.set(f"spark.sql.{setting}", value)
    df = session.range(0, 200_000, numPartitions=8).selectExpr(
        "id", "if(id % 4 > 0, 0, id) AS key"
    )
    counts_df = count_by(df.filter("id < 100000"), ["key"], "size")

    def is_skew_optimized(joined_df) -> bool:
        totals_df = joined_df.groupBy("key").agg(F.sum(F.hash(*joined_df.columns)))
        totals_df.collect()
        return "skew=true" in physical_plan(totals_df)

    assert is_skew_optimized(
        skew_join(df, counts_df, "key", how)
    ) and not is_skew_optimized(df.join(counts_df, "key", how))


def test_top_k_limits_each_group_before_shuffle(spark):
    top_df = top_k(
        spark.range(100).selectExpr("id", "id % 2 AS key"), ["key"], [F.desc("id")], 2
    )
    assert "row_number(), 2, Partial" in physical_plan(top_df)
    assert collect_sorted_tuples(top_df) == [
        (96, 0, 2),
        (97, 1, 2),
        (98, 0, 1),
        (99, 1, 1),
    ]


def test_replicate_rows_distributes_hot_key_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(relational, "COPIES_PER_CHUNK", 10)
    counts_df = spark.createDataFrame(
        [("hot", 1005), ("edge", 10), ("once", 1)], "key string, copies long"
    )
    copies = (
        replicate_rows(counts_df, "copies", "copy")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    for key, count in collect_sorted_tuples(counts_df):
        assert sorted(row.copy for row in copies if row.key == key) == list(
            range(1, count + 1)
        )
    assert len({row.task for row in copies if row.key == "hot"}) >= min(
        4, spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates_match_unbucketed_window(spark, inclusive):
    df = spark.range(2000).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 50 END AS key",
        "nullif(hash(id) % 9, 0) AS value",
    )
    agg_funcs = {"total": F.sum, "highest": F.max, "mixed": F.bit_xor}
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    aggregates = {
        name: (agg_func, F.col("value")) for name, agg_func in agg_funcs.items()
    }
    assert_same_rows(
        running(df, ["key"], F.shiftright("id", 6), ["id"], aggregates, inclusive),
        df.withColumns(
            {
                name: agg_func("value").over(window)
                for name, agg_func in agg_funcs.items()
            }
        ),
    )


def test_running_by_range_orders_strings_with_common_prefix(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(2000).selectExpr(
        "if(id % 3 > 0, 0, id % 50) AS key", "concat('same ', id) AS text", "id"
    )
    assert_same_rows(
        running_by_range(df, ["key"], ["text"], {"total": (F.sum, F.col("id"))}),
        df.withColumn(
            "total", F.sum("id").over(Window.partitionBy("key").orderBy("text"))
        ),
    )


def test_number_values_is_contiguous_and_independent_of_partitioning(spark):
    values_df = spark.range(3000).selectExpr("cast(id AS string) AS value")
    numbered = collect_sorted_tuples(number_values(values_df, "value", "number"))
    assert sorted(number for _, number in numbered) == list(range(1, 3001))
    assert numbered == collect_sorted_tuples(
        number_values(values_df.repartition(5), "value", "number")
    )


def test_medians_are_exact(spark):
    rng = random.Random(1)
    edge_values = [-(2**31), -1, 0, 16_383, 16_384, 2**31 - 1, None]
    groups = {key: rng.choices(edge_values, k=rng.randint(1, 6)) for key in range(300)}
    groups[-1] = [rng.randrange(200_000) for _ in range(3000)]
    df = spark.createDataFrame(
        [(key, x) for key in groups for x in groups[key]], "key int, value int"
    )
    non_null_values = {
        key: [x for x in values if x is not None] for key, values in groups.items()
    }
    expected = sorted(
        (key, statistics.median(values))
        for key, values in non_null_values.items()
        if values
    )
    assert (
        collect_sorted_tuples(exact_median(df, ["key"], "value", "median")) == expected
    )


def test_quotas_use_largest_remainder_even_for_trillions_of_rows(spark):
    sizes = [("small", "a", 120), ("small", "b", 60), ("small", "c", 20)]
    sizes += [("huge", "a", 3 * 10**12 + 1), ("huge", "b", 10**12 + 2)]
    sizes_df = spark.createDataFrame(sizes, "kind string, section string, size long")
    quotas_df = allocate_quotas(sizes_df, ["kind"], "section", Fraction(1, 50))
    assert [quota for *_, quota in collect_sorted_tuples(quotas_df)] == [
        6 * 10**10 + 1,
        2 * 10**10,
        3,
        1,
        0,
    ]


@pytest.fixture(scope="module")
def population(spark):
    """Return a skewed DataFrame in which half of the hot section consists of duplicates of one row."""
    rows = (
        [("hot", None)] * 2000
        + [("hot", i) for i in range(2000)]
        + [("cold", 1), ("cold", 2)] * 50
    )
    return spark.createDataFrame(rows, "section string, value int")


def test_stratified_split_is_exact_deterministic_and_unbiased_for_duplicates(
    population,
):
    sample_df, remainder_df = stratified_split(
        population, "section", Fraction(1, 10), seed=42
    )
    sampled_rows = collect_sorted_tuples(sample_df)
    assert Counter(section for section, _ in sampled_rows) == {"hot": 400, "cold": 10}
    assert 160 < sampled_rows.count(("hot", None)) < 240
    assert_same_rows(sample_df.union(remainder_df), population)
    reordered_df = population.repartition(3).sortWithinPartitions(F.desc("value"))
    assert (
        collect_sorted_tuples(
            stratified_split(reordered_df, "section", Fraction(1, 10), seed=42)[0]
        )
        == sampled_rows
    )
    assert (
        collect_sorted_tuples(
            stratified_split(population, "section", Fraction(1, 10), seed=43)[0]
        )
        != sampled_rows
    )


@pytest.mark.parametrize("fraction", [0, 1])
def test_stratified_split_handles_fractions_zero_and_one(population, fraction):
    sample_df, remainder_df = stratified_split(
        population, "section", Fraction(fraction), seed=1
    )
    assert (sample_df.count(), remainder_df.count()) == (
        4100 * fraction,
        4100 * (1 - fraction),
    )


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(2000, leaf) for leaf in range(1000, 1500)],
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)
    ]
    components = defaultdict(set)
    for left, right in edges:
        merged = components[left] | components[right] | {left, right}
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted_tuples(
            connected_components(spark.createDataFrame(edges, "a long, b long"))
        )
        == expected
    )


def test_scaler_uses_population_stddev_and_zeroes_constant_features(spark):
    df = spark.createDataFrame(
        [([1.0, 0.1 + 0.2, 0.0],), ([3.0, 0.3, 0.0],)], "factors array<double>"
    )
    scaled = [row.factors for row in Scaler.fit(df).apply(df).collect()]
    assert scaled == [
        pytest.approx([-1, 0, 0], abs=1e-12),
        pytest.approx([1, 0, 0], abs=1e-12),
    ]


def test_z_scores_are_exactly_zero_for_equal_doubles_across_partitions(spark):
    rng = random.Random(1)
    df = spark.range(0, 588, 1, 5).withColumn(
        "factors", F.lit([rng.gauss(0, 1) for _ in range(64)])
    )
    assert collect_sorted_tuples(z_scores(df).select("z").distinct()) == [(0.0,)]
    assert collect_sorted_tuples(
        Scaler.fit(df).apply(df).select("factors").distinct()
    ) == [([0.0] * 64,)]


def test_long_history_is_numbered_in_bounded_buckets(spark, monkeypatch):
    def running_spy(df, keys, bucket, *args):
        bucket_sizes.extend(
            size
            for (size,) in count_by(df, [*keys, bucket], "size")
            .select("size")
            .collect()
        )
        return running(df, keys, bucket, *args)

    bucket_sizes = []
    monkeypatch.setattr("manchete.operators.running.PIECE_ROWS", 500)
    monkeypatch.setattr("manchete.operators.running.running", running_spy)
    reads_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id % 100) AS user_id",
        "'Logged' AS user_type",
        "string(id) AS page",
        "id % 7 * id AS pos",
    )
    expected_seq = (
        F.row_number()
        .over(Window.partitionBy("user_id").orderBy("pos", "page"))
        .cast("long")
    )
    assert_same_rows(
        pages_in_reading_order(reads_df),
        reads_df.withColumn("seq", expected_seq).drop("pos"),
    )
    assert (
        sum(bucket_sizes) == 10_200
        and max(bucket_sizes) <= 500
        and len(bucket_sizes) < 40
    )
    buckets_df = count_by(
        with_range_buckets(reads_df, ["user_id"], ["pos", "page"]),
        ["user_id", "piece"],
        "size",
    )
    assert buckets_df.filter("size > 500").isEmpty()


@pytest.mark.parametrize("largest", [40, 1500])
def test_variable_top_k_applies_per_group_limit(spark, largest):
    df = spark.range(6000, numPartitions=4).withColumn("group", F.col("id") % 3)
    k = F.lit([1, 7, largest])[F.col("group").cast("int")]
    top_df = variable_top_k(df, ["group"], ["id"], k, largest)
    assert f"row_number(), {min(largest, 1000)}, Partial" in physical_plan(top_df)
    expected = [
        (group + 3 * i, group, i + 1)
        for group, limit in enumerate([1, 7, largest])
        for i in range(limit)
    ]
    assert collect_sorted_tuples(top_df) == sorted(expected)
