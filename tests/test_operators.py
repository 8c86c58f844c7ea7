"""Tests comparing the generic operators with brute force on the small- and large-data paths."""

import itertools
import math
import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from offerlens.operators import skew
from offerlens.operators.components import connected_components
from offerlens.operators.itemsets import find_frequent_itemsets
from offerlens.operators.newest import get_latest_per_key, one_per_key
from offerlens.operators.proximity import EARTH_RADIUS_METRES, cluster_by_distance
from offerlens.operators.quantiles import add_cumulative_counts, quartile
from offerlens.operators.series import (
    NextValue,
    SeriesAggregate,
    PreviousValue,
    RowNumber,
    RunningSum,
    Series,
    collapse_to_intervals,
)
from offerlens.session import session_settings
from offerlens.operators.sieve import bloom_deduplicate, bloom_anti_join
from tests.support import brute_force_components, get_physical_plan, values


@pytest.fixture
def skewed(spark):
    """Return 900 rows with mostly null values; the 'hot' and null keys hold a third each."""
    rng = random.Random(1)
    keys = ["hot"] * 300 + [None] * 300 + [f"k{n % 50}" for n in range(300)]
    rows = [(key, t, rng.choice([None] * 30 + [1, 2])) for t, key in enumerate(keys)]
    return spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, t int, v int"
    )


def test_sliced_series_match_native_window_functions(skewed, as_if_huge):
    window = Window.partitionBy("key").orderBy("t")
    v = F.col("v")
    t = F.col("t")
    expected = skewed.select(
        "*",
        F.row_number().over(window),
        F.sum(t).over(window),
        F.last(v, True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lead(t).over(window),
        F.min(v).over(Window.partitionBy("key")),
    )
    series = Series.of(skewed, ["key"], ["t"]).with_columns(
        a=RowNumber(),
        b=RunningSum(t),
        c=PreviousValue(v),
        d=NextValue(t),
        e=SeriesAggregate(F.min, v),
    )
    assert values(series.rows()) == values(expected)


def test_only_long_series_are_sliced_and_slice_size_is_bounded(skewed, as_if_huge):
    series = Series.of(skewed, ["key"], ["t"])
    assert values(series.sliced.select("key").distinct()) == [("hot",), (None,)]
    assert max(n for _, n in series.sliced.groupBy("_slice").count().collect()) <= 40


def test_long_series_is_spread_across_partitions(skewed, as_if_huge):
    numbered_df = Series.of(skewed, ["key"], ["t"]).with_columns(n=RowNumber()).rows()
    rows = numbered_df.withColumn("task", F.spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows if row.key == "hot").values()) <= 100


def test_short_series_are_not_sliced(skewed):
    assert Series.of(skewed, ["key"], ["t"]).sliced is None


def test_of_distinct_deduplicates_long_and_short_series(skewed, as_if_huge):
    duplicated_df = skewed.union(skewed.where("t % 3 = 0"))
    series = Series.of_distinct(duplicated_df, ["key"], ["t"]).with_columns(
        n=RowNumber()
    )
    expected = skewed.select(
        "*", F.row_number().over(Window.partitionBy("key").orderBy("t"))
    )
    assert values(series.rows()) == values(expected)


@pytest.mark.parametrize(
    "max_rows, heavy_sizes", [(90, [100, 400]), (1000, [400]), (4000, [])]
)
def test_detects_heavy_keys_above_row_limit_or_mean_partition_size(
    spark, max_rows, heavy_sizes
):
    row_id = F.col("id")
    key = F.when(row_id < 400, -1).when(row_id < 500, -2).otherwise(row_id).alias("key")
    with session_settings(spark, {skew.MAX_GROUP_ROWS: str(max_rows)}):
        heavy_keys = skew.HeavyKeys.of(spark.range(1200).select(key), ["key"])
    assert sorted(heavy_keys.sizes.values()) == heavy_sizes


@pytest.mark.parametrize("partitions, warned", [("8", True), ("64", False)])
def test_warns_on_too_few_shuffle_partitions_for_heavy_keys(
    spark, caplog, partitions, warned
):
    df = spark.range(6000).select((F.col("id") % 200).alias("key"))
    settings = {skew.MAX_GROUP_ROWS: "20", "spark.sql.shuffle.partitions": partitions}
    with session_settings(spark, settings):
        heavy_keys = skew.HeavyKeys.of(df, ["key"])
    assert ("raise spark.sql.shuffle.partitions" in caplog.text) == warned
    assert warned or list(heavy_keys.pieces.values()) == [3] * 200


def test_hot_key_is_deduplicated_before_shuffle(skewed):
    latest_df = get_latest_per_key(skewed, ["key"], ["t"])
    assert values(latest_df, "key", "t") == values(skewed.groupBy("key").max("t"))
    for df in (latest_df, one_per_key(skewed, ["key"])):
        assert "row_number(), 1, Partial" in get_physical_plan(df)


def test_interval_can_span_multiple_slices(spark, as_if_huge):
    df = spark.createDataFrame(enumerate("a" * 150 + "b" + "a" * 49), "t int, v string")
    assert values(collapse_to_intervals(Series.of(df, [], ["t"]), "v")) == [
        ("a", 1, None, 0, 149, 150, 150),
        ("a", 3, "b", 151, 199, None, 49),
        ("b", 2, "a", 150, 150, 151, 1),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, as_if_huge, how):
    rows = [("hot", 1), ("hot", 2), ("k1", 3), (None, 4)]
    lookup_df = spark.createDataFrame(rows, "key string, w int")
    result = skew.skew_aware_join(skewed, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(
        result
    ) and "Broadcast" not in get_physical_plan(result)
    assert values(result) == values(skewed.join(lookup_df, "key", how))


def test_salting_spreads_identical_rows_across_partitions(spark, as_if_huge):
    df = spark.range(800, numPartitions=16).select(
        (F.col("id") / 800).cast("long").alias("id")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = skew.skew_aware_join(df, spark.range(9), ["id"])
        partition_sizes = Counter(result.select(F.spark_partition_id()).collect())
    assert partition_sizes.total() == 800 and max(partition_sizes.values()) <= 300


def test_salted_join_matches_int_and_long_keys(spark, as_if_huge):
    df = spark.range(200).withColumn("key", F.lit(7))
    assert skew.skew_aware_join(df, spark.range(9).toDF("key"), ["key"]).count() == 200


def test_wide_rows_over_byte_limit_are_not_broadcast(spark):
    wide_df = spark.range(3).withColumn("text", F.repeat(F.lit("x"), 1000))
    assert skew.fits_broadcast(wide_df)
    with session_settings(spark, {skew.MAX_BROADCAST_BYTES: "2000"}):
        assert not skew.fits_broadcast(wide_df)


def test_quartiles_match_numpy(spark, as_if_huge):
    rng = random.Random(2)
    groups = {
        size: [rng.randrange(300) for _ in range(size)] for size in (1, 2, 3, 4, 5, 998)
    }
    rows = [(size, value) for size, samples in groups.items() for value in samples]
    histogram = (
        spark.createDataFrame(rows, "key int, v int").groupBy("key", "v").count()
    )
    quartiles = [quartile("v", q).cast("double") for q in range(5)]
    result = (
        add_cumulative_counts(histogram, ["key"], ["v"]).groupBy("key").agg(*quartiles)
    )
    assert values(result) == [
        (size, *np.quantile(samples, [0, 0.25, 0.5, 0.75, 1]))
        for size, samples in groups.items()
    ]


def test_connected_components_on_chain_star_and_random_edges(spark, as_if_huge):
    rng = random.Random(3)
    chain = rng.sample(range(100), 100)
    edges = [
        *itertools.pairwise(chain),
        *((150, n) for n in range(100, 200)),
        (500, 500),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    result = dict(
        values(connected_components(spark.createDataFrame(edges, "node int, peer int")))
    )
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    assert result == {node: label for node, label in expected.items() if node != label}


def haversine_metres(a, b):
    lat_a, lng_a, lat_b, lng_b = map(math.radians, (*a, *b))
    lng_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_a - lng_b) / 2) ** 2
    lat_term = math.sin((lat_a - lat_b) / 2) ** 2
    return 2 * EARTH_RADIUS_METRES * math.asin(math.sqrt(lat_term + lng_term))


def test_distance_clusters_match_brute_force(spark):
    rng = random.Random(4)
    metre = math.degrees(1 / EARTH_RADIUS_METRES)
    points = [
        (20 + rng.uniform(0, 0.014), -100 + rng.uniform(0, 0.014)) for _ in range(250)
    ]
    points += [(5.0, 5.0)] * 100
    # Three dense lines of points: the second just over 100 m from the first, the third just under.
    for north_offset in (0, 100.002, -99.998):
        points += [(north_offset * metre, 30 + step * metre / 2) for step in range(80)]
    points += [
        (10.0, 179.9997),
        (10.0, -179.9997),
        (89.9996, 0.0),
        (89.9996, 180.0),
        (-90.0, 7.0),
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(points), 2)
        if haversine_metres(a, b) <= 100
    ]
    rows = [(point_id, *point) for point_id, point in enumerate(points)]
    points_df = spark.createDataFrame(rows, "id int, lat double, lng double")
    result = cluster_by_distance(points_df, "id", 100)
    assert dict(values(result)) == brute_force_components(range(len(points)), edges)


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(5)
    rows = [("g", rng.sample("abcdefghij", rng.randint(0, 4)), 2) for _ in range(95)]
    rows += [("g", list("abcdefg"), 10), ("h", ["a", "b"], 1), ("h", [], 19)]
    counts, sizes = Counter(), {"g": 200, "h": 20}
    for group, items, weight in rows:
        for size in range(1, len(items) + 1):
            counts.update(
                {
                    (group, s): weight
                    for s in itertools.combinations(sorted(items), size)
                }
            )

    baskets = spark.createDataFrame(rows, "key string, items array<string>, count long")
    result = find_frequent_itemsets(baskets, ["key"], Decimal("0.05")).collect()
    assert {(row.key, tuple(row.itemset)): row["count"] for row in result} == {
        (group, items): n
        for (group, items), n in counts.items()
        if len(items) > 1 and 20 * n >= sizes[group]
    }
    for row in result:
        expected_support = math.prod(
            counts[row.key, (item,)] / sizes[row.key] for item in row.itemset
        )
        assert row.lift == pytest.approx(
            row["count"] / sizes[row.key] / expected_support
        )


@pytest.mark.parametrize("n_repeated", [0, 20, 900])
def test_bloom_filter_operators_are_exact_at_any_saturation(
    spark, as_if_huge, n_repeated
):
    df = spark.range(1000).select(F.nullif("id", F.lit(0)).alias("key"), "id")
    duplicates_df = df.where(F.col("id") < n_repeated)
    assert values(bloom_deduplicate(df.union(duplicates_df), ["key"])) == values(df)
    keys_df = duplicates_df.select(F.col("key").cast("int"))
    assert values(bloom_anti_join(df, keys_df)) == values(
        df.join(keys_df, "key", "left_anti")
    )
