"""Test the generic operators against brute-force references on skewed and degenerate input."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import collect_list, spark_partition_id

from landfall.operators import neighbours
from landfall.operators.chains import resolve_chains
from landfall.operators.components import connected_components
from landfall.operators.joins import hot_keys, join_as_of, join_lookup
from landfall.operators.pagerank import pagerank
from landfall.operators.ranking import with_row_number_and_lag
from landfall.operators.regression import two_way_slope
from landfall.session import settings
from tests import brute_force
from tests.comparing import assert_same_rows, get_query_plan


@pytest.fixture
def skewed(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    return spark.range(6000, numPartitions=16).selectExpr(key_expr, "'copy' AS text")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(0, 3000, 7).selectExpr("id AS key", "-id AS value")
    joined_df = join_lookup(skewed, lookup_df, ["key"], how)
    assert "Broadcast" not in get_query_plan(joined_df)
    assert_same_rows(joined_df.collect(), skewed.join(lookup_df, "key", how).collect())


def test_salted_lookup_spreads_hot_and_null_keys_across_partitions(
    spark, skewed, as_if_large
):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = join_lookup(skewed, spark.range(3000).toDF("key"), ["key"])
        partition_sizes = Counter(
            row[0] for row in joined_df.select(spark_partition_id()).collect()
        )
    assert max(partition_sizes.values()) < 6000 / 5


def test_only_hot_keys_get_salt_buckets(spark):
    unique_df = spark.range(12_000)
    assert hot_keys(unique_df, ["id"]) == {}
    with settings(spark, {"spark.sql.shuffle.partitions": "10"}):
        salt_buckets = hot_keys(
            unique_df.selectExpr("greatest(least(id, 6000), 1199) AS id"), ["id"]
        )
    assert sorted(salt_buckets.values()) == [2, 10]


def test_lookup_broadcast_depends_on_measured_size(spark, skewed):
    def make_lookup(width):
        return spark.range(10).selectExpr(
            "id AS key", f"struct(repeat('x', {width})) AS value"
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2KB"}):
        assert "BroadcastHashJoin" in get_query_plan(
            join_lookup(skewed, make_lookup(10), ["key"])
        )
        assert "BroadcastHashJoin" not in get_query_plan(
            join_lookup(skewed, make_lookup(1000), ["key"])
        )


def test_only_tiny_lookup_is_broadcast_when_auto_broadcast_is_disabled(spark, skewed):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        tiny_df, larger_df = (spark.range(size).toDF("key") for size in (1000, 10_000))
        assert "BroadcastHashJoin" in get_query_plan(
            join_lookup(skewed, tiny_df, ["key"])
        )
        assert "BroadcastHashJoin" not in get_query_plan(
            join_lookup(skewed, larger_df, ["key"])
        )


def test_as_of_join_selects_latest_version_at_or_before_probe_time(spark):
    probes_df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("a", 9), ("b", 5)], "k string, t int"
    )
    versions_df = spark.createDataFrame(
        [("a", 2, "x"), ("a", 4, None)], "k string, t int, v string"
    )
    joined_df = join_as_of(probes_df, versions_df, ["k"], "t").select(
        "k", "t", "as_of.t", "as_of.v"
    )
    expected = [
        ("a", 1, None, None),
        ("a", 2, 2, "x"),
        ("a", 9, 4, None),
        ("b", 5, None, None),
    ]
    assert_same_rows(joined_df.collect(), expected)


def test_row_number_and_lag_continue_across_hot_key_buckets(spark, as_if_large):
    df = spark.range(3000).selectExpr(
        "if(id % 4 = 0, id % 40, 20) AS key", "hash(id) % 9 AS t", "id"
    )
    numbered_df = with_row_number_and_lag(df, "key", ["t", "id"]).select(
        "id", "position", "previous.id"
    )
    window_sql = "OVER (PARTITION BY key ORDER BY t, id)"
    expected_df = df.selectExpr(
        "id", f"row_number() {window_sql}", f"lag(id) {window_sql}"
    )
    assert_same_rows(numbered_df.collect(), expected_df.collect())


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(1500)] + [(2000, n) for n in range(2001, 3000)]
    edges += [
        (rng.randrange(3000, 4000), rng.randrange(4000, 5000)) for _ in range(900)
    ]
    components_df = connected_components(
        spark.createDataFrame(edges * 2 + [(9, 9), (9, None)], "a int, b int")
    )
    members = components_df.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(row[1]) for row in members) == brute_force.components(edges)


def test_resolve_chains_handles_terminating_dangling_and_cyclic_chains(spark):
    successors = {n: n + 1 for n in range(300)} | {
        300: None,
        -1: -2,
        -2: -9,
        -3: -4,
        -4: -5,
        -5: -4,
    }
    nodes_df = spark.createDataFrame(
        list(successors.items()), "node int, successor int"
    )
    expected = [(n, 300, 300 - n, "resolved") for n in range(301)]
    expected += [
        (n, None, None, "dangling" if n > -3 else "loop") for n in range(-5, 0)
    ]
    assert_same_rows(resolve_chains(nodes_df).collect(), expected)


@pytest.mark.parametrize(
    "links",
    [
        [("hub", str(n), n + 1) for n in range(30)],
        [
            ("a", "b", 1),
            ("b", "a", 5),
            ("c", "d", 1),
            ("d", "e", 1),
            ("e", "c", 1),
            ("f", "a", 2),
        ],
    ],
    ids=["mostly_dead_ends", "separate_cycles"],
)
def test_pagerank_matches_exact_solution(spark, links):
    scores_df = pagerank(
        spark.createDataFrame(links, "source string, target string, weight long")
    )
    assert_same_rows(scores_df.collect(), brute_force.pagerank(links).items())


def generate_random_points(rng):
    uniform = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(200)]
    cluster = [
        (round(rng.gauss(48, 0.002), 5), round(rng.gauss(11, 0.002), 5))
        for _ in range(400)
    ]
    lattice = [
        (float(lat), float(lon)) for lat in (-1, 0, 1) for lon in (179, 180, -180, -179)
    ]
    poles = [
        (lat, rng.uniform(-180, 180))
        for lat in (90.0, -90.0, 89.99999)
        for _ in range(7)
    ]
    points = uniform + cluster + lattice + poles + [(10.0, 10.0)] * 300
    rng.shuffle(points)
    return [(point_id, *point) for point_id, point in enumerate(points)]


@pytest.mark.parametrize("size", [1, 2, 4, None])
def test_nearest_neighbours_match_brute_force(spark, as_if_large, size):
    points = generate_random_points(random.Random(2))[:size]
    points_df = spark.createDataFrame(points, "id int, lat double, lon double")
    actual = neighbours.nearest_neighbours(points_df, 3).collect()
    assert_same_rows(actual, brute_force.nearest_neighbours(points, 3))


def test_neighbour_search_limits_candidate_pairs_in_dense_cluster(spark, monkeypatch):
    pair_counts = []

    def join_lookup_spy(*args):
        joined_df = join_lookup(*args)
        pair_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(neighbours, "join_lookup", join_lookup_spy)
    spread_expr = "if(id % 3 = 0, 0.05, 80)"
    points_df = spark.range(30_000).selectExpr(
        "id", f"rand(1) * {spread_expr} AS lat", f"rand(99) * {spread_expr} AS lon"
    )
    assert neighbours.nearest_neighbours(points_df, 3).count() == 90_000
    assert max(pair_counts) < 30_000 * 150


def test_two_way_slope_matches_least_squares_with_dummy_variables(spark):
    rng = random.Random(3)
    shapes = {
        "ragged": [
            (unit, month)
            for unit in range(20)
            for month in range(9)
            if rng.random() < 0.6
        ],
        "staircase": [
            (unit, unit // 2 + step) for unit in range(30) for step in (0, 1)
        ],
        "two_islands": [
            (unit, 10 * (unit % 2) + month) for unit in range(8) for month in range(3)
        ],
        "one_unit": [(1, month) for month in range(5)],
        "one_month": [(unit, 1) for unit in range(5)],
        "no_cycle": [(unit, unit + step) for unit in range(9) for step in (0, 1)],
    }
    panels = {
        name: [(*cell, rng.gauss(15, 5), rng.random()) for cell in cells]
        for name, cells in shapes.items()
    }
    panels["additive"] = [
        (u, m, u / 3 + m / 7, rng.random()) for u, m in shapes["ragged"]
    ]
    panels["constant"] = [(u, m, 0.1, rng.random()) for u, m in shapes["ragged"]]

    rows = [(name, *row) for name, panel in panels.items() for row in panel]
    panel = spark.createDataFrame(
        rows, "name string, unit int, month int, x double, y double"
    )
    fits = two_way_slope(panel, "name", "unit", "month", "x", "y").collect()
    assert_same_rows(
        fits,
        [
            (name, *brute_force.fit_two_way_fixed_effects(rows))
            for name, rows in panels.items()
        ],
    )
    assert {fit.name for fit in fits if fit.slope} == {
        "ragged",
        "staircase",
        "two_islands",
    }
