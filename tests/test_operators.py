"""Test generic operators against plain Python, using inputs that trigger their large-scale code paths."""

import random
from collections import defaultdict, deque
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit, when

from ledgerscore.operators import graph, skew
from ledgerscore.operators.nearest import nearest_neighbours
from ledgerscore.operators.quantiles import exact_quantiles
from ledgerscore.operators.running import (
    PRECEDING_FRAME,
    UNBOUNDED_FRAME,
    max_of,
    min_of,
    with_running_aggregates,
    sum_of,
    with_row_number,
)
from ledgerscore.operators.similar_sets import find_similar_pairs
from ledgerscore.operators.temporal import as_of_join
from ledgerscore.sources.scratch import materialize
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def make_edges(spark, pairs):
    return graph.build_undirected_edges(
        spark.createDataFrame(pairs, "a string, b string")
    )


def compute_hop_distances(pairs, start: str) -> dict[str, int]:
    neighbours = defaultdict(set)
    for a, b in pairs:
        neighbours[a].add(b)
        neighbours[b].add(a)
    hops, queue = {start: 0}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbour in neighbours[node] - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


def random_pairs(num_nodes: int, num_pairs: int) -> list[tuple[str, str]]:
    rng = random.Random(num_nodes)
    return [
        tuple(f"n{i}" for i in rng.sample(range(num_nodes), 2))
        for _ in range(num_pairs)
    ]


def test_only_oversized_keys_are_hot(spark):
    df = spark.range(3200).select(
        when(col("id") < 1000, -1).otherwise(col("id") % 50).alias("k")
    )
    assert list(skew.HotKeys.find(df, ["k"]).parts.values()) == [10]


def test_running_aggregates_accumulate_across_blocks(spark):
    rng = random.Random(0)
    sizes = {"hot": 400, None: 300, "small": 3, "lone": 1}
    values = {
        key: [rng.randint(-9, 9) for _ in range(size)] for key, size in sizes.items()
    }
    rows = [(key, i, value) for key in values for i, value in enumerate(values[key])]
    actual = with_running_aggregates(
        spark.createDataFrame(
            rng.sample(rows, len(rows)), "key string, at int, value long"
        ),
        ["key"],
        ["at"],
        {
            "net": sum_of("value"),
            "peak": max_of("value", PRECEDING_FRAME),
            "all": sum_of("value", UNBOUNDED_FRAME),
        },
        {"dip": min_of("net")},
    )
    cumsums = {key: list(accumulate(values[key])) for key in values}
    expected = [
        (
            k,
            i,
            v,
            cumsums[k][i],
            max(values[k][:i], default=None),
            cumsums[k][-1],
            min(cumsums[k][: i + 1]),
        )
        for k, i, v in rows
    ]
    assert_same_rows(actual, expected)


def test_row_numbers_are_global_without_partition_keys(spark):
    actual = with_row_number(spark.range(500), [], [desc("id")], "position")
    assert_same_rows(actual, [(i, 500 - i) for i in range(500)])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, how):
    keys = [7] * 200 + [None] * 100 + [8] * 100 + list(range(20))
    df = spark.createDataFrame(list(zip(keys, range(len(keys)))), "key int, seq int")
    lookup_df = spark.createDataFrame(
        [(7, "x"), (7, "y"), (3, "z"), (None, "n")], "key int, name string"
    )
    expected = df.join(lookup_df, "key", how).collect()
    assert_same_rows(skew.salted_join(df, lookup_df, ["key"], "seq", how), expected)


@pytest.mark.parametrize("max_rows", [0, 10])
def test_broadcast_and_salted_lookup_joins_return_same_rows(spark, max_rows):
    df = spark.range(300).withColumn("key", least("id", lit(5)))
    lookup = skew.Lookup.of(spark.range(3, 9).toDF("key"), max_rows)
    assert lookup.is_small == bool(max_rows)
    assert_same_rows(
        lookup.joined_to(df, ["key"], "id"), [(min(i, 5), i) for i in range(3, 300)]
    )


def test_broadcasts_only_small_tables(spark, monkeypatch):
    def is_broadcast(df):
        result_df = skew.broadcast_if_small(df, max_rows=10)
        assert_same_rows(result_df, df.collect())
        return (
            "Broadcast"
            in spark.range(99)
            .join(result_df, "id")
            ._jdf.queryExecution()
            .sparkPlan()
            .toString()
        )

    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1_000)
    assert is_broadcast(spark.range(10)) and is_broadcast(spark.range(0))
    assert not is_broadcast(spark.range(11))
    assert not is_broadcast(
        spark.range(10).selectExpr("id", "repeat('x', 200) AS wide")
    )


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(0)
    groups = {
        "four": [1.0, 2.0, 3.0, 4.0],
        "one": [5.0],
        "many": [rng.random() for _ in range(500)],
    }
    groups["ties"] = [float(rng.randrange(3)) for _ in range(200)]
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    quantiles = {"low": 0.0, "p01": 0.01, "p25": 0.25, "p50": 0.5, "high": 1.0}
    actual = exact_quantiles(
        spark.createDataFrame(rows, "key string, x double"), ["key"], "x", quantiles
    )
    expected = [
        (key, *np.quantile(v, list(quantiles.values())).tolist())
        for key, v in groups.items()
    ]
    assert_same_rows(actual, expected)


def test_as_of_join_lookback_bounds_are_inclusive(spark):
    quotes_df = spark.createDataFrame(
        [("a", 19, 1.0), ("a", 40, 2.0), ("b", 30, 3.0)], ["key", "t", "v"]
    )
    expected = {
        18: None,
        19: 1.0,
        29: 1.0,
        30: None,
        39: None,
        40: 2.0,
        50: 2.0,
        51: None,
    }
    df = spark.createDataFrame(
        [(timestamp, "a", timestamp) for timestamp in expected], ["seq", "key", "t"]
    )
    assert (
        dict(as_of_join(df, quotes_df, "key", "t", "v", 10).select("t", "v").collect())
        == expected
    )


@pytest.mark.parametrize("max_local_edges", [0, 200, graph.MAX_LOCAL_EDGES])
def test_connected_components_on_chain_star_and_random_graphs(spark, max_local_edges):
    pairs = [(f"c{i}", f"c{i + 1}") for i in range(600)] + [
        ("hub", f"s{i}") for i in range(300)
    ]
    pairs += random_pairs(200, 150)
    expected = {}
    for node in sorted({node for pair in pairs for node in pair}):
        if node not in expected:
            members = compute_hop_distances(pairs, node)
            expected |= {member: (member, node, len(members)) for member in members}
    actual = graph.connected_components(make_edges(spark, pairs), max_local_edges)
    assert_same_rows(actual.select("node", "component", "size"), expected.values())


def assert_finds_nearest_sources(
    spark, pairs, sources: list[str], max_local_edges: int
) -> None:
    distances = sorted(
        (hops, s, node)
        for s in sources
        for node, hops in compute_hop_distances(pairs, s).items()
    )
    expected = {node: (node, hops, source) for hops, source, node in distances[::-1]}
    sources_df = spark.createDataFrame([(source,) for source in sources], "node string")
    actual = graph.find_nearest_sources(
        materialize(make_edges(spark, pairs)), materialize(sources_df), max_local_edges
    )
    assert_same_rows(actual, expected.values())


def test_nearest_sources_in_small_and_large_components(spark):
    pairs = random_pairs(120, 130) + [("x", "y"), ("y", "z"), ("far", "away")]
    pairs += [("n1", "tail0"), *((f"tail{i}", f"tail{i + 1}") for i in range(24))]
    assert_finds_nearest_sources(
        spark, pairs, ["n1", "n20", "n3", "n44", "n5", "x", "z", "unlinked"], 20
    )


def test_chain_and_ladder_search_iterates_per_region_not_per_hop(spark, monkeypatch):
    max_region_sizes = []
    original_search = graph._search_within_regions

    def search_spy(edges_df, *args):
        max_region_sizes.append(
            edges_df.groupBy("region").count().agg(F.max("count")).first()[0] or 0
        )
        assert len(max_region_sizes) < 12
        return original_search(edges_df, *args)

    monkeypatch.setattr(graph, "_search_within_regions", search_spy)
    pairs = [(f"a{i}", f"a{i + 1}") for i in range(600)]
    pairs += [
        pair
        for i in range(200)
        for pair in ((f"a{i}", f"b{i}"), (f"b{i}", f"b{i + 1}"))
    ]
    assert_finds_nearest_sources(spark, pairs, ["a0", "a600"], 1_000)
    assert 0 < max(max_region_sizes) <= 1_000


def test_blending_matches_linear_system_solution_on_hub_graph(spark):
    pairs = random_pairs(100, 80) + [("n0", f"n{i}") for i in range(1, 100)]
    values = np.random.default_rng(0).uniform(0, 1000, 100)
    adjacency = np.zeros((100, 100))
    for a, b in pairs:
        adjacency[int(a[1:]), int(b[1:])] = adjacency[int(b[1:]), int(a[1:])] = 1
    solution = np.linalg.solve(
        np.eye(100) - 0.7 * adjacency / adjacency.sum(1)[:, None], 0.3 * values
    )
    nodes_df = spark.createDataFrame(
        [(f"n{i}", v) for i, v in enumerate(values.tolist())], ["node", "value"]
    )
    actual = graph.blend_with_neighbours(
        make_edges(spark, pairs), nodes_df, 0.3, 1e-6
    ).collect()
    assert len(actual) == 100
    assert max(abs(row.blended - solution[int(row.node[1:])]) for row in actual) <= 1e-6


def test_nearest_neighbours_are_exact_across_spatial_partitions(spark):
    rng = np.random.default_rng(0)
    gaussian_points = rng.normal(size=(1500, 4))
    lattice_points = rng.integers(0, 3, (600, 4))
    points = np.vstack(
        [gaussian_points, lattice_points, np.zeros((900, 4)), [[99, 0, 0, 0]]]
    )
    df = spark.createDataFrame(
        list(enumerate(points.tolist())), "id long, point array<double>"
    )
    actual = nearest_neighbours(df, 3, box_points=300).orderBy("id", "place").toPandas()
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    np.fill_diagonal(distances, np.inf)
    np.testing.assert_allclose(actual.distance, np.sort(distances)[:, :3].ravel())
    np.testing.assert_allclose(actual.distance, distances[actual.id, actual.neighbour])
    assert not actual.duplicated(["id", "neighbour"]).any()


def test_nearest_neighbours_returns_all_others_when_k_exceeds_point_count(spark):
    df = spark.createDataFrame(
        [("a", [0.0]), ("b", [2.0])], "id string, point array<double>"
    )
    assert_same_rows(
        nearest_neighbours(df, 5), [("a", 1, "b", 2.0), ("b", 1, "a", 2.0)]
    )


@pytest.mark.parametrize("max_bucket_kinds", [2, 1000])
def test_similar_pairs_with_frequent_tokens_and_duplicate_sets(spark, max_bucket_kinds):
    rng = random.Random(0)
    sets = {
        f"o{i:03}": {*range(6), *rng.sample(range(6, 30), rng.randrange(6))}
        for i in range(150)
    }
    sets |= {f"copy{i:03}": set(range(100, 107)) for i in range(250)}
    sets |= {"near": set(range(100, 110)), "tiny": {1, 2}, "tiny too": {1, 2}}
    rows = [(owner, token) for owner, tokens in sets.items() for token in tokens]
    df = spark.createDataFrame(rows, "owner string, token long")
    pairs = combinations(sorted(owner for owner in sets if len(sets[owner]) >= 5), 2)
    scored_pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in pairs
    ]
    expected = [pair for pair in scored_pairs if pair[2] >= 0.7]
    assert_same_rows(find_similar_pairs(df, 0.7, 5, max_bucket_kinds), expected)
