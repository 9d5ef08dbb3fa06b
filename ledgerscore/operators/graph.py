"""Algorithms on an undirected graph, given as distinct (node, neighbour) rows in both directions.

Every step of an iteration is written to the shared scratch folder, so plans stay short and a lost
executor costs only the current step.
"""

import math
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ledgerscore.operators.kernels import breadth_first, component_leaders
from ledgerscore.operators.skew import (
    PARTS,
    HotKeys,
    salted_join,
    get_shuffle_partitions,
)
from ledgerscore.sources.scratch import materialize, materialize_with_metric

# A part of a graph with at most this many edges is searched within one task.
MAX_LOCAL_EDGES = 500_000

_OTHER_END = {"node": "neighbour", "neighbour": "node"}
_BLEND_STEPS_PER_WRITE = 7
_MAX_BLEND_WRITES = 100


def build_undirected_edges(pairs: DataFrame) -> DataFrame:
    """The edges for a two-column table of pairs, without loops or repeats."""
    a, b = map(col, pairs.columns)
    ends = [struct(x.alias("node"), y.alias("neighbour")) for x, y in ((a, b), (b, a))]
    return pairs.filter(a != b).select(inline(array(*ends))).distinct()


def compute_degrees(edges: DataFrame) -> DataFrame:
    """One (node, degree) per node."""
    return edges.groupBy("node").agg(count("*").alias("degree"))


def remove_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """The edges that touch no `node` of the given table."""
    hubs = HotKeys.find(edges, ["node"])
    for end in _OTHER_END:
        edges = _join_on_endpoint(end, edges, nodes.select("node"), hubs, "left_anti")
    return materialize(edges.select("node", "neighbour"))


def _join_on_endpoint(
    end: str, edges: DataFrame, nodes: DataFrame, hubs: HotKeys, how: str = "inner"
) -> DataFrame:
    lookup = nodes.withColumnRenamed("node", end)
    return salted_join(
        edges, lookup, [end], _OTHER_END[end], how, replace(hubs, keys=[end])
    )


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Each node's `component`, named by its least node, with that one's `size` and `edge_count`.

    Randomised contraction (Boegeholz, Brand and Todor, 2020): every node merges into the neighbour
    with the least hash. The graph shrinks by a constant factor per step, so even a long chain takes
    a logarithmic number of steps, and all steps together cost a small multiple of the first. Once a
    step leaves no more than `max_local_edges`, a single task finishes that remainder.
    """
    steps, edges_left = [], math.inf
    while edges_left > max_local_edges:
        steps.append(_select_leaders(edges, seed=len(steps)))
        edges, edges_left = materialize_with_metric(
            _contract_edges(edges, *steps[-1]), count("*")
        )
    node_type = edges.schema["node"].dataType.simpleString()
    remainder = edges.coalesce(1).mapInArrow(
        component_leaders, f"node {node_type}, leader {node_type}"
    )
    labelled = materialize(reduce(_propagate_leaders, reversed(steps), remainder))
    components = labelled.groupBy("leader").agg(
        F.min("node").alias("component"),
        count("*").alias("size"),
        F.sum("degree").alias("edge_count"),
    )
    return salted_join(labelled, components, ["leader"], spread_by="node").drop(
        "leader", "degree"
    )


def _select_leaders(edges: DataFrame, seed: int) -> tuple[DataFrame, HotKeys]:
    """Each node's `leader` and `degree`, and the nodes with too many edges for one task."""

    def priority(node: str) -> Column:
        return xxhash64(lit(f"step {seed}"), node)

    best = edges.groupBy("node").agg(
        min_by("neighbour", priority("neighbour")).alias("best"),
        count("*").alias("degree"),
    )
    leader = when(priority("best") < priority("node"), col("best")).otherwise(
        col("node")
    )
    merge, most = materialize_with_metric(
        best.select("node", leader.alias("leader"), "degree"), F.max("degree")
    )
    return merge, HotKeys.among_counts(merge, ["node"], "degree", most)


def _contract_edges(edges: DataFrame, merge: DataFrame, hubs: HotKeys) -> DataFrame:
    for end in _OTHER_END:
        edges = _join_on_endpoint(end, edges, merge.select("node", "leader"), hubs)
        edges = edges.drop(end).withColumnRenamed("leader", end)
    return edges.filter(col("node") != col("neighbour")).distinct()


def _propagate_leaders(later: DataFrame, step: tuple[DataFrame, HotKeys]) -> DataFrame:
    # Only a hub can be the leader of many nodes.
    merge, hubs = step
    onward = later.select(col("node").alias("leader"), col("leader").alias("final"))
    followed = salted_join(
        merge, onward, ["leader"], "node", "left", replace(hubs, keys=["leader"])
    )
    return followed.select(
        "node", coalesce("final", "leader").alias("leader"), "degree"
    )


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """(node, hops, nearest) for every `node` of `sources`, and every node that reaches one.

    Ties go to the least source. A step per hop would drag on in long thin parts of a graph. So the
    graph is cut into regions that are searched within tasks, and only going from one region into
    another takes a step. A small component is a single region.
    """
    starts = sources.select("node", lit(0).alias("hops"), col("node").alias("nearest"))
    hubs = HotKeys.find(edges, ["node"])
    is_small = col("edge_count") <= max_local_edges
    components = connected_components(edges).select(
        "node", xxhash64("component").alias("region"), "edge_count"
    )
    sizes = array(count_if(is_small), count_if(~is_small))
    located, (small_edges, large_edges) = materialize_with_metric(
        _join_on_endpoint("node", edges, components, hubs), sizes
    )
    found = _search_within_regions(located.filter(is_small), small_edges, starts, hubs)
    if large_edges:
        large = located.filter(~is_small).select(*_OTHER_END)
        found = found.union(
            _search_across_regions(
                large, partition_graph(large, max_local_edges), starts, hubs
            )
        )
    return starts.union(found.filter(col("hops") > 0))


def partition_graph(edges: DataFrame, max_edges: int) -> DataFrame:
    """(node, region), where a region is one node, or nearby ones whose degrees sum to at most `max_edges`.

    The graph is contracted as for `connected_components`, but nodes that would merge into too large a
    one drop out as they are.
    """
    merges = [
        materialize(
            compute_degrees(edges).withColumns(
                {"leader": xxhash64("node"), "weight": col("degree")}
            )
        )
    ]
    edges = edges.select(*(xxhash64(end).alias(end) for end in _OTHER_END))
    edges_left = math.inf
    fits = col("weight") <= max_edges
    # A merged node gets a new name, as its leader may be one that drops out.
    leader = when(fits, xxhash64("leader")).otherwise(col("node"))
    while edges_left:
        weights = merges[-1].select(col("leader").alias("node"), "weight").distinct()
        proposed, hubs = _select_leaders(edges, seed=len(merges))
        totals = (
            proposed.join(weights, "node")
            .groupBy("leader")
            .agg(F.sum("weight").alias("weight"))
        )
        weighed = salted_join(
            proposed, totals, ["leader"], "node", hot=replace(hubs, keys=["leader"])
        )
        merges.append(materialize(weighed.withColumn("leader", leader)))
        edges, edges_left = materialize_with_metric(
            _contract_edges(edges, merges[-1].filter(fits), hubs), count("*")
        )
    earlier_steps = [(merge, HotKeys(["leader"], {})) for merge in merges[:-1]]
    final = reduce(_propagate_leaders, reversed(earlier_steps), merges[-1])
    return materialize(final.select("node", col("leader").alias("region")))


def _search_within_regions(
    edges: DataFrame, edge_count: int, starts: DataFrame, hubs: HotKeys
) -> DataFrame:
    batches = max(
        get_shuffle_partitions(edges.sparkSession), edge_count // MAX_LOCAL_EDGES
    )
    batch = pmod("region", batches).alias("batch")
    node_type = edges.schema["node"].dataType.simpleString()
    grouped = _join_on_endpoint(
        "node", edges.select(*_OTHER_END, batch), starts, hubs, "left"
    ).groupBy("batch")
    return grouped.applyInArrow(
        breadth_first, f"node {node_type}, hops int, nearest {node_type}"
    )


def _search_across_regions(
    edges: DataFrame, placed: DataFrame, starts: DataFrame, hubs: HotKeys
) -> DataFrame:
    """Search the regions that got a better route and offer the results across their borders, until none does."""
    for end, name in zip(_OTHER_END, ("region", "region_beyond")):
        edges = _join_on_endpoint(
            end, edges, placed.withColumnRenamed("region", name), hubs
        )
    edges, edge_count = materialize_with_metric(edges, count("*"))
    is_inner = col("region") == col("region_beyond")
    routes = starts.join(placed, "node", "left_semi").withColumn("is_new", lit(True))
    improved = math.inf
    while improved:
        new = routes.filter("is_new").drop("is_new")
        touched = placed.join(new, "node", "left_semi").select("region").distinct()
        inner = edges.filter(is_inner).join(touched, "region", "left_semi")
        within = materialize(
            _search_within_regions(inner, edge_count, new, hubs).union(new)
        )
        crossing = _join_on_endpoint("node", edges.filter(~is_inner), within, hubs)
        offers = crossing.select("neighbour", col("hops") + 1, "nearest", lit(True))
        known = routes.drop("is_new").union(within).withColumn("is_new", lit(False))
        best = (
            known.union(offers)
            .groupBy("node")
            .agg(F.min(struct("hops", "nearest", "is_new")).alias("best"))
        )
        routes, improved = materialize_with_metric(
            best.select("node", "best.*"), count_if("is_new")
        )
    return routes.drop("is_new")


def blend_with_neighbours(
    edges: DataFrame, values: DataFrame, own_share: float, tolerance: float
) -> DataFrame:
    """Solve blended = own_share * value + (1 - own_share) * the mean blended of the neighbours.

    `values` holds (node, value) for every node. The result, (node, degree, blended), is within
    `tolerance` of the solution. Each step overshoots by a fixed factor (second-order Richardson
    iteration), which about halves the number of shuffles.
    """
    their_share = 1 - own_share
    overshoot = 2 / (1 + math.sqrt(1 - their_share**2))
    blended = own_share * col("value") + their_share * col("neighbours_mean")
    advanced = {
        "blended": blended,
        "guess": overshoot * blended + (1 - overshoot) * col("last_guess"),
        "last_guess": col("guess"),
    }
    error_bound = (
        F.max(F.abs(col("blended") - col("last_guess"))) * their_share / own_share
    )
    state, routes = _build_salted_edges(edges, values)
    for _ in range(_MAX_BLEND_WRITES):
        for _ in range(_BLEND_STEPS_PER_WRITE):
            state = _aggregate_neighbour_mean(state, routes).withColumns(advanced)
        state = materialize(state)
        if (state.agg(error_bound).first()[0] or 0) <= tolerance:
            return compute_degrees(edges).join(state.select("node", "blended"), "node")
    raise RuntimeError(f"blending did not come within {tolerance} of its solution")


def _build_salted_edges(
    edges: DataFrame, values: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The starting state, and the edges, with a hub's spread over salts and a loop at every node."""
    hot = HotKeys.find(edges, ["node"])
    nodes = materialize(
        hot.with_parts(values.join(compute_degrees(edges), "node", "left_semi"))
    )
    salt = pmod(xxhash64("neighbour"), col(PARTS)).alias("salt")
    spread = hot.with_parts(edges).select(
        "node", "neighbour", salt, lit(False).alias("is_loop")
    )
    loops = nodes.select("node", "node", lit(0), lit(True))
    state = nodes.withColumns(
        dict.fromkeys(["guess", "last_guess"], col("value").cast("double"))
    )
    return state, materialize(spread.union(loops))


def _aggregate_neighbour_mean(state: DataFrame, routes: DataFrame) -> DataFrame:
    # A node's own state travels by its loop. Joining it back would double the plan at every step.
    is_loop = col("is_loop")
    own = (PARTS, "value", "guess", "last_guess")
    salt = explode(sequence(lit(0), col(PARTS) - 1)).alias("salt")
    sent = state.select("*", salt).join(routes, ["node", "salt"])
    return sent.groupBy(col("neighbour").alias("node")).agg(
        *(F.max(when(is_loop, col(name))).alias(name) for name in own),
        avg(when(~is_loop, col("guess"))).alias("neighbours_mean"),
    )
