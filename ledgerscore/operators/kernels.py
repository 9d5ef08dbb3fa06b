"""In-memory search kernels that run within a Spark task on a bounded subset of the data."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_UNREACHABLE = np.iinfo(np.int64).max
_LEAF_SIZE = 128
_QUERY_BATCH_SIZE = 4_096


def component_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield (node, leader) from (node, neighbour) edges, with one leader per connected component."""
    if batches := list(batches):
        nodes, src, dst = _index_nodes(pa.Table.from_batches(batches))
        leaders = np.arange(len(nodes))
        while len(src):
            np.minimum.at(leaders, src, dst)
            while (leaders != leaders[leaders]).any():
                leaders = leaders[leaders]
            is_unmerged = leaders[src] != leaders[dst]
            src = leaders[src[is_unmerged]]
            dst = leaders[dst[is_unmerged]]
        yield pa.record_batch({"node": nodes, "leader": nodes.take(leaders)})


def breadth_first(edges: pa.Table) -> pa.Table:
    """Run a multi-source breadth-first search and return (node, hops, nearest).

    `edges` holds (node, neighbour, hops, nearest) in both directions. The search expands one level at
    a time. A node with a non-null `nearest` enters the frontier at the level given by its `hops`.
    """
    nodes, src, dst = _index_nodes(edges)
    degrees = np.bincount(src, minlength=len(nodes))
    neighbours = dst[np.argsort(src)]
    end_offsets = degrees.cumsum()
    sources = pc.unique(edges["nearest"]).drop_null().sort()
    # Encode each path as a single integer cost that sorts by hops, then by source.
    hop_cost = max(len(sources), 1)
    costs = np.empty(len(nodes), np.int64)
    initial_costs = pc.add(
        pc.multiply(edges["hops"].cast(pa.int64()), hop_cost),
        pc.index_in(edges["nearest"], sources),
    )
    costs[src] = initial_costs.fill_null(_UNREACHABLE).to_numpy()
    pending = np.argsort(costs)[: np.count_nonzero(costs < _UNREACHABLE)]
    frontier = pending[:0]
    pending_hops = costs[pending] // hop_cost
    while len(frontier) or len(pending):
        num_ready = pending_hops.searchsorted(
            costs[frontier[0]] // hop_cost if len(frontier) else pending_hops[0],
            "right",
        )
        frontier = np.union1d(frontier, pending[:num_ready])
        pending = pending[num_ready:]
        pending_hops = pending_hops[num_ready:]
        counts = degrees[frontier]
        reached = neighbours[
            np.repeat(end_offsets[frontier] - counts.cumsum(), counts)
            + np.arange(counts.sum())
        ]
        candidate_costs = np.repeat(costs[frontier] + hop_cost, counts)
        frontier = reached[candidate_costs < costs[reached]]
        np.minimum.at(costs, reached, candidate_costs)
    reachable = np.flatnonzero(costs < _UNREACHABLE)
    hops, nearest = np.divmod(costs[reachable], hop_cost)
    return pa.table(
        {
            "node": nodes.take(reachable),
            "hops": hops.astype(np.int32),
            "nearest": sources.take(nearest),
        }
    )


def _index_nodes(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct nodes and each edge's two endpoints as indices into that array."""
    nodes = pc.unique(edges["node"])
    return nodes, *(
        pc.index_in(edges[end], nodes).to_numpy() for end in ("node", "neighbour")
    )


class KDTreePartitioner:
    """A k-d tree that partitions space into cells with a target maximum of `box_points` points each."""

    def __init__(self, points: np.ndarray, box_points: int):
        self.cuts: dict[int, tuple[int, float, int]] = {}
        self.members: dict[int, np.ndarray] = {}
        stack = [(0, np.arange(len(points)))]
        while stack:
            cell, point_idx = stack.pop()
            if (
                len(point_idx) <= box_points
                or not np.ptp(points[point_idx], axis=0).any()
            ):
                self.members[cell] = point_idx
                continue
            deviations = points[point_idx] - np.median(points[point_idx], axis=0)
            axis = int(np.abs(deviations).sum(axis=0).argmax())
            values = points[point_idx, axis]
            split = _find_median_split(values)
            left_child = 2 * len(self.cuts) + 1
            self.cuts[cell] = (axis, split, left_child)
            stack += [
                (left_child, point_idx[values <= split]),
                (left_child + 1, point_idx[values > split]),
            ]

    def reached(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the indices of the queries inside it or closer to it than their radius."""
        stack = [(0, np.arange(len(queries)), np.zeros_like(queries))]
        while stack:
            cell, query_idx, offsets = stack.pop()
            if cell not in self.cuts:
                yield cell, query_idx
                continue
            axis, split, left_child = self.cuts[cell]
            split_offsets = queries[query_idx, axis] - split
            for child, on_this_side in (
                (left_child, split_offsets <= 0),
                (left_child + 1, split_offsets > 0),
            ):
                child_offsets = offsets.copy()
                child_offsets[~on_this_side, axis] = split_offsets[~on_this_side]
                in_range = on_this_side | (
                    np.linalg.norm(child_offsets, axis=1) < radii[query_idx]
                )
                if in_range.any():
                    stack.append((child, query_idx[in_range], child_offsets[in_range]))

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replicate each row for every cell within `radius` of its `point`, adding the cell ID as `box`."""
        for batch in batches:
            if batch.num_rows:
                radii = batch["radius"].to_numpy()
                cells, row_indices = zip(
                    *self.reached(to_matrix(batch["point"]), radii)
                )
                cell_ids = np.repeat(cells, [len(group) for group in row_indices])
                yield batch.take(np.concatenate(row_indices)).append_column(
                    "box", pa.array(cell_ids)
                )


def _find_median_split(values: np.ndarray) -> float:
    """Return a split near the median, placed between two distinct values because ties are common."""
    lower = values[(values <= np.median(values)) & (values < values.max())].max()
    upper = values[values > lower].min()
    return min((lower + upper) / 2, np.nextafter(upper, lower))


def to_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a 2D NumPy array."""
    lists = points.combine_chunks() if isinstance(points, pa.ChunkedArray) else points
    return lists.flatten().to_numpy().reshape(len(lists), -1 if len(lists) else 0)


def find_nearest_in_cell(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the `ids` and `distances` of up to `k` nearest candidates within `radius` of each query `point`."""
    distances = np.repeat(queries["radius"].to_numpy()[:, None], k, axis=1)
    neighbour_idx = np.full(distances.shape, -1)
    if queries.num_rows and candidates.num_rows:
        _search_kd_tree(
            to_matrix(queries["point"]),
            to_matrix(candidates["point"]),
            distances,
            neighbour_idx,
        )
    is_match = neighbour_idx >= 0
    offsets = pa.array(np.concatenate([[0], is_match.sum(axis=1).cumsum()]), pa.int32())
    ids = candidates["id"].combine_chunks().take(neighbour_idx[is_match])
    return pa.table(
        {
            "point": queries["point"],
            "box": queries["box"],
            "ids": pa.ListArray.from_arrays(offsets, ids),
            "distances": pa.ListArray.from_arrays(
                offsets, pa.array(distances[is_match])
            ),
        }
    )


def _search_kd_tree(
    queries: np.ndarray,
    points: np.ndarray,
    distances: np.ndarray,
    neighbour_idx: np.ndarray,
) -> None:
    tree = KDTreePartitioner(points, _LEAF_SIZE)

    def search_leaf(cell: int, query_idx: np.ndarray) -> None:
        members = tree.members[cell]
        for start in range(0, len(query_idx), _QUERY_BATCH_SIZE):
            batch_idx = query_idx[start : start + _QUERY_BATCH_SIZE]
            deltas = queries[batch_idx, None, :] - points[members]
            candidate_distances = np.hstack(
                [
                    distances[batch_idx],
                    np.sqrt(np.einsum("qpd,qpd->qp", deltas, deltas)),
                ]
            )
            candidate_idx = np.hstack(
                [neighbour_idx[batch_idx], np.tile(members, (len(batch_idx), 1))]
            )
            top_k = np.argpartition(
                candidate_distances, neighbour_idx.shape[1] - 1, axis=1
            )[:, : neighbour_idx.shape[1]]
            distances[batch_idx] = np.take_along_axis(
                candidate_distances, top_k, axis=1
            )
            neighbour_idx[batch_idx] = np.take_along_axis(candidate_idx, top_k, axis=1)

    query_cells = np.empty(len(queries), int)
    for cell, query_idx in tree.reached(queries, np.zeros(len(queries))):
        query_cells[query_idx] = cell
        search_leaf(cell, query_idx)
    # The last column is a view of each query's current k-th distance, so the radius shrinks during the search.
    for cell, query_idx in tree.reached(queries, distances[:, -1]):
        search_leaf(cell, query_idx[query_cells[query_idx] != cell])
