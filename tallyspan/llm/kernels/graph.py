"""Build and search a robust-pruned proximity graph on one bounded shard of vectors.

See Subramanya et al., "DiskANN: fast accurate billion-point nearest neighbor search on a single node", 2019.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from tallyspan.llm.kernels.clusters import iter_batches_by_width, normalize_rows
from tallyspan.llm.kernels.forest import build_star_edges
from tallyspan.llm.kernels.texts import lengths_to_offsets

# An edge stores the low bits of its target's ID. Collisions within a shard are rare and at worst misdirect an edge.
VERTEX_ID_BITS = 31
VERTEX_ID_MASK = (1 << VERTEX_ID_BITS) - 1

# The high bits flag which of the source's clusters also contain the target. Clusters beyond this limit share bits.
CLUSTER_BITS = 32

EDGES_SCHEMA = "vertex long, edges array<long>, may_link boolean"
SEARCH_RESULTS_SCHEMA = "vertex long, id long, n_found long, root long"
PROBE_COUNTS_SCHEMA = "probe long, n_close long"

# Number of queries searched in one vectorized batch.
_QUERY_BATCH_SIZE = 128

# Penalty for a candidate that is closer to a selected neighbour than to the source. Exceeds any cosine distance.
_PRUNED_DISTANCE = np.float32(4)


def robust_prune(unit_vectors: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Return the adjacency matrix of a graph with up to ``degree`` out-neighbours per vertex.

    Each vertex repeatedly selects its nearest candidate and prunes those that are ``alpha`` times closer to that
    neighbour than to the vertex. Candidates that are closer by a smaller factor are deprioritized, so edges leaving
    a dense region are selected before the degree limit is reached.
    """
    distances = np.maximum(1 - unit_vectors @ unit_vectors.T, 0).astype(np.float32)
    prune_thresholds = distances / np.float32(alpha**2)
    priority = distances.copy()
    rows = np.arange(len(unit_vectors))
    priority[rows, rows] = np.inf
    is_edge, is_occluded, is_pruned = (
        np.zeros(distances.shape, bool) for _ in range(3)
    )
    is_pruned[rows, rows] = True
    for _ in range(min(degree, len(unit_vectors) - 1)):
        selected = priority.argmin(axis=1)
        is_edge[rows, selected] |= ~is_pruned[rows, selected]
        neighbour_distances = distances[selected]
        is_occluded |= neighbour_distances < distances
        is_pruned |= neighbour_distances <= prune_thresholds
        is_pruned[rows, selected] = True
        priority = distances + _PRUNED_DISTANCE * (
            is_occluded.view(np.uint8) + 2 * is_pruned.view(np.uint8)
        )
    return is_edge


def build_shard(
    shard: pa.Table, degree: int, alpha: float, threshold: float
) -> pa.Table:
    """Build a shard's graph from its quantized vectors and return ``EDGES_SCHEMA`` rows."""
    vertices = shard["vertex"].to_numpy()
    codes = shard["code"].combine_chunks()
    is_edge = robust_prune(normalize_rows(codes), degree, alpha)
    sources, targets = is_edge.nonzero()
    packed = (vertices[targets] & VERTEX_ID_MASK) | (
        _shared_cluster_bitmask(shard, sources, targets) << VERTEX_ID_BITS
    )
    edges = pa.ListArray.from_arrays(
        lengths_to_offsets(is_edge.sum(axis=1)).astype(np.int32), packed
    )
    return pa.table(
        {"vertex": vertices, "edges": edges, "may_link": may_link(codes, threshold)}
    )


def may_link(codes: pa.ListArray, threshold: float) -> np.ndarray:
    """Flag vectors that may match another at ``threshold``, allowing a quantization error of 0.5 per component."""
    matrix = codes.flatten().to_numpy().astype(np.float64).reshape(len(codes), -1)
    norms = np.linalg.norm(matrix, axis=1)
    angle_errors = np.arcsin(np.minimum(0.5 * np.sqrt(matrix.shape[1]) / norms, 1))
    unit_vectors = matrix / norms[:, None]
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -np.inf)
    return cosines.max(axis=1) >= np.cos(
        np.minimum(np.arccos(threshold) + angle_errors + angle_errors.max(), np.pi)
    )


class ProximityGraph:
    """The subgraph induced by a set of vertices, built from their merged adjacency lists.

    A vertex with only a quantized code can be traversed, but is too far from all others to produce a match.
    """

    def __init__(self, rows: pa.Table):
        self.units = normalize_rows(
            pc.coalesce(rows["v"], rows["code"].cast(rows["v"].type)).combine_chunks()
        )
        self._coarse = self.units.astype(np.float32)
        vertices = rows["vertex"].to_numpy() & VERTEX_ID_MASK
        neighbours = rows["neighbours"].combine_chunks()
        order = np.argsort(vertices)
        target_ids = neighbours.flatten().to_numpy()
        targets = order[
            np.searchsorted(vertices, target_ids, sorter=order) % len(order)
        ]
        in_graph = vertices[targets] == target_ids
        sources = neighbours.value_parent_indices().to_numpy()[in_graph]
        targets = targets[in_graph]

        degrees = np.bincount(sources, minlength=len(order))
        self._onward = np.repeat(
            np.arange(len(order))[:, None], max(degrees.max(), 1), axis=1
        )
        self._onward[
            sources, np.arange(len(sources)) - lengths_to_offsets(degrees)[sources]
        ] = targets
        is_edge = np.eye(len(order), dtype=bool)
        is_edge[sources, targets] = is_edge[targets, sources] = True
        self._around = np.packbits(is_edge, axis=1)

    def medoid(self, members: np.ndarray) -> int:
        """Return the member with the highest total cosine similarity to ``members``."""
        return members[(self.units[members] @ self.units[members].sum(axis=0)).argmax()]

    def greedy_search(
        self, queries: np.ndarray, start: int, beam_width: int
    ) -> np.ndarray:
        """Return each query vertex's approximate nearest neighbours, using beam search from ``start``."""
        beam = np.full((len(queries), beam_width), start)
        scores = np.full(beam.shape, -np.inf, np.float32)
        scores[:, 0] = self._coarse[queries] @ self._coarse[start]
        is_open = np.isfinite(scores)
        is_visited = np.zeros((len(queries), len(self.units)), bool)
        is_visited[:, start] = True
        while len(active := np.flatnonzero(is_open.any(axis=1))):
            best_open = is_open[active].argmax(axis=1)
            is_open[active, best_open] = False
            neighbours = self._onward[beam[active, best_open]]
            is_new = ~is_visited[active[:, None], neighbours]
            is_visited[active[:, None], neighbours] = True
            new_scores = np.where(
                is_new,
                (self._coarse[neighbours] @ self._coarse[queries[active], :, None])[
                    ..., 0
                ],
                -np.inf,
            )
            top_k = np.argsort(-np.hstack([scores[active], new_scores]), axis=1)[
                :, :beam_width
            ]
            for current, new in (
                (beam, neighbours),
                (scores, new_scores),
                (is_open, is_new),
            ):
                current[active] = np.take_along_axis(
                    np.hstack([current[active], new]), top_k, axis=1
                )
        return beam

    def expand_range(
        self, queries: np.ndarray, seeds: np.ndarray, threshold: float, reach: float
    ) -> np.ndarray:
        """Return a match mask per query, expanding from ``seeds`` while cosine similarity is at least ``reach``."""
        is_visited, is_match = (
            np.zeros((len(queries), len(self.units)), bool) for _ in range(2)
        )
        query_indices = np.repeat(np.arange(len(queries)), seeds.shape[1])
        frontier = seeds.ravel()
        while len(query_indices):
            active, starts = np.unique(query_indices, return_index=True)
            is_neighbour = np.unpackbits(
                np.bitwise_or.reduceat(self._around[frontier], starts),
                axis=1,
                count=len(self.units),
            )
            is_new = is_neighbour.view(bool) & ~is_visited[active]
            is_visited[active] |= is_new
            candidates = np.flatnonzero(is_new.any(axis=0))
            cosines = self.units[queries[active]] @ self.units[candidates].T
            rows, columns = np.nonzero(is_new[:, candidates] & (cosines >= reach))
            query_indices = active[rows]
            frontier = candidates[columns]
            is_match[query_indices, frontier] = cosines[rows, columns] >= threshold
        return is_match


def search_tile(
    tile: pa.Table, threshold: float, reach: float, beam_width: int
) -> pa.Table:
    """Search within one shard of a cluster, or between two, and return ``SEARCH_RESULTS_SCHEMA`` rows.

    Each row has a vertex's weighted match count and its connected component root. A pair that shares several
    clusters is counted only in the one with the lowest ID.
    """
    graph = ProximityGraph(tile)
    parts = tile["part"].to_numpy()
    earlier_membership = _earlier_cluster_membership(tile)
    # Pairs that share an earlier cluster are not counted here, so members of the largest one need not be queried.
    is_query = ~earlier_membership[:, earlier_membership.sum(axis=0).argmax()]
    is_match = np.zeros((len(tile), len(tile)), bool)
    is_single_shard = parts.min() == parts.max()
    for part in np.unique(parts):
        start = graph.medoid(np.flatnonzero(parts == part))
        query_indices = np.flatnonzero(is_query & (is_single_shard | (parts != part)))
        for offset in range(0, len(query_indices), _QUERY_BATCH_SIZE):
            queries = query_indices[offset : offset + _QUERY_BATCH_SIZE]
            seeds = np.column_stack(
                [graph.greedy_search(queries, start, beam_width), queries]
            )
            is_match[queries] |= graph.expand_range(queries, seeds, threshold, reach)

    is_match |= is_match.T
    np.fill_diagonal(is_match, False)
    matched = np.flatnonzero(is_match.any(axis=1))
    membership = earlier_membership[matched].astype(np.float32)
    belongs_to_tile = (membership @ membership.T == 0) & (
        is_single_shard | (parts[matched, None] != parts[matched])
    )
    is_tile_match = is_match[np.ix_(matched, matched)] & belongs_to_tile
    return _build_search_results(
        tile.select(["vertex", "id", "weight"]).take(matched), is_tile_match
    )


def _get_cluster_matrix(vertices: pa.Table) -> np.ndarray:
    return (
        vertices["clusters"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(vertices), -1)
    )


def _shared_cluster_bitmask(
    shard: pa.Table, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return a bitmask per edge marking the source's clusters that also contain the target."""
    cluster_ids, columns = np.unique(_get_cluster_matrix(shard), return_inverse=True)
    is_member = np.zeros((len(shard), len(cluster_ids)), bool)
    is_member[np.arange(len(shard))[:, None], columns] = True
    bits = 1 << (np.arange(columns.shape[1]) % CLUSTER_BITS)
    return np.bitwise_or.reduce(
        is_member[targets[:, None], columns[sources]] * bits, axis=1
    )


def _earlier_cluster_membership(tile: pa.Table) -> np.ndarray:
    """Return the membership matrix for clusters with a lower ID than the tile's. The last column is all false."""
    tile_cluster = tile["cluster"][0].as_py()
    clusters = _get_cluster_matrix(tile)
    cluster_ids, columns = np.unique(
        np.minimum(clusters, tile_cluster), return_inverse=True
    )
    is_member = np.zeros((len(tile), len(cluster_ids)), bool)
    is_member[np.arange(len(tile))[:, None], columns] = clusters < tile_cluster
    return is_member


def _build_search_results(vertices: pa.Table, is_match: np.ndarray) -> pa.Table:
    ids = vertices["id"].to_numpy()
    weights = vertices["weight"].to_numpy()
    n_found = np.zeros(len(ids), np.int64)
    nodes = np.arange(0)
    roots = np.arange(0)
    for offset in range(0, len(ids), _QUERY_BATCH_SIZE):
        n_found[offset : offset + _QUERY_BATCH_SIZE] = (
            is_match[offset : offset + _QUERY_BATCH_SIZE] @ weights
        )
        rows, columns = np.nonzero(
            is_match[offset : offset + _QUERY_BATCH_SIZE, offset:]
        )
        nodes, roots = build_star_edges(
            np.append(nodes, rows + offset), np.append(roots, columns + offset)
        )
    root_ids = ids.copy()
    root_ids[nodes] = ids[roots]
    return pa.table(
        {"vertex": vertices["vertex"], "id": ids, "n_found": n_found, "root": root_ids}
    ).filter(n_found > 0)


def audit_probes(
    batches: Iterable[pa.RecordBatch], probes: Broadcast, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Count a partition's rows within ``threshold`` of each probe by brute force, as ``PROBE_COUNTS_SCHEMA`` rows."""
    probe_groups = list(iter_batches_by_width(probes.value))
    n_close = np.zeros(len(probes.value), np.int64)
    for batch in batches:
        weights = batch["weight"].to_numpy()
        for rows, unit_vectors in iter_batches_by_width(batch["v"]):
            for probe_indices, probe_vectors in probe_groups:
                if probe_vectors.shape[1] == unit_vectors.shape[1]:
                    n_close[probe_indices] += (
                        probe_vectors @ unit_vectors.T >= threshold
                    ) @ weights[rows]
    yield pa.record_batch(
        {"probe": np.flatnonzero(n_close), "n_close": n_close[n_close > 0]}
    )
