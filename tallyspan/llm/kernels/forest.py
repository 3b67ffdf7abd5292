"""In-memory connected components over a bounded number of edges."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

LINKS_SCHEMA = "node long, root long"


def build_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest with one edge from each non-root node to the minimum id in its component."""
    ids, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    parent, (src, dst) = np.arange(len(ids)), endpoints.reshape(2, -1)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        src, dst = parent[src], parent[dst]
    is_non_root = parent != np.arange(len(ids))
    return ids[is_non_root], ids[parent[is_non_root]]


def contract(
    batches: Iterable[pa.RecordBatch], max_links: int
) -> Iterator[pa.RecordBatch]:
    """Buffer about ``max_links`` rows of ``LINKS_SCHEMA`` at a time and contract them with ``build_star_edges``."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered > max_links:
            yield _contract_edges(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield _contract_edges(buffer)


def _contract_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    return pa.record_batch(
        list(build_star_edges(edges["node"].to_numpy(), edges["root"].to_numpy())),
        names=["node", "root"],
    )
