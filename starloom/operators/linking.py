"""The executor-side step of ``connected_components``: union-find over the edges in one partition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# A task processes edges in chunks of about this size to bound its memory use.
LINKS_PER_CHUNK = 1_000_000


def local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per chunk of edges, mapping each ``node`` to the ``root`` of its local component."""
    chunk, edge_count = [], 0
    for batch in batches:
        chunk.append(batch)
        edge_count += batch.num_rows
        if edge_count >= LINKS_PER_CHUNK:
            yield _find_component_roots(pa.Table.from_batches(chunk))
            chunk, edge_count = [], 0
    if edge_count:
        yield _find_component_roots(pa.Table.from_batches(chunk))


def _find_component_roots(links: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node in its component. ``links`` holds two endpoints, then their ranks."""
    endpoints = pa.concat_arrays(
        [*links[0].chunks, *links[1].chunks]
    ).dictionary_encode()
    ranks = np.empty(len(endpoints.dictionary), dtype=np.int64)
    ranks[endpoints.indices.to_numpy()] = np.concatenate(
        [links[2].to_numpy(), links[3].to_numpy()]
    )
    rank_order = np.argsort(ranks, kind="stable")
    left, right = np.split(np.argsort(rank_order)[endpoints.indices.to_numpy()], 2)
    parent = np.arange(len(rank_order))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        left, right = parent[left], parent[right]
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch([nodes, nodes.take(parent)], names=["node", "root"])
