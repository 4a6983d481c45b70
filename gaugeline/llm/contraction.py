"""Find connected components of documents, first contracting each task's local edges to stars.

This is the filtering technique of Lattanzi et al., "Filtering: A Method for Solving Graph Problems
in MapReduce" (2011). It shortens the paths that the global iterations then have to traverse.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugeline.llm.batches import to_byte_buffer
from gaugeline.skew.components import find_connected_components

MAX_EDGES_PER_BATCH = 100_000


def find_component_roots(
    edges: DataFrame, max_edges_per_batch: int = MAX_EDGES_PER_BATCH
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    The staged ``edges`` also have ``node`` and ``root`` columns, each a struct of ``id`` and
    ``digest``. A task buffers about ``max_edges_per_batch`` edges in memory; this limit does not
    affect the result.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            buffered.append(batch)
            if sum(map(len, buffered)) >= max_edges_per_batch:
                yield _contract_to_stars(buffered)
                buffered = []
        if buffered:
            yield _contract_to_stars(buffered)

    endpoints = edges.select("node", "root")
    coalesced = endpoints.coalesce(
        max(math.ceil(endpoints.count() / max_edges_per_batch), 1)
    )
    return find_connected_components(
        coalesced.mapInArrow(contract_partition, endpoints.schema)
    )


def _contract_to_stars(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        [batch[column] for column in ("node", "root") for batch in edge_batches]
    )
    digests = (
        to_byte_buffer(endpoints.field("digest"))[0]
        .view(">u8")
        .reshape(len(endpoints), -1)
    )
    keys = np.rec.fromarrays([endpoints.field("id").to_numpy(), *digests.T])
    _, first_indices, node_ids = np.unique(keys, return_index=True, return_inverse=True)

    edges = node_ids.reshape(2, -1)
    roots = np.arange(len(first_indices))
    while (edges[0] != edges[1]).any():
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    return pa.record_batch(
        {
            "node": endpoints.take(first_indices),
            "root": endpoints.take(first_indices[roots]),
        }
    )
