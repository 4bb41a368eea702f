"""Connected components of a distributed graph by iterative contraction.

Each task replaces its edges with one star per local component. A node that belongs to several stars connects them,
and those edges form the next, much smaller graph. Star roots are chosen in hash order, so even a long chain of
ascending node IDs shrinks by a constant factor in each iteration.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilake.llm.batches import gathered
from vigilake.llm.joins import salted_lookup
from vigilake.sources.workspace import materialize

EDGE_BATCH_BYTES = 2**24


def _mix64(nodes: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers bijectively using the SplitMix64 multipliers."""
    mixed = nodes.view(np.uint64)
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        mixed = (mixed ^ (mixed >> 30)) * np.uint64(multiplier)
    return mixed.view(np.int64)


def find_local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes and their component roots, considering only the given edges."""
    endpoints = np.concatenate((left, right))
    _, first_indices, inverse = np.unique(
        _mix64(endpoints), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    parent = np.arange(len(first_indices))
    edges = inverse.reshape(2, len(left))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[parent]


def _iter_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for edges in gathered(batches, EDGE_BATCH_BYTES):
        nodes, roots = find_local_components(
            edges["left"].to_numpy(), edges["right"].to_numpy()
        )
        yield pa.record_batch(
            {"node": nodes, "centre": roots, "priority": _mix64(roots)}
        )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Return each node with its local roots (at most one per batch), using the lowest-hashing root as `label`."""
    memberships = (
        edges.mapInArrow(
            _iter_local_components, "node long, centre long, priority long"
        )
        .repartition("node")
        .distinct()
    )
    label = F.min_by("centre", "priority").over(Window.partitionBy("node"))
    return materialize(memberships.select("node", "centre", label.alias("label")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its component's representative as `label`. `left` and `right` must be non-null longs."""
    memberships = _contract_edges(edges.select("left", "right"))
    labels = memberships.filter("centre = label").select("node", "label")
    contracted_edges = (
        memberships.filter("centre != label")
        .select("centre", "label")
        .toDF("left", "right")
    )
    if contracted_edges.isEmpty():
        return labels
    label_mapping = connected_components(contracted_edges).toDF("label", "merged")
    relabelled = salted_lookup(labels, label_mapping, "label", spread_by="node")
    return relabelled.select("node", F.coalesce("merged", "label").alias("label"))
