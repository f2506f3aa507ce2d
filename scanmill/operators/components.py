"""Connected components of a graph that is given as a table of edges."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanmill.operators.block_math import merge_labels
from scanmill.operators.skew import skew_join
from scanmill.workspace import LoopState

EDGES_PER_BATCH = 1_000_000


def connected_components(
    edges: DataFrame, batch_size: int = EDGES_PER_BATCH
) -> DataFrame:
    """Given edges (``node``, ``other``), map each ``node`` to the lowest node of its ``component``, where they differ.

    Alternates the small-star and large-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), whose number of passes grows with the logarithm of the graph's size rather than with its diameter. In the
    small-star step each task contracts its whole partition, ``batch_size`` edges at a time, which saves passes.
    """
    state = LoopState()
    # Edges often come from a Python UDF. Contracting them in the same task would need a second worker per core.
    edges = _contract_edges(state.advance(edges.select("node", "other")), batch_size)
    while True:
        edges = state.advance(
            _contract_edges(
                edges.repartition("node").sortWithinPartitions("node"), batch_size
            )
        )
        if _is_star_forest(edges):
            return edges.withColumnRenamed("other", "component")
        edges = _large_star(edges)


def _contract_edges(edges: DataFrame, batch_size: int) -> DataFrame:
    """Replace each batch of edges with edges from every node to the lowest node reachable within that batch."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= batch_size:
                yield _build_star_edges(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _build_star_edges(pa.Table.from_batches(buffer))

    return edges.mapInArrow(contract_partition, "node bigint, other bigint")


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        [edges["node"].to_numpy(), edges["other"].to_numpy()], return_inverse=True
    )
    roots = nodes[merge_labels(np.arange(len(nodes)), *endpoints.reshape(2, -1))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "other": roots[nodes != roots]}
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with that endpoint's lowest neighbour."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("other").alias("lowest"))
        .withColumnRenamed("node", "other")
    )
    return skew_join(edges, min_neighbours, ["other"], "left").select(
        "node", F.coalesce("lowest", "other").alias("other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has no other neighbour."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "other")).alias("side", "end")
    )
    return (
        endpoints.groupBy("end")
        .agg(((F.min("side") == 0) & (F.count("*") > 1)).alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
