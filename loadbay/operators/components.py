"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter.
Every step is an aggregation or a lookup join, so high-degree nodes do not overload a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, greatest, least, when

from loadbay.operators.joins import join_lookup
from loadbay.operators.snapshots import materialize, create_snapshot
from loadbay.runtime import register_module_by_value

register_module_by_value(__name__)

# Number of edges a task buffers in memory before merging them locally.
EDGES_PER_MERGE = 1_000_000


def connected_components(df: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each connected ``node`` and the minimum node of its ``component``."""
    edges = _normalize_edges(df)
    while True:
        edges = materialize(edges.mapInArrow(_merge_partition_edges, edges.schema))
        symmetric_edges = edges.select("node", "parent").union(
            edges.select("parent", "node")
        )
        is_child = col("parent") < col("node")
        min_neighbours = create_snapshot(
            symmetric_edges.groupBy("node").agg(
                least("node", F.min("parent")).alias("lowest"),
                (bool_or(is_child) & (F.min("parent") != F.max("parent"))).alias(
                    "unsettled"
                ),
            ),
            n_unsettled=count_if("unsettled"),
        )
        if not min_neighbours.figures["n_unsettled"]:
            return min_neighbours.rows.select("node", col("lowest").alias("component"))

        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        large_star = join_lookup(edges.toDF("child", "node"), min_neighbours, ["node"])
        edges = materialize(_normalize_edges(large_star.select("child", "lowest")))
        # Small-star: connect each node and its smaller neighbours to its minimum neighbour.
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        small_star = join_lookup(edges, min_parents, ["node"])
        source_node = when(col("parent") == col("lowest"), col("node")).otherwise(
            col("parent")
        )
        edges = _normalize_edges(
            small_star.select(source_node.alias("moved"), "lowest")
        )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from a ``node`` to a smaller ``parent``, and deduplicate."""
    return (
        edges.toDF("a", "b")
        .where("a != b")
        .select(greatest("a", "b").alias("node"), least("a", "b").alias("parent"))
        .distinct()
    )


def _merge_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's edges by linking each node directly to the minimum node of its local component."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= EDGES_PER_MERGE:
            yield from _compress_paths(pa.Table.from_batches(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield from _compress_paths(pa.Table.from_batches(buffer))


def _compress_paths(edges: pa.Table) -> list[pa.RecordBatch]:
    nodes = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
    ).sort()
    src, dst = (
        pc.index_in(edges[endpoint], nodes).to_numpy()
        for endpoint in ("node", "parent")
    )
    root = np.arange(len(nodes))
    while (roots_differ := root[src] != root[dst]).any():
        a = root[src[roots_differ]]
        b = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    children = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.table(
        [nodes.take(children), nodes.take(root[children])], edges.schema.names
    ).to_batches()
