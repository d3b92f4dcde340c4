"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The
edge count never increases, and the number of iterations for a chain of n nodes grows with log n.
Before the first iteration, each task contracts the components within its own partition.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from tillhouse.operators.joins import join_back
from tillhouse.sources.scratch import materialize

Join = Callable[[DataFrame, DataFrame, list[str]], DataFrame]


def connected_components(edges: DataFrame, join: Join = join_back) -> DataFrame:
    """Return (node, component) rows for a two-column DataFrame of undirected edges.

    A component's ID is its smallest node, which is itself omitted from the output rows.
    `join` joins a table with one row per node to the edges, and must handle skew from high-degree nodes.
    """
    edges = edges.toDF("node", "other").filter(col("node") != col("other"))
    edges = _canonicalize_edges(_contract_local_components(edges.hint("rebalance")))
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges, join), join)
    return edges.withColumnRenamed("other", "component")


def _contract_local_components(edges: DataFrame) -> DataFrame:
    """Replace each partition's edges with an edge from every node to the smallest node in its local component."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        endpoints = pa.concat_arrays(
            [batch[column] for column in ("node", "other") for batch in batches]
        )
        nodes = endpoints.unique().sort()
        edge_index = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[edge_index[0]] != root[edge_index[1]]).any():
            np.minimum.at(
                root, root[edge_index].max(axis=0), root[edge_index].min(axis=0)
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "other": nodes.take(root)})

    return edges.mapInArrow(contract_partition, edges.schema.toNullable())


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicates. Edges must already point from the larger `node` to the smaller `other`."""
    return materialize(edges.filter(col("node") != col("other")).distinct())


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _with_min_neighbour(edges: DataFrame, join: Join) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.min("other").alias("least"), count("*").alias("weight")
    )
    return join(edges, min_neighbours, ["node"])


def _large_star(edges: DataFrame, join: Join) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges), join).filter(
        col("other") > col("node")
    )
    return _canonicalize_edges(
        larger_neighbours.select(
            col("other").alias("node"), least("least", "node").alias("other")
        )
    )


def _small_star(edges: DataFrame, join: Join) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    return _canonicalize_edges(
        _with_min_neighbour(edges, join).select(
            source_node.alias("node"), col("least").alias("other")
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), count("*").alias("edges"))
    )
    return degrees.filter((col("least") < col("node")) & (col("edges") > 1)).isEmpty()
