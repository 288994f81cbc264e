"""Connected components over links found per tile, without materializing the full edge list."""

from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paychron.llm.frames import (
    broadcast_or_salted_lookup,
    salted_lookup,
    select_with_aliases,
)
from paychron.sources.workspace import materialize

TILE_SCHEMA = "node long, n_links long, root long"
_NO_ROOT = np.iinfo(np.int64).max


class Nodes(NamedTuple):
    """Node ids on one side of a tile, with the number of identical rows each node represents."""

    ids: np.ndarray
    copies: np.ndarray

    def where(self, selection: np.ndarray) -> "Nodes":
        return Nodes(self.ids[selection], self.copies[selection])


def summarize_tile(adjacency: np.ndarray, left: Nodes, right: Nodes) -> pa.RecordBatch:
    """Reduce an adjacency matrix listing each edge once to one row per linked node on each side.

    `root` is the smallest id reachable from the node within the tile, which preserves connectivity.
    """
    row_mask = adjacency.any(axis=1)
    column_mask = adjacency.any(axis=0)
    adjacency = adjacency[row_mask][:, column_mask]
    left = left.where(row_mask)
    right = right.where(column_mask)

    def min_neighbour_root(roots: np.ndarray, edge_mask: np.ndarray) -> np.ndarray:
        return np.broadcast_to(roots, edge_mask.shape).min(
            axis=1, where=edge_mask, initial=_NO_ROOT
        )

    left_roots, previous_roots = left.ids, None
    while not np.array_equal(left_roots, previous_roots):
        previous_roots = left_roots
        right_roots = np.minimum(right.ids, min_neighbour_root(left_roots, adjacency.T))
        left_roots = np.minimum(left_roots, min_neighbour_root(right_roots, adjacency))
    return pa.record_batch(
        {
            "node": np.concatenate([left.ids, right.ids]),
            "n_links": np.concatenate(
                [adjacency @ right.copies, left.copies @ adjacency]
            ),
            "root": np.concatenate([left_roots, right_roots]),
        }
    )


def summarize_cliques(nodes: DataFrame) -> DataFrame:
    """Summarize fully connected cliques in the same format as `summarize_tile`.

    `nodes` must have `node`, `copies` and `clique` columns. Rows with a null clique are dropped.
    """
    nodes = nodes.where(F.col("clique").isNotNull())
    clique_stats = nodes.groupBy("clique").agg(
        F.count("*").alias("n_nodes"),
        F.sum("copies").alias("n_rows"),
        F.min("node").alias("root"),
    )
    salt_hash = F.xxhash64("node")
    nodes = broadcast_or_salted_lookup(
        nodes, materialize(clique_stats), "clique", "n_nodes", salt_hash
    )
    return select_with_aliases(
        nodes, "node", n_links=F.col("n_rows") - F.col("copies"), root=F.col("root")
    )


def with_components(nodes: DataFrame, tiles: DataFrame) -> DataFrame:
    """Add `n_links` and `component_id` to deduplicated rows with `node` and `copies` columns."""
    tiles = materialize(
        tiles.groupBy("node", "root").agg(F.sum("n_links").alias("n_links"))
    )
    degrees = tiles.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = degrees.join(
        find_connected_components(tiles.select("node", "root")), "node", "left"
    )
    return nodes.join(components, "node", "left").withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1,
            "component_id": F.coalesce("component_id", "node"),
        }
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in an edge list with its smallest reachable node id as `component_id`.

    Alternates large-star and small-star steps until the graph consists only of stars (Kiveris et
    al., Connected Components in MapReduce and Beyond, 2014). The number of edges never grows.
    Nodes with only self-loops are omitted.
    """
    node = F.col("node")
    neighbour = F.col("neighbour")
    component_id = F.col("component_id")
    edges = edges.toDF("node", "neighbour")
    for is_large_star in cycle([True, False]):
        edges = materialize(
            select_with_aliases(
                edges.where(node != neighbour),
                node=F.greatest(node, neighbour),
                neighbour=F.least(node, neighbour),
            ).distinct()
        )
        reversed_edges = select_with_aliases(edges, node=neighbour, neighbour=node)
        min_id = F.least(node, F.min(neighbour)).alias("component_id")
        by_node = edges.union(reversed_edges).groupBy("node")
        nodes = materialize(by_node.agg(min_id, F.count("*").alias("degree")))
        if nodes.where((component_id < node) & (F.col("degree") > 1)).isEmpty():
            return nodes.drop("degree")
        edges_to_rewire = reversed_edges if is_large_star else edges
        labelled_edges = salted_lookup(
            edges_to_rewire, nodes, "node", "degree", F.xxhash64(neighbour)
        )
        rewired_node = F.when(neighbour == component_id, node).otherwise(neighbour)
        edges = select_with_aliases(
            labelled_edges, node=rewired_node, neighbour=component_id
        )
