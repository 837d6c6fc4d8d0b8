"""Distributed connected components. Edges are never collected to the driver."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwear.session import checkpoint

EDGE_SCHEMA = "node long, parent long"

_MAX_EDGES_IN_MEMORY = 1_000_000


class UnionFind:
    """Task-local disjoint-set structure over the indices ``0 .. size - 1``."""

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def link(self, src: np.ndarray, dst: np.ndarray) -> None:
        """Union the sets containing each pair of indices."""
        while len(src):
            src, dst = self._roots(src), self._roots(dst)
            disjoint = src != dst
            src, dst = np.maximum(src[disjoint], dst[disjoint]), np.minimum(
                src[disjoint], dst[disjoint]
            )
            np.minimum.at(self._parent, src, dst)

    def stars(self, ids: np.ndarray) -> pa.Table:
        """Return each set as a star graph, with an edge to its smallest id from every other member."""
        roots = self._roots(np.arange(len(ids)))
        min_ids = ids.astype(np.int64)
        np.minimum.at(min_ids, roots, ids)
        is_leaf = min_ids[roots] != ids
        return pa.table(
            {"node": ids[is_leaf].astype(np.int64), "parent": min_ids[roots][is_leaf]}
        )

    def _roots(self, indices: np.ndarray) -> np.ndarray:
        parents = self._parent[indices]
        while not np.array_equal(grandparents := self._parent[parents], parents):
            self._parent[indices] = parents = grandparents
        return parents


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component_id``, the smallest id in its connected component.

    ``edges_df`` holds undirected edges matching ``EDGE_SCHEMA``. Each component's smallest node is omitted.

    Each iteration points every node at its smallest parent's parent (pointer jumping) and connects its
    other parents to the smallest. Tasks merge edges locally before each shuffle, so a node gets at
    most one parent per million edges in a task. The centre of a large star is a hot key only on the
    many side of an equi-join, where adaptive query execution splits the skewed partition.
    """
    parents_df = _collect_parents(edges_df.withColumn("moved", F.lit(True)))
    while not parents_df.filter("moved").isEmpty():
        grandparents_df = parents_df.select(
            F.col("node").alias("parent"), F.array_min("parents").alias("grandparent")
        )
        exploded_df = parents_df.select(
            "node",
            F.array_min("parents").alias("smallest"),
            F.explode("parents").alias("parent"),
        )
        parents_df = _collect_parents(
            exploded_df.join(grandparents_df, "parent", "left").selectExpr(
                "if(parent = smallest, node, smallest) AS node",
                "coalesce(grandparent, parent) AS parent",
                "parent != smallest OR grandparent IS NOT NULL AS moved",
            )
        )
    return parents_df.select("node", F.array_min("parents").alias("component_id"))


def _collect_parents(edges_df: DataFrame) -> DataFrame:
    by_node = edges_df.mapInArrow(
        _merge_locally, f"{EDGE_SCHEMA}, moved boolean"
    ).groupBy("node")
    return checkpoint(
        by_node.agg(
            F.collect_set("parent").alias("parents"), F.max("moved").alias("moved")
        )
    )


def _merge_locally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in _chunk_batches(batches):
        endpoints = np.concatenate(
            [edges["node"].to_numpy(), edges["parent"].to_numpy()]
        )
        ids, indices = np.unique(endpoints, return_inverse=True)
        union_find = UnionFind(len(ids))
        union_find.link(*indices.reshape(2, -1))
        stars = union_find.stars(ids)
        yield from stars.append_column(
            "moved", [np.full(len(stars), edges["moved"].to_numpy().any())]
        ).to_batches()


def _chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= _MAX_EDGES_IN_MEMORY:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)
