"""Connected components over a distributed edge list. Node ids are 64-bit integers."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmvalue.llm.arrays import rebatch_by_group
from firmvalue.llm.frames import store
from firmvalue.llm.lookup import SkewAwareLookup

EDGE_SCHEMA = "node long, lesser long"


class UnionFind:
    """Union-find over the rows in one task. Rows are addressed by index, and several rows may share a node."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._slot = np.unique(nodes, return_inverse=True)
        self._root = np.arange(len(self._nodes))

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the row pairs that are not yet connected."""
        return self._root[self._slot[left]] != self._root[self._slot[right]]

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each pair of rows."""
        while (disconnected := self.apart(left, right)).any():
            left = left[disconnected]
            right = right[disconnected]
            roots = self._root[self._slot[left]], self._root[self._slot[right]]
            np.minimum.at(self._root, np.maximum(*roots), np.minimum(*roots))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents

    def links(self) -> pa.RecordBatch:
        """Return a spanning forest with one edge from each non-root node to the smallest node in its component."""
        roots = self._nodes[self._root]
        is_child = roots != self._nodes
        return pa.record_batch(
            {"node": self._nodes[is_child], "lesser": roots[is_child]}
        )


def _contract_edges(
    batches: Iterator[pa.RecordBatch], run_links: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "node", run_links):
        nodes = np.column_stack([batch["node"], batch["lesser"]]).ravel()
        union_find = UnionFind(nodes)
        union_find.unite(np.arange(0, len(nodes), 2), np.arange(1, len(nodes), 2))
        yield union_find.links()


def connected_components(edges: DataFrame, run_links: int = 2**20) -> DataFrame:
    """Label each ``node`` in ``edges`` with the smallest id in its ``component``. Edges point to the ``lesser`` node.

    In each iteration, tasks contract their local edges with :class:`UnionFind`, then every edge whose target has a
    smaller neighbour is redirected to it. The edge count never grows and chains shrink geometrically. Edges are
    partitioned by source node, and each upstream task emits at most one per node, so the root of a very large component
    causes no skew. A task buffers about ``run_links`` edges regardless of partition size; the result is unaffected.
    """
    contract = partial(_contract_edges, run_links=run_links)
    while True:
        edges = store(
            edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(contract, EDGE_SCHEMA)
        )
        nodes = store(
            edges.selectExpr("stack(2, node, lesser, lesser, NULL) AS (node, lesser)")
            .groupBy("node")
            .agg(
                F.expr("coalesce(min(lesser), node) AS component"),
                F.expr(
                    "count(lesser) = 0 OR count(lesser) = count(*) AND min(lesser) = max(lesser) AS settled"
                ),
                F.expr("count_if(lesser IS NULL) AS arriving"),
            )
        )
        unconverged = nodes.filter("NOT settled")
        redirects = SkewAwareLookup(
            unconverged.selectExpr(
                "node AS lesser", "component", "greatest(arriving, 1) AS uses"
            ),
            "lesser",
        )
        if redirects.is_empty:
            return nodes.select("node", "component")
        edges = redirects.attach(edges, "left").selectExpr(
            "node", "coalesce(component, lesser) AS lesser"
        )


def min_over_component(nodes: DataFrame, edges: DataFrame, value_col: str) -> DataFrame:
    """For each ``node`` in ``edges``, return the minimum of ``nodes[value_col]`` over its component as ``least``."""
    members = store(
        nodes.select("node", value_col).join(connected_components(edges), "node")
    )
    minima = members.groupBy("component").agg(
        F.min(value_col).alias("least"), F.count("*").alias("uses")
    )
    return SkewAwareLookup(minima, "component").attach(members).select("node", "least")
