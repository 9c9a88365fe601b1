"""Exact search for the highest inner products with two cover trees.

Queries and candidates are dealt into blocks, and each pair of blocks is
searched on its own.  There both sides are indexed by a cover tree; a pair of
nodes is skipped when the centres and covering radii show that no candidate in
the one can reach the worst kth score among the queries in the other.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.operators.ordering import freeze


@dataclass
class Node:
    centre: np.ndarray
    radius: float  # no row of the node is farther from the centre
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(x: np.ndarray, rows: np.ndarray | None = None, centre: int | None = None,
               leaf: int = 64, shrink: float = 1.3) -> Node:
    """Cover tree over ``rows`` of ``x``.

    The children of a node have centres that are farther apart than its radius
    divided by ``shrink``, the first being its own, and cover its rows within that distance.
    """
    rows = np.arange(len(x)) if rows is None else rows
    centre = int(rows[0]) if centre is None else centre
    own = x[rows]
    away = np.linalg.norm(own - x[centre], axis=1)
    node = Node(x[centre], float(away.max()), rows)
    if len(rows) <= leaf or node.radius == 0:
        return node
    nearest, centres = np.zeros(len(rows), np.int64), [centre]
    while away.max() > node.radius / shrink:
        new = int(away.argmax())
        gap = np.linalg.norm(own - own[new], axis=1)
        closer = gap < away
        nearest[closer], away[closer] = len(centres), gap[closer]
        centres.append(int(rows[new]))
    node.children = [cover_tree(x, rows[nearest == i], c, leaf, shrink)
                     for i, c in enumerate(centres)]
    return node


def search_block(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray,
                 data_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, candidate id, score) of each query's ``k`` best other rows, ties to smaller ids."""
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in query_ids]
    worst = np.full(len(query_ids), -np.inf)
    q, x = queries.astype(float), data.astype(float)
    exact = np.abs(q).max() * np.abs(x).max() * q.shape[1] < 2 ** 53  # then floats are exact

    def bounds(group: Node, nodes: list[Node]) -> np.ndarray:
        centres = np.stack([n.centre for n in nodes])
        radii = np.array([n.radius for n in nodes])
        size = np.linalg.norm(centres, axis=1)
        top = (centres @ group.centre + np.linalg.norm(group.centre) * radii
               + group.radius * (size + radii))
        return top + 1e-9 * (np.abs(top) + 1)

    def compare(group: Node, rows: np.ndarray) -> None:
        scores = (q[group.rows] @ x[rows].T).astype(np.int64) if exact else (
            queries[group.rows] @ data[rows].T)
        for i, own in zip(group.rows, scores):
            keep = (own >= worst[i]) & (data_ids[rows] != query_ids[i])
            ids = np.r_[best[i][0], data_ids[rows][keep]]
            own = np.r_[best[i][1], own[keep]]
            order = np.lexsort((ids, -own))[:k]
            best[i] = ids[order], own[order]
            if len(order) == k:
                worst[i] = own[order[-1]]

    def descend(group: Node, nodes: list[Node]) -> None:
        leaves = []
        while nodes:  # open candidate nodes until only leaves are left
            top = bounds(group, nodes)
            nodes = [n for n, t in zip(nodes, top) if t >= worst[group.rows].min()]
            leaves += [n for n in nodes if not n.children]
            nodes = [c for n in nodes for c in n.children]
            if group.children and len(nodes) + len(leaves) > 64:
                break
        if group.children:
            for child in group.children:
                descend(child, leaves + nodes)
            return
        if not leaves:
            return
        top = bounds(group, leaves)
        order = np.argsort(-top)
        sizes = np.cumsum([len(leaves[i].rows) for i in order])
        at = 0
        while at < len(order) and top[order[at]] >= worst[group.rows].min():
            upto = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + 1024)))
            compare(group, np.concatenate([leaves[i].rows for i in order[at:upto]]))
            at = upto

    descend(cover_tree(q), [cover_tree(x)])
    return (np.repeat(query_ids, [len(b[0]) for b in best]),
            np.concatenate([b[0] for b in best]), np.concatenate([b[1] for b in best]))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
                       query_rows: int = 2048, data_rows: int = 8192) -> DataFrame:
    """Each query's ``k`` highest inner products with all other rows.

    ``vectors`` has vec_id and embedding; components become floor(``scale`` *
    x).  Vectors that are null, empty or hold null or non-finite components take
    no part, and vectors of different lengths are not compared.  Ties go to the
    smaller vec_id.  Rows that repeat an id stand for themselves as candidates,
    but not for queries of that id.  Columns: query_id, rank, vec_id, score.
    """
    finite = F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    parts = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale))
    rows = freeze(vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                                 is_query.alias("query"), "embedding")
                  .filter("vec_id IS NOT NULL AND size(embedding) > 0").filter(finite)
                  .select("vec_id", "query", parts.alias("v"), F.size("embedding").alias("width")))
    total, asked = rows.agg(F.count(F.lit(1)), F.count(F.when(F.col("query"), 1))).first()
    blocks, groups = -(-total // data_rows) or 1, -(-asked // query_rows) or 1

    # Every query block meets every candidate block; neither side is held whole.
    own = F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")
    block = F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(blocks)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asking = rows.filter("query").select("width", own.alias("group"), every(blocks).alias("block"),
                                         F.lit(True).alias("query"), "vec_id", "v")
    answering = rows.select("width", every(groups).alias("group"), block.alias("block"),
                            F.lit(False).alias("query"), "vec_id", "v")

    def search(part: pd.DataFrame) -> pd.DataFrame:
        ask, other = part[part["query"]], part[~part["query"]]
        if not len(ask) or not len(other):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        found = search_block(np.stack(ask["v"]), ask["vec_id"].to_numpy(),
                             np.stack(other["v"]), other["vec_id"].to_numpy(), k)
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found)))

    found = asking.union(answering).groupBy("width", "group", "block").applyInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
