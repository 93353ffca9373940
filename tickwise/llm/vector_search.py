"""Exact nearest neighbours by inner product, by a dual-tree search.

Queries and data are filed under the same coarse cover of the space, and each
task builds cover trees over its share of both. A pair of nodes is skipped
when even the best pair inside, by the nodes' covering radii, scores below
the worst k-th score among the node's queries; so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.vectors import finite, lengths, matrix
from tickwise.session import fresh_dir

NONE = -(1 << 62)  # below every score


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Components in steps of 1/256, rounded down; whole numbers held as doubles."""
    return np.floor(vectors * 256)


def _distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    square = (points ** 2).sum(1)[:, None] + (centers ** 2).sum(1) - 2 * points @ centers.T
    return np.sqrt(np.maximum(square, 0))


def cover(points: np.ndarray, most: int, first: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to ``most`` centers, each the farthest point from those before it.

    Returns their indexes, each one's distance from those before it (never rising), and every point's nearest center.
    """
    centers, apart, nearest = [first], [np.inf], np.zeros(len(points), int)
    gap = _distances(points, points[[first]])[:, 0]
    while len(centers) < most and gap.max() > 0:
        centers.append(int(gap.argmax()))
        apart.append(gap[centers[-1]])
        away = _distances(points, points[centers[-1:]])[:, 0]
        away[centers[-1]] = 0
        nearest[away < gap] = len(centers) - 1
        gap = np.minimum(gap, away)
    return np.array(centers), np.array(apart), nearest


class Node:
    """A point of a cover tree with all points below it, and the radius that covers them."""

    def __init__(self, points: np.ndarray, point: int, rows: np.ndarray, children: list["Node"]):
        self.rows, self.center, self.children = rows, points[point], children
        self.radius = float(_distances(points[rows], self.center[None]).max())
        self.norm = float(np.linalg.norm(self.center))

    def best_with(self, other: "Node") -> float:
        """No pair of points below the two nodes has a larger inner product."""
        return float(self.center @ other.center) + self.norm * other.radius + other.norm * self.radius \
            + self.radius * other.radius + 1


def cover_tree(points: np.ndarray, rows: np.ndarray, leaf_size: int = 256, first: int = 0) -> Node:
    """A cover tree over ``points[rows]`` whose root is ``rows[first]``; nodes of few points stay leaves.

    Level i holds the centers that were more than 2 ** i away from all before them. So the centers of a level
    are that far apart, they are on every lower level too, and each new one lies within 2 ** (i + 1) of its
    parent, the nearest center of the level above. Levels on which a center has no new children are left out.
    """
    centers, apart, nearest = cover(points[rows], max(2, -(-len(rows) // leaf_size)) if len(rows) > leaf_size else 1, first)
    level = np.r_[np.inf, np.ceil(np.log2(apart[1:])) - 1]
    below: dict[int, dict[float, list[int]]] = {}
    for i in range(1, len(centers)):
        above = np.flatnonzero(level > level[i])
        parent = int(above[_distances(points[rows[centers[[i]]]], points[rows[centers[above]]])[0].argmin()])
        below.setdefault(parent, {}).setdefault(level[i], []).append(i)

    def leaf(i: int) -> Node:
        own = np.flatnonzero(nearest == i)
        if 2 * leaf_size < len(own) <= len(rows) // 2:  # a dense place gets levels of its own, while they divide it
            return cover_tree(points, rows[own], leaf_size, int(np.flatnonzero(own == centers[i])[0]))
        return Node(points, rows[centers[i]], rows[own], [])

    def node(i: int) -> Node:
        made = leaf(i)
        for at in sorted(below.get(i, {})):  # from the lowest level up; the center stays its own child
            children = [made, *map(node, below[i][at])]
            made = Node(points, rows[centers[i]], np.concatenate([c.rows for c in children]), children)
        return made

    return node(0)


class TopK:
    """The k best (score, id) so far of every query of a task; ties go to the smaller id."""

    def __init__(self, query_ids: np.ndarray, floors: np.ndarray, k: int):
        self.own, self.floors, self.k = query_ids, floors, k
        self.scores = np.full((len(query_ids), k), NONE, "i8")
        self.ids = np.full((len(query_ids), k), np.iinfo("i8").max)

    def worst(self, rows: np.ndarray) -> int:
        return int(np.maximum(self.scores[rows, -1], self.floors[rows]).min())

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        scores = np.where(self.own[rows, None] == ids, NONE, scores)
        scores = np.concatenate([self.scores[rows], scores], axis=1)
        ids = np.concatenate([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, :self.k]
        self.scores[rows], self.ids[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def dual_search(queries: Node, data: Node, q: np.ndarray, d: np.ndarray, ids: np.ndarray, best: TopK) -> None:
    """Compare two nodes, the most promising children first."""
    if queries.best_with(data) < best.worst(queries.rows):
        return
    if not queries.children and not data.children:
        step = max(1, 1_000_000 // len(queries.rows))
        for at in range(0, len(data.rows), step):
            rows = data.rows[at:at + step]
            best.add(queries.rows, (q[queries.rows] @ d[rows].T).astype("i8"), ids[rows])
    elif queries.children and (not data.children or queries.radius > data.radius):
        for child in queries.children:
            dual_search(child, data, q, d, ids, best)
    else:
        for child in sorted(data.children, key=queries.best_with, reverse=True):
            dual_search(queries, child, q, d, ids, best)


def _few_copies(vectors: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Rows without those equal vectors that ``most`` smaller ids precede: no query can return them."""
    order = np.lexsort((ids, *vectors.T))
    new = np.r_[True, (vectors[order[1:]] != vectors[order[:-1]]).any(axis=1)]
    rank = np.arange(len(ids)) - np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))
    return order[rank < most]


def _search(k: int, queries: pa.Table, data: pa.Table) -> pa.Table:
    empty = {"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())}
    if not len(queries) or not len(data):
        return pa.table(empty)
    q, d, ids = scaled(matrix(queries["query"])), scaled(matrix(data["vector"])), data["vec_id"].to_numpy()
    rows = _few_copies(d, ids, k + 1)
    d, ids = d[rows], ids[rows]
    own = queries["query_id"].to_numpy()
    best = TopK(own, queries["floor"].to_numpy(), k)
    dual_search(cover_tree(q, np.arange(len(q))), cover_tree(d, np.arange(len(d))), q, d, ids, best)
    found = best.scores > NONE
    return pa.table({"query_id": np.repeat(own, k)[found.ravel()], "vec_id": best.ids[found], "score": best.scores[found]})


def _file(cover_of, k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each vector's nearest center, its distance, and the k-th best score among the sample."""
    ids, sample, centers = cover_of.value
    for batch in batches:
        vectors, own = scaled(matrix(batch.column("vector"))), batch.column("vec_id").to_numpy()
        away = _distances(vectors, sample[centers])
        node, floor = away.argmin(axis=1), np.full(len(own), NONE, "i8")
        asked = batch.column("asked").to_numpy(zero_copy_only=False).astype(bool)
        if asked.any() and len(ids) > k:
            scores = (vectors[asked] @ sample.T).astype("i8")
            scores[own[asked, None] == ids] = NONE
            floor[asked] = np.partition(scores, -k, axis=1)[:, -k]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(node.astype("i4")), pa.array(away.min(axis=1)),
                                          pa.array(floor)], [*batch.schema.names, "node", "away", "floor"])


def nearest(embeddings: DataFrame, asked: Column, k: int = 5, sample: int = 2000, centers: int = 64,
            block: int = 20_000) -> DataFrame:
    """Each query's ``k`` best rows of ``embeddings`` but itself: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``embeddings`` has ``vec_id`` (unique) and ``embedding``; ``asked`` selects the rows
    that are queries. Scores are inner products of components in whole steps
    of 1/256. Null vectors and those with null or non-finite components take
    no part; the others are compared with those of their length. ``sample`` bounds the rows that place the
    coarse ``centers`` and give every query a first k-th score; ``block`` bounds
    the rows that one task searches.
    """
    return reduce(DataFrame.unionAll, [_nearest(embeddings.where(F.size("embedding") == n), asked, k, sample, centers, block)
                                       for n in lengths(embeddings, "embedding") or [0]])


_SPAN = "struct<first: int, last: int>"


def _places(nodes: list, size: str, block: int) -> dict[int, tuple[int, int]]:
    """The first and last block of every center's rows: small ones share a block, large ones fill several."""
    places, at = {}, 0
    for b in sorted(nodes, key=lambda b: b["node"]):
        places[b["node"]] = (at // block, max(at, at + b[size] - 1) // block)
        at += b[size]
    return places


def _own_block(span: str) -> Column:
    first, last = F.col(f"{span}.first"), F.col(f"{span}.last")
    return (first + F.pmod(F.xxhash64("vec_id"), last - first + 1)).cast("int")


def _all_blocks(spans: str) -> Column:
    return F.explode(F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["first"], s["last"])))))


def _nearest(embeddings: DataFrame, asked: Column, k: int, sample: int, centers: int, block: int) -> DataFrame:
    """``nearest`` for vectors of one length."""
    spark, folder = embeddings.sparkSession, fresh_dir(embeddings.sparkSession, "vector-search")
    rows = embeddings.select("vec_id", F.col("embedding").alias("vector"), F.coalesce(asked, F.lit(False)).alias("asked"))
    rows = rows.where(finite(F.col("vector")))
    first = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toArrow()
    if not len(first):
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    known = scaled(matrix(first["vector"]))
    shared = spark.sparkContext.broadcast((first["vec_id"].to_numpy(), known, cover(known, centers)[0]))
    kind = rows.schema["vector"].dataType.simpleString()
    rows.mapInArrow(partial(_file, shared, k), f"vec_id bigint, vector {kind}, asked boolean, node int, away double, "
                    "floor bigint").write.parquet(f"{folder}/filed")
    filed = spark.read.parquet(f"{folder}/filed")

    # One row per center and side: sizes, covering radii, the worst k-th score.
    nodes = filed.groupBy("node").agg(F.count("*").alias("n"), F.max("away").alias("radius"), F.count_if("asked").alias("n_asked"),
                                      F.max(F.when(F.col("asked"), F.col("away"))).alias("asked_radius"),
                                      F.min(F.when(F.col("asked"), F.col("floor"))).alias("floor")).collect()
    pairs = []  # of centers, so no more than the square of their number
    for a in (a for a in nodes if a["n_asked"]):
        for b in nodes:
            x, y = known[shared.value[2][a["node"]]], known[shared.value[2][b["node"]]]
            bound = x @ y + np.linalg.norm(x) * b["radius"] + np.linalg.norm(y) * a["asked_radius"] \
                + a["asked_radius"] * b["radius"] + 1
            if bound >= a["floor"]:
                pairs.append((a["node"], b["node"]))
    # Neither side moves to a block that holds nothing it has to meet.
    data_at, asked_at = _places(nodes, "n", block), _places(nodes, "n_asked", block)
    plan = spark.createDataFrame([(b["node"], data_at[b["node"]], asked_at[b["node"]], [data_at[y] for x, y in pairs if x == b["node"]],
                                   [asked_at[x] for x, y in pairs if y == b["node"]]) for b in nodes],
                                 f"node int, data {_SPAN}, asked_at {_SPAN}, meets array<{_SPAN}>, met_by array<{_SPAN}>")
    placed = filed.join(F.broadcast(plan), "node")
    data = placed.select("vec_id", "vector", _own_block("data").alias("d"), _all_blocks("met_by").alias("q"))
    queries = placed.where("asked").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), "floor",
                                           _all_blocks("meets").alias("d"), _own_block("asked_at").alias("q"))
    found = queries.groupBy("q", "d").cogroup(data.groupBy("q", "d")).applyInArrow(
        lambda asked, rows: _search(k, asked, rows), "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
