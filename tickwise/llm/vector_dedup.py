"""Finds near-equal embeddings with a forest of random-projection trees.

Every tree splits the space again and again at a random direction's median;
vectors near a split go to both sides. Vectors are compared only within
leaves, and only with an exact cosine does a pair count as linked. Split
points are fitted on a bounded sample, but every vector is filed and compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.llm.components import connected_components
from tickwise.llm.vectors import finite, lengths, matrix
from tickwise.session import fresh_dir


class Forest:
    """Directions and split points; leaves are numbered through all trees."""

    def __init__(self, sample: np.ndarray, depth: int, trees: int, spill: float, seed: int):
        random = np.random.default_rng(seed)
        self.depth, self.spill = depth, spill
        self.directions = random.standard_normal((trees, 2 ** depth, sample.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
        self.splits = np.zeros((trees, 2 ** depth))
        for tree in range(trees):
            inside = [np.arange(len(sample))]
            for node in range(1, 2 ** depth):
                rows = inside[node - 1]
                height = sample[rows] @ self.directions[tree, node]
                self.splits[tree, node] = split = np.median(height) if len(rows) else 0.0
                inside += [rows[height < split], rows[height >= split]]

    def leaves(self, unit: np.ndarray) -> list[np.ndarray]:
        """For every row of unit vectors, its leaves in increasing order."""
        rows, leaves = [], []
        for tree, (directions, splits) in enumerate(zip(self.directions, self.splits)):
            row, node = np.arange(len(unit)), np.ones(len(unit), "i8")
            for _ in range(self.depth):
                above = np.einsum("ij,ij->i", unit[row], directions[node]) - splits[node]
                left, right = above < self.spill, above >= -self.spill
                row = np.concatenate([row[left], row[right]])
                node = np.concatenate([2 * node[left], 2 * node[right] + 1])
            rows.append(row)
            leaves.append(node - 2 ** self.depth + tree * 2 ** self.depth)
        rows, leaves = np.concatenate(rows), np.concatenate(leaves)
        order = np.lexsort((leaves, rows))
        return np.split(leaves[order].astype("i4"), np.cumsum(np.bincount(rows, minlength=len(unit)))[:-1])


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _file(forest, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leaves = forest.value.leaves(_unit(matrix(batch.column("vector"))))
        yield batch.append_column("leaves", pa.array(leaves, pa.list_(pa.int32())))


def _compare(least_cosine: float, block: pa.Table) -> pa.Table:
    """Links within one leaf, or between two blocks of a crowded one.

    A pair that shares an earlier leaf is counted there. ``root`` is the
    smallest vector reachable by links inside this task.
    """
    ids, weight, part = (block.column(c).to_numpy() for c in ("vec_id", "copies", "part"))
    unit, leaf, n = _unit(matrix(block.column("vector"))), block.column("leaf")[0].as_py(), len(ids)
    crossing = block.column("part_a")[0].as_py() != block.column("part_b")[0].as_py()
    earlier = [[x for x in leaves if x < leaf] for leaves in block.column("leaves").to_pylist()]
    place = {x: i for i, x in enumerate(sorted({x for leaves in earlier for x in leaves}))}
    shared = np.zeros((n, len(place)), "f4")
    for i, leaves in enumerate(earlier):
        shared[i, [place[x] for x in leaves]] = 1
    linked, n_links = np.zeros((n, n), bool), np.zeros(n, "i8")
    for at in range(0, n, 512):
        rows = slice(at, min(n, at + 512))
        near = unit[rows] @ unit.T >= least_cosine
        near[np.arange(near.shape[0]), np.arange(rows.start, rows.stop)] = False
        if crossing:
            near &= part[rows, None] != part[None, :]
        linked[rows] = near
        n_links[rows] = (near & (shared[rows] @ shared.T == 0)) @ weight
    root = ids.copy()
    seen = ~linked.any(axis=1)
    for first in np.argsort(ids):
        if not seen[first]:
            reached = np.zeros(n, bool)
            edge = np.array([first])
            while len(edge):
                reached[edge] = True
                edge = np.flatnonzero(linked[edge].any(axis=0) & ~reached)
            root[reached], seen = ids[first], seen | reached
    some = linked.any(axis=1)
    return pa.table({"vec_id": ids[some], "n_links": n_links[some], "root": root[some]})


def link_vectors(embeddings: DataFrame, least_cosine: float = 0.98, leaf_size: int = 1000, trees: int = 4,
                 spill: float = 0.03, sample: int = 20_000, crowded: int = 3000, seed: int = 7) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``least_cosine``.

    ``embeddings`` has ``vec_id`` (unique), ``embedding`` and ``label``. Returns
    one row per vector: ``n_links``, ``component_id`` (the smallest id reachable
    by links) and ``kept`` (whether that is its own). Vectors without a label,
    null or zero vectors and those with null or non-finite components have no
    links; the others are compared with those of their length. Equal vectors are compared once.

    Trees are as deep as the largest label needs for leaves of about
    ``leaf_size``, as far as ``sample`` vectors can place the splits. Leaves of
    more than ``crowded`` vectors are compared in blocks by several tasks.
    """
    present, size = lengths(embeddings, "embedding"), F.size("embedding")
    others = embeddings.where(~F.coalesce(size.isin(present), F.lit(False)))
    return reduce(DataFrame.unionAll, [_link(embeddings.where(size == n), least_cosine, leaf_size, trees, spill, sample, crowded, seed)
                                       for n in present], _unlinked(others))


def _unlinked(rows: DataFrame) -> DataFrame:
    return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))


def _link(embeddings: DataFrame, least_cosine: float, leaf_size: int, trees: int, spill: float, sample: int, crowded: int,
          seed: int) -> DataFrame:
    """``link_vectors`` for vectors of one length."""
    spark, folder = embeddings.sparkSession, fresh_dir(embeddings.sparkSession, "vector-links")
    rows = embeddings.select("vec_id", F.col("embedding").alias("vector"), "label")
    usable = rows.where(finite(F.col("vector")) & F.col("label").isNotNull()
                        & F.exists("vector", lambda x: x != 0))
    usable.groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")) \
        .write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    largest = distinct.groupBy("label").count().agg(F.max("count"), F.sum("count")).first()
    if not largest[0]:
        return _unlinked(rows)
    share = min(1.0, 1.2 * sample / largest[1])
    known = matrix(distinct.select("vector").sample(share, seed).limit(sample).toArrow().column("vector"))
    depth = max(0, min(ceil(log2(largest[0] / leaf_size)), int(log2(max(1, len(known)) / 16))))
    forest = spark.sparkContext.broadcast(Forest(_unit(known), depth, trees if depth else 1, spill, seed))

    filed = distinct.mapInArrow(partial(_file, forest), T.StructType(
        [*distinct.schema, T.StructField("leaves", T.ArrayType(T.IntegerType()))]))
    filed = filed.withColumn("leaf", F.explode("leaves"))
    sizes = filed.groupBy("label", "leaf").agg(F.ceil(F.count("*") / crowded).cast("int").alias("parts"))
    part, other = F.col("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    blocks = (filed.join(sizes, ["label", "leaf"])
              .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")).withColumn("other", other)
              .withColumn("part_a", F.least(part, "other")).withColumn("part_b", F.greatest(part, "other")))
    links = blocks.groupBy("label", "leaf", "part_a", "part_b").applyInArrow(
        lambda block: _compare(least_cosine, block), "vec_id bigint, n_links bigint, root bigint")
    links.write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    components = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    found = (distinct.join(links.groupBy("vec_id").agg(F.sum("n_links").alias("links")), "vec_id", "left")
             .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
             .select(F.col("label").alias("own_label"), F.col("vector").alias("own_vector"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return (rows.join(found, (F.col("label") == F.col("own_label")) & (F.col("vector") == F.col("own_vector")), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (component == F.col("vec_id")).alias("kept")))

