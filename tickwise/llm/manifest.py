"""A Merkle manifest of a table: one root that vouches for every row.

Each row has a digest. Digests of a group stand in order; every two
neighbours are hashed into one, level by level, until one subroot is left per
group, and the subroots are hashed into the root in the same way. A row's path
holds the digests beside it on each level, so anybody who holds the root can
tell whether the row is still the same, without the other rows.

A level of a block of 256 neighbours is one string of digests, 64 characters
each: parents are hashes of its substrings, and the digests beside a node are
the substrings that flank it. What a block ends in is a node of the next round,
so a group of any size is spread over blocks, and four rounds hold four
billion rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.operators.ordering import sequence_within
from tickwise.session import fresh_dir

RUN, LEVELS, WIDTH = 2, 8, 64  # nodes hashed into one, levels of a block, characters of a digest


def digest(*values: str | Column) -> Column:
    """SHA-256 of values, each written as its size in bytes, a colon and its text; a null is a dash."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: str | Column, path: str | Column = "path") -> Column:
    """The root that a row's digest and its path lead to."""
    return F.reduce(path, F.col(leaf) if isinstance(leaf, str) else leaf,
                    lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def path_digest(path: str | Column = "path") -> Column:
    """SHA-256 of all digests of a path, from the row up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)


def _parents(level: Column) -> Column:
    last = F.floor((F.octet_length(level) - 1) / (RUN * WIDTH)).cast("int")
    return F.array_join(F.transform(F.sequence(F.lit(0), last), lambda i: F.sha2(
        level.substr(i * (RUN * WIDTH) + 1, F.lit(RUN * WIDTH)), 256)), "").cast("binary")


def _levels() -> Column:
    """All levels of a block. A lone node is hashed on only where its group has other blocks."""
    def grown(levels: Column, _: Column) -> Column:
        top = F.element_at(levels, -1)
        done = (F.col("block") == 0) & (F.octet_length(top) == WIDTH)
        return F.when(done, levels).otherwise(F.concat(levels, F.array(_parents(top))))

    first = F.array_join(F.col("nodes.node"), "").cast("binary")
    return F.reduce(F.sequence(F.lit(1), F.lit(LEVELS)), F.array(first), grown)


def _beside(place: Column) -> Column:
    """What flanks a node on every level of its block but the last."""
    def flanks(level: Column, height: Column) -> Column:
        at = F.floor(place % RUN ** LEVELS / F.pow(F.lit(RUN), height)).cast("int")
        start = at - at % RUN
        left = level.substr(start * WIDTH + 1, (at - start) * WIDTH)
        right = level.substr((at + 1) * WIDTH + 1, (start + RUN - at - 1) * WIDTH)
        return F.struct(left.cast("string").alias("left"), right.cast("string").alias("right"))

    return F.transform(F.slice("levels", F.lit(1), F.size("levels") - 1), flanks)


def _climb(nodes: DataFrame, folder: str, crown: Callable[[DataFrame], DataFrame], step: int = 0) -> DataFrame:
    """``nodes`` (``tree``, ``place`` from 0, ``node``, ``row``) as (tree, place, row, subroot, root, path).

    ``crown`` gives the same for the one node that is left of each tree.
    """
    nodes.groupBy("tree", F.floor(F.col("place") / RUN ** LEVELS).alias("block")) \
        .agg(F.array_sort(F.collect_list(F.struct("place", "node", "row"))).alias("nodes")) \
        .withColumn("levels", _levels()).write.parquet(f"{folder}/{step}")
    blocks = nodes.sparkSession.read.parquet(f"{folder}/{step}")
    tops = blocks.select("tree", F.col("block").alias("place"), F.element_at("levels", -1).cast("string").alias("node"),
                         F.lit(None).cast("int").alias("row"))
    above = crown(tops) if blocks.where("block > 0").isEmpty() else _climb(tops, folder, crown, step + 1)
    above = above.select("tree", F.col("place").alias("block"), "subroot", "root", F.col("path").alias("above"))
    own = F.transform("nodes", lambda n: F.struct(n["place"].alias("place"), n["row"].alias("row"),
                                                  F.concat(_beside(n["place"]), F.col("above")).alias("path")))
    return blocks.join(above, ["tree", "block"]).select("tree", "subroot", "root", F.inline(own))


def prove(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``path``: an array of the digests (``left``, ``right``) beside each level's node.

    ``leaf`` names the column with each row's digest. Rows stand in
    ``order`` within their ``group``; equal ones stand by digest, a null comes
    first. Groups stand in the order of their UTF-8 bytes, a null group
    first. Repeated rows are leaves of their own. An empty table has no
    root and gives no rows. Columns that ``rows`` has beside these are
    carried along, also ones named like those added here, which are replaced.
    """
    spark, folder = rows.sparkSession, fresh_dir(rows.sparkSession, "manifest")
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    tree = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    nodes = rows.select(tree.alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("node"), F.struct(*kept).alias("row"))

    def crown(subroots: DataFrame) -> DataFrame:
        placed = sequence_within(subroots.select(F.lit("").alias("tree"), "node", F.struct("tree", "node").alias("row")),
                                 [], ["row.tree"], name="place", few_keys=True)
        whole = lambda root: root.select("tree", "place", F.col("node").alias("subroot"), F.col("node").alias("root"),
                                         F.array().cast("array<struct<left string, right string>>").alias("path"))
        return _climb(placed, f"{folder}/top", whole).select(
            "row.tree", F.lit(0).cast("long").alias("place"), F.col("row.node").alias("subroot"), "root", "path")

    placed = sequence_within(nodes, ["tree"], ["order", "node"], name="place")
    return _climb(placed, f"{folder}/groups", crown).select("row.*", "subroot", "root", "path")
