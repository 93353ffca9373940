"""Connected components of a graph that no single machine need hold.

Each round replaces links by links to smaller neighbours (first from the
larger ends, then from the smaller), which keeps components together and at
least halves paths, until every node links to the smallest of its component.
Minima are pre-aggregated, so a node with very many links costs no more than
its share of rows, and each round's links are stored, so a lost executor
costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import fresh_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a``, ``b``, in any order and number).

    ``component`` is the smallest node reachable, itself included. Links of a
    node to itself, and links with a null end, are ignored; so are nodes that
    have no others.
    """
    spark, folder = links.sparkSession, fresh_dir(links.sparkSession, "components")
    state, step = None, 0
    found = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")) \
        .where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("u") != F.col("v"))).distinct()
    while True:
        found.write.parquet(f"{folder}/{step}")
        found = spark.read.schema(found.schema).parquet(f"{folder}/{step}")
        now = found.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return found.select(F.col("u").alias("node"), F.col("v").alias("component")) \
                .union(found.select("v", "v")).distinct()
        state, step = now, step + 1
        both = found.union(found.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .where("u != v").distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        found = larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .union(least).where("u != v").distinct()
