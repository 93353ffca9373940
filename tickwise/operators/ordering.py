"""Order-dependent primitives that never put a whole group into one task.

``sequence_within`` numbers rows within a group in a total order. Spark's
``row_number()`` over ``Window.partitionBy(key)`` sends every row of a key
to one task, which fails when a single ticker (or, with no key, the whole
table) holds a large share of the data. Here rows are range-partitioned on
``(key, order)``, so a hot key is spread over many contiguous partitions,
numbered locally, and shifted by the number of rows of the same key in
earlier partitions. Only a small table of per-partition counts is combined.

``expand_copies`` turns a ``copies`` count back into that many rows without
building one huge array for a large group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import fresh_dir

_RID = "_tw_rid"
_PART = "_tw_part"


def _as_cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def sequence_within(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                    name: str = "seq", partitions: int | None = None,
                    few_keys: bool = False) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its ``keys`` group.

    ``order`` must be a total order up to rows that are entirely equal (equal
    rows get distinct, interchangeable positions). ``few_keys`` declares that
    the number of distinct keys is small and known (such as six column
    names, or no key at all); the per-partition count table is then bounded
    by ``partitions + keys`` and is broadcast. Otherwise the planner picks
    the join strategy from measured sizes.
    """
    keys = list(keys)
    sort_cols = _as_cols(keys) + _as_cols(order)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning keeps equal sort keys together and splits a hot key
    # over adjacent partitions; sorting within them gives the global order.
    ranged = (df.repartitionByRange(n, *sort_cols)
              .sortWithinPartitions(*sort_cols)
              .withColumn(_RID, F.monotonically_increasing_id()))
    # monotonically_increasing_id puts the partition index in the upper bits.
    ranged = ranged.withColumn(_PART, F.shiftright(F.col(_RID), 33))
    # Rows and counts must come from one partitioning: planned twice, it may
    # sample other bounds.
    stored = fresh_dir(df.sparkSession, "numbered")
    ranged.write.parquet(stored)
    ranged = df.sparkSession.read.schema(ranged.schema).parquet(stored)
    spans = ranged.groupBy(*keys, _PART).agg(
        F.count(F.lit(1)).alias("_tw_n"), F.min(_RID).alias("_tw_first"))
    w = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_tw_before", F.coalesce(F.sum("_tw_n").over(w), F.lit(0)))
    spans = spans.select(*keys, _PART, "_tw_before", "_tw_first")
    if few_keys:
        spans = F.broadcast(spans)
    joined = ranged.join(spans, [*keys, _PART]) if keys else ranged.join(spans, _PART)
    return (joined.withColumn(name, F.col("_tw_before") + F.col(_RID) - F.col("_tw_first"))
            .drop(_RID, _PART, "_tw_before", "_tw_first"))


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``df`` with each of ``values`` replaced by its sum up to and including the row, within its ``keys`` group.

    Rows are unique by ``keys`` and ``order``. A group is spread over range
    partitions, as in ``sequence_within``: each adds up its own rows and the
    totals of the partitions before it.
    """
    keys, n = list(keys), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stored = fresh_dir(df.sparkSession, "ranges")
    df.repartitionByRange(n, *keys, *order).withColumn(_PART, F.spark_partition_id()).write.parquet(stored)
    ranged = df.sparkSession.read.parquet(stored)
    earlier = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy(*keys, _PART).agg(*[F.sum(v).alias(f"_tw_{v}") for v in values]).select(
        *keys, _PART, *[F.coalesce(F.sum(f"_tw_{v}").over(earlier), F.lit(0)).alias(f"_tw_{v}") for v in values])
    own = Window.partitionBy(*keys, _PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.withColumns({v: F.sum(v).over(own) for v in values}).join(before, [*keys, _PART])
            .withColumns({v: F.col(v) + F.col(f"_tw_{v}") for v in values}).select(*df.columns))


def expand_copies(df: DataFrame, copies: str, chunk: int = 1 << 16) -> DataFrame:
    """Emit each row ``copies`` times (rows with 0 copies vanish).

    Large counts are first split into chunks of at most ``chunk`` copies and
    the chunks are spread over tasks before they are expanded, so neither an
    array nor a task ever holds a whole huge group.
    """
    c = F.col(copies)
    n_chunks = F.floor((c + (chunk - 1)) / chunk).cast("long")
    parts = (df.filter(c > 0)
             .withColumn("_tw_chunk", F.explode(F.sequence(F.lit(0).cast("long"), n_chunks - 1)))
             .repartition("_tw_chunk", *[F.col(x) for x in df.columns]))
    size = F.least(F.lit(chunk).cast("long"), c - F.col("_tw_chunk") * chunk)
    return (parts.withColumn("_tw_one", F.explode(F.array_repeat(F.lit(1), size.cast("int"))))
            .drop("_tw_chunk", "_tw_one"))
