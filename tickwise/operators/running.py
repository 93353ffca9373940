"""Running per-ticker price and volume statistics over a message log.

For each message with a ticker, in offset order: add the price (Adj Close)
if present and, independently, the volume if present; once the ticker has
at least ``min_points`` prices, emit the mean, minimum and maximum price,
the mean volume (0 when none), the trend (last price over mean price, 1.0
when the mean is not above 0) and the number of prices.

The batch version is a two-level prefix scan, so no task ever holds a whole
ticker: messages are cut into chunks of ``chunk_offsets`` consecutive
offsets (offsets are unique, so a chunk holds at most that many rows),
running aggregates are computed inside each ``(ticker, chunk)``, chunk
totals are accumulated per ticker over chunks (a much smaller table), and
each row adds the totals of the chunks before its own.

Sums are decimal, so neither chunks nor micro-batches change a mean, and with
it a trend label, by the order in which prices are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions import columns as C
from tickwise.operators.messages import has_ticker

MIN_POINTS = 5
DEFAULT_CHUNK_OFFSETS = 1 << 22


# What is known of a ticker from all its messages so far.
TOTALS = ("ticker string, n long, sum decimal(38,18), large double, min double, max double, last double, "
          "vn long, vsum decimal(38,18), vlarge double")
_BEFORE_ALL = -(1 << 62)


def add_totals(held: DataFrame, quotes: DataFrame) -> DataFrame:
    """``held``, a row of ``TOTALS`` per ticker, after the later messages ``quotes``."""
    p, v = F.col("adj_close"), F.col("volume")
    new = quotes.filter(has_ticker()).groupBy("ticker").agg(
        F.count(p).alias("n"), F.sum(C.exact_part(p)).alias("sum"), F.sum(C.large_part(p)).alias("large"),
        F.min(p).alias("min"), F.max(p).alias("max"), F.max_by(p, F.when(p.isNotNull(), F.col("offset"))).alias("last"),
        F.count(v).alias("vn"), F.sum(C.exact_part(v)).alias("vsum"), F.sum(C.large_part(v)).alias("vlarge"))
    both = held.withColumn("new", F.lit(0)).unionByName(new.withColumn("new", F.lit(1)))
    merged = {"min": F.min, "max": F.max, "last": lambda c: F.max_by(c, F.when(F.col(c).isNotNull(), F.col("new")))}
    columns = [c for c in held.columns if c != "ticker"]
    return both.groupBy("ticker").agg(*[merged.get(c, F.sum)(c).cast(held.schema[c].dataType).alias(c) for c in columns])


def _mean(total: Column | str, n: Column | str, least: Column | str, most: Column | str) -> Column:
    """Rounding in the sum must not carry the mean of constant prices past them."""
    return F.greatest(least, F.least(most, F.try_divide(total, n)))


def trend_turns(stats: DataFrame, held: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """The statistics rows whose trend label differs from that of the ticker's row before; its first row does not.

    ``held`` are the totals before ``stats``; they give the label of the last row before.
    """
    avg = _mean(C.sum_of_parts("sum", "large"), "n", "min", "max")
    last = held.filter(F.col("n") >= min_points).select("ticker", C.trend_label(C.trend("last", avg)).alias("held_label"))
    before = F.lag("trend_label").over(Window.partitionBy("ticker").orderBy("offset"))
    return (stats.withColumn("before", before).join(last, "ticker", "left")
            .filter(F.coalesce("before", "held_label") != F.col("trend_label"))
            .select("offset", "ticker", "date", "trend", "trend_label"))


def running_stats(quotes: DataFrame, min_points: int = MIN_POINTS,
                  chunk_offsets: int = DEFAULT_CHUNK_OFFSETS, held: DataFrame | None = None) -> DataFrame:
    """Statistics per message of a warm ticker, from decoded quotes.

    ``held`` are the ``TOTALS`` of earlier messages, if there are any.

    ``quotes`` is read twice (once for the rows, once for the chunk totals);
    pass a stored table rather than an expensive plan.
    """
    rows = (quotes.filter(has_ticker())
            .select("offset", "ticker", "date", F.col("adj_close").alias("p"), F.col("volume").alias("v"))
            .withColumn("chunk", F.floor(F.col("offset") / chunk_offsets).cast("long")))
    p, v = F.col("p"), F.col("v")
    local = Window.partitionBy("ticker", "chunk").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({
        "l_n": F.count(p).over(local),
        "l_sum": F.sum(C.exact_part(p)).over(local),
        "l_large": F.sum(C.large_part(p)).over(local),
        "l_min": F.min(p).over(local),
        "l_max": F.max(p).over(local),
        "l_last": F.last(p, ignorenulls=True).over(local),
        "l_vn": F.count(v).over(local),
        "l_vsum": F.sum(C.exact_part(v)).over(local),
        "l_vlarge": F.sum(C.large_part(v)).over(local),
    })
    # A chunk's totals are the running values at its last message; taking
    # them from the windowed rows reuses their exchange (the log is read and
    # decoded once).
    running = ["n", "sum", "large", "min", "max", "last", "vn", "vsum", "vlarge"]
    last = F.max_by(F.struct(*[f"l_{c}" for c in running]), F.col("offset"))
    totals = rows.groupBy("ticker", "chunk").agg(last.alias("t")).select("ticker", "chunk", *[F.col(f"t.l_{c}").alias(c) for c in running])
    if held is not None:
        totals = totals.unionByName(held.withColumn("chunk", F.lit(_BEFORE_ALL)))
    before = Window.partitionBy("ticker").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    merged = {"min": F.min, "max": F.max, "last": lambda c: F.last(c, ignorenulls=True)}
    prefix = totals.select("ticker", "chunk", *[merged.get(c, F.sum)(F.col(c)).over(before).alias(f"b_{c}") for c in running])
    joined = rows.join(prefix, ["ticker", "chunk"])

    def both(c: str, kind: str) -> Column:  # a digit less than the widest decimal leaves room for the sum
        return F.coalesce(F.col(f"b_{c}"), F.lit(0)).cast(kind) + F.coalesce(F.col(f"l_{c}"), F.lit(0)).cast(kind)

    n, vn = both("n", "long"), both("vn", "long")
    total, vsum = (C.sum_of_parts(both(f"{c}sum", "decimal(37,18)"), both(f"{c}large", "double")) for c in ("", "v"))
    avg_price = _mean(total, n, F.least("b_min", "l_min"), F.greatest("b_max", "l_max"))
    out = joined.select(
        "offset", "ticker", "date",
        avg_price.alias("avg_price"),
        F.least("b_min", "l_min").alias("min_price"),
        F.greatest("b_max", "l_max").alias("max_price"),
        F.when(vn > 0, F.try_divide(vsum, vn)).otherwise(F.lit(0.0)).alias("avg_volume"),
        C.trend(F.coalesce("l_last", "b_last"), avg_price).alias("trend"),
        n.cast("long").alias("data_points"),
    ).filter(F.col("data_points") >= min_points)
    return out.select("offset", "ticker", "date", "avg_price", "min_price", "max_price", "avg_volume",
                      "trend", C.trend_label("trend").alias("trend_label"), "data_points")


def round_for_wire(stats: DataFrame) -> DataFrame:
    """Prices to 6 decimals, volume to 2 and trend to 4, as published."""
    return stats.withColumns({
        "avg_price": C.round_half_even("avg_price", 6),
        "min_price": C.round_half_even("min_price", 6),
        "max_price": C.round_half_even("max_price", 6),
        "avg_volume": C.round_half_even("avg_volume", 2),
        "trend": C.round_half_even("trend", 4),
    })


def latest_stats(quotes: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """The last row that ``running_stats`` gives for every warm ticker.

    One aggregation by ticker: each task sends one partial row per ticker.
    """
    p, v, offset = F.col("adj_close"), F.col("volume"), F.col("offset")
    totals = quotes.filter(has_ticker()).groupBy("ticker").agg(
        F.max(offset).alias("offset"), F.max_by("date", offset).alias("date"),
        F.count(p).alias("n"), C.sum_of_parts(F.sum(C.exact_part(p)), F.sum(C.large_part(p))).alias("total"), F.min(p).alias("min_price"), F.max(p).alias("max_price"),
        F.max_by(p, F.when(p.isNotNull(), offset)).alias("last"),
        F.coalesce(F.try_divide(C.sum_of_parts(F.sum(C.exact_part(v)), F.sum(C.large_part(v))), F.count(v)), F.lit(0.0)).alias("avg_volume"))
    avg_price = _mean("total", "n", "min_price", "max_price")
    return (totals.filter(F.col("n") >= min_points)
            .withColumn("avg_price", avg_price)
            .withColumn("trend", C.trend("last", F.col("avg_price")))
            .select("ticker", "offset", "date", "avg_price", "min_price", "max_price", "avg_volume", "trend",
                    C.trend_label("trend").alias("trend_label"), F.col("n").alias("data_points")))
