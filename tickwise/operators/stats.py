"""Exploratory statistics over bars and feature rows.

Small results (bin edges, quartiles) are computed by one aggregate and read
back as a handful of numbers; the data itself never leaves the executors.
Wide statistics are computed in one pass (one ``agg`` with many columns)
instead of one pass per column.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions import columns as C


def class_balance(df: DataFrame, col: str = "target", digits: int = 2) -> DataFrame:
    """Rows per value of ``col`` with their share in percent (rounded
    half-even), most frequent first. Values that never occur are absent."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    # The window runs over the handful of aggregated rows, not the data.
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    return (counts.withColumn("pct", F.bround(F.try_divide(F.col("n") * 100.0, total), digits))
            .orderBy(F.desc("n"), F.asc(col)))


def value_shares(df: DataFrame, col: str) -> DataFrame:
    """Rows per non-null value of ``col`` and their unrounded share."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    return (counts.withColumn("pct", F.try_divide(F.col("n") * 100.0, total))
            .orderBy(F.desc("n"), F.asc(col)))


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width histogram of the non-null values of ``col``.

    Bin b (1..bins) covers ``[mn + (b-1)w, mn + bw)``; the last bin also
    holds the maximum. All bins appear, empty ones with n = 0. When all
    values are equal everything lands in bin 1 and every bound is that value.
    """
    spark = df.sparkSession
    values = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    mn, mx = values.agg(F.min("v"), F.max("v")).first()
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if mn is None:
        return frame.select("bin", F.lit(None).cast("double").alias("lo"),
                            F.lit(None).cast("double").alias("hi"), F.lit(0).cast("long").alias("n"))
    width = (mx - mn) / bins
    if width > 0:
        b = F.least(F.floor((F.col("v") - F.lit(mn)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    else:
        b = F.lit(1)
    counts = values.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    bounds = frame.select(
        "bin",
        (F.lit(mn) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
        (F.lit(mn) + F.col("bin") * F.lit(width)).alias("hi"))
    # ``bins`` rows on each side: a bounded broadcast join.
    return (bounds.join(F.broadcast(counts), "bin", "left")
            .select("bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
            .orderBy("bin"))


def records_per_year(df: DataFrame, date_col: str = "date") -> DataFrame:
    return (df.groupBy(F.year(date_col).cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("n")).orderBy("year"))


def _co_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a task's rows say about every pair of columns: rows with both, means and centred sums of products.

    Row i, column j of each matrix is about column i where column j is present too.
    """
    n = mean = squares = products = None
    for batch in batches:
        x = np.column_stack([c.to_numpy(zero_copy_only=False).astype("f8") for c in batch.columns])
        there = ~np.isnan(x)
        known = there.astype("f8")
        middle = np.where(there, x, 0).sum(axis=0) / np.maximum(known.sum(axis=0), 1)
        x = np.where(there, x - middle, 0)
        m = known.T @ known
        off = (x.T @ known) / np.maximum(m, 1)
        new = m, middle[:, None] + off, (x * x).T @ known - m * off * off, x.T @ x - m * off * off.T
        if n is None:
            n, mean, squares, products = new
            continue
        total = np.maximum(n + m, 1)
        apart = np.where((n > 0) & (m > 0), new[1] - mean, 0)
        squares = squares + new[2] + apart * apart * n * m / total
        products = products + new[3] + apart * apart.T * n * m / total
        mean = (mean * n + new[1] * m) / total
        n = n + m
    if n is not None:
        i, j = np.triu_indices(len(n))
        columns = {"i": i.astype("i4"), "j": j.astype("i4"), "n": n[i, j], "x": mean[i, j], "y": mean[j, i],
                   "xx": squares[i, j], "yy": squares[j, i], "xy": products[i, j]}
        yield pa.RecordBatch.from_pydict(columns)


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation for every ordered pair of ``cols`` (long format).

    Each pair uses the rows where both values are present; r is null with
    fewer than two such rows or zero variance. One pass: every task sums up
    its rows in matrices over all columns and sends one row per pair; these are
    merged about the common means. r(a, b) and r(b, a) are the same computed number.
    """
    moments = df.select(*[C.nan_to_null(F.col(c).cast("double")).alias(f"v{i}") for i, c in enumerate(cols)]) \
        .mapInArrow(_co_moments, "i int, j int, n double, x double, y double, xx double, yy double, xy double")
    pair = Window.partitionBy("i", "j")  # one row per task
    dx, dy = (F.col(c) - F.try_divide(F.sum(F.col(c) * F.col("n")).over(pair), F.sum("n").over(pair)) for c in ("x", "y"))
    merged = moments.withColumns({"dx": dx, "dy": dy}).groupBy("i", "j").agg(
        F.sum("n").alias("n"), *[F.sum(F.col(a + b) + F.col("n") * F.col(f"d{a}") * F.col(f"d{b}")).alias(a + b) for a, b in ("xx", "yy", "xy")])
    r = F.when(F.col("n") > 1, F.try_divide("xy", F.sqrt("xx") * F.sqrt("yy")))
    # least/greatest skip nulls, so clip only a defined r.
    r = F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))
    name = lambda c: F.element_at(F.array(*map(F.lit, cols)), F.col(c) + 1)
    one = F.struct(name("i").alias("a"), name("j").alias("b"), F.col("r"))
    flipped = F.struct(name("j").alias("a"), name("i").alias("b"), F.col("r"))
    return merged.withColumn("r", r).select(F.inline(F.when(F.col("i") == F.col("j"), F.array(one)).otherwise(F.array(one, flipped))))


def target_correlations(matrix: DataFrame, label: str = "target") -> DataFrame:
    """Features ranked by |r| with the label (sign kept; null r ranks last)."""
    rows = matrix.filter((F.col("b") == label) & (F.col("a") != label))
    w = Window.orderBy(F.abs("r").desc_nulls_last(), F.asc("a"))
    # At most one row per feature: a window over a tiny table.
    return rows.select(F.row_number().over(w).cast("int").alias("rank"),
                       F.col("a").alias("feature"), "r")


def column_ranges(df: DataFrame, cols: list[str], key: str = "column") -> DataFrame:
    """Minimum and maximum of each column, one row per column, one scan."""
    one = df.agg(*[F.min(c).cast("double").alias(f"mn_{i}") for i, c in enumerate(cols)],
                 *[F.max(c).cast("double").alias(f"mx_{i}") for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(c).alias(key), F.col(f"mn_{i}").alias("min"), F.col(f"mx_{i}").alias("max"))
            for i, c in enumerate(cols)]
    return one.select(F.explode(F.array(*rows)).alias("p")).select(f"p.{key}", "p.min", "p.max")


def _tally(v: Column, low: float | None, high: float | None, listed: bool) -> Column:
    """Values below ``low``, at it, between the two and at ``high`` (None is no bound), and those between in order."""
    between = (F.lit(True) if low is None else v > low) & (F.lit(True) if high is None else v < high)
    return F.struct(*[F.count_if(c).alias(name) for name, c in (
        ("below", v < F.lit(low)), ("at_low", v == F.lit(low)), ("between", v.isNotNull() & between), ("at_high", v == F.lit(high)))],
        (F.sort_array(F.collect_list(F.when(between, v))) if listed else F.lit(None)).alias("values"))


def exact_quartiles(df: DataFrame, cols: list[str], probs: tuple[float, ...] = (0.25, 0.75),
                    accuracy: int = 10_000, most: int = 10_000) -> dict:
    """Exact linear-interpolation quantiles per column, from brackets that narrow pass by pass.

    A sketch of bounded rank error gives a value on either side of each
    target; the next pass counts the values below, at and between the two. If
    at most ``most`` can lie between, they are fetched and the rank is read
    off; else the bracket is sketched in turn, which leaves about a
    thousandth of it. The driver never gets more than ``most`` values per
    target, whatever the size of the table, and nothing is sorted as a whole.
    Returns ``{column: [q for each prob]}``, with None for a column without values.
    """
    v = [F.col(c).cast("double") for c in cols]
    counts = df.agg(*[F.count(x) for x in v]).first()
    found: dict[tuple, float] = {}
    # Per target the ranks to find, the open interval that holds them, and how many values come before it and lie in it.
    targets = {(i, p): ({math.floor(p * (n - 1)), math.ceil(p * (n - 1))}, None, None, 0, n)
               for i, n in enumerate(counts) if n for p in probs}
    slack = 2 / accuracy
    while targets:
        wide = {key: t for key, t in targets.items() if t[4] > most}
        brackets = {key: t[1:3] for key, t in targets.items()}
        if wide:
            sketches = []
            for (i, _), (ranks, low, high, before, size) in wide.items():
                inside = (F.lit(True) if low is None else v[i] > low) & (F.lit(True) if high is None else v[i] < high)
                ends = [max(0.0, (min(ranks) - before) / size - slack), min(1.0, (max(ranks) - before + 1) / size + slack)]
                sketches.append(F.percentile_approx(F.when(inside, v[i]), ends, accuracy))
            brackets |= dict(zip(wide, df.agg(*sketches).first()))
        listed = {key for key, t in targets.items() if key not in wide or t[4] * (2 * slack + 2 / accuracy) + 2 <= most}
        tallies = df.agg(*[_tally(v[key[0]], *brackets[key], key in listed) for key in targets]).first()
        left = {}
        for (key, (ranks, low, high, before, size)), tally in zip(targets.items(), tallies):
            start = tally["below"] + tally["at_low"]
            stop = start + tally["between"]
            if min(ranks) < tally["below"] or max(ranks) >= stop + tally["at_high"]:
                left[key] = ranks, low, high, before, size  # the sketch missed: look again with more slack
                slack *= 4
                continue
            for rank in ranks:
                if rank < start or rank >= stop:
                    found[key[0], rank] = brackets[key][rank >= stop]
                elif key in listed:
                    found[key[0], rank] = tally["values"][rank - start]
            rest = {rank for rank in ranks if (key[0], rank) not in found}
            if rest:
                left[key] = rest, *brackets[key], start, tally["between"]
        targets = left
    out = {}
    for i, (c, n) in enumerate(zip(cols, counts)):
        out[c] = [None] * len(probs) if not n else []
        for p in probs if n else ():
            position = p * (n - 1)
            low, high = found[i, math.floor(position)], found[i, math.ceil(position)]
            out[c].append(low + (high - low) * (position - math.floor(position)))
    return out


def approx_quartiles(df: DataFrame, cols: list[str], probs: tuple[float, ...] = (0.25, 0.75),
                     accuracy: int = 10_000) -> dict:
    """Approximate quantiles (Greenwald-Khanna sketch; rank error <= n / accuracy).

    One pass with constant memory per task; every result is a value of the
    column.
    """
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy).alias(f"q_{i}")
                   for i, c in enumerate(cols)]).first()
    return {c: (list(row[f"q_{i}"]) if row[f"q_{i}"] is not None else [None] * len(probs))
            for i, c in enumerate(cols)}


def iqr_outliers(df: DataFrame, cols: list[str], quartiles: dict, k: float = 1.5) -> DataFrame:
    """Count values strictly beyond ``k`` interquartile ranges of the quartiles.

    ``quartiles`` maps each column to ``[q1, q3]``. Counting is one scan for
    all columns. Nothing is removed.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        q1, q3 = quartiles[c]
        v = F.col(c)
        if q1 is None:
            aggs.append(F.lit(0).cast("long").alias(f"o_{i}"))
        else:
            iqr = q3 - q1
            aggs.append(F.count_if((v < F.lit(q1 - k * iqr)) | (v > F.lit(q3 + k * iqr))).alias(f"o_{i}"))
        aggs.append(F.count(v).alias(f"n_{i}"))
    one = df.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        q1, q3 = quartiles[c]
        rows.append(F.struct(
            F.lit(c).alias("column"),
            F.lit(q1).cast("double").alias("q1"),
            F.lit(q3).cast("double").alias("q3"),
            F.col(f"o_{i}").cast("long").alias("outliers"),
            F.try_divide(F.col(f"o_{i}") * 100.0, F.col(f"n_{i}")).alias("pct")))
    return one.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def longest_history(df: DataFrame, key: str = "ticker") -> DataFrame:
    """All rows of the key with the most rows (ties: smallest key)."""
    best = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.desc("_n"), F.asc(key)).limit(1).select(key))
    # One row: a broadcast semi join keeps the scan partitioned.
    return df.join(F.broadcast(best), key, "left_semi")


def series_of(df: DataFrame, key: str, value, cols: list[str], order: list[str]) -> DataFrame:
    """Rows whose ``key`` equals ``value`` exactly, in ``order``."""
    cond: Column = F.col(key) == F.lit(value)
    return df.filter(cond).select(*cols).orderBy(*order)
