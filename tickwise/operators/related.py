"""Tickers whose daily returns move alike.

Each ticker's returns become one row, no longer than the calendar. Tickers
are dealt into blocks of bounded size, and every two blocks meet in one task,
which correlates all their pairs by matrix products and keeps each ticker's
best peers. Only these leave the task, so no table of all pairs exists.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.outcomes import daily_prices

BLOCK_TICKERS = 256
# Sums lose too many digits below this share of variance in the mean square; such pairs are computed directly.
_CANCELLED = 1e-6
_PAIR = "ticker string, peer string, r double, common_days long"


def return_series(clean: DataFrame) -> DataFrame:
    """One row per ticker of ``clean`` bars: ``days`` (since 1970) and the ``returns`` since the previous day with a bar."""
    before = F.lag("price").over(Window.partitionBy("ticker").orderBy("date"))
    returns = daily_prices(clean).withColumn("r", F.try_divide("price", before) - 1).filter(F.col("r").isNotNull())
    return (returns.groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct(F.unix_date("date").alias("day"), "r"))).alias("s"))
            .select("ticker", F.col("s.day").alias("days"), F.col("s.r").alias("returns")))


def _correlate(a: np.ndarray, b: np.ndarray, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation and common days of every row of ``a`` with every row of ``b``; NaN where days are missing or returns constant."""
    in_a, in_b = (~np.isnan(m) * 1.0 for m in (a, b))
    x, y = (np.nan_to_num(m - np.nanmean(m, axis=1, keepdims=True)) for m in (a, b))
    n = in_a @ in_b.T
    with np.errstate(divide="ignore", invalid="ignore"):
        sx, sy, sxx, syy = x @ in_b.T, in_a @ y.T, x ** 2 @ in_b.T, in_a @ (y ** 2).T
        vx, vy = sxx - sx ** 2 / n, syy - sy ** 2 / n
        r = (x @ y.T - sx * sy / n) / np.sqrt(vx * vy)
    enough = n >= min_days
    r[~enough] = np.nan
    for i, j in np.argwhere(enough & ~((vx > _CANCELLED * sxx) & (vy > _CANCELLED * syy))):
        common = (in_a[i] * in_b[j]).astype(bool)
        p, q = a[i, common], b[j, common]
        r[i, j] = np.nan if np.ptp(p) == 0 or np.ptp(q) == 0 else np.corrcoef(p, q)[0, 1]
    return np.clip(np.round(r, 12), -1, 1), n


def _best(tickers: np.ndarray, peers: np.ndarray, r: np.ndarray, n: np.ndarray, peer_count: int) -> pd.DataFrame:
    """Each ticker's first peers by falling ``r``; ``peers`` are in order, which a stable sort keeps among ties."""
    order = np.argsort(-r, axis=1, kind="stable")[:, :peer_count]
    found = pd.DataFrame({"ticker": np.repeat(tickers, order.shape[1]), "peer": peers[order.ravel()],
                          "r": np.take_along_axis(r, order, 1).ravel(), "common_days": np.take_along_axis(n, order, 1).ravel()})
    return found.dropna(subset="r").astype({"common_days": "int64"})


def _compare_blocks(peer_count: int, min_days: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ticker", key=lambda names: names.map(str.encode))
        days = np.unique(np.concatenate(rows["days"].to_list()))
        matrix = np.full((len(rows), len(days)), np.nan)
        for i, (own, returns) in enumerate(zip(rows["days"], rows["returns"])):
            matrix[i, np.searchsorted(days, own)] = returns
        names, block = rows["ticker"].to_numpy(), rows["block"].to_numpy()
        low, high = block == key[0], block == key[1]
        if not low.any() or not high.any():
            return pd.DataFrame({"ticker": [], "peer": [], "r": [], "common_days": []})
        r, n = _correlate(matrix[low], matrix[high], min_days)
        if key[0] == key[1]:
            np.fill_diagonal(r, np.nan)
            return _best(names[low], names[low], r, n, peer_count)
        return pd.concat([_best(names[low], names[high], r, n, peer_count), _best(names[high], names[low], r.T, n.T, peer_count)])
    return compare


def related_tickers(series: DataFrame, peer_count: int = 10, min_days: int = 250, block_tickers: int = BLOCK_TICKERS) -> DataFrame:
    """The ``peer_count`` tickers with the highest correlation of returns with each ticker, over the days both have one.

    ``series`` comes from ``return_series`` and is read twice. Pairs with fewer than ``min_days`` common days,
    or with constant returns over these, are left out. Correlations are rounded to 12 decimals; ties go to
    the smaller ticker in binary order.
    """
    blocks = max(1, -(-series.count() // block_tickers))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = (series.filter(F.col("ticker").isNotNull()).withColumn("block", F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int"))
             .withColumn("other", other)
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other"))
    best = dealt.groupBy("low", "high").applyInPandas(_compare_blocks(peer_count, min_days), _PAIR)
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("r"), "peer"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= peer_count).select("ticker", "rank", "peer", "r", "common_days")
