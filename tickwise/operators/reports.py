"""Report tables over decoded prediction messages (the signals dashboard).

Every function takes any predictions table ``(offset, ticker, date,
adj_close, volume, prediction, signal, probability)`` and returns a small
DataFrame; top-k reports are bounded ``orderBy(...).limit(k)`` plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.stats import histogram, value_shares

CONFIDENCE_BINS = 30


def signal_kpis(preds: DataFrame) -> DataFrame:
    """Total, UP and DOWN counts and shares, and mean confidence."""
    s = F.col("signal")
    total = F.count(F.lit(1))
    up = F.count_if(s == "UP")
    down = F.count_if(s == "DOWN")
    return preds.agg(
        total.alias("total"), up.alias("up"), down.alias("down"),
        F.try_divide(up * 100.0, total).alias("up_pct"),
        F.try_divide(down * 100.0, total).alias("down_pct"),
        F.avg("probability").alias("avg_probability"))


def signal_distribution(preds: DataFrame) -> DataFrame:
    """Predictions per signal value with their share; each row carries its label."""
    return value_shares(preds, "signal")


def confidence_histogram(preds: DataFrame, bins: int = CONFIDENCE_BINS) -> DataFrame:
    return histogram(preds, "probability", bins)


def signal_tickers(preds: DataFrame) -> DataFrame:
    return preds.filter(F.col("ticker").isNotNull()).select("ticker").distinct().orderBy("ticker")


def top_up_tickers(preds: DataFrame, k: int = 10) -> DataFrame:
    """The k tickers with the most UP signals (ties by ticker)."""
    counts = (preds.filter((F.col("signal") == "UP") & F.col("ticker").isNotNull())
              .groupBy("ticker").agg(F.count(F.lit(1)).alias("up_count")))
    top = counts.orderBy(F.desc("up_count"), F.asc("ticker")).limit(k)
    w = Window.orderBy(F.desc("up_count"), F.asc("ticker"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "ticker", "up_count")


def latest_signals(preds: DataFrame, k: int = 20) -> DataFrame:
    """The k most recent predictions by trading date, newest first."""
    order = [F.col("date").desc_nulls_last(), F.col("ticker").asc_nulls_last(), F.col("offset").asc()]
    top = preds.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "offset", "date", "ticker",
                      "adj_close", "signal", "probability")


def ticker_signal_series(preds: DataFrame, ticker: str) -> DataFrame:
    return (preds.filter(F.col("ticker") == F.lit(ticker))
            .select("offset", "date", "adj_close", "volume", "signal").orderBy("date", "offset"))


def ticker_signal_points(preds: DataFrame, ticker: str, signal: str) -> DataFrame:
    return (preds.filter((F.col("ticker") == F.lit(ticker)) & (F.col("signal") == F.lit(signal)))
            .select("offset", "date", "adj_close").orderBy("date", "offset"))


def dashboard_tables(preds: DataFrame, ticker: str | None = None) -> dict[str, DataFrame]:
    """All report tables of the dashboard for one predictions table."""
    tables = {
        "kpis": signal_kpis(preds),
        "distribution": signal_distribution(preds),
        "confidence": confidence_histogram(preds),
        "tickers": signal_tickers(preds),
        "top_up": top_up_tickers(preds),
        "latest": latest_signals(preds),
    }
    if ticker is not None:
        tables["series"] = ticker_signal_series(preds, ticker)
        tables["up_points"] = ticker_signal_points(preds, ticker, "UP")
        tables["down_points"] = ticker_signal_points(preds, ticker, "DOWN")
    return tables
