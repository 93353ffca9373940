"""Report tables of the signals dashboard over the predictions topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import messages as M
from tickwise.operators import reports as RP
from tickwise.plans import tables

SNAPSHOT_SIZE = 5000


def decoded_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every prediction message, decoded (repeated deliveries kept)."""
    return M.decode_signals(tables.signal_log(spark, tables_dir))


def prediction_snapshot(spark: SparkSession, tables_dir: str, n: int = SNAPSHOT_SIZE) -> DataFrame:
    """The oldest n prediction messages, decoded, as a dashboard refresh sees them."""
    return M.decode_signals(M.oldest(tables.signal_log(spark, tables_dir), n))


def signal_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.signal_kpis(decoded_signals(spark, tables_dir))


def signal_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.signal_distribution(decoded_signals(spark, tables_dir))


def confidence_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.confidence_histogram(decoded_signals(spark, tables_dir))


def signal_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.signal_tickers(decoded_signals(spark, tables_dir))


def top_up_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.top_up_tickers(decoded_signals(spark, tables_dir))


def latest_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.latest_signals(decoded_signals(spark, tables_dir))


def default_ticker(preds: DataFrame) -> str | None:
    """The ticker a picker preselects: the first non-empty one in sorted order."""
    return preds.filter(F.col("ticker") != "").agg(F.min("ticker")).first()[0]


def ticker_signal_series(spark: SparkSession, tables_dir: str, ticker: str | None = None) -> DataFrame:
    preds = decoded_signals(spark, tables_dir)
    return RP.ticker_signal_series(preds, ticker if ticker is not None else default_ticker(preds))


def ticker_signal_points(spark: SparkSession, tables_dir: str, ticker: str | None = None,
                         signal: str = "UP") -> DataFrame:
    preds = decoded_signals(spark, tables_dir)
    return RP.ticker_signal_points(preds, ticker if ticker is not None else default_ticker(preds), signal)


def signal_dashboard_tables(spark: SparkSession, tables_dir: str,
                            n: int = SNAPSHOT_SIZE) -> dict[str, DataFrame]:
    snap = prediction_snapshot(spark, tables_dir, n)
    return RP.dashboard_tables(snap, default_ticker(snap))


def signal_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard over the oldest 5,000 messages, as one long table:
    each report table's rows as ``(report, row)`` with the row as JSON."""
    out = None
    for name, table in signal_dashboard_tables(spark, tables_dir).items():
        rows = table.select(F.lit(name).alias("report"),
                            F.to_json(F.struct(*table.columns)).alias("row"))
        out = rows if out is None else out.unionByName(rows)
    return out
