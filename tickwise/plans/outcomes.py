"""Jobs that hold published signals against later prices, and bar histories against the trading calendar."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import gaps as G
from tickwise.operators import messages as M
from tickwise.operators import outcomes as O
from tickwise.operators import quality as Q
from tickwise.operators import related as RT
from tickwise.plans import bars, dashboard, tables
from tickwise.session import fresh_dir

log = logging.getLogger("tickwise")


def signal_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every signal's outcome, written to a table and returned as read back; logs the share of correct ones."""
    path = fresh_dir(spark, "signal-outcomes")
    O.signal_outcomes(dashboard.decoded_signals(spark, tables_dir), bars.clean_bars(spark, tables_dir)).write.parquet(path)
    outcomes = spark.read.parquet(path)
    for row in O.signal_accuracy(outcomes).collect():
        log.info("%s signals: %s outcomes known, %.4f correct", row["signal"], row["known"], row["share"])
    return outcomes


def signal_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of UP and of DOWN signals that the next price proved right."""
    return O.signal_accuracy(signal_outcomes(spark, tables_dir))


def backtest_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What following the UP signals would have earned, against holding every ticker."""
    return O.backtest(dashboard.decoded_signals(spark, tables_dir), bars.clean_bars(spark, tables_dir))


def bar_history_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trading days missing from each ticker's clean history."""
    return G.history_gaps(Q.grade_bars(bars.typed_bars(spark, tables_dir)))


def scoring_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers and dates whose messages were lost, or scored more than once, by the scoring service."""
    return M.reconcile(M.decode_quotes(tables.quote_log(spark, tables_dir)), tables.signal_log(spark, tables_dir))


def related_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten tickers that move most like each ticker, from daily returns stored once."""
    path = fresh_dir(spark, "return-series")
    RT.return_series(bars.clean_bars(spark, tables_dir)).write.parquet(path)
    return RT.related_tickers(spark.read.parquet(path))
