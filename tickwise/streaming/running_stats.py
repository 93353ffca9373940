"""Running per-ticker statistics over a stream, a micro-batch at a time.

Each micro-batch is computed as ``tickwise.operators.running`` computes a whole
log, starting from the totals of every ticker's earlier messages. So the work
follows the number of messages, however many tickers a batch has. The totals are
a fixed-size row per ticker, kept beside the query's checkpoint. Two versions
alternate: batch n reads that of batch n - 1 and writes the other, so a batch that
is run again after a failure gives the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.running import MIN_POINTS, TOTALS, add_totals, running_stats, trend_turns
from tickwise.streaming.sinks import read_output


def _with_totals(folder: str, rows_of: Callable[[DataFrame, DataFrame], DataFrame],
                 write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes ``rows_of`` a batch of decoded quotes and the totals before it."""
    def step(quotes: DataFrame, batch_id: int) -> None:
        spark = quotes.sparkSession
        schema = spark.createDataFrame([], f"{TOTALS}, batch long").schema
        held = read_output(spark, f"{folder}/{(batch_id - 1) % 2}", schema).filter(F.col("batch") == batch_id - 1).drop("batch")
        quotes.persist()
        try:
            add_totals(held, quotes).withColumn("batch", F.lit(batch_id).cast("long")) \
                .write.mode("overwrite").parquet(f"{folder}/{batch_id % 2}")
            write(rows_of(quotes, held), batch_id)
        finally:
            quotes.unpersist()
    return step


def write_statistics(folder: str, write: Callable[[DataFrame, int], None], min_points: int = MIN_POINTS) -> Callable[[DataFrame, int], None]:
    """Hands ``write`` the statistics rows of each batch of decoded quotes; totals are kept in ``folder``."""
    return _with_totals(folder, lambda quotes, held: running_stats(quotes, min_points, held=held), write)


def write_alerts(folder: str, write: Callable[[DataFrame, int], None], min_points: int = MIN_POINTS) -> Callable[[DataFrame, int], None]:
    """Hands ``write`` the statistics rows at which a ticker's trend turns; a ticker's first row is no alert."""
    return _with_totals(folder, lambda quotes, held: trend_turns(running_stats(quotes, min_points, held=held), held, min_points), write)
