"""Stretches of trading days that a ticker's clean history lacks.

The trading calendar is what the bars themselves show: every day on which some
ticker has a clean bar. Days are numbered once, so a gap is two neighbouring
numbers that are not consecutive, and no row is made for a day without a bar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def history_gaps(graded: DataFrame) -> DataFrame:
    """Every longest run of missing trading days between a ticker's first and last clean day.

    ``graded`` is the table of ``tickwise.operators.quality.grade_bars``.
    ``rejected_days`` of the ``missing_days`` had a bar that cleaning removed. The calendar
    has a row per day, so it is broadcast and numbered in one task.
    """
    days = (graded.filter(F.col("ticker").isNotNull() & F.col("date").isNotNull()).groupBy("ticker", "date")
            .agg(F.max(F.col("failed_rule").isNull()).alias("clean")))
    calendar = (days.filter("clean").select("date").distinct()
                .select("date", F.row_number().over(Window.orderBy("date")).alias("day")))
    history = Window.partitionBy("ticker").orderBy("day")
    before = F.last(F.when(F.col("clean"), F.col("day")), ignorenulls=True).over(history).alias("before")
    numbered = days.join(F.broadcast(calendar), "date").select("ticker", "clean", "day", before)
    # Each clean day with the rejected ones that follow it.
    runs = (numbered.filter(F.col("before").isNotNull()).groupBy("ticker", "before")
            .agg(F.count_if(~F.col("clean")).alias("rejected_days"))
            .withColumn("after", F.lead("before").over(Window.partitionBy("ticker").orderBy("before")))
            .filter(F.col("after") - F.col("before") > 1))
    first = F.broadcast(calendar.select(F.col("date").alias("first_missing"), (F.col("day") - 1).alias("before")))
    last = F.broadcast(calendar.select(F.col("date").alias("last_missing"), (F.col("day") + 1).alias("after")))
    return runs.join(first, "before").join(last, "after").select(
        "ticker", "first_missing", "last_missing", (F.col("after") - F.col("before") - 1).cast("long").alias("missing_days"), "rejected_days")
