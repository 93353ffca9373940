"""What prices did after each signal: outcomes, accuracy and a backtest.

Bars and signals are first reduced to one row per ticker and trading day, by
aggregation, so a busy ticker or a repeated delivery costs no more than its
days; the windows over a ticker's days are as long as the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.messages import has_ticker
from tickwise.schemas import BAR_ORDER


def daily_prices(clean: DataFrame) -> DataFrame:
    """``price`` per ticker and day of ``clean`` bars; of several bars of a day the last in the order of labels counts."""
    return clean.groupBy("ticker", "date").agg(F.max_by("adj_close", F.struct(*BAR_ORDER[1:])).alias("price"))


def daily_returns(clean: DataFrame) -> DataFrame:
    """``daily_prices`` with ``next_return`` up to the ticker's next day with a bar.

    ``next_price`` is that of the next day; both are null on a ticker's last day.
    """
    next_price = F.lead("price").over(Window.partitionBy("ticker").orderBy("date"))
    return (daily_prices(clean).withColumn("next_price", next_price)
            .withColumn("next_return", F.try_divide("next_price", "price") - 1))


def final_signals(preds: DataFrame) -> DataFrame:
    """``signal`` and ``probability`` per ticker and date, from the message with the highest offset."""
    latest = F.max_by(F.struct("signal", "probability"), F.col("offset")).alias("m")
    return (preds.filter(has_ticker() & F.col("date").isNotNull()).groupBy("ticker", "date").agg(latest)
            .select("ticker", "date", "m.signal", "m.probability"))


def _correct() -> Column:
    rose = F.col("next_price") > F.col("price")
    return F.when(F.col("next_return").isNull(), None).when(F.col("signal") == "UP", rose).when(F.col("signal") == "DOWN", ~rose)


def signal_outcomes(preds: DataFrame, clean: DataFrame) -> DataFrame:
    """Each ticker's signal of a day, with the price of that day and whether the next price proved it right.

    An 'UP' is right when the next price is strictly higher, a 'DOWN' when it
    is not. ``correct`` is null while there is no next price, and for other signals.
    """
    return (final_signals(preds).join(daily_returns(clean), ["ticker", "date"], "left")
            .select("ticker", "date", "signal", "probability", "price", "next_return", _correct().alias("correct")))


def signal_accuracy(outcomes: DataFrame) -> DataFrame:
    """Per signal, how many outcomes are known and which share of them proved it right."""
    return (outcomes.filter(F.col("correct").isNotNull()).groupBy("signal")
            .agg(F.count(F.lit(1)).alias("known"), F.count_if("correct").alias("correct"))
            .withColumn("share", F.col("correct") / F.col("known")).orderBy("signal"))


def backtest(preds: DataFrame, clean: DataFrame) -> DataFrame:
    """Day by day, the mean return of tickers with an 'UP' signal and of all tickers, and both compounded.

    Days without a position return 0. The last two columns run over the
    calendar: one row per day.
    """
    ups = final_signals(preds).filter(F.col("signal") == "UP").select("ticker", "date", F.lit(True).alias("held"))
    r = F.col("next_return")
    days = (daily_returns(clean).filter(r.isNotNull()).join(ups, ["ticker", "date"], "left").groupBy("date")
            .agg(F.count_if("held").alias("positions"),
                 F.coalesce(F.avg(F.when(F.col("held"), r)), F.lit(0.0)).alias("strategy_return"),
                 F.avg(r).alias("market_return")))
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("date", "positions", "strategy_return", "market_return",
                       F.product(1 + F.col("strategy_return")).over(so_far).alias("equity"),
                       F.product(1 + F.col("market_return")).over(so_far).alias("market_equity"))
