"""Outcomes of signals, backtests and gaps over small histories that are worked out by hand. All prices are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from tickwise.operators import gaps, outcomes, quality
from tickwise.schemas import BAR

DAY = lambda n: dt.date(2020, 1, n)


def bars(spark, prices):
    """Clean one-price bars from (ticker, day, price)."""
    return spark.createDataFrame([(t, DAY(d), p, p, p, p, p, 5.0) for t, d, p in prices], BAR)


def signals(spark, rows):
    return spark.createDataFrame([(i, t, d and DAY(d), s, 0.5) for i, (t, d, s) in enumerate(rows)],
                                 "offset long, ticker string, date date, signal string, probability double")


def test_a_signal_is_right_when_the_next_price_proves_it(spark):
    clean = bars(spark, [("A", 1, 10.0), ("A", 2, 10.0), ("A", 5, 12.0), ("B", 1, 4.0), ("B", 2, 3.0), ("C", 1, 5.0), ("C", 1, 6.0), ("C", 2, 5.5)])
    preds = signals(spark, [("A", 1, "UP"), ("A", 2, "UP"), ("A", 5, "UP"), ("B", 1, "UP"), ("B", 1, "DOWN"), ("a", 1, "UP"),
                            ("C", 1, None), ("B", None, "UP"), ("", 1, "UP"), (None, 1, "UP"), ("B", 3, "UP")])
    result = outcomes.signal_outcomes(preds, clean)
    found = {(r["ticker"], r["date"].day): (r["signal"], r["price"], r["correct"]) for r in result.collect()}
    assert found == {("A", 1): ("UP", 10.0, False), ("A", 2): ("UP", 10.0, True), ("A", 5): ("UP", 12.0, None),
                     ("B", 1): ("DOWN", 4.0, True), ("a", 1): ("UP", None, None), ("C", 1): (None, 6.0, None), ("B", 3): ("UP", None, None)}
    assert [tuple(r) for r in outcomes.signal_accuracy(result).collect()] == [("DOWN", 1, 1, 1.0), ("UP", 2, 1, 0.5)]


def test_returns_compound_from_day_to_day(spark):
    clean = bars(spark, [("A", 1, 10.0), ("A", 2, 11.0), ("A", 3, 11.0), ("B", 1, 20.0), ("B", 2, 20.0), ("B", 3, 30.0)])
    found = outcomes.backtest(signals(spark, [("A", 1, "DOWN"), ("A", 1, "UP"), ("A", 1, "UP"), ("B", 1, "DOWN")]), clean).orderBy("date").collect()
    assert [(r["date"].day, r["positions"]) for r in found] == [(1, 1), (2, 0)]
    assert [x for r in found for x in r[2:]] == pytest.approx([0.1, 0.05, 1.1, 1.05, 0.0, 0.25, 1.1, 1.3125])


def test_gaps_are_runs_of_missed_trading_days(spark):
    every_day = [("all", d, 1.0) for d in range(1, 7)]
    table = bars(spark, every_day + [("A", 1, 1.0), ("A", 1, 2.0), ("A", 4, 1.0), ("A", 6, 1.0), ("B", 3, 1.0), ("A", 2, 0.0), ("A", 20, -1.0)])
    found = gaps.history_gaps(quality.grade_bars(table)).collect()
    assert {(r["ticker"], r["first_missing"].day, r["last_missing"].day, r["missing_days"], r["rejected_days"]) for r in found} == {
        ("A", 2, 3, 2, 1), ("A", 5, 5, 1, 0)}


def test_empty_tables(spark):
    none = bars(spark, [])
    assert outcomes.signal_outcomes(signals(spark, []), none).count() == outcomes.backtest(signals(spark, []), none).count() == 0
    assert gaps.history_gaps(quality.grade_bars(none)).count() == 0
