"""Signal reports over made-up predictions with missing values, ties and a repeated delivery."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tickwise import schemas
from tickwise.operators import reports as RP
from tickwise.plans import dashboard
from tickwise.session import fresh_dir

# (ticker, day of January 2020, signal, probability), one row per offset; offset 1 repeats offset 0.
SIGNALS = [("A", 2, "UP", 1.0), ("A", 2, "UP", 1.0), ("B", 3, "UP", 0.625), ("B", None, "DOWN", 0.5),
           (None, 3, "UP", 0.875), ("C", 1, "DOWN", 0.75), ("B", 1, "UP", None), ("C", 3, None, 0.5)]


@pytest.fixture(scope="module")
def preds(spark):
    rows = [(i, t, d and dt.date(2020, 1, d), 2.0, 3.0, None, s, p) for i, (t, d, s, p) in enumerate(SIGNALS)]
    return spark.createDataFrame(rows, "offset long, ticker string, date date, adj_close double, volume double, "
                                       "prediction int, signal string, probability double")


def rows_of(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_totals_count_every_delivery(preds):
    assert tuple(RP.signal_kpis(preds).first()) == (8, 5, 2, 62.5, 25.0, 0.75)
    assert rows_of(RP.signal_distribution(preds), "signal", "n") == [("UP", 5), ("DOWN", 2)]
    assert rows_of(RP.confidence_histogram(preds, bins=2), "bin", "lo", "hi", "n") == [(1, 0.5, 0.75, 3), (2, 0.75, 1.0, 4)]


def test_rankings_break_ties_by_ticker_and_offset(preds):
    assert rows_of(RP.top_up_tickers(preds), "rank", "ticker", "up_count") == [(1, "A", 2), (2, "B", 2)]
    assert rows_of(RP.top_up_tickers(preds, k=1), "ticker") == [("A",)]
    latest = rows_of(RP.latest_signals(preds), "rank", "offset")
    assert latest == list(enumerate([2, 7, 4, 0, 1, 6, 5, 3], start=1))


def test_one_ticker_is_matched_exactly(preds):
    assert rows_of(RP.signal_tickers(preds), "ticker") == [("A",), ("B",), ("C",)]
    assert {r[0] for r in rows_of(RP.ticker_signal_series(preds, "B"), "offset")} == {2, 3, 6}
    assert rows_of(RP.ticker_signal_points(preds, "B", "UP"), "offset") == [(6,), (2,)]
    assert rows_of(RP.ticker_signal_series(preds, "b"), "offset") == []


def dashboard_of(spark, values):
    folder = fresh_dir(spark, "test-dashboard")
    log = [(i, dt.datetime(2020, 1, 1), v) for i, v in enumerate(values)]
    spark.createDataFrame(log, schemas.TOPIC).write.parquet(f"{folder}/signal_messages.parquet")
    found = {}
    for r in dashboard.signal_dashboard(spark, folder).collect():
        found.setdefault(r["report"], []).append(json.loads(r["row"]))
    return found


def test_dashboard_holds_every_report(spark):
    found = dashboard_of(spark, [json.dumps({"ticker": t, "date": d and f"2020-01-0{d}", "adj_close": 2.0, "signal": s, "probability": p})
                                 for t, d, s, p in SIGNALS])
    assert found["kpis"] == [{"total": 8, "up": 5, "down": 2, "up_pct": 62.5, "down_pct": 25.0, "avg_probability": 0.75}]
    assert [r["ticker"] for r in found["top_up"]] == ["A", "B"]
    assert [r["offset"] for r in found["up_points"]] == [0, 1] == [r["offset"] for r in found["series"]]
    assert sum(r["n"] for r in found["confidence"]) == 7 and "down_points" not in found


def test_dashboard_of_an_empty_log_counts_nothing(spark):
    found = dashboard_of(spark, [])
    assert (found["kpis"][0]["total"], found["kpis"][0]["up"]) == (0, 0)
    assert not {"tickers", "top_up", "latest", "series", "distribution"} & set(found)
