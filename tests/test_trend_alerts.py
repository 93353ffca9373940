"""Alerts for any division of a made-up log into batches and after a restart, and messages held against predictions."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tickwise import schemas
from tickwise.operators import messages
from tickwise.sources import topics

PRICES = [10, 11, 12, 13, 14, 6, 13, None, 12]
LOG = [x for p in PRICES for x in (("A", p), ("b", 5))] + [(None, 1), ("", 1)]
ALERTS = [(10, "A", "DOWN"), (12, "A", "UP")]


def publish(spark, topic, start, stop, segment):
    rows = [(i, dt.datetime(2020, 1, 1), json.dumps({"ticker": t, "Adj Close": p, "Date": "2020-01-02"})) for i, (t, p) in enumerate(LOG)]
    topics.publish_log(spark.createDataFrame(rows[start:stop], schemas.TOPIC), topic, segment)


def test_lost_and_repeated_predictions_are_found(spark):
    features = {name: 1 for name in ("Adj Close", "Volume", "volatility", "MA5_ratio", "MA20_ratio", "MA_cross", "price_change", "day_of_week", "month")}

    def log(rows):
        values = [r if isinstance(r, str) else json.dumps(r) for r in rows]
        return spark.createDataFrame([(i, None, v) for i, v in enumerate(values)], schemas.TOPIC)

    sent = [("A", "2020-01-01"), ("A", "2020-01-01"), ("B", "2020-01-01"), (None, None), ("", "2020-01-01"), ("a", "2020-01-03")]
    scored = [("A", "2020-01-01 00:00:00"), ("B", "2020-01-01"), ("", "n/a"), ("a", "2020-01-03"), ("a", "2020-01-03"), (None, "x")]
    quotes = log([{"ticker": t, "Date": d, **features} for t, d in sent] + [{"ticker": "C", "Date": "2020-01-01"}, "{cut"])
    found = messages.reconcile(messages.decode_quotes(quotes), log([{"ticker": t, "date": d} for t, d in scored] + ["[]", "{cut"]))
    day = dt.date(2020, 1, 1)
    assert {(r["ticker"], r["date"]): (r["messages"], r["predictions"]) for r in found.collect()} == {
        ("A", day): (2, 1), ("", day): (1, 0), ("", None): (0, 1), ("a", dt.date(2020, 1, 3)): (1, 2)}
