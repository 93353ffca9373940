"""Running statistics: hand-worked cases, chunked scan, and the stream."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.operators import messages as M
from tickwise.operators import running as R
from tickwise.plans.messages import decode_quote_messages
from tickwise.session import fresh_dir
from tickwise.sources import topics

T0 = dt.datetime(2024, 1, 1)

# Made-up raw-topic messages for the tests below.
MISSING = object()


def message(ticker=MISSING, price=MISSING, volume=MISSING, **extra):
    body = {"Date": "2024-01-02 00:00:00"}
    if ticker is not MISSING:
        body["ticker"] = ticker
    if price is not MISSING:
        body["Adj Close"] = price
    if volume is not MISSING:
        body["Volume"] = volume
    body.update(extra)
    return json.dumps(body)


def log_df(spark, values, start=0):
    rows = [(start + i, T0 + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.TOPIC)


def stats(spark, values, **kw):
    return R.running_stats(M.decode_quotes(log_df(spark, values)), **kw).orderBy("offset").collect()


def test_warm_up_and_independent_price_and_volume_counts(spark):
    values = [message("T", 10, 100), message("T", 11, 200), message("T", 12, None), message("T", 13, 400),
              message("T", 14, 500), message("T", None, 600), message("T", 6, None)]
    got = stats(spark, values)
    assert [r.offset for r in got] == [4, 5, 6]
    a, b, c = got
    assert (a.avg_price, a.min_price, a.max_price, a.avg_volume, a.trend_label, a.data_points) == \
        (12.0, 10.0, 14.0, 300.0, "UP", 5)
    assert a.trend == pytest.approx(14 / 12)
    assert (b.avg_price, b.avg_volume, b.data_points) == (12.0, 360.0, 5)
    assert b.trend == pytest.approx(14 / 12)
    assert (c.avg_price, c.min_price, c.avg_volume, c.trend_label, c.data_points) == (11.0, 6.0, 360.0, "DOWN", 6)
    assert c.trend == pytest.approx(6 / 11)


def test_zero_prices_and_no_volume(spark):
    got = stats(spark, [message("T", 0)] * 5)
    assert [(r.trend, r.trend_label, r.avg_volume) for r in got] == [(1.0, "DOWN", 0.0)]
    got = stats(spark, [message("T", 2)] * 5)
    assert [(r.trend, r.trend_label) for r in got] == [(1.0, "DOWN")]


def test_messages_without_a_ticker_are_skipped(spark):
    values = [message(), message(None, 1), message("", 1), message("T", 1), message(" T", 1), message("t", 1)]
    values += [message("T", 1)] * 4
    got = stats(spark, values)
    assert [(r.ticker, r.data_points) for r in got] == [("T", 5)]


def test_nan_prices_and_malformed_payloads_are_not_counted(spark):
    values = ['{"ticker": "T", "Adj Close": NaN}', '{"ticker": "T", "Adj Cl'] + [message("T", 1)] * 5
    got = stats(spark, values)
    assert [r.data_points for r in got] == [5]


def assert_same_stats(got, expected, rel=1e-12):
    """Same rows by offset; sums may differ in the last bits (summation order)."""
    j = got.alias("g").join(expected.alias("e"), "offset", "full")
    diff = F.lit(0.0)
    for c in ("avg_price", "min_price", "max_price", "avg_volume", "trend"):
        d = F.abs(F.col(f"g.{c}") - F.col(f"e.{c}")) / F.greatest(F.abs(F.col(f"e.{c}")), F.lit(1e-300))
        diff = F.greatest(diff, F.coalesce(d, F.lit(0.0)))
    bad = (F.col("g.ticker").isNull() | F.col("e.ticker").isNull() | (F.col("g.ticker") != F.col("e.ticker"))
           | (F.col("g.data_points") != F.col("e.data_points"))
           | (F.col("g.trend_label") != F.col("e.trend_label"))
           | ~F.col("g.date").eqNullSafe(F.col("e.date")))
    row = j.agg(F.count_if(bad).alias("bad"), F.max(diff).alias("diff"), F.count(F.lit(1)).alias("n")).first()
    assert row.bad == 0 and (row.diff or 0.0) < rel and row.n == expected.count()


def test_chunked_scan_equals_one_chunk(spark, tables):
    quotes = decode_quote_messages(spark, tables)
    whole = R.running_stats(quotes)
    for chunk in (7, 1000):
        assert_same_stats(R.running_stats(quotes, chunk_offsets=chunk), whole)


def _topic(spark, log, segments):
    path = fresh_dir(spark, "test-topic")
    topics.publish_log(log, path, max(1, log.count() // segments))
    return path


# Their mean is 2, the last price, so the trend is exactly 1; plain sums of them depend on the order.
EVEN = [2.9, 3.0, 2.3, 1.7, 1.7, 2.5, 3.0, 2.2, 0.6, 1.7, 0.4, 2.0]


def test_payload_values_of_unexpected_types_are_missing_not_fatal(spark):
    # Made-up payloads: a number sent as text, NaN in an integer field, a list, a numeric ticker.
    values = ['{"ticker": "T", "Adj Close": "0.5", "month": NaN, "day_of_week": 1.0, "Date": "2024-01-02"}',
              '{"ticker": 5, "Adj Close": NaN, "Volume": [1], "target": "x", "Date": 20240102}',
              '[1, 2]', '{"ticker": "T", "Adj']
    log = log_df(spark, values)
    got = {r.offset: r for r in M.decode_quotes(log).collect()}
    assert sorted(got) == [0, 1]
    assert (got[0].adj_close, got[0].month, got[0].day_of_week) == (0.5, None, 1)
    assert (got[1].ticker, got[1].adj_close, got[1].volume, got[1].target, got[1].date) == ("5", None, None, None, None)
    rejects = {r.offset: r.reason for r in M.quote_rejects(log).collect()}
    assert rejects == {1: "bad_date", 2: "malformed", 3: "malformed"}


def test_segments_follow_the_log_by_whole_seconds(spark, tables):
    log = spark.read.schema(schemas.TOPIC).parquet(f"{tables}/quote_messages.parquet")
    topic = _topic(spark, log, 6)
    spans = (spark.read.parquet(topic).groupBy(F.unix_timestamp("_metadata.file_modification_time").alias("second"))
             .agg(F.min("offset").alias("first"), F.max("offset").alias("last")).orderBy("second").collect())
    assert len(spans) >= 5 and all(a["last"] < b["first"] for a, b in zip(spans, spans[1:]))
    assert spark.read.parquet(topic).count() == log.count()


def test_latest_statistics_are_the_last_row_of_every_ticker(spark):
    values = [message(t, p, v) for t, p, v in (("T", 10, 100), ("T", 11, None), ("U", 1, 1), ("T", 12, 300), ("T", 13, None),
                                               ("T", 14, 200), ("T", None, 600), ("U", 2, 2))]
    quotes = M.decode_quotes(log_df(spark, values))
    (row,) = R.latest_stats(quotes).collect()
    assert row.asDict() == R.running_stats(quotes).orderBy(F.desc("offset")).first().asDict()
    assert (row.offset, row.avg_price, row.avg_volume, row.data_points) == (6, 12.0, 300.0, 5)
