"""Hand-worked cases where rounding, partitioning or loose parsing once could change a result."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickwise.operators import messages as M
from tickwise.operators.running import running_stats
from tickwise.operators.quality import grade_bars
from tickwise.plans.prepare import read_feature_csv, write_feature_csv
from tickwise.sources.files import read_bar_csv
from tickwise import schemas


@pytest.mark.parametrize("payload", [
    "{'ticker': 'A'}", '{"ticker":"A"} trailing', '{"ticker":"A"}{"ticker":"B"}', '{"ticker":"A"},{"ticker":"B"}',
    '[{"ticker":"A"}]', "", "null", "7", '{"ticker":"A"'])
def test_a_payload_that_is_not_one_object_is_malformed(spark, payload):  # made up for the test
    log = spark.createDataFrame([(1, dt.datetime(2020, 1, 1), payload)], schemas.TOPIC)
    assert [r["reason"] for r in M.quote_rejects(log).collect()] == ["malformed"]


@pytest.mark.parametrize("price", [0.1, 0.3, 0.7, 1.1])
def test_constant_prices_have_no_upward_trend(spark, price):
    rows = spark.range(60).select(F.col("id").alias("offset"), F.lit("A").alias("ticker"), F.lit(dt.date(2020, 1, 1)).alias("date"),
                                  F.lit(price).alias("adj_close"), F.lit(1.0).alias("volume"))
    for chunk in (7, 1 << 22):
        assert {r[0] for r in running_stats(rows, chunk_offsets=chunk).select("trend_label").collect()} == {"DOWN"}


def test_a_volume_beyond_whole_numbers_is_rejected(spark):
    bars = spark.createDataFrame([("A", dt.date(2020, 1, d), 1.0, 1.0, 1.0, 1.0, 1.0, v)
                                  for d, v in ((1, 5.0), (2, 1e19), (3, float("inf")))],
                                 "ticker string, date date, open double, high double, low double, close double, "
                                 "adj_close double, volume double").select(*schemas.BAR.fieldNames())
    found = {r["date"].day: r["failed_rule"] for r in grade_bars(bars).collect()}
    assert found == {1: None, 2: "non_positive", 3: "non_positive"}


def test_tickers_keep_their_spaces_in_the_feature_file(spark, tmp_path):
    row = {f.name: 1 for f in schemas.SCALED_FEATURE_ROW.fields}
    rows = [tuple({**row, "date": dt.date(2020, 1, 1), "ticker": t}.get(f.name) if f.name in ("date", "ticker")
                  else (1.0 if f.dataType.simpleString() == "double" else 1) for f in schemas.SCALED_FEATURE_ROW.fields)
            for t in (" A", "A ")]
    write_feature_csv(spark.createDataFrame(
        [tuple({"date": dt.date(2020, 1, 1), "ticker": t}.get(f.name, v) for f, v in zip(schemas.SCALED_FEATURE_ROW.fields, r))
         for r, t in zip(rows, (" A", "A "))], schemas.SCALED_FEATURE_ROW), str(tmp_path / "csv"))
    assert {r["ticker"] for r in read_feature_csv(spark, str(tmp_path / "csv")).collect()} == {" A", "A "}


def test_a_file_with_another_column_order_is_an_error(spark, tmp_path):
    (tmp_path / "A.csv").write_text("Date,Close,Open,High,Low,Adj Close,Volume\n2020-01-01,1,2,3,4,5,6\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_bar_csv(spark, str(tmp_path / "A.csv")).collect()
