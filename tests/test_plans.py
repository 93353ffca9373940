"""Plan shape: no Python in batch plans, pruned scans, pushed filters, and
per-ticker windows; the codec round trips."""

from __future__ import annotations

import json

from tickwise.operators import messages as M
from tickwise.plans import bars, explore, messages, prepare


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_jobs_run_no_python(spark, tables):
    for df in (bars.build_features(spark, tables), bars.rejected_bars(spark, tables),
               explore.feature_correlation_matrix(spark, tables), messages.running_stats_log(spark, tables),
               messages.decode_quote_messages(spark, tables)):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_scan_reads_only_needed_columns(spark, tables):
    text = plan(bars.list_bar_files(spark, tables))
    assert "ReadSchema: struct<path:string,size_bytes:bigint>" in text


def test_filter_on_dates_reaches_the_scan(spark, tables):
    path = f"{tables}/daily_bars.parquet"
    df = spark.read.parquet(path).filter("file_path = '/landing/daily/AAES.csv'").select("date")
    assert "PushedFilters: [IsNotNull(file_path), EqualTo(file_path,/landing/daily/AAES.csv)]" in plan(df)


def test_feature_windows_are_partitioned_by_ticker(spark, tables):
    text = plan(bars.build_features(spark, tables))
    assert "Window [" in text and "hashpartitioning(ticker" in text
    assert "SinglePartition" not in text


def test_encoded_messages_decode_to_the_same_rows(spark, tables):
    feats = prepare.scaled_features(spark, tables)
    enc = M.encode_feature_messages(feats, keep=["ticker", "date"])
    sample = json.loads(enc.first().value)
    assert list(sample) == ["Date", "Adj Close", "Volume", "ticker", "target", "volatility", "MA5_ratio",
                            "MA20_ratio", "MA_cross", "price_change", "day_of_week", "month"]
    from pyspark.sql import functions as F
    log = enc.select(F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("published_at"),
                     "value")
    back = M.decode_quotes(log).drop("offset", "published_at")
    assert back.exceptAll(feats).count() == 0 and feats.exceptAll(back).count() == 0


def test_feature_csv_round_trip_is_exact(spark, tables):
    prepared = prepare.prepare(spark, tables, report=False)
    back = prepare.read_feature_csv(spark, prepared.csv_path)
    assert back.exceptAll(prepared.features).count() == 0
    assert prepared.features.exceptAll(back).count() == 0


def test_published_messages_keep_ticker_date_order(spark, tables):
    pub = messages.publish_feature_messages(spark, tables, n=1000, rows_per_segment=300)
    rows = pub.orderBy("seq").collect()
    assert [r.seq for r in rows] == list(range(len(rows)))
    keys = [(r.key, json.loads(r.value)["Date"]) for r in rows]
    assert keys == sorted(keys)


def test_first_rows_equal_a_full_sort(spark):
    import datetime as dt
    from tickwise.schemas import SCALED_FEATURE_ROW
    # Made-up feature rows: several bars per ticker and day, tickers of different lengths.
    rows = [(dt.date(2020, 1, 1 + (i % 5)), float(i % 7), float(i), f"T{i % 4}", i % 2, 0.1, 1.0, 1.0, 0.0, 0.0,
             i % 5, 1) for i in range(97)]
    df = spark.createDataFrame(rows, SCALED_FEATURE_ROW)
    cols = df.columns
    order = M.publish_order(df)
    expected = sorted((tuple(r[c] for c in order) for r in df.collect()))
    for n in (1, 10, 24, 25, 26, 50, 97, 500):
        got = M.first_rows(df, n).orderBy("seq").collect()
        assert [r.seq for r in got] == list(range(min(n, 97)))
        assert [tuple(r[c] for c in order) for r in got] == expected[:n]
        assert got and set(got[0].asDict()) == {"seq", *cols}


def test_oldest_messages_equal_a_full_sort(spark):
    import datetime as dt
    from tickwise import schemas
    # Made-up log: unique, non-contiguous offsets in shuffled order.
    offsets = [(i * 37) % 1009 * 3 + 5 for i in range(1009)]
    log = spark.createDataFrame([(o, dt.datetime(2024, 1, 1), "{}") for o in offsets], schemas.TOPIC).repartition(7)
    for n in (1, 10, 500, 1008, 1009, 5000):
        for accuracy in (20, 10_000):
            got = [r.offset for r in M.oldest(log, n, accuracy).orderBy("offset").collect()]
            assert got == sorted(offsets)[:n]
    assert M.oldest(log, None).count() == len(offsets)
