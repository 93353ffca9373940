"""Hand-worked cases for loading, cleaning, labels and features."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.operators import features as FE
from tickwise.operators import quality as Q
from tickwise.sources import bars as B
from tickwise.sources import files as FS

D0 = dt.date(2024, 1, 1)


def bars_df(spark, rows):
    """rows: (ticker, day offset or date, open, high, low, close, adj_close, volume)."""
    out = []
    for t, d, *vals in rows:
        day = D0 + dt.timedelta(days=d) if isinstance(d, int) else d
        out.append((t, day, *[None if v is None else float(v) for v in vals]))
    return spark.createDataFrame(out, schemas.BAR)


def flat(ticker, prices, volume=100.0):
    """Bars whose open, high, low, close and adjusted close all equal the price."""
    return [(ticker, i, p, p, p, p, p, volume) for i, p in enumerate(prices)]


def test_ticker_and_main_files_from_paths(spark):
    rows = [("/landing/daily/BRK.A.csv",), ("/landing/daily/X#Y.csv",), ("/landing/daily/A+B.csv",),
            ("/landing/daily/abc.csv",), ("/landing/daily/X.CSV",), ("/landing/daily/X.csv.bak",),
            ("/landing/daily/README.txt",), ("/landing/daily/archive/X.csv",),
            ("/landing/daily/.csv",), ("/elsewhere/X.csv",)]
    raw = spark.createDataFrame([(p, "2024-01-01", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0) for (p,) in rows],
                                schemas.RAW_BAR)
    got = sorted(r.ticker for r in B.land_bars(raw).collect())
    assert got == ["A+B", "BRK.A", "X#Y", "abc"]


def test_dates_parse_strictly_and_nan_is_missing(spark):
    dates = ["2003-02-28", "2003-02-30", "13/02/2003", "n/a", "", None, "0000-00-00", "2003-2-3"]
    raw = spark.createDataFrame(
        [("/landing/daily/T.csv", d, float("nan"), 1.0, 1.0, 1.0, 1.0, 1.0) for d in dates], schemas.RAW_BAR)
    got = B.land_bars(raw).collect()
    assert [r.date for r in got] == [dt.date(2003, 2, 28)] + [None] * 7
    assert all(r.open is None for r in got)


def test_csv_files_scan_with_declared_schema(spark, tmp_path):
    folder = tmp_path / "daily"
    (folder / "archive").mkdir(parents=True)
    header = "Date,Open,High,Low,Close,Adj Close,Volume\n"
    (folder / "X#Y.csv").write_text(header + "2024-01-02,1,2,0.5,1.5,1.4,100\n2024-01-03,1,2,0.5,1.5,NaN,100.5\n")
    (folder / "A+B.csv").write_text(header + "2024-01-02,1,2,0.5,1.5,1.4,100\n")
    (folder / "EMPTY_empty.csv").write_text(header)
    (folder / "README.txt").write_text("not data\n")
    (folder / "archive" / "X#Y.csv").write_text(header + "2024-01-02,1,2,0.5,1.5,1.4,100\n")
    listing = FS.list_files(spark, str(folder), "*", recursive=True)
    main = FS.main_bar_files(listing, str(folder))
    assert sorted(r.path.rsplit("/", 1)[1] for r in main.collect()) == ["A+B.csv", "EMPTY_empty.csv", "X#Y.csv"]
    paths = [r.path for r in main.collect()]
    typed = B.land_bars(FS.read_bar_csv(spark, paths), str(folder)).orderBy("ticker", "date").collect()
    assert [(r.ticker, r.adj_close, r.volume) for r in typed] == [
        ("A+B", 1.4, 100.0), ("X#Y", 1.4, 100.0), ("X#Y", None, 100.5)]


def test_largest_files_rank_and_kib(spark):
    files = spark.createDataFrame([("/d/a.csv", 2048), ("/d/b.csv", 4000), ("/d/c.csv", 2048)],
                                  "path string, size_bytes long")
    got = [tuple(r) for r in FS.largest_files(files, 2).collect()]
    assert got == [(1, "/d/b.csv", 4000, 3), (2, "/d/a.csv", 2048, 2)]


def test_duplicates_counted_and_removed(spark):
    bars = bars_df(spark, [("T", 0, 1, 2, 0.5, 1, 1, 10)] * 3 + [("T", 0, 1, 2, 0.5, 1, 1, 11)])
    assert Q.duplicate_count(bars).first().duplicates == 2
    assert Q.deduplicate(bars).count() == 2


def test_fractional_volume_truncation_and_positivity(spark):
    bars = bars_df(spark, [("T", 0, 1, 1, 1, 1, 1, 100.0), ("T", 1, 1, 1, 1, 1, 1, 100.9),
                           ("T", 2, 1, 1, 1, 1, 1, 0.5)])
    assert Q.fractional_count(bars).first().fractional == 2
    clean = Q.clean_bars(bars).orderBy("date").collect()
    assert [r.volume for r in clean] == [100, 100]
    counts = {r.column: r.n for r in Q.non_positive_counts(bars).collect()}
    assert counts == {"open": 0, "high": 0, "low": 0, "close": 0, "adj_close": 0, "volume": 1}


def test_equal_prices_are_kept_with_zero_volatility(spark):
    bars = bars_df(spark, flat("T", [5.0] * 21))
    feats = FE.build_features(Q.clean_bars(bars)).collect()
    assert len(feats) == 2 and all(r.volatility == 0.0 for r in feats)


def test_rejects_carry_the_first_failing_rule(spark):
    rows = [
        ("T", 0, None, 2, 1, 1.5, 1.5, 10),      # incomplete
        ("T", 0, None, 2, 1, 1.5, 1.5, 10),      # incomplete again (not a duplicate)
        ("T", 1, 1.5, 2, 1, 1.5, 1.5, 10),       # kept
        ("T", 1, 1.5, 2, 1, 1.5, 1.5, 10),       # duplicate
        ("T", 2, 1.5, 2, 1, 1.5, -1.5, 10),      # non_positive
        ("T", 2, 1.5, 2, 1, 1.5, -1.5, 10),      # duplicate of a rejected row
        ("T", 3, 1.5, 2, 1, 1.5, 1.5, 0.5),      # non_positive after truncation
        ("T", 4, 1.5, 1, 2, 1.5, 1.5, 10),       # low_above_high
        ("T", 5, 3.0, 2, 1, 3.0, 1.5, 10),       # open_outside (close also outside)
        ("T", 6, 1.5, 2, 1, 0.5, 1.5, 10),       # close_outside
    ]
    bars = bars_df(spark, rows)
    got = sorted((r.date.day - 1, r.reason) for r in Q.rejected_bars(bars).collect())
    assert got == [(0, "incomplete"), (0, "incomplete"), (1, "duplicate"), (2, "duplicate"),
                   (2, "non_positive"), (3, "non_positive"), (4, "low_above_high"),
                   (5, "open_outside"), (6, "close_outside")]
    assert Q.clean_bars(bars).count() + len(got) == len(rows)
    funnel = [r.rows for r in Q.funnel_counts(Q.grade_bars(bars)).orderBy("step_no").collect()]
    assert funnel == [10, 8, 6, 4, 3, 2, 1]


def test_expand_copies_emits_every_copy_in_small_chunks(spark):
    from tickwise.operators.ordering import expand_copies
    df = spark.createDataFrame([("a", 7), ("b", 1), ("c", 0), ("d", 3)], "k string, copies long")
    got = sorted(r.k for r in expand_copies(df, "copies", chunk=2).collect())
    assert got == ["a"] * 7 + ["b"] + ["d"] * 3


def test_next_day_label(spark):
    bars = bars_df(spark, flat("T", [5, 5, 6, 4]))
    got = [r.target for r in FE.label_next_day(Q.clean_bars(bars)).orderBy("date").collect()]
    assert got == [0, 1, 0, 0]


def test_features_of_a_rising_series(spark):
    bars = bars_df(spark, flat("T", list(range(1, 22))))
    got = FE.build_features(Q.clean_bars(bars)).orderBy("date").collect()
    assert len(got) == 2
    a, b = got
    assert a.ma5_ratio == pytest.approx(20 / 18) and b.ma5_ratio == pytest.approx(21 / 19)
    assert a.ma20_ratio == pytest.approx(20 / 10.5) and b.ma20_ratio == pytest.approx(21 / 11.5)
    assert a.ma_cross == pytest.approx(7.5) and b.ma_cross == pytest.approx(7.5)
    assert a.price_change == pytest.approx(1 / 19) and b.price_change == pytest.approx(1 / 20)
    assert (a.target, b.target) == (1, 0)


def test_short_histories_vanish(spark):
    bars = bars_df(spark, flat("T", list(range(1, 20))))
    assert FE.build_features(Q.clean_bars(bars)).count() == 0


def test_calendar_parts(spark):
    bars = bars_df(spark, flat("T", list(range(1, 22))))
    row = FE.build_features(Q.clean_bars(bars)).orderBy("date").first()
    day = D0 + dt.timedelta(days=19)
    assert row.day_of_week == day.weekday() and row.month == day.month
    monday = spark.createDataFrame([(dt.date(2024, 1, 1),)], "date date")
    assert monday.select(F.weekday("date")).first()[0] == 0


def test_bucketed_windows_equal_plain_windows(spark, tables):
    from tickwise.plans.bars import typed_bars
    clean = Q.clean_bars(typed_bars(spark, tables))
    plain = FE.build_features(clean)
    for bucket in (21, 64, 1000):
        bucketed = FE.build_features(clean, max_rows_per_task=bucket)
        assert bucketed.exceptAll(plain).count() == 0 and plain.exceptAll(bucketed).count() == 0


def test_two_bars_of_one_day_both_stay_in_value_order(spark):
    rows = flat("T", list(range(1, 21))) + [("T", 19, 30, 30, 30, 30, 30, 100)]
    got = FE.label_next_day(Q.clean_bars(bars_df(spark, rows))).orderBy("date", "adj_close").collect()
    assert [(r.adj_close, r.target) for r in got[-2:]] == [(20.0, 1), (30.0, 0)]


def test_one_pass_audit_summary_equals_the_audit_tables(spark):
    from tickwise.plans.bars import typed_bars
    from tests.conftest import data_dir
    bars = typed_bars(spark, data_dir("odd"))
    s = Q.audit_summary(Q.grade_bars(bars)).first().asDict()
    assert {f"nulls_{r.column}": r.nulls for r in Q.null_counts(bars).collect()} == \
        {k: v for k, v in s.items() if k.startswith("nulls_")}
    assert s["duplicates"] == Q.duplicate_count(bars).first().duplicates
    assert s["fractional"] == Q.fractional_count(bars).first().fractional
    assert {f"non_positive_{r.column}": r.n for r in Q.non_positive_counts(bars).collect()} == \
        {k: v for k, v in s.items() if k.startswith("non_positive_")}
    assert {r.rule: r.n for r in Q.range_violations(bars).collect()} == \
        {k: s[k] for k in ("low_above_high", "open_outside", "close_outside")}
    funnel = [r.rows for r in Q.funnel_counts(Q.grade_bars(bars)).orderBy("step_no").collect()]
    assert funnel == [s[f"rows_{step}"] for step in Q.FUNNEL_STEPS]


def test_union_by_name_keeps_repeats_and_fills_missing_columns(spark):
    a = bars_df(spark, flat("A", [1.0, 1.0]))
    b = bars_df(spark, flat("B", [2.0])).drop("adj_close")
    got = FS.union_all([a, b]).orderBy("ticker").collect()
    assert [(r.ticker, r.adj_close) for r in got] == [("A", 1.0), ("A", 1.0), ("B", None)]


def test_column_types_follow_the_schema(spark):
    got = [(r.position, r.column, r.type) for r in Q.column_types(bars_df(spark, flat("A", [1.0]))).collect()]
    assert got[:3] == [(1, "ticker", "string"), (2, "date", "date"), (3, "open", "double")]
    assert len(got) == 8


def test_unlabelled_last_rows_can_be_dropped(spark):
    bars = bars_df(spark, flat("T", [5, 5, 6, 4]) + flat("U", [1, 2]))
    got = FE.label_next_day(Q.clean_bars(bars), drop_unlabelled=True).orderBy("ticker", "date").collect()
    assert [(r.ticker, r.target) for r in got] == [("T", 0), ("T", 1), ("T", 0), ("U", 1)]


def test_results_do_not_depend_on_input_partitioning(spark, tables):
    from tickwise.plans.bars import typed_bars
    from tickwise.plans.messages import decode_quote_messages
    from tickwise.operators import running as R
    bars = typed_bars(spark, tables)
    base = FE.build_features(Q.clean_bars(bars))
    for parts in (1, 5, 13):
        other = FE.build_features(Q.clean_bars(bars.repartition(parts)))
        assert other.exceptAll(base).count() == 0 and base.exceptAll(other).count() == 0
    quotes = decode_quote_messages(spark, tables)
    a = R.running_stats(quotes).select("offset", "data_points", "min_price", "max_price", "trend_label")
    b = R.running_stats(quotes.repartition(7)).select("offset", "data_points", "min_price", "max_price",
                                                       "trend_label")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
