"""The approximate queries stay within their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickwise.operators import quality as Q
from tickwise.plans import bars, explore
from tickwise.schemas import VALUE_COLUMNS


def test_approximate_distinct_tickers_within_five_percent(spark):
    for scale in ("sf0.01", "odd"):
        exact = bars.bars_profile(spark, data_dir(scale)).first()
        approx = bars.approx_bars_profile(spark, data_dir(scale)).first()
        assert approx.rows == exact.rows
        assert abs(approx.tickers_approx - exact.tickers) <= 0.05 * exact.tickers


def test_approximate_quartiles_have_bounded_rank_error_and_exact_counts(spark, tables):
    clean = Q.clean_bars(bars.typed_bars(spark, tables)).cache()
    n = clean.count()
    report = {r.column: r for r in explore.approx_iqr_outlier_report(spark, tables).collect()}
    assert sorted(report) == sorted(VALUE_COLUMNS)
    for c in VALUE_COLUMNS:
        r = report[c]
        for q, p in ((r.q1, 0.25), (r.q3, 0.75)):
            below, at_most = clean.agg(F.count_if(F.col(c) < q), F.count_if(F.col(c) <= q)).first()
            target = p * (n - 1)
            assert at_most > 0 and below - 0.01 * n <= target <= at_most - 1 + 0.01 * n
        iqr = r.q3 - r.q1
        outliers = clean.filter((F.col(c) < r.q1 - 1.5 * iqr) | (F.col(c) > r.q3 + 1.5 * iqr)).count()
        assert r.outliers == outliers and abs(r.pct - 100.0 * outliers / n) < 1e-9
    clean.unpersist()
