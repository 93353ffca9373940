"""Hand-worked cases for statistics, scaling, the split and evaluation."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tickwise.operators import scaling as SC
from tickwise.operators import stats as S
from tickwise.operators.ordering import sequence_within


def test_exact_quartiles_and_outliers(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    q = S.exact_quartiles(df, ["x"])
    assert q["x"] == pytest.approx([1.75, 4.75])
    row = S.iqr_outliers(df, ["x"], q).first()
    assert (row.outliers, row.pct) == (1, 25.0)


def test_approx_quartiles_are_values_of_the_column(spark):
    df = spark.range(1000).selectExpr("cast(id * 3 as double) as x")
    q1, q3 = S.approx_quartiles(df, ["x"])["x"]
    assert q1 % 3 == 0 and q3 % 3 == 0
    assert abs(q1 / 3 - 249.75) <= 10 and abs(q3 / 3 - 749.25) <= 10


def test_histogram_closes_the_last_bin_and_fills_empty_bins(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "x double")
    got = [(r.bin, r.lo, r.hi, r.n) for r in S.histogram(df, "x", 2).collect()]
    assert got == [(1, 0.0, 5.0, 1), (2, 5.0, 10.0, 2)]
    got = [r.n for r in S.histogram(df, "x", 4).collect()]
    assert got == [1, 0, 1, 1]


def test_histogram_of_a_constant(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    got = [(r.bin, r.lo, r.hi, r.n) for r in S.histogram(df, "x", 3).collect()]
    assert got == [(1, 3.0, 3.0, 2), (2, 3.0, 3.0, 0), (3, 3.0, 3.0, 0)]


def test_correlation_with_a_constant_is_null_and_matrix_is_symmetric(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 5.9, 5.0)], "a double, b double, c double")
    m = {(r.a, r.b): r.r for r in S.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(m) == 9
    assert m[("a", "c")] is None and m[("c", "c")] is None
    assert m[("a", "b")] == m[("b", "a")] and -1 <= m[("a", "b")] <= 1
    assert m[("a", "a")] == pytest.approx(1.0)


def test_target_correlations_rank_by_strength(spark):
    m = spark.createDataFrame([("x", "target", -0.5), ("y", "target", 0.2), ("z", "target", None),
                               ("target", "target", 1.0)], "a string, b string, r double")
    got = [(r.rank, r.feature) for r in S.target_correlations(m).collect()]
    assert got == [(1, "x"), (2, "y"), (3, "z")]


def test_min_max_scaling_of_a_constant_column_is_zero(spark):
    df = spark.createDataFrame([(1.0, 7.0), (3.0, 7.0)], "a double, b double")
    bounds = SC.fit_min_max(df, ["a", "b"])
    got = SC.apply_min_max(df, bounds).orderBy("a").collect()
    assert [(r.a, r.b) for r in got] == [(0.0, 0.0), (1.0, 0.0)]


def test_class_balance_rounds_half_even(spark):
    df = spark.createDataFrame([(1,), (1,), (0,)], "target int")
    got = {r.target: (r.n, r.pct) for r in S.class_balance(df).collect()}
    assert got == {1: (2, 66.67), 0: (1, 33.33)}


def _rows(n, day_of):
    return [(day_of(i), f"T{i % 3}", float(i), float(i), 1, 0.1, 1.0, 1.0, 0.0, 0.0, 0, 1) for i in range(n)]


FEATURE_SCHEMA = ("date date, ticker string, adj_close double, volume double, target int, volatility double, "
                  "ma5_ratio double, ma20_ratio double, ma_cross double, price_change double, "
                  "day_of_week int, month int")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 20)), min_size=1, max_size=60),
       st.integers(1, 6))
def test_sequence_within_equals_a_sort(spark, rows, partitions):
    df = spark.createDataFrame(rows, "k string, v long")
    got = sorted((r.k, r.v, r.seq) for r in sequence_within(df, ["k"], ["v"], partitions=partitions).collect())
    expected = []
    for key in sorted({k for k, _ in rows}):
        vals = sorted(v for k, v in rows if k == key)
        expected += [(key, v, i) for i, v in enumerate(vals)]
    assert got == sorted(expected)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=300), st.integers(2, 50))
def test_exact_quartiles_equal_linear_interpolation(spark, xs, accuracy):
    import numpy as np
    df = spark.createDataFrame([(float(x), float(x % 7)) for x in xs], "a double, b double")
    got = S.exact_quartiles(df, ["a", "b"], accuracy=accuracy)
    for c, vals in (("a", [float(x) for x in xs]), ("b", [float(x % 7) for x in xs])):
        assert got[c] == pytest.approx(list(np.quantile(vals, [0.25, 0.75])))


def test_brackets_narrow_until_few_values_are_fetched(spark):
    """Far more values than may be fetched, among them one that fills a third of the column."""
    draw = random.Random(3)
    xs = [draw.gauss(0, 1) for _ in range(40_000)] + [0.5] * 20_000
    df = spark.createDataFrame([(x, -x) for x in xs], "a double, b double")
    got = S.exact_quartiles(df, ["a", "b"], probs=(0.0, 0.1, 0.25, 0.7, 1.0), accuracy=100, most=40)
    for column, values in (("a", xs), ("b", [-x for x in xs])):
        assert got[column] == pytest.approx(np.quantile(values, [0.0, 0.1, 0.25, 0.7, 1.0]).tolist(), rel=1e-12)


def test_correlations_use_the_rows_that_have_both_values(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(3000, 3)) + 1e6  # far from 0 compared with the spread
    x[:, 1] += x[:, 0]
    x[draw.random(x.shape) < 0.2] = np.nan
    df = spark.createDataFrame([[None if np.isnan(v) else float(v) for v in row] for row in x], "a double, b double, c double").repartition(5)
    got = {(r.a, r.b): r.r for r in S.correlation_matrix(df, ["a", "b", "c"]).collect()}
    for i, a in enumerate("abc"):
        for j, b in enumerate("abc"):
            both = ~np.isnan(x[:, i]) & ~np.isnan(x[:, j])
            assert got[a, b] == pytest.approx(np.corrcoef(x[both, i], x[both, j])[0, 1], abs=1e-9)
    assert S.correlation_matrix(df.limit(0), ["a", "b"]).count() == 0
