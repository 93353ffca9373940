"""Reference SQL (DuckDB dialect) for the exploration, scaling and split jobs
in ``tickwise.plans.explore`` and ``tickwise.plans.prepare``."""

from tickwise.plans.bars_sql import (BUILD_FEATURES_SQL, CLEAN_BARS_SQL, LABEL_NEXT_DAY_SQL,
                                     LOAD_LARGEST_BAR_FILES_SQL, build_features_sql)
from tickwise.schemas import FEATURE_COLUMNS, SCALED_COLUMNS, VALUE_COLUMNS

_IQR_PARTS = []
for _c in VALUE_COLUMNS:
    _IQR_PARTS.append(f"""
SELECT '{_c}' AS "column", q1, q3,
       (SELECT count(*) FROM c WHERE {_c} < q1 - 1.5 * (q3 - q1) OR {_c} > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers,
       100.0 * (SELECT count(*) FROM c WHERE {_c} < q1 - 1.5 * (q3 - q1) OR {_c} > q3 + 1.5 * (q3 - q1))
             / (SELECT count({_c}) FROM c) AS pct
FROM (SELECT quantile_cont({_c}::DOUBLE, 0.25) AS q1, quantile_cont({_c}::DOUBLE, 0.75) AS q3 FROM c) q""")

IQR_OUTLIER_REPORT_SQL = f"WITH c AS ({CLEAN_BARS_SQL})" + "\nUNION ALL".join(_IQR_PARTS)


def _balance(source: str) -> str:
    return f"""
SELECT target, count(*)::BIGINT AS n,
       round_even(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct
FROM ({source}) s GROUP BY target
"""


LABEL_BALANCE_SQL = _balance(LABEL_NEXT_DAY_SQL)
FEATURE_LABEL_BALANCE_SQL = _balance(BUILD_FEATURES_SQL)


def _histogram(column: str, bins: int) -> str:
    return f"""
WITH v AS (SELECT {column}::DOUBLE AS x FROM ({BUILD_FEATURES_SQL}) f WHERE {column} IS NOT NULL),
b AS (SELECT min(x) AS mn, max(x) AS mx, (max(x) - min(x)) / {bins} AS w FROM v),
c AS (SELECT CASE WHEN w > 0 THEN least(floor((x - mn) / w)::INTEGER + 1, {bins}) ELSE 1 END AS bin,
             count(*) AS n
      FROM v, b GROUP BY 1),
k AS (SELECT range::INTEGER AS bin FROM range(1, {bins + 1}))
SELECT k.bin, mn + (k.bin - 1) * w AS lo, mn + k.bin * w AS hi, coalesce(c.n, 0)::BIGINT AS n
FROM k CROSS JOIN b LEFT JOIN c ON c.bin = k.bin
"""


ADJ_CLOSE_HISTOGRAM_SQL = _histogram("adj_close", 150)
VOLUME_HISTOGRAM_SQL = _histogram("volume", 150)

RECORDS_PER_YEAR_SQL = f"""
SELECT year(date)::INTEGER AS year, count(*)::BIGINT AS n FROM ({BUILD_FEATURES_SQL}) f GROUP BY 1
"""

_CORR_COLUMNS = [*FEATURE_COLUMNS, "target"]


def _corr(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    am = f"CASE WHEN {both} THEN {a}::DOUBLE END"
    bm = f"CASE WHEN {both} THEN {b}::DOUBLE END"
    r = f"covar_samp({am}, {bm}) / nullif(stddev_samp({am}) * stddev_samp({bm}), 0)"
    return f"CASE WHEN {r} IS NOT NULL THEN least(greatest({r}, -1.0), 1.0) END"


FEATURE_CORRELATION_MATRIX_SQL = f"WITH f AS ({BUILD_FEATURES_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS a, '{b}' AS b, {_corr(a, b)} AS r FROM f"
    for a in _CORR_COLUMNS for b in _CORR_COLUMNS)

TARGET_CORRELATIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, a)::INTEGER AS rank, a AS feature, r
FROM ({FEATURE_CORRELATION_MATRIX_SQL}) m WHERE b = 'target' AND a <> 'target'
"""

LONGEST_HISTORY_SERIES_SQL = f"""
WITH f AS ({BUILD_FEATURES_SQL}),
t AS (SELECT ticker FROM f GROUP BY ticker ORDER BY count(*) DESC, ticker LIMIT 1)
SELECT ticker, date, adj_close, volume FROM f WHERE ticker = (SELECT ticker FROM t)
"""

TICKER_SERIES_SQL = f"""
WITH f AS ({BUILD_FEATURES_SQL})
SELECT date, adj_close, volume FROM f WHERE ticker = (SELECT min(ticker) FROM f) ORDER BY date
"""

FIT_SCALER_BOUNDS_SQL = f"WITH f AS ({BUILD_FEATURES_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM f"
    for c in SCALED_COLUMNS)

SAVE_AND_LOAD_SCALER_SQL = FIT_SCALER_BOUNDS_SQL


def _scaled(c: str) -> str:
    return (f"CASE WHEN (SELECT max({c}) - min({c}) FROM f) = 0 THEN 0.0 ELSE "
            f"({c} - (SELECT min({c}) FROM f)) / ((SELECT max({c}) FROM f) - (SELECT min({c}) FROM f)) END")


def scale_features_sql(features: str) -> str:
    return f"""
WITH f AS ({features})
SELECT date, {_scaled('adj_close')} AS adj_close, {_scaled('volume')}::DOUBLE AS volume, ticker, target,
       {_scaled('volatility')} AS volatility, {_scaled('ma5_ratio')} AS ma5_ratio,
       {_scaled('ma20_ratio')} AS ma20_ratio, {_scaled('ma_cross')} AS ma_cross,
       {_scaled('price_change')} AS price_change, day_of_week, month
FROM f
"""


SCALE_FEATURES_SQL = scale_features_sql(BUILD_FEATURES_SQL)

# The prepared table: features of the 100 largest files, scaled over them.
PREPARE_FEATURE_TABLE_SQL = scale_features_sql(build_features_sql(LOAD_LARGEST_BAR_FILES_SQL))

FEATURE_CSV_ROUNDTRIP_SQL = PREPARE_FEATURE_TABLE_SQL

FEATURE_TABLE_PROFILE_SQL = f"""
SELECT count(*)::BIGINT AS rows, count(DISTINCT ticker)::BIGINT AS tickers,
       min(date) AS first_date, max(date) AS last_date
FROM ({PREPARE_FEATURE_TABLE_SQL}) p
"""

FIRST_FEATURE_ROWS_SQL = f"""
SELECT (row_number() OVER (ORDER BY ticker, date, adj_close, volume, target, volatility, ma5_ratio,
                                    ma20_ratio, ma_cross, price_change, day_of_week, month) - 1)::BIGINT AS seq,
       date, adj_close, volume, ticker, target, volatility, ma5_ratio, ma20_ratio, ma_cross, price_change,
       day_of_week, month
FROM ({PREPARE_FEATURE_TABLE_SQL}) p
QUALIFY seq < 50000
"""

SCALED_COLUMN_RANGES_SQL = f"WITH s AS ({SCALE_FEATURES_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM s"
    for c in SCALED_COLUMNS)

TRAINING_WINDOW_SQL = f"SELECT * FROM ({SCALE_FEATURES_SQL}) s WHERE date >= DATE '2010-01-01'"

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH t AS ({TRAINING_WINDOW_SQL}),
o AS (SELECT *, row_number() OVER (ORDER BY date, ticker, adj_close, volume, target, volatility,
                                   ma5_ratio, ma20_ratio, ma_cross, price_change, day_of_week, month) AS rn,
             count(*) OVER () AS n
      FROM t)
SELECT ticker, date, adj_close, volume, target,
       CASE WHEN rn <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split
FROM o
"""

SPLIT_SUMMARY_SQL = f"""
SELECT split, count(*)::BIGINT AS rows, min(date) AS first_date, max(date) AS last_date
FROM ({CHRONOLOGICAL_SPLIT_SQL}) s GROUP BY split
"""
