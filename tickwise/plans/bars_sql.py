"""Reference SQL (DuckDB dialect) for the bar jobs in ``tickwise.plans.bars``.

Each constant computes, with plain SQL over views named after the landed
tables (``bar_files``, ``daily_bars``), what the job of the same name
returns. Tests run them with DuckDB and compare the results with Spark's.
"""

# Main files: directly in /landing/daily (15 characters with the slash),
# with a non-empty name ending in exactly '.csv'.
MAIN_FILE_PREDICATE = """starts_with({p}, '/landing/daily/')
  AND NOT contains(substr({p}, 16), '/')
  AND suffix({p}, '.csv') AND length({p}) > 19"""

LIST_BAR_FILES_SQL = f"""
SELECT path, size_bytes FROM bar_files
WHERE {MAIN_FILE_PREDICATE.format(p='path')}
"""

LARGEST_BAR_FILES_SQL = f"""
SELECT row_number() OVER (ORDER BY size_bytes DESC, path)::INTEGER AS rank, path, size_bytes,
       (size_bytes // 1024)::BIGINT AS size_kb
FROM ({LIST_BAR_FILES_SQL}) f
ORDER BY size_bytes DESC, path
LIMIT 100
"""


def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


LAND_DAILY_BARS_SQL = f"""
SELECT substr(file_path, 16, length(file_path) - 19) AS ticker,
       CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN try_strptime(date, '%Y-%m-%d')::DATE END AS date,
       {_nan('open')}, {_nan('high')}, {_nan('low')}, {_nan('close')}, {_nan('adj_close')}, {_nan('volume')}
FROM daily_bars
WHERE {MAIN_FILE_PREDICATE.format(p='file_path')}
"""

LOAD_LARGEST_BAR_FILES_SQL = f"""
SELECT * FROM ({LAND_DAILY_BARS_SQL}) b
WHERE '/landing/daily/' || ticker || '.csv' IN (SELECT path FROM ({LARGEST_BAR_FILES_SQL}) l)
"""

COMPLETE = ("ticker IS NOT NULL AND date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL "
            "AND low IS NOT NULL AND close IS NOT NULL AND adj_close IS NOT NULL AND volume IS NOT NULL")

BARS_PROFILE_SQL = f"""
SELECT count(*)::BIGINT AS rows, count(DISTINCT ticker)::BIGINT AS tickers FROM ({LAND_DAILY_BARS_SQL}) b
"""

BARS_NULL_COUNTS_SQL = f"""
WITH b AS ({LAND_DAILY_BARS_SQL})
SELECT 'ticker' AS "column", count(*) FILTER (WHERE ticker IS NULL)::BIGINT AS nulls FROM b
UNION ALL SELECT 'date', count(*) FILTER (WHERE date IS NULL) FROM b
UNION ALL SELECT 'open', count(*) FILTER (WHERE open IS NULL) FROM b
UNION ALL SELECT 'high', count(*) FILTER (WHERE high IS NULL) FROM b
UNION ALL SELECT 'low', count(*) FILTER (WHERE low IS NULL) FROM b
UNION ALL SELECT 'close', count(*) FILTER (WHERE close IS NULL) FROM b
UNION ALL SELECT 'adj_close', count(*) FILTER (WHERE adj_close IS NULL) FROM b
UNION ALL SELECT 'volume', count(*) FILTER (WHERE volume IS NULL) FROM b
"""

def deduplicate_sql(source: str) -> str:
    return f"SELECT DISTINCT * FROM ({source}) b WHERE {COMPLETE}"


DEDUPLICATE_BARS_SQL = deduplicate_sql(LAND_DAILY_BARS_SQL)

BARS_DUPLICATE_COUNT_SQL = f"""
SELECT ((SELECT count(*) FROM ({LAND_DAILY_BARS_SQL}) b WHERE {COMPLETE})
        - (SELECT count(*) FROM ({DEDUPLICATE_BARS_SQL}) d))::BIGINT AS duplicates
"""

FRACTIONAL_VOLUME_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE volume % 1 <> 0)::BIGINT AS fractional FROM ({DEDUPLICATE_BARS_SQL}) d
"""

def _truncated(source: str) -> str:
    return ("SELECT ticker, date, open, high, low, close, adj_close, trunc(volume) AS volume "
            f"FROM ({deduplicate_sql(source)}) d")


_TRUNCATED = _truncated(LAND_DAILY_BARS_SQL)

NON_POSITIVE_COUNTS_SQL = f"""
WITH d AS ({_TRUNCATED})
SELECT 'open' AS "column", count(*) FILTER (WHERE open <= 0)::BIGINT AS n FROM d
UNION ALL SELECT 'high', count(*) FILTER (WHERE high <= 0) FROM d
UNION ALL SELECT 'low', count(*) FILTER (WHERE low <= 0) FROM d
UNION ALL SELECT 'close', count(*) FILTER (WHERE close <= 0) FROM d
UNION ALL SELECT 'adj_close', count(*) FILTER (WHERE adj_close <= 0) FROM d
UNION ALL SELECT 'volume', count(*) FILTER (WHERE volume <= 0) FROM d
"""

POSITIVE = "open > 0 AND high > 0 AND low > 0 AND close > 0 AND adj_close > 0 AND volume > 0"

RANGE_VIOLATION_COUNTS_SQL = f"""
WITH d AS (SELECT * FROM ({_TRUNCATED}) t WHERE {POSITIVE})
SELECT 'low_above_high' AS rule, count(*) FILTER (WHERE low > high)::BIGINT AS n FROM d
UNION ALL SELECT 'open_outside', count(*) FILTER (WHERE low <= high AND NOT (open BETWEEN low AND high)) FROM d
UNION ALL SELECT 'close_outside', count(*) FILTER (WHERE low <= high AND NOT (close BETWEEN low AND high)) FROM d
"""

def clean_bars_sql(source: str) -> str:
    return f"""
SELECT ticker, date, open, high, low, close, adj_close, volume::BIGINT AS volume
FROM ({_truncated(source)}) t
WHERE {POSITIVE} AND low <= high AND open BETWEEN low AND high AND close BETWEEN low AND high
"""


CLEAN_BARS_SQL = clean_bars_sql(LAND_DAILY_BARS_SQL)

BAR_WINDOW = "PARTITION BY ticker ORDER BY date, open, high, low, close, adj_close, volume"

LABEL_NEXT_DAY_SQL = f"""
SELECT *, coalesce((lead(adj_close) OVER (w) > adj_close)::INTEGER, 0) AS target
FROM ({CLEAN_BARS_SQL}) c
WINDOW w AS ({BAR_WINDOW})
"""

def build_features_sql(source: str) -> str:
    return f"""
WITH l AS (
  SELECT *, lead(adj_close) OVER (w) AS nx, lag(adj_close) OVER (w) AS pv,
         CASE WHEN count(adj_close) OVER w5 = 5 THEN avg(adj_close) OVER w5 END AS ma5,
         CASE WHEN count(adj_close) OVER w20 = 20 THEN avg(adj_close) OVER w20 END AS ma20
  FROM ({clean_bars_sql(source)}) c
  WINDOW w AS ({BAR_WINDOW}),
         w5 AS ({BAR_WINDOW} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w20 AS ({BAR_WINDOW} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT date, adj_close, volume, ticker, coalesce((nx > adj_close)::INTEGER, 0) AS target,
       (high - low) / low AS volatility, adj_close / ma5 AS ma5_ratio, adj_close / ma20 AS ma20_ratio,
       ma5 - ma20 AS ma_cross, adj_close / pv - 1 AS price_change,
       isodow(date)::INTEGER - 1 AS day_of_week, month(date)::INTEGER AS month
FROM l
WHERE ma5 IS NOT NULL AND ma20 IS NOT NULL AND pv IS NOT NULL
"""


BUILD_FEATURES_SQL = build_features_sql(LAND_DAILY_BARS_SQL)

_REJECT_REASON = """CASE
  WHEN NOT ({complete}) THEN 'incomplete'
  WHEN copy_no > 1 THEN 'duplicate'
  WHEN NOT (open > 0 AND high > 0 AND low > 0 AND close > 0 AND adj_close > 0 AND trunc(volume) > 0)
    THEN 'non_positive'
  WHEN low > high THEN 'low_above_high'
  WHEN NOT (open BETWEEN low AND high) THEN 'open_outside'
  WHEN NOT (close BETWEEN low AND high) THEN 'close_outside'
END""".format(complete=COMPLETE)

REJECTED_BARS_SQL = f"""
WITH b AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, date, open, high, low, close, adj_close, volume) AS copy_no
  FROM ({LAND_DAILY_BARS_SQL}) x
), r AS (SELECT *, {_REJECT_REASON} AS reason FROM b)
SELECT ticker, date, open, high, low, close, adj_close, volume, reason FROM r WHERE reason IS NOT NULL
"""

CLEANING_FUNNEL_SQL = f"""
WITH b AS ({LAND_DAILY_BARS_SQL}),
c AS (SELECT * FROM b WHERE {COMPLETE}),
d AS (SELECT DISTINCT * FROM c),
p AS (SELECT * FROM d WHERE open > 0 AND high > 0 AND low > 0 AND close > 0 AND adj_close > 0
                        AND trunc(volume) > 0),
o AS (SELECT * FROM p WHERE low <= high),
i AS (SELECT * FROM o WHERE open BETWEEN low AND high),
k AS (SELECT * FROM i WHERE close BETWEEN low AND high)
SELECT 1 AS step_no, 'loaded' AS step, (SELECT count(*) FROM b)::BIGINT AS rows
UNION ALL SELECT 2, 'complete', (SELECT count(*) FROM c)
UNION ALL SELECT 3, 'deduplicated', (SELECT count(*) FROM d)
UNION ALL SELECT 4, 'positive', (SELECT count(*) FROM p)
UNION ALL SELECT 5, 'ordered', (SELECT count(*) FROM o)
UNION ALL SELECT 6, 'open_in_range', (SELECT count(*) FROM i)
UNION ALL SELECT 7, 'close_in_range', (SELECT count(*) FROM k)
UNION ALL SELECT 8, 'features', (SELECT count(*) FROM ({BUILD_FEATURES_SQL}) f)
"""

TICKER_QUALITY_REPORT_SQL = f"""
WITH b AS ({LAND_DAILY_BARS_SQL}),
r AS ({REJECTED_BARS_SQL}),
k AS ({CLEAN_BARS_SQL})
SELECT t.ticker,
       (SELECT count(*) FROM b WHERE b.ticker = t.ticker)::BIGINT AS loaded,
       (SELECT count(*) FROM k WHERE k.ticker = t.ticker)::BIGINT AS kept,
       (SELECT count(*) FROM r WHERE r.ticker = t.ticker AND reason = 'incomplete')::BIGINT AS incomplete,
       (SELECT count(*) FROM r WHERE r.ticker = t.ticker AND reason = 'duplicate')::BIGINT AS duplicate,
       (SELECT count(*) FROM r WHERE r.ticker = t.ticker AND reason = 'non_positive')::BIGINT AS non_positive,
       (SELECT count(*) FROM r WHERE r.ticker = t.ticker AND reason = 'low_above_high')::BIGINT AS low_above_high,
       (SELECT count(*) FROM r WHERE r.ticker = t.ticker AND reason = 'open_outside')::BIGINT AS open_outside,
       (SELECT count(*) FROM r WHERE r.ticker = t.ticker AND reason = 'close_outside')::BIGINT AS close_outside
FROM (SELECT DISTINCT ticker FROM b) t
"""

