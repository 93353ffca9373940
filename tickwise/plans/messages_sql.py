"""Reference SQL (DuckDB dialect) for the message jobs in
``tickwise.plans.messages`` and ``tickwise.plans.dashboard``."""

# A payload is readable when it is one complete JSON object.
READABLE = "CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END"

_WIRE_DATE = r"'\A\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?\z'"


def _date(expr: str) -> str:
    return (f"CASE WHEN regexp_matches({expr}, {_WIRE_DATE}) "
            f"THEN try_strptime(substr({expr}, 1, 10), '%Y-%m-%d')::DATE END")


def _num(key: str, integer: bool = False) -> str:
    raw = f"TRY_CAST(json_extract_string(value, '$.\"{key}\"') AS DOUBLE)"
    v = f"CASE WHEN isnan({raw}) THEN NULL ELSE {raw} END"
    return f"({v})::INTEGER" if integer else v


def _text(key: str) -> str:
    return f"json_extract_string(value, '$.\"{key}\"')"


DECODE_QUOTE_MESSAGES_SQL = f"""
SELECT "offset", published_at, {_date(_text('Date'))} AS date,
       {_num('Adj Close')} AS adj_close, {_num('Volume')} AS volume, {_text('ticker')} AS ticker,
       {_num('target', True)} AS target, {_num('volatility')} AS volatility,
       {_num('MA5_ratio')} AS ma5_ratio, {_num('MA20_ratio')} AS ma20_ratio,
       {_num('MA_cross')} AS ma_cross, {_num('price_change')} AS price_change,
       {_num('day_of_week', True)} AS day_of_week, {_num('month', True)} AS month
FROM (SELECT "offset", published_at, CASE WHEN {READABLE} THEN value END AS value,
             {READABLE} AS readable
      FROM quote_messages) q
WHERE readable
"""

QUOTE_MESSAGE_REJECTS_SQL = f"""
SELECT "offset", reason, raw AS value FROM (
  SELECT "offset", value, raw,
         CASE WHEN NOT ({READABLE}) THEN 'malformed'
              WHEN {_date(_text('Date'))} IS NULL AND {_text('Date')} IS NOT NULL THEN 'bad_date' END AS reason
  FROM (SELECT "offset", CASE WHEN {READABLE} THEN value END AS value, value AS raw FROM quote_messages) m) r
WHERE reason IS NOT NULL
"""

_FEATURES_PRESENT = ("adj_close IS NOT NULL AND volume IS NOT NULL AND volatility IS NOT NULL "
                     "AND ma5_ratio IS NOT NULL AND ma20_ratio IS NOT NULL AND ma_cross IS NOT NULL "
                     "AND price_change IS NOT NULL AND day_of_week IS NOT NULL AND month IS NOT NULL")

VALID_SCORING_MESSAGES_SQL = f"SELECT * FROM ({DECODE_QUOTE_MESSAGES_SQL}) d WHERE {_FEATURES_PRESENT}"

QUOTE_STREAM_PROFILE_SQL = f"""
SELECT (SELECT count(*) FROM quote_messages)::BIGINT AS messages,
       (SELECT count(*) FROM ({DECODE_QUOTE_MESSAGES_SQL}) d)::BIGINT AS decoded,
       (SELECT count(*) FROM ({VALID_SCORING_MESSAGES_SQL}) v)::BIGINT AS scorable,
       (SELECT count(DISTINCT ticker) FROM ({DECODE_QUOTE_MESSAGES_SQL}) d
        WHERE ticker IS NOT NULL AND ticker <> '')::BIGINT AS tickers
"""

RUNNING_STATS_LOG_SQL = f"""
WITH r AS (
  SELECT "offset", ticker, date, adj_close AS p, volume AS v
  FROM ({DECODE_QUOTE_MESSAGES_SQL}) d WHERE ticker IS NOT NULL AND ticker <> ''
), w AS (
  SELECT "offset", ticker, date,
         count(p) OVER w AS n, sum(p) OVER w AS s, min(p) OVER w AS mn, max(p) OVER w AS mx,
         last_value(p IGNORE NULLS) OVER w AS lst, count(v) OVER w AS vn, sum(v) OVER w AS vs
  FROM r
  WINDOW w AS (PARTITION BY ticker ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), a AS (
  SELECT *, s / n AS avg_price FROM w WHERE n >= 5
), t AS (
  SELECT *, CASE WHEN avg_price > 0 THEN lst / avg_price ELSE 1.0 END AS trend FROM a
)
SELECT "offset", ticker, date, avg_price, mn AS min_price, mx AS max_price,
       CASE WHEN vn > 0 THEN vs / vn ELSE 0.0 END AS avg_volume, trend,
       CASE WHEN trend > 1.0 THEN 'UP' ELSE 'DOWN' END AS trend_label, n::BIGINT AS data_points
FROM t
"""

DECODED_SIGNALS_SQL = f"""
SELECT "offset", {_text('ticker')} AS ticker, {_date(_text('date'))} AS date,
       {_num('adj_close')} AS adj_close, {_num('volume')} AS volume,
       {_num('prediction', True)} AS prediction, {_text('signal')} AS signal,
       {_num('probability')} AS probability
FROM signal_messages
"""

PREDICTION_SNAPSHOT_SQL = f"""
SELECT * FROM ({DECODED_SIGNALS_SQL}) d ORDER BY "offset" LIMIT 5000
"""

SIGNAL_KPIS_SQL = f"""
SELECT count(*)::BIGINT AS total,
       count(*) FILTER (WHERE signal = 'UP')::BIGINT AS up,
       count(*) FILTER (WHERE signal = 'DOWN')::BIGINT AS down,
       100.0 * count(*) FILTER (WHERE signal = 'UP') / nullif(count(*), 0) AS up_pct,
       100.0 * count(*) FILTER (WHERE signal = 'DOWN') / nullif(count(*), 0) AS down_pct,
       avg(probability) AS avg_probability
FROM ({DECODED_SIGNALS_SQL}) d
"""

SIGNAL_DISTRIBUTION_SQL = f"""
SELECT signal, count(*)::BIGINT AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM ({DECODED_SIGNALS_SQL}) d WHERE signal IS NOT NULL GROUP BY signal
"""

CONFIDENCE_HISTOGRAM_SQL = f"""
WITH v AS (SELECT probability AS x FROM ({DECODED_SIGNALS_SQL}) d WHERE probability IS NOT NULL),
b AS (SELECT min(x) AS mn, max(x) AS mx, (max(x) - min(x)) / 30 AS w FROM v),
c AS (SELECT CASE WHEN w > 0 THEN least(floor((x - mn) / w)::INTEGER + 1, 30) ELSE 1 END AS bin,
             count(*) AS n
      FROM v, b GROUP BY 1),
k AS (SELECT range::INTEGER AS bin FROM range(1, 31))
SELECT k.bin, mn + (k.bin - 1) * w AS lo, mn + k.bin * w AS hi, coalesce(c.n, 0)::BIGINT AS n
FROM k CROSS JOIN b LEFT JOIN c ON c.bin = k.bin
"""

SIGNAL_TICKERS_SQL = f"""
SELECT DISTINCT ticker FROM ({DECODED_SIGNALS_SQL}) d WHERE ticker IS NOT NULL
"""

TOP_UP_TICKERS_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, ticker)::INTEGER AS rank, ticker,
       count(*)::BIGINT AS up_count
FROM ({DECODED_SIGNALS_SQL}) d WHERE signal = 'UP' AND ticker IS NOT NULL
GROUP BY ticker ORDER BY up_count DESC, ticker LIMIT 10
"""

LATEST_SIGNALS_SQL = f"""
SELECT row_number() OVER (ORDER BY date DESC NULLS LAST, ticker ASC NULLS LAST, "offset")::INTEGER AS rank,
       "offset", date, ticker, adj_close, signal, probability
FROM ({DECODED_SIGNALS_SQL}) d
ORDER BY date DESC NULLS LAST, ticker ASC NULLS LAST, "offset" LIMIT 20
"""

_DEFAULT_TICKER = f"(SELECT min(ticker) FROM ({DECODED_SIGNALS_SQL}) x WHERE ticker <> '')"

TICKER_SIGNAL_SERIES_SQL = f"""
SELECT "offset", date, adj_close, volume, signal FROM ({DECODED_SIGNALS_SQL}) d
WHERE ticker = {_DEFAULT_TICKER} ORDER BY date, "offset"
"""

TICKER_SIGNAL_POINTS_SQL = f"""
SELECT "offset", date, adj_close FROM ({DECODED_SIGNALS_SQL}) d
WHERE ticker = {_DEFAULT_TICKER} AND signal = 'UP' ORDER BY date, "offset"
"""

LATEST_TICKER_STATS_SQL = f"""
SELECT ticker, "offset", date, avg_price, min_price, max_price, avg_volume, trend, trend_label, data_points
FROM ({RUNNING_STATS_LOG_SQL}) s
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY "offset" DESC) = 1
"""

