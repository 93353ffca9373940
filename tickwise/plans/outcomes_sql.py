"""Reference SQL (DuckDB dialect) for the jobs in ``tickwise.plans.outcomes``, and for the table of current signals."""

from tickwise.plans.bars_sql import CLEAN_BARS_SQL, LAND_DAILY_BARS_SQL
from tickwise.plans.messages_sql import DECODED_SIGNALS_SQL, READABLE, RUNNING_STATS_LOG_SQL, VALID_SCORING_MESSAGES_SQL

_PRICES = f"""prices AS (
  SELECT *, lead(price) OVER (PARTITION BY ticker ORDER BY date) AS next_price
  FROM (SELECT ticker, date, last(adj_close ORDER BY open, high, low, close, adj_close, volume) AS price
        FROM ({CLEAN_BARS_SQL}) c GROUP BY ticker, date) p),
signals AS (
  SELECT * FROM ({DECODED_SIGNALS_SQL}) d WHERE ticker <> '' AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY "offset" DESC) = 1)"""

SIGNAL_OUTCOMES_SQL = f"""
WITH {_PRICES}
SELECT s.ticker, s.date, s.signal, s.probability, p.price, p.next_price / p.price - 1 AS next_return,
       CASE WHEN p.next_price IS NULL THEN NULL WHEN s.signal = 'UP' THEN p.next_price > p.price
            WHEN s.signal = 'DOWN' THEN p.next_price <= p.price END AS correct
FROM signals s LEFT JOIN prices p ON s.ticker = p.ticker AND s.date = p.date
"""

SIGNAL_ACCURACY_SQL = f"""
SELECT signal, count(*)::BIGINT AS known, count(*) FILTER (WHERE correct)::BIGINT AS correct, avg(correct::INTEGER) AS share
FROM ({SIGNAL_OUTCOMES_SQL}) o WHERE correct IS NOT NULL GROUP BY signal
"""

BACKTEST_SIGNALS_SQL = f"""
WITH {_PRICES},
days AS (
  SELECT p.date, count(*) FILTER (WHERE s.signal = 'UP')::BIGINT AS positions,
         coalesce(avg(next_price / price - 1) FILTER (WHERE s.signal = 'UP'), 0) AS strategy_return,
         avg(next_price / price - 1) AS market_return
  FROM prices p LEFT JOIN signals s ON s.ticker = p.ticker AND s.date = p.date
  WHERE next_price IS NOT NULL GROUP BY p.date)
SELECT *, product(1 + strategy_return) OVER (ORDER BY date) AS equity, product(1 + market_return) OVER (ORDER BY date) AS market_equity
FROM days
"""

BAR_HISTORY_GAPS_SQL = f"""
WITH clean AS (SELECT DISTINCT ticker, date FROM ({CLEAN_BARS_SQL}) c),
landed AS (SELECT DISTINCT ticker, date FROM ({LAND_DAILY_BARS_SQL}) b),
calendar AS (SELECT date, row_number() OVER (ORDER BY date) AS day FROM (SELECT DISTINCT date FROM clean) d),
spans AS (SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM clean GROUP BY ticker),
missed AS (
  SELECT s.ticker, k.date, k.day - row_number() OVER (PARTITION BY s.ticker ORDER BY k.day) AS run, l.ticker IS NOT NULL AS rejected
  FROM spans s JOIN calendar k ON k.date BETWEEN s.first_date AND s.last_date
  LEFT JOIN landed l ON l.ticker = s.ticker AND l.date = k.date
  WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.ticker = s.ticker AND c.date = k.date))
SELECT ticker, min(date) AS first_missing, max(date) AS last_missing, count(*)::BIGINT AS missing_days,
       count(*) FILTER (WHERE rejected)::BIGINT AS rejected_days
FROM missed GROUP BY ticker, run
"""

CURRENT_SIGNALS_SQL = f"""
SELECT ticker, "offset", date, adj_close, signal, probability
FROM ({DECODED_SIGNALS_SQL}) d WHERE ticker <> '' AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC, "offset" DESC) = 1
"""

SCORING_RECONCILIATION_SQL = f"""
SELECT ticker, date, sum(m)::BIGINT AS messages, sum(p)::BIGINT AS predictions
FROM (SELECT ticker, date, 1 AS m, 0 AS p FROM ({VALID_SCORING_MESSAGES_SQL}) v
      UNION ALL
      SELECT ticker, date, 0, 1
      FROM ({DECODED_SIGNALS_SQL.replace("FROM signal_messages", f"FROM (SELECT * FROM signal_messages WHERE {READABLE}) s")}) d) b
GROUP BY ticker, date HAVING sum(m) <> sum(p)
"""

RELATED_TICKERS_SQL = f"""
WITH {_PRICES},
returns AS (
  SELECT ticker, date, price / lag(price) OVER (PARTITION BY ticker ORDER BY date) - 1 AS r FROM prices),
pairs AS (
  SELECT a.ticker, b.ticker AS peer, round(corr(a.r, b.r), 12) AS r, count(*)::BIGINT AS common_days
  FROM returns a JOIN returns b ON a.date = b.date AND a.ticker <> b.ticker
  WHERE a.r IS NOT NULL AND b.r IS NOT NULL
  GROUP BY a.ticker, b.ticker
  HAVING count(*) >= 250 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r))
SELECT ticker, (row_number() OVER best)::INTEGER AS rank, peer, r, common_days
FROM pairs WINDOW best AS (PARTITION BY ticker ORDER BY r DESC, peer) QUALIFY row_number() OVER best <= 10
"""

TREND_ALERTS_SQL = f"""
SELECT "offset", ticker, date, trend, trend_label FROM ({RUNNING_STATS_LOG_SQL}) s
QUALIFY lag(trend_label) OVER (PARTITION BY ticker ORDER BY "offset") <> trend_label
"""
