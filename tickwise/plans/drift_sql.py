"""Reference SQL (DuckDB dialect) for the job in ``tickwise.plans.drift``."""

from tickwise.plans.explore_sql import PREPARE_FEATURE_TABLE_SQL
from tickwise.plans.messages_sql import VALID_SCORING_MESSAGES_SQL
from tickwise.schemas import FEATURE_COLUMNS

_DISTANCES = " UNION ALL ".join(f"""
SELECT '{c}' AS feature, (SELECT count(*) FROM t)::BIGINT AS table_rows, (SELECT count(*) FROM m)::BIGINT AS message_rows,
       (SELECT max(abs(a / nullif((SELECT count(*) FROM t), 0) - b / nullif((SELECT count(*) FROM m), 0)))
        FROM (SELECT sum(sum(a)) OVER (ORDER BY x) AS a, sum(sum(b)) OVER (ORDER BY x) AS b
              FROM (SELECT {c}::DOUBLE AS x, 1 AS a, 0 AS b FROM t UNION ALL SELECT {c}, 0, 1 FROM m) v GROUP BY x) s) AS distance"""
                                for c in FEATURE_COLUMNS)

FEATURE_DRIFT_REPORT_SQL = f"""
WITH t AS MATERIALIZED ({PREPARE_FEATURE_TABLE_SQL}), m AS MATERIALIZED ({VALID_SCORING_MESSAGES_SQL})
{_DISTANCES}
"""
