"""Jobs over message logs: decoding, quarantine, profiles, the running
statistics replay, and encoding and publishing of feature messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import messages as M
from tickwise.operators import running as R
from tickwise.plans import prepare as PP
from tickwise.plans import tables
from tickwise.session import fresh_dir
from tickwise.sources import bars as B
from tickwise.sources import topics

PUBLISH_LIMIT = 50_000


def decode_quote_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.decode_quotes(tables.quote_log(spark, tables_dir))


def quote_message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable raw-topic messages, written to a quarantine table and
    returned as read back."""
    out = fresh_dir(spark, "quote-quarantine")
    B.write_table(M.quote_rejects(tables.quote_log(spark, tables_dir)), out)
    return spark.read.parquet(out)


def valid_scoring_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.scorable(decode_quote_messages(spark, tables_dir))


def quote_stream_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.stream_profile(tables.quote_log(spark, tables_dir))


def running_stats_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running statistics replayed over the whole raw topic as a bounded log.

    The prefix scan reads its input twice (running values within chunks,
    and chunk totals), so the decoded messages it needs are written once to
    the shared folder and the JSON is parsed a single time.
    """
    path = fresh_dir(spark, "quotes-for-stats")
    (decode_quote_messages(spark, tables_dir).filter(M.has_ticker())
     .select("offset", "ticker", "date", "adj_close", "volume").write.parquet(path))
    return R.running_stats(spark.read.parquet(path))


def latest_ticker_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last running-statistics row of every warm ticker after replaying
    the whole raw topic: the state a monitor shows."""
    return R.latest_stats(decode_quote_messages(spark, tables_dir))


def first_feature_rows(spark: SparkSession, tables_dir: str, n: int = PUBLISH_LIMIT) -> DataFrame:
    return M.first_rows(PP.prepare_feature_table(spark, tables_dir), n)


def encode_feature_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.encode_feature_messages(PP.prepare(spark, tables_dir, report=False).features)


def publish_feature_messages(spark: SparkSession, tables_dir: str, n: int = PUBLISH_LIMIT,
                             rows_per_segment: int = topics.DEFAULT_SEGMENT_ROWS) -> DataFrame:
    """Publish the first n feature rows (ticker, then date order) to a raw
    topic folder in ``seq`` order and return the topic as read back."""
    first = M.first_rows(PP.prepare(spark, tables_dir, report=False).features, n)
    msgs = M.encode_feature_messages(first, keep=["seq"])
    topic = fresh_dir(spark, "topic-stock-raw")
    topics.publish_log(msgs, topic, rows_per_segment, order="seq")
    return topics.read_topic(spark, topic, "seq long, key string, value string")
