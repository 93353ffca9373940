"""The streaming jobs over the raw quote topic and the predictions topic.

* ``decode_query``    typed messages to a table, unreadable ones to a quarantine
* ``stats_query``     running per-ticker statistics (stateful) to a table and
                      to the statistics topic (rounded JSON)
* ``alerts_query``    an alert whenever a ticker's trend turns (stateful), to a table
* ``current_query``   every ticker's current signal, from the predictions topic
* ``scoring_query``   one prediction per scorable message (stateless) to a
                      table and to the predictions topic (rounded JSON)

Each takes any stream with the topic's columns (``stream_topic`` or
``stream_kafka`` of ``tickwise.sources.topics``) and writes to folders or to
functions such as ``tickwise.streaming.sinks.kafka_topic``. Statistics need
the messages of a ticker in offset order, as a log keyed by ticker keeps them.

Each query has its own checkpoint, so several can read the same topic side
by side and each resumes from its own position. ``available_now=True``
processes everything published so far in bounded micro-batches and stops;
otherwise the query keeps polling every ``interval``.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.functions import columns as C
from tickwise.functions import json_codec as J
from tickwise.operators import messages as M
from tickwise.operators.running import round_for_wire
from tickwise.streaming.running_stats import write_alerts, write_statistics


def _start(df: DataFrame, write, checkpoint: str, name: str, available_now: bool,
           interval: str) -> StreamingQuery:
    w = df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def _as_json(df: DataFrame) -> DataFrame:
    """Topic rows: the offset of the input message, the ticker as key, and
    the record (without the offset) as a flat JSON object."""
    cols = {c: F.col(c) for c in df.columns if c != "offset"}
    if "date" in cols:
        cols["date"] = C.format_wire_date("date")
    return df.select(F.col("offset"), F.col("ticker").alias("key"), J.encode(cols).alias("value"))


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for available-now queries to finish; re-raise a query failure."""
    for q in queries:
        q.awaitTermination()
        err = q.exception()
        if err is not None:
            raise err
