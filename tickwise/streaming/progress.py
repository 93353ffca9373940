"""Progress of every micro-batch of a set of streaming queries.

A query object remembers only its latest batches; a listener hears of all.
"""

from __future__ import annotations

import threading

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener


class ProgressLog(StreamingQueryListener):
    """Collects ``(batch_id, input_rows, duration_ms)`` per query name while used as a context."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.batches: dict[str, dict[int, tuple[int, int, int]]] = {}
        self._ended: set[str] = set()
        self._change = threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        with self._change:
            self.batches.setdefault(p.name, {})[p.batchId] = (
                p.batchId, p.numInputRows, p.durationMs.get("triggerExecution", 0))

    def onQueryTerminated(self, event) -> None:
        with self._change:
            self._ended.add(str(event.runId))
            self._change.notify_all()

    def wait_for(self, *queries: StreamingQuery, seconds: float = 60) -> None:
        """Wait until the events of finished queries have all arrived."""
        ids = {str(q.runId) for q in queries}
        with self._change:
            if not self._change.wait_for(lambda: ids <= self._ended, seconds):
                raise TimeoutError("progress events of a finished stream have not arrived")

    def __enter__(self) -> "ProgressLog":
        self.spark.streams.addListener(self)
        return self

    def __exit__(self, *error) -> None:
        self.spark.streams.removeListener(self)
