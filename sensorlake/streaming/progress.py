"""Progress of streaming queries, kept for as long as they run.

A query itself remembers its last hundred micro-batches only.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryListener

PROGRESS = "batch_id long, records long, seconds double"


class ProgressLog(StreamingQueryListener):
    """Records and duration of every micro-batch of the queries that start while this log is open."""

    def __init__(self, spark: SparkSession):
        self.spark, self.batches, self.ended = spark, {}, {}
        self.lock = threading.Lock()

    def __enter__(self) -> ProgressLog:
        self.spark.streams.addListener(self)
        return self

    def __exit__(self, *_) -> None:
        self.spark.streams.removeListener(self)

    def _end(self, run_id) -> threading.Event:
        with self.lock:
            return self.ended.setdefault(str(run_id), threading.Event())

    def onQueryStarted(self, event) -> None:
        self._end(event.runId)

    def onQueryProgress(self, event) -> None:
        p = event.progress
        if p.numInputRows:
            self.batches.setdefault(str(p.runId), []).append(
                (p.batchId, p.numInputRows, p.durationMs["triggerExecution"] / 1000))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self._end(event.runId).set()

    def of(self, query: StreamingQuery, timeout: float = 60.0) -> DataFrame:
        """Every micro-batch of ``query`` that had records.  Reports arrive late: waits for those of a query that has ended."""
        if not query.isActive:
            self._end(query.runId).wait(timeout)
        return self.spark.createDataFrame(self.batches.get(str(query.runId), []), PROGRESS)
