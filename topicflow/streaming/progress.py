"""What a streaming query reports about its batches, without another pass over their rows."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import (QueryIdleEvent, QueryProgressEvent, QueryStartedEvent, QueryTerminatedEvent,
                                            StreamingQueryListener)

#: How long the last reports may take.
REPORT_SECONDS = 60
_COUNTS = "batch_counts"
COLUMNS = "name string, batch_id long, records long, dropped_late long"


def counted(stream: DataFrame) -> DataFrame:
    """``stream``, whose rows are counted as they pass; a ``ProgressLog`` gets the count of each batch."""
    return stream.observe(_COUNTS, F.count(F.lit(1)).alias("records"))


class ProgressLog(StreamingQueryListener):
    """Keeps one row per batch of the named queries that run while it is entered: records counted, and rows that came too late.

    ``records`` are those that passed ``counted``.  ``dropped_late`` are rows that stateful operators left out because the
    watermark had passed them.  Leaving it waits for the reports of all queries that were started meanwhile, so they should have ended.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.rows: dict[tuple[str, int], tuple[int, int]] = {}
        self._running: set[object] = set()
        self._ended = threading.Condition()

    def __enter__(self) -> ProgressLog:
        self.spark.streams.addListener(self)
        return self

    def __exit__(self, *error: object) -> None:
        with self._ended:
            self._ended.wait_for(lambda: not self._running, timeout=REPORT_SECONDS)
        self.spark.streams.removeListener(self)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        self._running.add(event.runId)

    def onQueryIdle(self, event: QueryIdleEvent) -> None:
        pass

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._ended:
            self._running.discard(event.runId)
            self._ended.notify_all()

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        counts = progress.observedMetrics.get(_COUNTS)
        late = sum(operator.numRowsDroppedByWatermark for operator in progress.stateOperators)
        if progress.name and (counts is not None or late):
            self.rows[progress.name, progress.batchId] = (counts["records"] if counts is not None else 0, late)

    def table(self) -> DataFrame:
        """name, batch_id, records and dropped_late; one row per batch."""
        return self.spark.createDataFrame([(*batch, *counts) for batch, counts in sorted(self.rows.items())], COLUMNS)
