"""Running streaming queries and writing their batches exactly once.

``run_query`` starts a query with a checkpoint and either drains what is
available (``availableNow``) or runs on a processing-time trigger; failures in
a batch surface as ``StreamingQueryException`` in the waiting caller.

``BatchSink`` turns ``foreachBatch`` into an idempotent sink: batch *n* is
written to ``<path>/batch=<n>`` through a staging folder that is renamed into
place, and a batch already in place is skipped.  A batch replayed after a
restart (same id, same data, per the checkpoint) is therefore written once,
and a downstream file-stream reader never sees it twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicflow.session import delete_own_path, list_paths, path_exists, rename_path


def run_query(df: DataFrame, checkpoint: str, *, sink: Callable[[DataFrame, int], None] | None = None,
              fmt: str | None = None, path: str | None = None, output_mode: str = "append",
              processing_time: str | None = None, query_name: str | None = None,
              wait: bool = True, options: dict | None = None,
              state_partitions: int | None = None) -> StreamingQuery:
    """Start ``df`` with a checkpoint; by default drain all available input and wait.

    ``sink`` is a ``foreachBatch`` function; otherwise ``fmt``/``path`` name a
    built-in sink (e.g. parquet, console).  ``state_partitions`` fixes the
    number of shuffle (and state store) partitions of a new checkpoint
    (default: the cluster's parallelism); it is read once when the query
    starts and kept in the checkpoint afterwards.
    """
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    if not state_partitions:
        state_partitions = max(1, spark.sparkContext.defaultParallelism)
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        q = _start(df, checkpoint, sink, fmt, path, output_mode, processing_time, query_name, options)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    if wait:
        if processing_time:
            q.processAllAvailable()
        else:
            q.awaitTermination()
    return q


def _start(df, checkpoint, sink, fmt, path, output_mode, processing_time, query_name, options) -> StreamingQuery:
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if query_name:
        w = w.queryName(query_name)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if sink is not None:
        w = w.foreachBatch(sink)
    else:
        w = w.format(fmt or "parquet")
        if path:
            w = w.option("path", path)
    w = w.trigger(processingTime=processing_time) if processing_time else w.trigger(availableNow=True)
    return w.start()


def saved_state(spark: SparkSession, checkpoint: str, operator: str) -> DataFrame:
    """Keys and values in the state of a stopped query's operator, such as ``stateStoreSave`` for an aggregate."""
    operators = spark.read.format("state-metadata").load(checkpoint).filter(F.col("operatorName") == operator)
    number = operators.agg(F.max("operatorId")).first()[0]  # one row per operator and state store
    if number is None:
        raise ValueError(f"no state of {operator} in {checkpoint}")
    return spark.read.format("statestore").option("operatorId", number).load(checkpoint)


class BatchSink:
    """Idempotent ``foreachBatch`` sink writing each batch once to ``<path>/batch=<id>``.

    ``transform`` maps the batch DataFrame (and id) to what is written; it may
    return ``None`` to write nothing.  For complete-mode results, where every
    batch holds the whole table, readers use only the newest batch (``latest``);
    for update-mode results, the newest row per key (``latest_per_key``).
    """

    def __init__(self, spark: SparkSession, path: str,
                 transform: Callable[[DataFrame, int], DataFrame | None] | None = None,
                 partition_by: tuple[str, ...] = (), persist: bool = False):
        self.spark, self.path, self.transform = spark, path.rstrip("/"), transform
        self.partition_by, self.persist = partition_by, persist

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id:012d}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        final = self.batch_path(batch_id)
        if path_exists(self.spark, final):
            return  # already written before a restart: skip the replay
        if self.persist:
            batch = batch.persist()
        try:
            out = self.transform(batch, batch_id) if self.transform else batch
            if out is None:
                return
            staging = f"{self.path}/_staging/{batch_id:012d}-{uuid.uuid4().hex[:8]}"
            if self.partition_by:
                out = out.hint("rebalance", *self.partition_by)
            writer = out.write.mode("overwrite")
            if self.partition_by:
                writer = writer.partitionBy(*self.partition_by)
            writer.parquet(staging)
            if not rename_path(self.spark, staging, final):
                if not path_exists(self.spark, final):
                    # The checkpoint must not commit a batch that is not in place.
                    raise OSError(f"could not move {staging} to {final}")
                delete_own_path(self.spark, staging)
        finally:
            if self.persist:
                batch.unpersist()

    def read_all(self, schema=None) -> DataFrame:
        """Every written batch, with a ``batch`` column (the batch id)."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.option("basePath", self.path).parquet(f"{self.path}/batch=*")

    def latest(self, schema=None) -> DataFrame | None:
        """The newest batch folder (the final state of a complete-mode result).

        Folders are listed on the file system, so only the newest one is read.
        """
        done = [p for p in list_paths(self.spark, f"{self.path}/batch=*/_SUCCESS")]
        if not done:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(done[-1].rsplit("/", 1)[0])

    def latest_per_key(self, keys: list[str], schema=None) -> DataFrame:
        """Newest row per key over all batches (the final state of update-mode output)."""
        df = self.read_all(schema)
        others = [c for c in df.columns if c not in keys and c != "batch"]
        newest = F.max(F.struct("batch", *others)).alias("__n")
        return df.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"__n.{c}").alias(c) for c in others])
