"""Session and working-folder helpers.

Jobs that write intermediate tables or streaming checkpoints put them under the
folder named by ``spark.checkpoint.dir``: on a cluster that is a shared file
system every executor can reach, and it outlives lost executors.  Only when the
setting is absent and Spark runs in local mode do we create a private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "topicflow", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    * UTC session time zone: all reports use UTC days, hours and minutes.
    * AQE with partition coalescing and skew-join splitting.
    * RocksDB state store with changelog checkpoints, so streaming state
      (running counts, de-duplication keys) lives off-heap and spills to disk.
    * Checkpoint files of intermediate results are cleaned up when unused.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # A JSON object that repeats a field is still an object; the last value counts.
        "spark.sql.variant.allowDuplicateKeys": "true",
        # Remove checkpoint files of intermediate results once nothing refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder comes from ``spark.checkpoint.dir`` (or a checkpoint dir already
    set on the SparkContext).  If neither is set and the master is local, a
    private folder is created and registered; on a cluster the setting is
    required, because a machine-local folder would not survive a lost executor.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if root:
        # Named by the session but not applied to the context: register it so
        # DataFrame.checkpoint() writes there too.
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running topicflow jobs on a cluster")
    root = tempfile.mkdtemp(prefix="topicflow-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its (Hadoop) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename ``src`` to ``dst`` on the file system (atomic on HDFS-like stores)."""
    jvm = spark.sparkContext._jvm
    s = jvm.org.apache.hadoop.fs.Path(src)
    fs = s.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.rename(s, jvm.org.apache.hadoop.fs.Path(dst)))


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created itself in the same run (staging leftovers)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(p, True)


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern on the file system (sorted)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(p) or []
    return sorted(str(s.getPath().toString()) for s in found)


def is_dir(spark: SparkSession, path: str) -> bool:
    """True if ``path`` is an existing folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where a plan reads the same expensive input (e.g. de-duplicated
    records) from several branches: the input is computed once, and lost
    executors re-read the files instead of recomputing the shuffle.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
