"""A keyed table kept current by merging micro-batches, rewriting only what changed.

Rows live in ``buckets`` hash buckets of the key columns; each bucket has
numbered versions ``b=<bucket>/v<batch>``.  Merging batch *n*:

1. reduce the batch to its newest row per key;
2. read the latest version (below *n*) of each bucket the batch touches;
3. keep the newest row per key of both, write the touched buckets in one job
   to a staging folder, and move each into place as version *n*.  A version is
   complete as soon as its folder is there.

Untouched buckets are neither read nor written.  A replayed batch rebuilds
only the buckets whose version *n* is missing, from the versions below *n*, so
a stop at any point and a restart give the same table.  Deleted keys stay as
tombstones (a null value with its offset) so an older record arriving later
cannot bring a key back; readers filter them out.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.session import list_paths, path_exists, rename_path


class KeyedTable:
    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], order: str, buckets: int = 64):
        self.spark, self.root, self.keys, self.order, self.buckets = spark, root.rstrip("/"), list(keys), order, buckets

    def bucket_of(self) -> Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def _versions(self) -> dict[int, list[int]]:
        found: dict[int, list[int]] = {}
        for p in list_paths(self.spark, f"{self.root}/b=*/v*"):
            b, v = p.rsplit("/", 2)[1:]
            found.setdefault(int(b[2:]), []).append(int(v[1:]))
        return found

    def _path(self, bucket: int, version: int) -> str:
        return f"{self.root}/b={bucket:05d}/v{version:012d}"

    def current_paths(self, below: int | None = None) -> dict[int, str]:
        out = {}
        for b, vs in self._versions().items():
            vs = [v for v in vs if below is None or v < below]
            if vs:
                out[b] = self._path(b, max(vs))
        return out

    def read(self) -> DataFrame | None:
        """All rows, tombstones included (None while the table is empty)."""
        paths = list(self.current_paths().values())
        return self.spark.read.parquet(*paths) if paths else None

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Merge ``rows`` (key columns, ``order`` and values) as batch ``batch_id``."""
        cols = [c for c in rows.columns if c not in self.keys]
        newest = F.max(F.struct(self.order, *[c for c in cols if c != self.order])).alias("__n")
        latest = rows.groupBy(*self.keys).agg(newest).select(*self.keys, "__n.*").withColumn("__b", self.bucket_of())
        latest = latest.persist()
        try:
            touched = sorted(r[0] for r in latest.select("__b").distinct().collect())  # at most `buckets` values
            todo = [b for b in touched if not path_exists(self.spark, self._path(b, batch_id))]
            if not todo:
                return
            before = self.current_paths(below=batch_id)
            merged = latest.where(F.col("__b").isin(todo))
            prev = [before[b] for b in todo if b in before]
            if prev:
                old = self.spark.read.parquet(*prev).withColumn("__b", self.bucket_of())
                merged = merged.unionByName(old)
                merged = (merged.groupBy(*self.keys, "__b").agg(newest)
                          .select(*self.keys, "__b", "__n.*"))
            staging = f"{self.root}/_staging/{batch_id:012d}-{uuid.uuid4().hex[:8]}"
            merged.hint("rebalance", "__b").write.partitionBy("__b").parquet(staging)
            for b in todo:
                src = f"{staging}/__b={b}"
                dst = self._path(b, batch_id)
                if path_exists(self.spark, src):
                    self._ensure_dir(f"{self.root}/b={b:05d}")
                    if not rename_path(self.spark, src, dst):
                        raise OSError(f"could not move {src} to {dst}")
        finally:
            latest.unpersist()

    def _ensure_dir(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)
