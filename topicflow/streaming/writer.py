"""A per-partition row writer for ``writeStream.foreach``.

Spark opens the writer once per (partition, epoch); ``open`` may reject the
partition, ``process`` receives rows one by one, and ``close`` runs always,
also after an error or a rejected ``open``.  Rows are written to one Parquet
file per (partition, epoch) in row groups of ``batch_rows`` rows, so memory
stays bounded; the file is written under a temporary name and moved into place
in ``close``, so a retried epoch replaces its file instead of adding another.
"""

from __future__ import annotations

import uuid


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


class PartitionFileWriter:
    def __init__(self, out_dir: str, columns: list[str], arrow_schema, accept=None, batch_rows: int = 10_000):
        self.out_dir = out_dir.rstrip("/")
        self.columns = columns
        self.arrow_schema = arrow_schema
        self.accept = accept
        self.batch_rows = batch_rows
        self.writer = None

    def _fs(self):
        from pyarrow import fs
        if "://" in self.out_dir:
            return fs.FileSystem.from_uri(self.out_dir)
        return fs.LocalFileSystem(), _local(self.out_dir)

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.writer, self.rows = None, []
        if self.accept is not None and not self.accept(partition_id):
            return False
        import pyarrow.parquet as pq
        filesystem, root = self._fs()
        folder = f"{root}/epoch={epoch_id}"
        filesystem.create_dir(folder, recursive=True)
        self.filesystem = filesystem
        self.final = f"{folder}/part-{partition_id:05d}.parquet"
        self.temp = f"{folder}/.part-{partition_id:05d}-{uuid.uuid4().hex[:8]}.tmp"
        self.writer = pq.ParquetWriter(self.temp, self.arrow_schema, filesystem=filesystem)
        return True

    def _flush(self) -> None:
        import pyarrow as pa
        if self.rows:
            cols = {c: [r[i] for r in self.rows] for i, c in enumerate(self.columns)}
            self.writer.write_table(pa.table(cols, schema=self.arrow_schema))
            self.rows = []

    def process(self, row) -> None:
        self.rows.append(tuple(row[c] for c in self.columns))
        if len(self.rows) >= self.batch_rows:
            self._flush()

    def close(self, error) -> None:
        if self.writer is None:
            return
        try:
            if error is None:
                self._flush()
        finally:
            self.writer.close()
            self.writer = None
        if error is None:
            self.filesystem.move(self.temp, self.final)
        else:
            self.filesystem.delete_file(self.temp)


class EvenPartitions:
    """Accepts even partition ids (picklable predicate for ``PartitionFileWriter``)."""

    def __call__(self, partition_id: int) -> bool:
        return partition_id % 2 == 0
