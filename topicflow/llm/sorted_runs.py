"""Work on one group of rows after another inside a task, over rows sorted by the group's key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Split a sorted stream of record batches into one table per value of ``key`` (an integer column without nulls)."""
    open_parts: list[pa.RecordBatch] = []
    open_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if open_parts and keys[a] != open_key:
                yield pa.Table.from_batches(open_parts)
                open_parts = []
            open_key = keys[a]
            open_parts.append(batch.slice(a, b - a))
    if open_parts:
        yield pa.Table.from_batches(open_parts)
