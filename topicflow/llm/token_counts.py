"""Token counts per document of flat token files that have no index, from the places of the end-of-document id.

The files are one stream of ids in the order of their names.  They are read in blocks.  Within a block a vectorised
search finds the end ids.  A document that begins in an earlier block is put together by a prefix scan over the
blocks: it begins after the last end id of the blocks before.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.llm.token_files import list_files, read_array
from topicflow.session import materialize

BLOCK_IDS = 4_000_000


def count_tokens(spark: SparkSession, path: str, dtype: str, end_id: int, block: int = BLOCK_IDS) -> DataFrame:
    """One row per document of the token files in folder ``path``: document (from 0), start and n_tokens with the end id.

    An empty document is an end id alone.  Ids after the last end id form no document.
    """
    files = list_files(spark, path, dtype).filter("n_ids > 0")
    blocks = files.select("file", "base", "n_ids", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_ids") - 1, F.lit(block).cast("long"))).alias("first"))

    def scan(frames):
        import pandas as pd

        for frame in frames:
            for row in frame.itertuples():
                ends = np.flatnonzero(read_array(row.file, dtype, row.first, block) == end_id) + 1
                yield pd.DataFrame({"block": row.base + row.first, "place": np.arange(len(ends)), "end": row.base + row.first + ends,
                                    "n_tokens": np.diff(ends, prepend=0)})

    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    found = materialize(blocks.repartition(tasks, "file", "first").mapInPandas(scan, "block long, place long, end long, n_tokens long"))
    # One row per block.
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.groupBy("block").agg(F.count("*").alias("documents"), F.max("end").alias("last")).select(
        "block", F.coalesce(F.sum("documents").over(before), F.lit(0)).alias("earlier"),
        F.coalesce(F.max("last").over(before), F.lit(0)).alias("begun"))
    size = F.when(F.col("place") == 0, F.col("end") - F.col("begun")).otherwise(F.col("n_tokens"))
    return found.join(carried, "block").select((F.col("earlier") + F.col("place")).alias("document"),
                                               (F.col("end") - size).alias("start"), size.alias("n_tokens"))
