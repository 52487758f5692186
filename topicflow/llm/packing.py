"""Best-fit packing of documents into training sequences of several permitted lengths.

Within a group of documents, the pieces are placed from the longest to the shortest, each into the open
sequence with the least room that still suffices.  If there is none, a new sequence is opened with
the length whose cost per packed token is least, counting the pieces that could still fill it.  At the
end each sequence is cut down to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.llm.sorted_runs import runs

LENGTHS = (2048, 4096, 8192, 16384)
#: Tokens that are packed together in one task at a time.
GROUP_TOKENS = 64_000_000
#: A sequence's fixed cost in tokens, and the length at which attention costs as much as all other layers.
SEQUENCE_COST, ATTENTION_LENGTH = 64, 131_072


def sequence_cost(length: int) -> float:
    """What training on one sequence costs: a fixed part, one that grows with its length, and one with the square."""
    return SEQUENCE_COST + length + length**2 / ATTENTION_LENGTH


def best_fit(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS,
             cost: Callable[[int], float] = sequence_cost) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack pieces of the given sizes, none above the largest length.

    Returns each piece's sequence, its position there, and the length of each sequence.
    """
    lengths = tuple(sorted(lengths))
    order = np.argsort(-sizes, kind="stable")
    falling = (-sizes[order]).tolist()
    sequence, position = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    rooms: list[tuple[int, int]] = []  # (room left, sequence), in order
    capacity: list[int] = []
    filled: list[int] = []

    def filling(room: int, after: int) -> int:
        """Tokens that the largest fitting ones of the pieces after this one put into the room."""
        total = 0
        while room > 0 and (after := bisect_left(falling, -room, after)) < len(falling):
            total, room, after = total - falling[after], room + falling[after], after + 1
        return total

    for place, piece in enumerate(order.tolist()):
        size = -falling[place]
        at = bisect_left(rooms, (size, -1))
        if at < len(rooms):
            room, chosen = rooms.pop(at)
        else:
            room = min((n for n in lengths if n >= size), key=lambda n: cost(n) / (max(size, 1) + filling(n - size, place + 1)))
            chosen = len(capacity)
            capacity.append(room)
            filled.append(0)
        sequence[piece], position[piece] = chosen, filled[chosen]
        filled[chosen] += size
        if room > size:
            insort(rooms, (room - size, chosen))
    final = np.array(lengths)[np.searchsorted(lengths, filled)] if filled else np.zeros(0, dtype=np.int64)
    return sequence, position, final


def packed_documents(documents: DataFrame, size: Column, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Places of all documents in sequences, one row per piece.

    ``size`` is a document's length in tokens; null counts as 0.  A document longer than the largest length
    is cut into pieces of that length and a rest.  Columns: doc_id, start (of the piece in the document),
    n_tokens, sequence_id, sequence_length, position (of the piece in the sequence).  Repeated rows are packed
    as often as they occur; a document of 0 tokens has a place that takes no room.
    """
    most = max(lengths)
    sized = documents.select("doc_id", F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    total = sized.agg(F.sum("size")).first()[0] or 0
    groups = -(-total // GROUP_TOKENS) or 1
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(most).cast("long")))
    pieces = (sized.withColumn("start", starts).withColumn("n_tokens", F.least(F.col("size") - F.col("start"), F.lit(most)))
              .withColumn("pack", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups))))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "pack"):
            sequence, position, final = best_fit(table.column("n_tokens").to_numpy(), lengths)
            found = (table.select(["doc_id", "start", "n_tokens"])
                     .append_column("sequence_id", pa.array((table.column("pack")[0].as_py() << 32) + sequence))
                     .append_column("sequence_length", pa.array(final[sequence], pa.int64()))
                     .append_column("position", pa.array(position)))
            yield from found.to_batches()

    return (pieces.select("pack", "doc_id", "start", "n_tokens").repartition("pack").sortWithinPartitions("pack", "doc_id", "start")
            .mapInArrow(pack, "doc_id long, start long, n_tokens long, sequence_id long, sequence_length long, position long"))
