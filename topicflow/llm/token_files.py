"""Token files: flat unsigned integers on disk, with 64-bit document offsets beside them.

Layout below one folder, both kinds in the same order of documents:

* ``kind=tokens/part-N-*.cM*``: the token ids of all documents one after another, each document closed by
  the end id, as little-endian unsigned integers of 16 or 32 bits.
* ``kind=index/part-N-*.cM*``: for each document of the token file with the same N and M, its doc_id and the
  offset of its first id in that file, both as little-endian 64-bit integers.

A file's base, the number of ids in all files before it, comes from a prefix sum of file sizes.  The
files can be memory-mapped as they are.  Spark's text writer writes them: it ends each row with a line
separator, and the last byte of a row, always 0 here, serves as that.  So the files are committed
like any other Spark output, and a lost executor leaves no partial ones.
"""

from __future__ import annotations

import json
import os
import re
import string
import struct
from collections.abc import Iterator
from functools import cache
from pathlib import Path
from urllib.parse import unquote, urlsplit

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from topicflow.llm.shingles import span_hashes
from topicflow.session import path_exists

INDEX = np.dtype([("doc_id", "<i8"), ("start", "<u8")])
#: Stands for a null doc_id in the index.
NO_ID = -1 << 63
#: Texts are encoded, and ids written as one row, in slices of about this many bytes.
SLICE_BYTES = 1_000_000
#: Slices in a file.
FILE_SLICES = 64
#: Pieces whose ids an encoder remembers.
REMEMBERED = 400_000


def _byte_characters() -> dict[int, str]:
    """The character by which a byte-level vocabulary writes each byte: itself if printable, else the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (n for n in range(256) if n not in printable)
    return {n: chr(n) for n in printable} | {n: chr(256 + i) for i, n in enumerate(others)}


class Encoder:
    """Encodes whole texts with a tokenizer of the tokenizers library, as bytes of little-endian integers.

    The ids are those that the tokenizer gives without adding special tokens: the name of a special token in a text becomes that
    token.  A byte-level tokenizer never joins a word with white space or a mark after it.  So texts that have only
    spaces and line feeds as white space, and no special token, are encoded in pieces: words with the white space before them, and
    what follows a word up to the next white space.  Each different piece of a call is encoded once, and
    ``REMEMBERED`` of them are remembered.
    """

    #: White space other than space and line feed, in UTF-8.
    _OTHER_SPACE = re.compile(rb"[\t\x0b-\r\x1c-\x1f]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2(?:\x80[\x80-\x8a\xa8\xa9\xaf]|\x81\x9f)|\xe3\x80\x80")
    _ONE_WORD = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
    _SPACE, _LETTER, _MARK = (np.isin(np.arange(256), [*found]) for found in (b" \n", string.ascii_letters.encode(), b".,;:!?)"))
    _VALUES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
    _BYTES = _byte_characters()

    def __init__(self, path: str, dtype: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype, self.pack = np.dtype(dtype), {2: "<%dH", 4: "<%dI"}[np.dtype(dtype).itemsize]
        made = json.loads(Path(path).read_text())
        before = made.get("pre_tokenizer") or {}
        self.in_pieces = (before.get("type") == "ByteLevel" and before.get("use_regex", True)
                          and not before.get("add_prefix_space") and made.get("normalizer") is None)
        names = [token["content"].encode() for token in made.get("added_tokens") or []]
        self.not_in_pieces = re.compile(b"|".join([self._OTHER_SPACE.pattern, *map(re.escape, names)]))
        self.known: dict[bytes, bytes] = {}

    def _bytes(self, ids: list[int]) -> bytes:
        return struct.pack(self.pack % len(ids), *ids)

    def _whole(self, texts: list[bytes]) -> list[bytes]:
        return [self._bytes(e.ids) for e in self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)]

    def _learn(self, pieces: list[bytes]) -> None:
        """Add pieces to the known ones.  A single word goes straight to the tokenizer's model."""
        model, others = self.tokenizer.model, []
        for piece in pieces:
            if self._ONE_WORD.fullmatch(piece):
                self.known[piece] = self._bytes([token.id for token in model.tokenize(piece.decode("latin-1").translate(self._BYTES))])
            else:
                others.append(piece)
        self.known.update(zip(others, self._whole(others), strict=True))

    def _piece_starts(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Where pieces begin: at each text, at white space after anything else, and at a mark after a letter."""
        space, letter = self._SPACE[data], self._LETTER[data]
        # Latin-1 letters are 0xC3 and a second byte, other than the signs for times and divided by.
        letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        begins = np.zeros(len(data) + 1, dtype=bool)
        begins[1:-1] = (space[1:] & ~space[:-1]) | (self._MARK[data[1:]] & letter[:-1])
        begins[starts] = True
        return np.flatnonzero(begins[:-1])

    @staticmethod
    def _same_bytes(data: np.ndarray, first: np.ndarray, sizes: np.ndarray, example: np.ndarray) -> bool:
        """Whether each piece equals its example, compared in blocks of pieces."""
        if not np.array_equal(sizes, sizes[example]):
            return False
        for at in range(0, len(first), 1 << 16):
            span = slice(at, at + (1 << 16))
            begin, size = int(first[at]), int(sizes[span].sum())
            places = np.arange(begin, begin + size) + np.repeat(first[example[span]] - first[span], sizes[span])
            if not np.array_equal(data[begin:begin + size], data[places]):
                return False
        return True

    def _in_pieces(self, texts: list[bytes]) -> list[bytes]:
        whole = b"".join(texts)
        if not whole:
            return [b""] * len(texts)
        data, starts = np.frombuffer(whole, dtype=np.uint8), np.cumsum([0, *map(len, texts)])
        first = self._piece_starts(data, starts)
        last = np.append(first[1:], len(data))
        numbers, different = pd.factorize(span_hashes(data, first, last, self._VALUES))
        example = np.empty(len(different), dtype=np.int64)
        example[numbers] = np.arange(len(numbers))
        if not self._same_bytes(data, first, last - first, example[numbers]):
            return self._whole(texts)  # two pieces have one hash
        pieces = [whole[a:b] for a, b in zip(first[example].tolist(), last[example].tolist(), strict=True)]
        new = [p for p in pieces if p not in self.known]
        self._learn(new)
        encoded = [self.known[p] for p in pieces]
        if len(self.known) > REMEMBERED:
            for piece in new:  # the pieces met first are mostly the frequent ones
                del self.known[piece]
        # Copy the ids of each piece to its places in the texts.
        sizes = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded)) // self.dtype.itemsize
        source, size = (np.cumsum(sizes) - sizes)[numbers], sizes[numbers]
        ends = np.cumsum(size)
        ids = np.frombuffer(b"".join(encoded), dtype=self.dtype)[np.repeat(source - (ends - size), size) + np.arange(ends[-1])]
        bounds = np.append(0, ends)[np.searchsorted(first, starts)].tolist()
        return [ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text, given in UTF-8."""
        plain = [self.in_pieces and not self.not_in_pieces.search(t) for t in texts]
        found = {True: iter(self._in_pieces([t for t, p in zip(texts, plain, strict=True) if p])),
                 False: iter(self._whole([t for t, p in zip(texts, plain, strict=True) if not p]))}
        return [next(found[p]) for p in plain]


@cache
def shared_encoder(path: str, dtype: str) -> Encoder:
    """The encoder of this Python worker, which later tasks go on using."""
    return Encoder(path, dtype)


def token_dtype(tokenizer: str, end_id: int) -> str:
    """16-bit integers where all ids fit and the end id's upper byte is 0, else 32-bit ones."""
    return "<u2" if Tokenizer.from_file(tokenizer).get_vocab_size() <= 1 << 16 and end_id < 1 << 8 else "<u4"


def _text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[bytes]]]:
    ids, texts, size = [], [], 0
    for batch in batches:
        for identifier, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()), strict=True):
            ids.append(identifier)
            texts.append(text.as_py() or b"")
            size += len(texts[-1])
            if size >= SLICE_BYTES:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def document_sizes(documents: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and n_tokens of each document (doc_id, text) as token files hold it, with the end id."""
    dtype = token_dtype(tokenizer, 0)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, width = shared_encoder(tokenizer, dtype), np.dtype(dtype).itemsize
        for ids, texts in _text_slices(batches):
            sizes = [len(ids_of) // width + 1 for ids_of in encoder.encode(texts)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64())], names=["doc_id", "n_tokens"])

    return documents.select("doc_id", "text").mapInArrow(measure, "doc_id long, n_tokens long")


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int, ordered: bool = True) -> str:
    """Encode every document (doc_id, text), in ascending doc_id order, into token files below ``path``.

    With ``ordered`` false the documents keep the order in which they are read, which saves moving their texts.

    A null text counts as empty and has the end id alone.  Rows that repeat a doc_id all have a place.  Null
    ids come first, and the index has NO_ID for them.  ``tokenizer`` is a file that every executor can open.
    Returns the numpy type of the ids.
    """
    dtype = token_dtype(tokenizer, end_id)
    end = np.array([end_id], dtype=dtype).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, position = shared_encoder(tokenizer, dtype), 0
        for number, (ids, texts) in enumerate(_text_slices(batches)):
            encoded = [ids_of + end for ids_of in encoder.encode(texts)]
            sizes = np.array([len(e) for e in encoded]) // len(end)
            if number % FILE_SLICES == 0:
                position = 0
            index = np.empty(len(ids), dtype=INDEX)
            index["doc_id"] = [NO_ID if i is None else i for i in ids]
            index["start"] = position + np.cumsum(sizes) - sizes
            position += int(sizes.sum())
            # Without the last byte, which the writer adds.
            rows = [index.tobytes()[:-1], b"".join(encoded)[:-1]]
            yield pa.RecordBatch.from_arrays([pa.array(["index", "tokens"]), pa.array([number] * 2, pa.int64()), pa.array(rows, pa.binary())],
                                             names=["kind", "number", "value"])

    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select("doc_id", "text")
    if ordered:
        texts = texts.repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
    rows = texts.mapInArrow(encode, "kind string, number long, value binary").sortWithinPartitions("kind", "number")
    (rows.select("kind", F.col("value").cast("string").alias("value")).write.partitionBy("kind")
     .option("maxRecordsPerFile", FILE_SLICES).text(path, lineSep="\0"))
    return dtype


def list_files(spark: SparkSession, path: str, dtype: str, kind: str = "") -> DataFrame:
    """Files below ``path`` (of one kind, if given) in order: file, its n_ids, and its base, the number of ids in all files before it."""
    if not path_exists(spark, path):  # no document, no file
        return spark.createDataFrame([], "file string, n_ids long, part int, roll int, base long")
    files = spark.read.format("binaryFile").load(path).select("path", "length").filter(F.col("path").contains(f"/{kind}"))
    part = lambda pattern: F.regexp_extract("path", pattern, 1).cast("int")
    # One row per file, so that a single task can sum them up.
    order = Window.orderBy("part", "roll", "path")
    return (files.select(F.col("path").alias("file"), (F.col("length") / np.dtype(dtype).itemsize).cast("long").alias("n_ids"),
                         part(r"part-(\d+)").alias("part"), F.coalesce(part(r"[.-]c(\d+)[^/]*$"), F.lit(0)).alias("roll"), "path")
            .withColumn("base", F.sum("n_ids").over(order) - F.col("n_ids")).drop("path"))


def read_array(uri: str, dtype: str | np.dtype, start: int = 0, count: int = -1) -> np.ndarray:
    """``count`` entries of a flat file from ``start`` on (-1: to its end); memory-mapped where the file system is mounted."""
    dtype, parts = np.dtype(dtype), urlsplit(uri)
    if parts.scheme in ("", "file"):
        whole = np.memmap(unquote(parts.path), dtype=dtype, mode="r")
        return whole[start:] if count < 0 else whole[start:start + count]
    system, name = pyarrow.fs.FileSystem.from_uri(uri)
    with system.open_input_file(name) as file:
        size = file.size() - start * dtype.itemsize if count < 0 else count * dtype.itemsize
        return np.frombuffer(file.read_at(size, start * dtype.itemsize), dtype=dtype)


def _file_pairs(spark: SparkSession, path: str, dtype: str) -> DataFrame:
    """Each token file with its base and the index file that belongs to it, dealt out to tasks."""
    tokens = list_files(spark, path, dtype, "kind=tokens/")
    index = list_files(spark, path, "u1", "kind=index/").select("part", "roll", F.col("file").alias("index"))
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return tokens.join(index, ["part", "roll"]).select("file", "index", "base").repartition(tasks, "file")


def _with_null_ids(rows: DataFrame) -> DataFrame:
    return rows.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def map_documents(spark: SparkSession, path: str, dtype: str, summarise, columns: str) -> DataFrame:
    """Read the token files back: ``summarise(ids)`` for each document's ids, end id included.

    Returns doc_id, start (ids of all documents before it), n_tokens and the ``columns`` (a schema) that
    ``summarise`` returns as a tuple.  Each task maps one pair of files after another.
    """
    names = ["doc_id", "start", "n_tokens", *[c.split()[0] for c in columns.split(",")]]

    def read(frames):
        for frame in frames:
            for row in frame.itertuples():
                ids, entries = read_array(row.file, dtype), read_array(row.index, INDEX)
                ends = np.append(entries["start"][1:], len(ids)).astype(np.int64)
                rows = [(a, row.base + b, c - b, *summarise(ids[b:c])) for a, b, c in zip(
                    entries["doc_id"].tolist(), entries["start"].tolist(), ends.tolist(), strict=True)]
                yield pd.DataFrame(rows, columns=names)

    return _with_null_ids(_file_pairs(spark, path, dtype).mapInPandas(read, f"doc_id long, start long, n_tokens long, {columns}"))


def document_starts(spark: SparkSession, path: str, dtype: str) -> DataFrame:
    """doc_id and start (ids of all documents before it) of each document, from the index alone."""
    def read(frames):
        for frame in frames:
            for row in frame.itertuples():
                entries = read_array(row.index, INDEX)
                yield pd.DataFrame({"doc_id": entries["doc_id"], "start": row.base + entries["start"].astype(np.int64)})

    return _with_null_ids(_file_pairs(spark, path, dtype).mapInPandas(read, "doc_id long, start long"))
