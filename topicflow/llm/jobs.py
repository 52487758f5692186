"""The corpus operators applied to the tables of a folder: ``documents``, ``labels`` and ``pages``.

Each job takes (spark, tables_dir) and returns one row per document or page unless it says otherwise.  The reports on
conversations take a DataFrame of turns or events.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm import (boilerplate, chat_format, divergence, exact_duplicates, importance, mixing, near_duplicates,
                           packing, prefix_trie, structure_repair, token_files, toxicity)
from topicflow.session import materialize, new_work_dir
from topicflow.sources.tables import table_path

#: Closes each document in the token files.
END_ID = 2
#: Good documents that show what to look for, at most.
TARGET_DOCUMENTS = 20_000


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _tokenizer() -> str:
    """byte_bpe_50k.json in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_tokens(documents: DataFrame) -> DataFrame:
    """Places in training sequences for the tokens of all documents, as the token files hold them; one row per piece."""
    # Packing reads the sizes more than once, and the texts are encoded only once.
    return packing.packed_documents(materialize(token_files.document_sizes(documents, _tokenizer())), F.col("n_tokens"))


def importance_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that look like those labelled good; as large a share is kept as the good have among the labelled.

    The target text is that of at most TARGET_DOCUMENTS good documents, chosen by a hash of their id.
    """
    documents = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").filter("quality is not null and doc_id is not null")
    good = labels.filter("quality = 1").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_DOCUMENTS)
    share = labels.agg(F.avg((F.col("quality") == 1).cast("int"))).first()[0] or 0.0
    return importance.resampled(documents, documents.join(F.broadcast(good), "doc_id"), round(share * documents.count()))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts; the latest document (largest doc_id) of each stays."""
    return exact_duplicates.duplicate_groups(_table(spark, tables_dir, "documents"), keep="largest")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of each document go in the training sequences; one row per piece of a document."""
    return packed_tokens(_table(spark, tables_dir, "documents"))


def token_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files below the work folder, and give each one's place, length and checksum there.

    The tokenizer is byte_bpe_50k.json in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = new_work_dir(spark, "tokens")
    dtype = token_files.write_token_files(_table(spark, tables_dir, "documents"), path, _tokenizer(), END_ID)
    return token_files.map_documents(spark, path, dtype, _checksum, "ids_crc32 long")


def _checksum(ids: np.ndarray) -> tuple[int]:
    return (zlib.crc32(ids.astype("<u4").tobytes()),)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text of each web page without the lines that its site repeats."""
    return boilerplate.without_boilerplate(_table(spark, tables_dir, "pages"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it reads like running text of its language."""
    return divergence.judged_documents(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes, repeats counted."""
    documents = _table(spark, tables_dir, "documents")
    sized = materialize(documents.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    return mixing.with_copies(sized, mixing.mixing_rates(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of near-duplicate documents; the smallest doc_id of each is kept."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a checksum of the id, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from the labels of four fifths of them."""
    documents = _table(spark, tables_dir, "documents")
    lexicon = toxicity.learn_lexicon(documents, _table(spark, tables_dir, "labels"), held_out(F.col("doc_id")))
    return toxicity.toxicity_scores(documents, lexicon).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each group's ids, joined by commas; the rows are sorted, and only the hash so far is kept."""
    group, digest = None, None
    for batch in batches:
        found = []
        for first_end, conv_id in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if first_end != group:
                if digest:
                    found.append((group, digest.hexdigest()))
                group, digest = first_end, sha256(str(conv_id).encode())
            else:
                digest.update(b",%d" % conv_id)
        yield _digest_batch(found)
    if digest:
        yield _digest_batch([(group, digest.hexdigest())])


def _digest_batch(found: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"first_end": group, "ends_sha256": digest} for group, digest in found],
                                      pa.schema([("first_end", pa.int64()), ("ends_sha256", pa.string())]))


def trie_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes of the conversations' prefix trie, each with a digest of the conversations that end there."""
    paths = prefix_trie.conversation_paths(turns, conversations)
    nodes = materialize(prefix_trie.trie_nodes(paths).withColumnRenamed("saved_bytes", "saved_tokens"))
    ends = prefix_trie.joint_ends(paths).repartition("first_end").sortWithinPartitions("first_end", "conv_id")
    joint = nodes.filter("n_ends > 1").join(ends.mapInArrow(_id_digests, "first_end long, ends_sha256 string"), "first_end")
    single = nodes.filter("n_ends <= 1").withColumn(
        "ends_sha256", F.sha2(F.coalesce(F.col("first_end").cast("string"), F.lit("")).cast("binary"), 256))
    return single.unionByName(joint).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                            "saved_tokens", "ends_sha256")


def chat_report(events: DataFrame) -> DataFrame:
    """Training texts made of chat event logs, read back: per conversation, digests of its turns and of the text trained on."""
    chats = chat_format.rendered_chats(chat_format.final_messages(events))
    read = (chats.select("conv_id", chat_format.formatted_text(F.col("segments")).alias("formatted"),
                         chat_format.read_loss_text(F.col("segments")).alias("loss"))
            .withColumn("turns", chat_format.read_turns(F.col("formatted"))))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"),
                       F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cost and edits of each conversation's repair, with a digest of the repaired turns."""
    lines = F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    return structure_repair.repaired_conversations(turns, conversations).withColumn(
        "repaired_sha256", F.sha2(F.array_join(lines, "\n").cast("binary"), 256)).drop("repaired")
