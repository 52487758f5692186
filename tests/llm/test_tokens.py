import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.conftest import ODD
from topicflow.llm import jobs
from topicflow.llm.packing import LENGTHS, best_fit, packed_documents
from topicflow.llm.token_counts import count_tokens
from topicflow.llm.token_files import Encoder, map_documents, write_token_files
from pyspark.sql import functions as F

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
BYTE_BPE = os.path.join(TOKENIZERS, "byte_bpe_50k.json")


def expected_ids(rows, end_id):
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    return [(i, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]) for i, text, _, _ in rows]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_in_pieces_equals_encoding_whole_texts(name):
    path, draw = os.path.join(TOKENIZERS, name), random.Random(2)
    alphabet = "ab é'.,\n  !?)(3²ʰЯ́ _-sSt'\t…"
    texts = ["".join(draw.choices(alphabet, k=draw.randint(0, 40))) for _ in range(5000)] + ["<|endoftext|> a<|endoftext|>", "don't. I'll"]
    tokenizer = Tokenizer.from_file(path)
    whole = [np.array(e.ids, dtype="<u2").tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    encoder = Encoder(path, "<u2")
    for _ in range(2):  # the second time from memory
        assert encoder.encode([t.encode() for t in texts]) == whole


def test_words_with_equal_hashes_keep_their_own_ids():
    # The Thue-Morse word and its complement have the same polynomial hash modulo 2**64.
    word = "".join("ab"[bin(i).count("1") % 2] for i in range(2048))
    texts = [f"one {word} two {word.translate(str.maketrans('ab', 'ba'))} three"]
    ids = Tokenizer.from_file(BYTE_BPE).encode(texts[0], add_special_tokens=False).ids
    assert Encoder(BYTE_BPE, "<u2").encode([texts[0].encode()]) == [np.array(ids, dtype="<u2").tobytes()]


@pytest.mark.parametrize("end_id", [2, 50256])
def test_token_files_give_back_all_documents(spark, documents, tmp_path, end_id):
    path = f"file://{tmp_path}/tokens"
    dtype = write_token_files(documents(ODD), path, BYTE_BPE, end_id)
    assert dtype == ("<u2" if end_id < 256 else "<u4")
    rows = map_documents(spark, path, dtype, lambda ids: (ids.tolist(),), "ids array<long>").orderBy("start").collect()
    wanted = sorted(expected_ids(ODD, end_id), key=lambda x: (x[0] is not None, x[0]))
    assert [(r.doc_id, r.ids) for r in rows] == wanted
    assert [r.start for r in rows] == np.cumsum([0, *[len(ids) for _, ids in wanted]])[:-1].tolist()


def test_empty_table_gives_no_token_files_but_a_readable_folder(spark, documents, tmp_path):
    dtype = write_token_files(documents(ODD).limit(0), f"file://{tmp_path}/tokens", BYTE_BPE, 2)
    assert map_documents(spark, f"file://{tmp_path}/tokens", dtype, lambda ids: (0,), "x int").count() == 0
    assert count_tokens(spark, f"file://{tmp_path}/tokens/kind=tokens", dtype, 2).count() == 0


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_lengths_from_end_ids_across_blocks_and_files(spark, tmp_path, block):
    draw = np.random.default_rng(1)
    ids = draw.integers(0, 9, 500).astype("<u2")
    ids[-1] = 3
    cuts = [0, 100, 100, 103, 350, 500]
    for number, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        ids[a:b].tofile(tmp_path / f"part-{number:05d}-x.c000.txt")
    found = count_tokens(spark, f"file://{tmp_path}", "<u2", 3, block).orderBy("document").collect()
    ends = np.flatnonzero(ids == 3) + 1
    assert [r.document for r in found] == list(range(len(ends)))
    assert [r.n_tokens for r in found] == np.diff(ends, prepend=0).tolist()
    assert [r.start + r.n_tokens for r in found] == ends.tolist()


def test_best_fit_fills_sequences_without_overlap():
    sizes = np.random.default_rng(4).integers(0, max(LENGTHS) + 1, 3000)
    sequence, position, final = best_fit(sizes)
    used = np.bincount(sequence, weights=sizes)
    assert set(final) <= set(LENGTHS) and (used <= final).all()
    smaller = np.array([max([0, *(n for n in LENGTHS if n < f)]) for f in final])
    assert (used > smaller).all() or (used[used <= smaller] == 0).all()
    assert used.sum() / final.sum() > 0.97
    for s in range(50):
        own = np.flatnonzero((sequence == s) & (sizes > 0))
        order = own[np.argsort(position[own])]
        assert (position[order] == np.cumsum(sizes[order]) - sizes[order]).all()


def test_packed_documents_cover_each_document(documents):
    rows = packed_documents(documents(ODD), F.octet_length("text")).collect()
    total = {}
    for r in rows:
        total[r.doc_id] = total.get(r.doc_id, 0) + r.n_tokens
    assert total[7] == 60_000 and total[3] == 0 and total[6] == 14
    assert packed_documents(documents(ODD).limit(0), F.octet_length("text")).count() == 0


def test_packed_pieces_cover_the_tokens_of_the_token_files(spark, documents, tmp_path):
    documents(ODD).write.parquet(f"{tmp_path}/documents.parquet")
    packed, wanted = Counter(), Counter()
    for r in jobs.packed_sequences(spark, str(tmp_path)).collect():
        packed[r.doc_id] += r.n_tokens
    for i, ids in expected_ids(ODD, 2):
        wanted[i] += len(ids)
    assert packed == wanted
