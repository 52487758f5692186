"""The whole preparation of documents on small tables, and every job on tables without rows."""

import random

import pytest

import corpus_pipeline
from topicflow.llm import jobs

SCHEMAS = {"documents": "doc_id long, text string, lang string, source string, n_chars long",
           "labels": "doc_id long, quality int, toxic int", "pages": "page_id long, url string, html string"}


def write(spark, folder, **rows):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_pipeline_keeps_one_of_each_clean_text(spark, tmp_path):
    # Made-up documents: clean ones, toxic ones with a made-up insult, exact and near copies, and odd rows.
    draw = random.Random(7)
    words = ["".join(draw.choices("aeioulmnrst", k=7)) for _ in range(3000)]
    text = lambda: draw.sample(words, 80)
    clean = {i: text() for i in range(300)}
    rows = [(i, " ".join(chosen)) for i, chosen in clean.items()]
    rows += [(1000 + i, " ".join([*text(), "glorbfool", *text()])) for i in range(100)]
    rows += [(2000 + i, " ".join(clean[i])) for i in range(30)]
    rows += [(3000 + i, " ".join([*clean[i][:-1], "changed"])) for i in range(40, 60)]
    rows += [(4000, None), (4001, ""), (4002, "short text"), (5, " ".join(clean[5]))]
    labels = [(i, 1, 0) for i in clean] + [(1000 + i, 0, 1) for i in range(70)] + [(7000, None, None)]
    folder = write(spark, tmp_path, documents=[(i, t, "en", "a", None) for i, t in rows], labels=labels)
    packed = corpus_pipeline.run(spark, folder).collect()
    # With one source, the mix takes every document once.
    assert sorted(r.doc_id for r in packed) == sorted([*clean, 4000, 4002])


@pytest.mark.parametrize("job", [jobs.importance_sample, jobs.exact_duplicate_groups, jobs.packed_sequences, jobs.token_offsets, jobs.page_texts,
                                 jobs.quality_verdicts, jobs.source_mix, jobs.near_duplicate_components, jobs.toxicity_verdicts, corpus_pipeline.run])
def test_tables_without_rows_give_no_rows(spark, tmp_path, job):
    assert job(spark, write(spark, tmp_path)).collect() == []
