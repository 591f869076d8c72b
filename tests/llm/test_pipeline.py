"""All stages of the corpus pipeline on a small folder of tables.

The texts, labels and benchmark questions are made up for the test.
"""

from __future__ import annotations

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, digit_share string"


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n)) + "."


def test_stages_keep_and_remove_what_they_should(spark, scratch_dir):
    rng = random.Random(8)
    good = [" ".join(sentence(rng, 12) for _ in range(12)) for _ in range(60)]
    bad = ["$$$ 11 ## 22 !!! " * 40 + str(i) for i in range(60)]
    question, passage = sentence(rng, 25), sentence(rng, 70)
    copy, holder, leak = good[0], good[1] + " " + passage, good[2] + " " + question
    texts = [*good, *bad, copy, holder, good[3] + " " + passage, leak, None, "", good[4] * 40]
    rows = [(i, t, None, None, None if t is None else len(t), "kept") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i in range(120)] + [(1, None, None), (None, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept = docs
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, kept, scratch_dir).write.parquet(f"{scratch_dir}/stage-{i}")
        before, kept = kept, spark.read.parquet(f"{scratch_dir}/stage-{i}")
        if i < 4:
            assert kept.columns == docs.columns and {r.digit_share for r in kept.collect()} == {"kept"}
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
        if i == 0:
            assert set(range(60)) <= ids and not ids & set(range(60, 120))
        if i == 1:
            assert 0 in ids and 120 not in ids and 121 in ids
        if i == 2:
            found = {r.doc_id: r.text for r in kept.collect()}
            assert passage in found[121] and passage not in found[122] and found[5] == good[5]
        if i == 3:
            assert 123 not in ids and 2 in ids
    assert before.count() == kept.select("doc_id").distinct().count()
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, scratch_dir).count() == 0
