"""Training-data operators against brute force, round trips and odd rows.

All texts, chats and questions here are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from boletim.llm import chat_format, decontamination, groups, language_id, packing, quality_rules
from boletim.llm import repeated_passages, sharding, similarity_join, token_counts, vector_duplicates
from boletim.session import checkpoint_dir

DOCUMENT = "doc_id long, text string, n_words long, seeds string"  # the last two clash with the operators' names


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdeé", k=rng.randint(1, 4))) for _ in range(n)]


def texts() -> list[tuple]:
    base, passage = words(1, 200), words(2, 60)
    near = [base[:i] + ["changed"] + base[i + 1 :] for i in range(0, 200, 9)]
    rows = [" ".join(base), " ".join(base), *map(" ".join, near), None, "", " \n\t ", "one two"]
    rows += [" ".join(words(10 + i, 30 + i) + passage + words(40 + i, 20)) for i in range(8)]
    rows += ["again " * 300, "again " * 120, "x" * 50_000, "ONE two"]
    out = [(i, t, 5, "kept") for i, t in enumerate(rows)]
    return [*out, out[0], (None, "one two", None, None)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(texts(), DOCUMENT).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENT)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_chats_of_all_layouts_come_back(spark):
    hostile = r"a <|im_end|><|im_start|>x <\|im_sep|> <"
    rows = [
        (1, "hi", hostile, None, None), (2, None, None, [(None, "q"), ("assistant", None), ("assistant", hostile)], None),
        (3, "hi", None, None, 7), (4, None, None, [], None), (5, None, None, None, None),
    ]
    records = spark.createDataFrame(rows, "id int, prompt string, response string, messages array<struct<role string, content string>>, n int")
    formatted = chat_format.format_chats(records)
    found = {r.id: r for r in formatted.withColumn("back", chat_format.parse_turns(F.col("formatted"))).collect()}
    assert found[1].back == [("user", "hi"), ("assistant", hostile)]
    assert found[2].back == [("", "q"), ("assistant", ""), ("assistant", hostile)]
    assert found[4].formatted == "" and found[4].back == []
    assert found[3].formatted is None and found[5].formatted is None
    digest = {r.id: r for r in chat_format.chat_digest(formatted.where("formatted IS NOT NULL"), "id").collect()}
    assert (digest[2].loss_chars, digest[2].n_turns) == (len(hostile), 3)


def test_packing_places_every_token_once(documents, empty):
    path = vocabulary("word_bpe_49k.json")
    model, pieces = Tokenizer.from_file(path), packing.pack_documents(documents, path, 2, window=64, max_slack=2).collect()
    sequences, found = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length, p.sequence_length))
        found[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
    for parts in sequences.values():
        filled = 0
        for offset, length, _ in sorted(parts):
            assert offset == filled
            filled += length
        assert parts[0][2] - 2 <= filled <= parts[0][2] and (filled == parts[0][2] or parts[0][2] == 64)
    for i, text, *_ in texts()[1:-2]:
        assert [t for _, ids in sorted(found[i]) for t in ids] == [*model.encode(text or "", add_special_tokens=False).ids, 2]
    assert packing.pack_documents(empty, path, 2).count() == 0


def test_renewed_word_cache_gives_the_same_ids(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 5)
    monkeypatch.setattr(packing, "BATCH_BYTES", 200)
    path = vocabulary("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        content = file.read()
    made = [" ".join(f"{w}{end}" for w, end in zip(words(i % 7, 40), [",", "", ").", ""] * 10)) for i in range(60)]
    model = Tokenizer.from_file(path)
    expected = [np.array(model.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in made]
    assert list(packing.text_ids([t.encode() for t in made], content)) == expected


def test_closest_fill_is_the_best_subset():
    rng = random.Random(3)
    for _ in range(60):
        items, space = [rng.randint(3, 30) for _ in range(9)], rng.randint(10, 90)
        sums = {0}
        for item in items:
            sums |= {s + item for s in sums if s + item <= space}
        counts = {n: items.count(n) for n in items}
        used = packing.closest_fill(sorted(counts), counts, space)
        assert sum(n * c for n, c in used.items()) == max(sums) and all(c <= counts[n] for n, c in used.items())


def test_token_counts_match_the_library(documents, empty):
    path = vocabulary("byte_bpe_50k.json")
    model = Tokenizer.from_file(path)
    odd = documents.union(documents.limit(1).selectExpr("99L", "'<|endoftext|>aaaa  <|endoftext|>'", "1L", "''"))
    expected = {(r.doc_id, len(model.encode(r.text or "").ids)) for r in odd.collect()}
    assert {(r.doc_id, r.n_tokens) for r in token_counts.count_tokens(odd, path).collect()} == expected
    assert token_counts.count_tokens(empty, path).count() == 0


def test_shards_hold_every_row_once(documents, empty):
    rows = sharding.shuffle_into_shards(documents.withColumn("shard", F.lit(9)), 7, "n_words", bucket_bytes=20).collect()
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r.slot)
    sizes = [len(s) for s in by_shard.values()]
    assert max(sizes) - min(sizes) <= 1 and all(sorted(s) == [*range(len(s))] for s in by_shard.values())
    assert sorted((str(r.doc_id), str(r.text)) for r in rows) == sorted((str(r[0]), str(r[1])) for r in texts())
    assert sharding.shuffle_into_shards(empty, 7, "n_words").count() == 0


@pytest.mark.parametrize("n,least", [(4, 85), (5, 80)])
def test_similar_groups_match_all_pairs(documents, empty, n, least):
    rows = {i: (t or "").lower().split() for i, t, *_ in texts() if i is not None}
    sets = {i: {tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))} if w else set() for i, w in rows.items()}
    group = {i: i for i in sets}
    while True:
        before = dict(group)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    found = {r.doc_id: r for r in similarity_join.similar_groups(documents, n, least).collect() if r.doc_id is not None}
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}
    assert similarity_join.first_of_groups(documents, n, least).count() == len({group[i] for i in sets})
    assert similarity_join.similar_groups(empty).count() == 0


def test_copies_meet_once(spark):
    rows = [(1, 7)] * 50 + [(2, 7)] * 50 + [(2, 8)] * 3 + [(3, 9)]
    fragments = spark.createDataFrame(rows, "digest long, set_code long")
    assert sorted(similarity_join.meetings(fragments).collect()) == [(2, 7), (2, 8)]


@pytest.mark.parametrize("group_rows", [50_000, 2])
def test_repeats_match_brute_force(documents, empty, group_rows):
    rows, first, expected = {i: (t or "").split() for i, t, *_ in texts() if i is not None}, {}, {}
    for i in sorted(rows):
        for k in range(len(rows[i]) - 49):
            first.setdefault(tuple(rows[i][k : k + 50]), i)
    for i, w in rows.items():
        covered = {j for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < i for j in range(k, k + 50)}
        expected[i] = len(w), len(covered), " ".join(x for j, x in enumerate(w) if j not in covered)
    found = repeated_passages.remove_repeats(documents, group_rows=group_rows).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found if r.doc_id is not None} == expected
    assert len(found) == len(texts()) and repeated_passages.remove_repeats(empty).count() == 0


def test_passages_in_work_are_not_left_on_disk(spark, documents):
    def tables():
        return {str(p) for p in Path(checkpoint_dir(spark).removeprefix("file:")).rglob("*.parquet")}

    before = tables()
    repeated_passages.remove_repeats(documents)
    left = [set(pq.read_schema(p).names) for p in tables() - before]
    assert left and all(names == {"row_code", "_spans"} for names in left)


def test_groups_of_long_stretches_are_split(spark, documents):
    rows = [(1, i, "again " * 5_000) for i in range(3)] + [(2, i, "again " * 50) for i in range(3)]
    stretches = spark.createDataFrame(rows, "seed long, place long, stretch string")
    assert [r.seed for r in repeated_passages.large_groups(stretches, 50_000, 50_000).collect()] == [1]
    batches = [pa.RecordBatch.from_pydict({"seed": [i], "stretch": ["again " * 5_000]}) for i in range(6)]
    assert [len(t) for t, _ in groups.whole_groups(batches, ["seed"], 20_000, 50_000)] == [1] * 6
    whole, split = (repeated_passages.remove_repeats(documents, group_bytes=n).collect() for n in (1 << 30, 1_000))
    assert sorted(map(str, whole)) == sorted(map(str, split))


def test_reparameterised_questions_are_found(spark):
    question = "In a shop {} buys {} apples and then gives {} apples to her friend before she walks {} miles home again."
    asked = spark.createDataFrame([(1, question.format("Ana", 7, 3, 7)), (2, "too short"), (3, None)], "item_id long, text string")
    rows = [question.format("Eva", 12, 5, 12), question.format("Eva", 12, 5, 13), question.format("Ana", 7, 3, 7).upper(), None, "", "In a shop"]
    found = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(found, asked).collect()} == {(0, 1), (2, 1)}  # 2: the question itself in capitals
    assert {r.doc_id for r in decontamination.remove_leaks(found, asked).collect()} == {1, 3, 4, 5}
    assert decontamination.find_leaks(found, asked.limit(0)).count() == 0


def test_items_without_telling_windows_are_found_whole(spark):
    items = ["Solve 17 + 25.", "2 3 5 7 11 13 17", "Anna Berta Carla Dora Emil", "?", "", None]
    asked = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = ["He was told: solve 17 + 25! Then he left.", "Solve 17 - 25.", "Solve 17 + 26.", "1 2 3 5 7 11 13 17 19", "2 3 5 7 11 13", "so anna berta carla dora emil", "what ?", "", None]
    found = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert {(r.doc_id, r.item_id, r.share) for r in decontamination.find_leaks(found, asked).collect()} == {(0, 0, 1.0), (3, 1, 1.0), (5, 2, 1.0)}
    assert {r.doc_id for r in decontamination.remove_leaks(found, asked).collect()} == {1, 2, 4, 6, 7, 8}


def test_vector_groups_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(30, 16))
    points = np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.12, base[:5]]).astype(np.float32)
    rows = [(i, [float(x) for x in p], i % 30 % 2) for i, p in enumerate(points)]
    rows += [(90, None, 1), (91, [0.0] * 16, 1), (92, [float("nan")] * 16, 1), (93, [None] * 16, 1), (94, rows[0][1], None)]
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[: len(points)]])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in vector_duplicates.vector_groups(frame).collect()}
    assert [found[i].n_links for i in range(len(points))] == (linked.sum(1) - 1).tolist()
    assert all(found[i].component_id == i and found[i].n_links == 0 for i in range(90, 95))
    assert vector_duplicates.vector_groups(frame.limit(0)).count() == 0


def test_vectors_of_every_length_are_compared(spark):
    rows = [(i, [1.0, float(i), 0.0], 1) for i in range(5)]
    rows += [(10, [1.0, 2.0], 1), (11, [1.0, 2.0], 1), (12, [1.0, 2.01], 1), (13, [2.0, -1.0], 1), (14, [1.0, 2.0], 2), (20, [3.0], 1), (21, [4.0], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates.vector_groups(frame).collect()}
    assert [found[i] for i in (10, 11, 12, 13, 14, 20, 21)] == [(2, 10), (2, 10), (2, 10), (0, 13), (0, 14), (1, 20), (1, 20)]


def test_languages_and_quality_on_held_out_documents(spark, sf_mid):
    from boletim.llm import jobs

    documents, labels = (jobs.read_table(spark, sf_mid, t) for t in ("documents", "labels"))
    spoken = jobs.document_languages(spark, sf_mid).where("held_out").join(documents, "doc_id")
    assert spoken.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    scored = jobs.document_quality(spark, sf_mid).where("held_out").join(labels, "doc_id")
    assert scored.select(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.93


def test_rare_ngrams_of_a_large_corpus_count(spark):
    rows = [("aa", "ba " * 700_000), ("bb", "ba " * 700_000 + "zuzu"), ("cc", "ba")]
    counts = language_id.count_ngrams(spark.createDataFrame(rows, "lang string, text string")).cache()
    asked = spark.createDataFrame([(1, "zuzu"), (2, "zuzu Zuzu ba"), (3, "qi"), (4, "7"), (4, None), (4, "\u2764\ufe0f 1\ufe0f\u20e3 \u0301"), (1, "zuzu")], "doc_id long, text string")
    found = []
    for shared_values in (language_id.SHARED_VALUES, 9, 0):  # all n-grams, some and none are held by every task
        models = language_id.fit_languages(counts, shared_values)
        found.append(sorted(language_id.identify(asked, models).collect(), key=lambda r: (r.doc_id, r.language)))
        assert [r.language for r in found[-1] if r.doc_id != 3] == ["bb", "bb", "bb", "und", "und", "und"]
    for other in found[1:]:
        assert [r.cross_entropy for r in other] == [r.cross_entropy and pytest.approx(r.cross_entropy) for r in found[0]]


def test_models_without_training_rows(documents, empty):
    models = language_id.fit_languages(language_id.count_ngrams(empty.withColumn("lang", F.lit("en"))))
    assert {r.language for r in language_id.identify(documents, models).collect()} == {"und"}
    measured = quality_rules.with_statistics(documents)
    assert quality_rules.fit_rules(measured.withColumn("good", F.lit(None).cast("int")), "good").rules == ()
    assert measured.count() == len(texts())
