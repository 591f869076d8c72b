"""Long passages that occur in an earlier document, removed word by word.

A window is ``length`` consecutive words. A window repeats if the same words
also start in a document with a smaller key. Repeats are nodes of a suffix tree
at least ``length`` words deep, built in groups that fit in memory:

* Windows are grouped by a short word string that they contain, the one with
  the least code, so neighbouring windows travel together as one stretch of
  text. Groups seen in a single document are dropped before any text moves.
* Each task builds the subtrees of its groups: it refines classes of equal
  beginnings from one word to two, four and so on up to the whole window, and
  takes the smallest document below each node of full depth.
* A group with more than ``group_rows`` stretches or ``group_bytes`` of text, such
  as a passage in a third of all documents or one word over and over, is split by longer prefixes: each window's full text, so
  that a node is a plain grouped minimum, combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boletim.llm.groups import whole_groups
from boletim.llm.wordcodes import WordBatch, mix, ngram_codes, word_batches
from boletim.session import new_work_dir, shuffles_freed, temporary_dir

SEED_WORDS = 8
GROUP_ROWS = 50_000
GROUP_BYTES = 32 << 20
BATCH_STRETCHES = 20_000
BATCH_BYTES = 16 << 20
SPANS = "row_code bigint, first bigint, last bigint"


def window_seeds(batch: WordBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(windows, seeds): first words of all windows inside a row, and the least
    code of a string of ``SEED_WORDS`` words in each."""
    if len(batch.codes) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    seeds, span, width = ngram_codes(batch.codes, SEED_WORDS), 1, length - SEED_WORDS + 1
    while span < width:
        step = min(span, width - span)
        seeds = np.minimum(seeds[:-step], seeds[step:])
        span += step
    rows = np.repeat(np.arange(batch.rows), np.diff(batch.bounds))[: len(seeds)]
    windows = np.flatnonzero(np.arange(len(seeds)) + length <= batch.bounds[rows + 1])
    return windows, seeds[windows]


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first, last) places of runs in which the first column counts up by one
    and the others stay the same."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.diff(columns[0]) != 1
    for column in columns[1:]:
        new[1:] |= column[1:] != column[:-1]
    first = np.flatnonzero(new)
    return first, np.append(first[1:], len(new))[: len(first)] - 1


def _seed_rows(rows: DataFrame, length: int) -> DataFrame:
    def cut(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in records:
            for batch in word_batches(record.column(2)):
                windows, seeds = window_seeds(batch, length)
                row = np.searchsorted(batch.bounds, windows, "right") - 1
                first, _ = _runs(windows, seeds, row)
                at = pa.array(row[first] + batch.first_row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seeds[first].view(np.int64)), record.column(0).take(at), record.column(1).take(at)], ["seed", "place", "row_code"]
                )

    return rows.select("place", "row_code", "text").mapInArrow(cut, "seed bigint, place bigint, row_code bigint").distinct()


def _stretches(rows: DataFrame, length: int) -> DataFrame:
    """The text under each run of windows with the same seed, for the row's ``seeds``."""
    names = ["seed", "place", "row_code", "first", "stretch"]

    def cut(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in records:
            wanted = record.column(3)
            for batch in word_batches(record.column(2)):
                windows, seeds = window_seeds(batch, length)
                row = np.searchsorted(batch.bounds, windows, "right") - 1
                ends = np.searchsorted(row, np.arange(batch.rows + 1))
                use = np.zeros(len(windows), bool)
                for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
                    use[a:b] = np.isin(seeds[a:b], np.array(wanted[batch.first_row + i].values, np.int64).view(np.uint64))
                windows, seeds, row = windows[use], seeds[use], row[use]
                first, last = _runs(windows, seeds, row)
                at = pa.array(row[first] + batch.first_row)
                text = [batch.text(a, b + length) for a, b in zip(windows[first].tolist(), windows[last].tolist())]
                columns = [pa.array(seeds[first].view(np.int64)), record.column(0).take(at), record.column(1).take(at)]
                columns += [pa.array(windows[first] - batch.bounds[row[first]]), pa.array(text, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "seed bigint, place bigint, row_code bigint, first bigint, stretch string"
    return rows.select("place", "row_code", "text", "seeds").mapInArrow(cut, schema)


def deep_nodes(codes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Node of the word suffix tree, ``length`` words deep, above each start."""
    depth, node = 1, np.unique(codes, return_inverse=True)[1]
    while depth < length:
        step = min(depth, length - depth)
        if depth + step == length:
            pair = node[starts] * len(codes) + node[starts + step]
        else:
            after = np.zeros(len(node), np.int64)
            after[:-step] = node[step:]
            pair = node * len(codes) + after
        node = np.unique(pair, return_inverse=True)[1]
        depth += step
    return node if length > 1 else node[starts]


def _tree_spans(group: pa.Table, length: int) -> pa.RecordBatch:
    """Word spans of a group's stretches under windows of earlier documents."""
    stretches = group.column("stretch").combine_chunks().dictionary_encode()
    kind = stretches.indices.to_numpy()
    place = group.column("place").to_numpy()
    earliest = np.full(len(stretches.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(earliest, kind, place)
    codes, bounds = [], [np.zeros(1, np.int64)]
    for batch in word_batches(stretches.dictionary):
        bounds.append(batch.bounds[1:] + bounds[-1][-1])
        codes.append(batch.codes)
    codes, bounds = np.concatenate(codes), np.concatenate(bounds)
    held = np.diff(bounds) - length + 1
    starts = np.arange(held.sum()) + np.repeat(bounds[:-1] - (np.cumsum(held) - held), held)
    node = deep_nodes(codes, starts, length)
    smallest = np.full(node.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, node, np.repeat(earliest, held))
    smallest = smallest[node]
    # Back from distinct stretches to every occurrence.
    first = (np.cumsum(held) - held)[kind]
    owner = np.repeat(np.arange(len(kind)), held[kind])
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(held[kind]) - held[kind], held[kind])
    repeated = smallest[first[owner] + inside] < place[owner]
    owner, inside = owner[repeated], inside[repeated]
    a, b = _runs(inside, owner)
    begin = group.column("first").to_numpy()[owner[a]]
    return pa.RecordBatch.from_arrays(
        [pa.array(group.column("row_code").to_numpy()[owner[a]]), pa.array(begin + inside[a]), pa.array(begin + inside[b] + length)],
        ["row_code", "first", "last"],
    )


def _grouped_spans(stretches: DataFrame, length: int) -> DataFrame:
    def build(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, _ in whole_groups(records, ["seed"], BATCH_STRETCHES, BATCH_BYTES):
            yield _tree_spans(group, length)

    return stretches.repartition("seed").sortWithinPartitions("seed").mapInArrow(build, SPANS)


def _split_spans(stretches: DataFrame, length: int) -> DataFrame:
    """Spans for groups that are too large for one task: each full window is a
    group of its own, known by two independent codes."""

    def cut(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in records:
            for batch in word_batches(record.column("stretch")):
                codes = ngram_codes(batch.codes, length)
                other = ngram_codes(mix(batch.codes), length)
                row = np.repeat(np.arange(batch.rows), np.diff(batch.bounds))[: len(codes)]
                at = np.flatnonzero(np.arange(len(codes)) + length <= batch.bounds[row + 1])
                owner = pa.array(row[at] + batch.first_row)
                first = record.column("first").take(owner).to_numpy() + at - batch.bounds[row[at]]
                columns = [pa.array(c[at].view(np.int64)) for c in (codes, other)]
                columns += [record.column("place").take(owner), record.column("row_code").take(owner), pa.array(first)]
                yield pa.RecordBatch.from_arrays(columns, ["code", "other", "place", "row_code", "first"])

    windows = stretches.mapInArrow(cut, "code bigint, other bigint, place bigint, row_code bigint, first bigint")
    nodes = windows.groupBy("code", "other").agg(F.min("place").alias("earliest"), F.max("place").alias("latest")).where("earliest < latest")
    repeated = windows.join(nodes.drop("latest"), ["code", "other"]).where("earliest < place").select("row_code", "first")
    # Neighbouring windows become one span, so that a long repeat stays one row.
    run = F.col("first") - F.dense_rank().over(Window.partitionBy("row_code").orderBy("first"))
    return repeated.withColumn("run", run).groupBy("row_code", "run").agg(
        F.min("first").alias("first"), (F.max("first") + length).alias("last")
    ).drop("run")


def large_groups(stretches: DataFrame, group_rows: int, group_bytes: int) -> DataFrame:
    """Seeds of the groups with too many stretches or too much text for one task."""
    sizes = stretches.groupBy("seed").agg(F.count("*").alias("n"), F.sum(F.octet_length("stretch")).alias("size"))
    return sizes.where((F.col("n") > group_rows) | (F.col("size") > group_bytes)).select("seed")


def remove_repeats(
    documents: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text", group_rows: int = GROUP_ROWS, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """``documents`` with ``n_words``, ``n_removed`` and ``kept_text``: the words
    not covered by a repeated window, joined by single spaces.

    Words are split at ASCII blanks and compared as they are. All windows are
    judged on the input. Rows with the same integer key are one document, so
    repeated rows remove nothing from each other; a null key counts as the
    largest. A null text has no words and an empty ``kept_text``.
    """
    if length <= SEED_WORDS:
        raise ValueError(f"windows must be longer than {SEED_WORDS} words")
    spark = documents.sparkSession
    code = F.xxhash64(key, text)
    rows = documents.select(F.coalesce(F.col(key), F.lit(2**63 - 1)).alias("place"), code.alias("row_code"), F.col(text).alias("text"))
    found = new_work_dir(spark, "repeats")
    with shuffles_freed(spark), temporary_dir(spark, "stretches") as folder:
        _seed_rows(rows, length).write.parquet(f"{folder}/seeds")
        seeds = spark.read.parquet(f"{folder}/seeds")
        shared = seeds.groupBy("seed").agg(F.min("place").alias("low"), F.max("place").alias("high")).where("low < high")
        wanted = seeds.join(shared.select("seed"), "seed").groupBy("row_code").agg(F.collect_set("seed").alias("seeds"))
        _stretches(rows.join(wanted, "row_code"), length).write.parquet(f"{folder}/stretches")
        stretches = spark.read.parquet(f"{folder}/stretches")
        large = large_groups(stretches, group_rows, group_bytes)
        spans = _grouped_spans(stretches.join(large, "seed", "left_anti"), length).unionAll(
            _split_spans(stretches.join(large, "seed", "left_semi"), length)
        )
        spans.groupBy("row_code").agg(F.collect_set(F.struct("first", "last")).alias("_spans")).write.parquet(found)
    spans = spark.read.parquet(found)
    joined = documents.withColumn("row_code", code).join(spans, "row_code", "left").drop("row_code")
    return _cut_spans(joined, text)


def _cut_spans(documents: DataFrame, text: str) -> DataFrame:
    kept = documents.drop("n_words", "n_removed", "kept_text").columns
    at = kept.index(text)

    def cut(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in records:
            n_words, n_removed, texts = [], [], []
            values = record.column(at).cast(pa.large_binary()).fill_null(b"")
            for value, spans in zip(values, record.column(len(kept) - 1)):
                words = value.as_py().split()
                n_words.append(len(words))
                if spans.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    found = spans.values
                    np.add.at(edges, found.field("first").to_numpy(), 1)
                    np.add.at(edges, found.field("last").to_numpy(), -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                n_removed.append(n_words[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [*record.columns[:-1], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                [*kept[:-1], "n_words", "n_removed", "kept_text"],
            )

    kinds = "".join(f"`{c}` {documents.schema[c].dataType.simpleString()}, " for c in kept[:-1])
    return documents.select(*kept).mapInArrow(cut, f"{kinds}n_words bigint, n_removed bigint, kept_text string")
