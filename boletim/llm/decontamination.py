"""Benchmark questions found in documents, also with other numbers or names.

Words are reduced to a template: numbers, units and names inside a sentence
become typed placeholders, everything else lower case without punctuation.
Windows of template words are joined by hash with those of the benchmark. Where
a document repeats an item's template, each value that the item puts in a slot
must always stand for the same value in the document, as it does in a question
that was copied and given new parameters.

Items without a window that says enough, such as short sums and number series,
are found by their whole word sequence with its own numbers and names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.llm.wordcodes import WordBatch, mix, ngram_codes, word_batches
from boletim.session import cut_lineage

WINDOW = 5
MIN_LITERALS = 3
MIN_SHARE = 0.6
BLOCK_WINDOWS = 2_000_000
CACHED_WORDS = 200_000

UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles g kg mg gram grams ounce ounces pound pounds ton tons "
    "ml l litre litres liter liters gallon gallons s second seconds minute minutes hour hours day days week weeks "
    "month months year years cent cents dollar dollars euro euros degree degrees percent % $ € £ kmh mph".split()
)
LITERAL, NUMBER, UNIT, CAPITAL = range(4)
PLACEHOLDERS = mix(np.arange(1, 5, dtype=np.uint64))
DASH = next(word_batches(pa.array(["-"]))).codes[0]  # value of words without a letter or digit
_EDGES = regex.compile(r"^[^\p{L}\p{N}%$€£]+|[^\p{L}\p{N}%$€£]+$")
_NUMBER = regex.compile(r"[-+$€£]*\p{N}[\p{N}.,:/]*(%|\p{L}{1,3})?")

Template = tuple[bytes, int, bool]  # plain word, kind, whether it ends a sentence
_TEMPLATES: dict[bytes, Template] = {}


def template_word(word: bytes) -> Template:
    text = word.decode("utf-8", "replace")
    plain = _EDGES.sub("", text)
    lower, ends = plain.lower(), text.rstrip("\"')]»”").endswith((".", "!", "?", ":"))
    name = plain[:1].isupper() and not plain.isupper()  # words in capitals are shouted, not names
    kind = NUMBER if _NUMBER.fullmatch(plain) else UNIT if lower in UNITS else CAPITAL if name else LITERAL
    return lower.encode(), kind, ends


def templates(batch: WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(template code, value code, whether it is a slot) of every word."""
    _, first, word = np.unique(batch.codes, return_index=True, return_inverse=True)
    data = batch.data.tobytes()
    spelled = [data[a:b] for a, b in zip(batch.starts[first].tolist(), batch.ends[first].tolist())]
    if len(_TEMPLATES) > CACHED_WORDS:
        _TEMPLATES.clear()
    found = [_TEMPLATES.get(w) or _TEMPLATES.setdefault(w, template_word(w)) for w in spelled]
    plain = next(word_batches(pa.array([b" ".join(w or b"-" for w, _, _ in found)], pa.binary()).cast(pa.string()))).codes if found else batch.codes
    kinds, value = np.array([k for _, k, _ in found], np.int64)[word], plain[word]
    opens = np.ones(len(word), bool)
    opens[1:] = np.array([e for _, _, e in found], bool)[word[:-1]]
    opens[batch.bounds[:-1][batch.bounds[:-1] < len(word)]] = True
    slot = (kinds == NUMBER) | (kinds == UNIT) | (kinds == CAPITAL) & ~opens
    return np.where(slot, PLACEHOLDERS[kinds], value), value, slot


def telling_windows(batch: WordBatch, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, whether it lies inside the row and has enough plain words) of every window."""
    slots = np.concatenate([[0], np.cumsum(slot)])
    rows = np.repeat(np.arange(batch.rows), np.diff(batch.bounds))[: max(0, len(slot) - WINDOW + 1)]
    use = np.arange(WINDOW, len(slot) + 1) <= batch.bounds[rows + 1]
    return rows, use & (slots[WINDOW:] - slots[:-WINDOW] <= WINDOW - MIN_LITERALS)


def template_windows(table: DataFrame, key: list[str], text: str, wanted=None) -> DataFrame:
    """(key, code, at, slots): windows of template words, with their slot values.

    Windows with fewer than ``MIN_LITERALS`` plain words say too little and are
    left out. ``wanted`` is a broadcast sorted array: other codes are left out.
    """
    names = [*key, "code", "at", "slots"]

    def cut(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in records:
            for batch in word_batches(record.column(len(key))):
                if len(batch.codes) < WINDOW:
                    continue
                template, value, slot = templates(batch)
                codes = ngram_codes(template, WINDOW)
                rows, use = telling_windows(batch, slot)
                if wanted is not None:
                    known = wanted.value
                    use &= known[np.minimum(np.searchsorted(known, codes), len(known) - 1)] == codes
                at = np.flatnonzero(use)
                values = [value[i : i + WINDOW][slot[i : i + WINDOW]].view(np.int64) for i in at]
                row = pa.array(rows[at] + batch.first_row)
                columns = [record.column(i).take(row) for i in range(len(key))]
                columns += [pa.array(codes[at].view(np.int64)), pa.array(at - batch.bounds[rows[at]]), pa.array(values, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names)

    kinds = ", ".join(f"`{k}` {table.schema[k].dataType.simpleString()}" for k in key)
    return table.select(*key, text).mapInArrow(cut, f"{kinds}, code bigint, at bigint, slots array<bigint>")


def exact_words(batch: WordBatch, value: np.ndarray) -> np.ndarray:
    """Codes of the values; signs that stand alone, such as + and =, keep their own."""
    return np.where(value == DASH, batch.codes, value)


def whole_sequences(items: DataFrame) -> DataFrame:
    """(_item, words, code) of the items (_item, _text) that have no telling
    window, but a letter or digit."""

    def cut(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in records:
            for batch in word_batches(record.column(1)):
                _, value, slot = templates(batch)
                rows, use = telling_windows(batch, slot) if len(slot) >= WINDOW else (np.zeros(0, int), np.zeros(0, bool))
                words, exact = np.diff(batch.bounds), exact_words(batch, value)
                says = np.bincount(np.repeat(np.arange(batch.rows), words)[value != DASH], minlength=batch.rows) > 0
                says[rows[use]] = False
                at = np.flatnonzero(says)
                codes = [ngram_codes(exact[a : a + n], n)[0] for a, n in zip(batch.bounds[at].tolist(), words[at].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [record.column(0).take(pa.array(at + batch.first_row)), pa.array(words[at], pa.int64()), pa.array(np.array(codes, np.uint64).view(np.int64))],
                    ["_item", "words", "code"],
                )

    kind = items.schema["_item"].dataType.simpleString()
    return items.where("_item IS NOT NULL").select("_item", "_text").mapInArrow(cut, f"_item {kind}, words bigint, code bigint").distinct()


def _find_sequences(rows: DataFrame, sequences: DataFrame) -> DataFrame:
    """(_key, row_code, _item): rows that hold the whole word sequence of an item."""
    wanted = {n: np.sort(part["code"].to_numpy(np.int64)) for n, part in sequences.select("words", "code").distinct().toPandas().groupby("words")}
    shared = rows.sparkSession.sparkContext.broadcast(wanted)

    def search(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in records:
            for batch in word_batches(record.column(2)):
                exact = exact_words(batch, templates(batch)[1])
                row = np.repeat(np.arange(batch.rows), np.diff(batch.bounds))
                for n, known in shared.value.items():
                    codes = ngram_codes(exact, n).view(np.int64)
                    inside = np.arange(n, n + len(codes)) <= batch.bounds[row[: len(codes)] + 1]
                    at = np.flatnonzero(inside & (known[np.minimum(np.searchsorted(known, codes), len(known) - 1)] == codes))
                    owner = pa.array(row[at] + batch.first_row)
                    columns = [record.column(0).take(owner), record.column(1).take(owner), pa.array(np.full(len(at), n)), pa.array(codes[at])]
                    yield pa.RecordBatch.from_arrays(columns, ["_key", "row_code", "words", "code"])

    kind = rows.schema["_key"].dataType.simpleString()
    found = rows.select("_key", "row_code", "_text").mapInArrow(search, f"_key {kind}, row_code bigint, words bigint, code bigint")
    return found.distinct().join(F.broadcast(sequences), ["words", "code"]).select("_key", "row_code", "_item")


def row_code(key: str, text: str) -> Column:
    """Tells rows with the same key but different texts apart."""
    return F.xxhash64(F.col(key), F.col(text))


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """(key, row_code, item, share): documents that hold at least ``MIN_SHARE``
    of an item's windows, with consistent slots, or all words of an item that
    has no telling window (share 1).

    Null and empty texts match nothing, nor do texts without a letter or digit.
    The benchmark is taken in blocks of bounded size, each joined with
    all documents.
    """
    spark = documents.sparkSession
    asked = benchmark.select(F.col(item).alias("_item"), F.col(item_text).alias("_text"))
    items = template_windows(asked, ["_item"], "_text")
    items = items.dropDuplicates(["_item", "at", "code"]).withColumnRenamed("slots", "_asked")
    items = cut_lineage(items.withColumnRenamed("at", "_place"))
    sizes = items.groupBy("_item").agg(F.countDistinct("_place").alias("_windows"))
    rows = documents.select(F.col(key).alias("_key"), row_code(key, text).alias("row_code"), F.col(text).alias("_text"))
    blocks, hits = max(1, -(-items.count() // BLOCK_WINDOWS)), None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("code"), F.lit(blocks)) == block)
        codes = np.sort(part.select("code").distinct().toPandas()["code"].to_numpy(np.int64).view(np.uint64))
        if not len(codes):
            codes = np.zeros(1, np.uint64)
        found = template_windows(rows, ["_key", "row_code"], "_text", spark.sparkContext.broadcast(codes)).join(F.broadcast(part), "code")
        hits = found if hits is None else hits.unionByName(found)
    pairs = F.flatten(F.collect_set(F.arrays_zip("_asked", "slots")))
    aligned = (
        hits.groupBy("_key", "row_code", "_item", (F.col("at") - F.col("_place")).alias("_shift"))
        .agg(F.collect_set("_place").alias("_places"), F.array_distinct(pairs).alias("_pairs"))
        .where(F.size("_pairs") == F.size(F.array_distinct("_pairs._asked")))
    )
    leaks = (
        aligned.groupBy("_key", "row_code", "_item")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("_places")))).alias("_held"))
        .join(sizes, "_item")
        .select(F.col("_key").alias(key), "row_code", F.col("_item").alias(item), (F.col("_held") / F.col("_windows")).alias("share"))
        .where(F.col("share") >= MIN_SHARE)
    )
    sequences = cut_lineage(whole_sequences(asked))
    blocks = -(-sequences.count() // BLOCK_WINDOWS)
    for block in range(blocks):
        part = sequences.where(F.pmod(F.xxhash64("code"), F.lit(blocks)) == block)
        exact = _find_sequences(rows, part).select(F.col("_key").alias(key), "row_code", F.col("_item").alias(item), F.lit(1.0).alias("share"))
        leaks = leaks.unionAll(exact)
    # Items with the same id may be found in both ways.
    return leaks.groupBy(key, "row_code", item).agg(F.max("share").alias("share")) if blocks else leaks


def remove_leaks(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` without those in which ``find_leaks`` finds an item."""
    leaks = find_leaks(documents, benchmark, key, text).select(F.col("row_code").alias("_leak")).distinct()
    return documents.join(leaks, row_code(key, text) == F.col("_leak"), "left_anti")
