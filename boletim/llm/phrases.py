"""Phrases whose words belong together, mined from stripes.

A stripe is the counter of what follows one word: the next word or the next two
or three. Tasks build the stripes of their own texts; stripes of one word are
then merged element by element. What remains of the merged stripes holds all
that scoring needs: an entry is the count of a phrase, the entry of a shorter
prefix is the total of a longer one, and the largest entries around a phrase
tell whether a longer phrase subsumes it.

A phrase is never more frequent than its parts. So stripes of longer phrases
only take word pairs that may be frequent themselves; a bit table of fixed size
tells which. It errs only towards keeping, so no frequent phrase is missed. The
stripe of a common word is cut by its entries into parts that each fit in
memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.llm.groups import batches_of, whole_groups
from boletim.llm.lookups import look_up
from boletim.llm.word_totals import grouped_codes, word_totals
from boletim.llm.wordcodes import mix, word_batches
from boletim.session import cut_lineage, shuffles_freed

BREAKS = np.zeros(256, bool)
BREAKS[list(b".,;:!?\n\v\f\r")] = True
BLANKS = BREAKS.copy()
BLANKS[list(b" \t")] = True

FILTER_BITS = 27
BITS_A_ROW = 32768  # of Spark's bitmap functions
STRIPE_WORDS = 1 << 20  # occurrences of a word beyond which its stripe is cut
HELD_WORDS = 1 << 21
ENTRIES_A_ROW = 1024
ROWS_AT_ONCE = 2048
NO_LANGUAGE = "und"

KEYS = ["w1", "part"]
WORDS = ["w1", "w2", "w3", "w4"]  # codes; 0 where a phrase is shorter
STRIPES = ["word_group", "w1", "part", "w2", "w3", "w4", "n"]
STRIPE_TYPES = "word_group bigint, w1 bigint, part bigint, w2 array<bigint>, w3 array<bigint>, w4 array<bigint>, n array<bigint>"


def _bit_table(positions: DataFrame) -> Broadcast:
    """The values 0 to 2 ** FILTER_BITS - 1 of the column ``bit``, as a table of bits."""
    place = F.col("bit") + 1  # Spark numbers the bits of a row's table from 1
    rows = positions.groupBy(F.bitmap_bucket_number(place)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)))
    table = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row, bits in rows.collect():
        start = (row - 1) * BITS_A_ROW // 8
        table[start : start + len(bits)] = np.frombuffer(bits, np.uint8)
    return positions.sparkSession.sparkContext.broadcast(table)


def _marked(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    bit = codes & np.uint64((1 << FILTER_BITS) - 1)
    return (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _bit(code: Column) -> Column:
    return code.bitwiseAND((1 << FILTER_BITS) - 1).alias("bit")


def _build(words: list[np.ndarray], parts: np.ndarray, groups: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Stripes of the given occurrences of phrases, one row for each first word and part."""
    rest = words[1] if len(words) == 2 else mix(reduce(lambda h, w: mix(h) ^ w, words[1:]))
    order = np.lexsort((rest, words[0]))
    words, rest, parts, groups = [w[order] for w in words], rest[order], parts[order], groups[order]
    part = (rest >> np.uint64(32)) * parts >> np.uint64(32)  # rises with the code, so parts lie together
    new, fresh = np.ones((2, len(rest)), bool)
    new[1:] = (words[0][1:] != words[0][:-1]) | (part[1:] != part[:-1])
    fresh[1:] = np.logical_or.reduce([new[1:], *(w[1:] != w[:-1] for w in words[1:])])
    entries = np.flatnonzero(fresh)
    starts = np.flatnonzero(new[entries])
    sizes = np.diff(starts, append=len(entries))
    rows = -(-sizes // ENTRIES_A_ROW)
    inside = np.arange(rows.sum()) - np.repeat(np.cumsum(rows) - rows, rows)
    starts = np.repeat(starts, rows) + inside * ENTRIES_A_ROW
    at = entries[starts]
    bounds, none = pa.array(np.append(starts, len(entries)), pa.int32()), pa.array(np.zeros(len(starts) + 1), pa.int32())
    lists = [pa.ListArray.from_arrays(bounds, pa.array(w[entries].view(np.int64))) for w in words[1:]]
    lists += [pa.ListArray.from_arrays(none, pa.array([], pa.int64()))] * (4 - len(words))
    lists.append(pa.ListArray.from_arrays(bounds, pa.array(np.diff(entries, append=len(rest)))))
    columns = [pa.array(c) for c in (groups[at], words[0][at].view(np.int64), part[at].astype(np.int64))]
    batch = pa.RecordBatch.from_arrays([*columns, *lists], STRIPES)
    for i in range(0, len(batch), ROWS_AT_ONCE):
        yield batch.slice(i, ROWS_AT_ONCE)


def build_stripes(texts: DataFrame, lengths: tuple[int, ...], frequent: Broadcast, common: Broadcast) -> DataFrame:
    """Stripes of the phrases of ``lengths`` words in ``texts`` (word_group, text).

    ``frequent`` marks words if the phrases have two, else pairs of words;
    ``common`` holds (codes in order, number of parts) of the words whose
    stripes are cut.
    """
    longest = max(lengths)

    def build(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, (names, cuts) = frequent.value, common.value
        held: list[tuple] = []
        for record in records:
            languages = record.column(0).to_numpy()
            for batch in word_batches(record.column(1), lower=True, blank=BLANKS):
                row, codes = grouped_codes(batch, languages)
                piece = np.cumsum(BREAKS[batch.data], dtype=np.int32)[batch.starts]
                linked = (piece[1:] == piece[:-1]) & (row[1:] == row[:-1])
                if longest == 2:
                    known = _marked(table, codes)
                    linked &= known[1:] & known[:-1]
                else:
                    linked &= _marked(table, codes[:-1] ^ (codes[1:] >> np.uint64(7)))
                for m in lengths:
                    count = max(len(codes) - m + 1, 0)
                    start = np.flatnonzero(np.logical_and.reduce([linked[i : i + count] for i in range(m - 1)]))
                    words = [codes[start + i] for i in range(m)] + [np.zeros(len(start), np.uint64)] * (longest - m)
                    at = np.minimum(np.searchsorted(names, words[0]), len(names) - 1)
                    parts = np.where(names[at] == words[0], cuts[at], np.uint64(1))
                    held.append((*words, parts, languages[batch.first_row + row[start]]))
                if sum(len(h[0]) for h in held) >= HELD_WORDS:
                    *words, parts, groups = map(np.concatenate, zip(*held))
                    held.clear()
                    yield from _build(words, parts, groups)
        if held:
            *words, parts, groups = map(np.concatenate, zip(*held))
            yield from _build(words, parts, groups)

    return texts.mapInArrow(build, STRIPE_TYPES)


def merge_stripes(stripes: DataFrame, least: int) -> DataFrame:
    """(word_group, w1, w2, w3, w4, n): entries of at least ``least`` in the
    stripes merged element by element."""

    def merge(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(records, KEYS, ROWS_AT_ONCE):
            lists = [table.column(c).combine_chunks() for c in STRIPES[3:]]
            *words, times = (column.flatten().to_numpy() for column in lists)
            words = [w if len(w) else np.zeros(len(times), np.int64) for w in words]
            sizes = lists[-1].value_lengths().to_numpy()
            stripe = np.repeat(np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), sizes)
            order = np.lexsort((*(w for w in reversed(words) if w.any()), stripe))
            words, times, stripe = [w[order] for w in words], times[order], stripe[order]
            new = np.ones(len(order), bool)
            new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in (stripe, *words)])
            at = np.flatnonzero(new)
            total = np.add.reduceat(times, at) if len(at) else times
            kept = at[total >= least]
            row = bounds[:-1][stripe[kept]]
            columns = [*(table.column(c).to_numpy()[row] for c in STRIPES[:2]), *(w[kept] for w in words), total[total >= least]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word_group", *WORDS, "n"])

    held = stripes.repartition(*KEYS).sortWithinPartitions(*KEYS)
    return held.mapInArrow(merge, ", ".join(f"{c} bigint" for c in ("word_group", *WORDS, "n")))


def _as_phrases(entries: DataFrame) -> DataFrame:
    words = F.filter(F.array(*WORDS), lambda w: w != 0)
    return entries.select("word_group", words.alias("words"), F.col("n").alias("a"))


def frequent_phrases(texts: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """(word_group, words, a): every phrase of one to four words, as codes, that
    occurs at least ``least`` times; ``words`` are the totals of single words."""
    sc = texts.sparkSession.sparkContext
    known = words.where(F.col("n") >= least)
    long = known.where(F.col("n") > STRIPE_WORDS).select("code", F.ceil(F.col("n") / STRIPE_WORDS)).collect()
    cut = np.array(sorted((c % (1 << 64), parts) for c, parts in long) or [(0, 1)], np.uint64)
    common = sc.broadcast((cut[:, 0].copy(), cut[:, 1].copy()))
    pairs = cut_lineage(merge_stripes(build_stripes(texts, (2,), _bit_table(known.select(_bit(F.col("code")))), common), least))
    marks = F.col("w1").bitwiseXOR(F.shiftrightunsigned("w2", 7))
    longer = cut_lineage(merge_stripes(build_stripes(texts, (3, 4), _bit_table(pairs.select(_bit(marks))), common), least))
    single = known.select("word_group", F.array("code").alias("words"), F.col("n").alias("a"))
    return single.unionAll(_as_phrases(pairs)).unionAll(_as_phrases(longer))


def score_phrases(phrases: DataFrame) -> DataFrame:
    """(word_group, words, a, l, r, score) of phrases of two words or more.

    Every cut of a phrase into a first part and the rest has a score of
    2,000,000 a / (l + r), rounded down; the lowest counts, of equal ones the
    first. Sums and products are exact beyond 64 bits.
    """
    long = phrases.where(F.size("words") > 1).withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cut_lineage(
        long.withColumns({"first": F.slice("words", F.lit(1), F.col("k")), "rest": F.slice("words", F.col("k") + 1, F.size("words"))})
    )
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = look_up(cuts, phrases.select(F.col("words").alias(part), F.col("a").alias(count)), [part])
        cuts = cut_lineage(cuts)
    value = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    lowest = F.min(F.struct(value.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("word_group", "words", "a").agg(lowest).select("word_group", "words", "a", "cut.l", "cut.r", "cut.score")


def without_subsumed(scored: DataFrame, percent: int) -> DataFrame:
    """Phrases that no longer phrase around them accounts for: none that
    contains them has ``percent`` of their occurrences or more. The phrases one
    word longer decide, since those between are at least as frequent."""
    long = scored.where(F.size("words") > 2)
    inner = F.explode(F.array(F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words") - 1)))
    around = long.select(inner.alias("words"), "a").groupBy("words").agg(F.max("a").alias("longest"))
    kept = F.col("longest").isNull() | F.expr(f"100 * CAST(longest AS DECIMAL(20, 0)) < {percent} * CAST(a AS DECIMAL(20, 0))")
    return scored.join(around, "words", "left").where(kept).drop("longest")


def mine_phrases(
    documents: DataFrame, least: int = 30, percent: int = 80, top: int = 2000, language: str = "lang", text: str = "text"
) -> DataFrame:
    """The best phrases of each language: (language, rank, phrase, a, l, r, n, score).

    Texts are split at ``. , ; : ! ?`` and line ends, then into words at spaces
    and tabs, A-Z in lower case. Phrases have two to four words of one piece and
    at least ``least`` occurrences ``a``; ``n`` counts all words of the language.
    Order: score, then ``a``, both falling, then the phrase. Repeated rows count
    each time, a null text has no words, a null language is ``und``. Words are
    told apart by 64-bit codes.
    """
    spark = documents.sparkSession
    name = F.coalesce(F.col(language).cast("string"), F.lit(NO_LANGUAGE))
    texts = documents.select(F.xxhash64(name).alias("word_group"), F.col(text).alias("text"))
    with shuffles_freed(spark), batches_of(spark, ROWS_AT_ONCE):
        words = cut_lineage(word_totals(texts, BLANKS))
        phrases = cut_lineage(frequent_phrases(texts, words, least))
        best = without_subsumed(cut_lineage(score_phrases(phrases)), percent)
        order = "PARTITION BY word_group ORDER BY score DESC, a DESC"
        best = cut_lineage(best.withColumn("rank", F.expr(f"rank() OVER ({order})")).where(F.col("rank") <= top))
        spelled = best.select("words", F.posexplode("words").alias("at", "code")).join(words.select("code", "word"), "code")
        spelled = spelled.groupBy("words").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("spelled"))
        best = best.join(spelled, "words").withColumn("phrase", F.array_join("spelled.word", " "))
        best = best.withColumn("rank", F.expr(f"row_number() OVER ({order}, phrase)")).where(F.col("rank") <= top)
        sizes = words.groupBy("word_group").agg(F.sum("n").alias("n"))
        names = documents.select(F.xxhash64(name).alias("word_group"), name.alias(language)).distinct()
        found = best.join(sizes, "word_group").join(names, "word_group")
        return cut_lineage(found.select(language, F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
