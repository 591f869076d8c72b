"""Documents whose sets of word n-grams have a high Jaccard similarity.

All n-grams stand in one global order, that of their codes. The join cuts this
order into fragments. Two sets that are similar enough differ in few n-grams,
each of which spoils one fragment, so with more fragments than that they agree
on all of at least one fragment. Documents are therefore joined on the digest
of each fragment's content: no pair is missed, and documents that merely share
a common passage rarely meet.

Sets that meet are compared by their numbers of n-grams in 256 parts of the
order: these differ by no more than the sets do. Pairs that pass are counted:
the overlap is found for one part of the order after the other and summed, and
a pair is given up as soon as it misses too much.

Copies have one digest and count as one set. Of the sets that meet, each is
first counted against a few leaders; only sets that this leaves in different
components are then compared with each other, so a large group of near copies
takes no count of every pair. Long lists are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boletim.llm.groups import batches_of, whole_groups
from boletim.llm.wordcodes import mix, ngram_codes, word_batches
from boletim.operators.components import connected_components
from boletim.session import cut_lineage, new_work_dir, shuffles_freed, temporary_dir

PARTS = 4
BLOCK = 1500
ROWS_AT_ONCE = 1024


def shingle_sets(texts: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bounds, codes) by chunk: each row's distinct n-grams in order.

    Texts of fewer than n words have one n-gram, all of their words.
    """
    for batch in word_batches(texts, lower=True):
        words = np.diff(batch.bounds)
        codes = ngram_codes(batch.codes, n)
        rows = np.repeat(np.arange(batch.rows), words)
        whole = np.arange(n, len(batch.codes) + 1) <= batch.bounds[rows[: len(codes)] + 1]
        short = np.flatnonzero((words > 0) & (words < n))
        extra = [ngram_codes(batch.codes[batch.bounds[r] : batch.bounds[r + 1]], int(words[r])) for r in short]
        rows = np.concatenate([rows[: len(codes)][whole], short])
        codes = np.concatenate([codes[whole], *extra])
        order = np.lexsort((codes, rows))
        rows, codes = rows[order], codes[order]
        fresh = np.ones(len(codes), bool)
        fresh[1:] = (codes[1:] != codes[:-1]) | (rows[1:] != rows[:-1])
        yield batch.first_row, np.searchsorted(rows[fresh], np.arange(batch.rows + 1)), codes[fresh]


class Fragments:
    """Digests that two sets of similarity ``least`` / 100 or more share.

    Sets are grouped by size in classes that grow by half. A set is cut for its
    own class and, if it can be similar to a larger set there, for the next.
    """

    def __init__(self, least: int):
        if not 70 <= least <= 100:
            raise ValueError("the similarity must be from 70 to 100 percent")
        self.least = least
        borders = [1]
        while borders[-1] < 1 << 40:
            borders.append(borders[-1] + max(1, borders[-1] // 2))
        self.borders = np.array(borders)
        # Spare fragments, so that even the smallest sets of a class, spread by
        # chance, fill more fragments than a similar set can spoil.
        load = least / 150 / (2 * (100 - least) / (100 + least)) if least < 100 else np.inf
        self.spare = next(f for f in np.arange(1.04, 20, 0.02) if least == 100 or f * (1 - np.exp(-load / f)) >= 1.04) - 1

    def digests(self, bounds: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, digest) pairs."""
        sizes = np.diff(bounds)
        kind = np.searchsorted(self.borders, sizes, "right") - 1
        own = np.flatnonzero(sizes > 0)
        next_too = own[100 * sizes[own] >= self.least * self.borders[kind[own] + 1]]
        out = [self._cut(bounds, codes, own, kind[own]), self._cut(bounds, codes, next_too, kind[next_too] + 1)]
        return np.concatenate([r for r, _ in out]), np.concatenate([d for _, d in out])

    def _cut(self, bounds: np.ndarray, codes: np.ndarray, rows: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        largest = self.borders[kind + 1] - 1
        differing = (100 - self.least) * 2 * largest // (100 + self.least)  # at most, between similar sets
        pieces = differing + 1 + (differing * self.spare).astype(np.int64)
        found_rows, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        # Empty fragments tell nothing. A set that fills too few is cut again, more finely.
        while len(rows):
            sizes = bounds[rows + 1] - bounds[rows]
            row = np.repeat(np.arange(len(rows)), sizes)
            starts = np.cumsum(sizes) - sizes
            code = codes[np.arange(len(row)) + (bounds[rows] - starts)[row]]
            piece = (code >> np.uint64(32)) * pieces[row].astype(np.uint64) >> np.uint64(32)
            first = np.ones(len(row), bool)
            first[1:] = (piece[1:] != piece[:-1]) | (row[1:] != row[:-1])
            at = np.flatnonzero(first)
            content = np.add.reduceat(mix(code), at)
            place = mix(piece[at] + (pieces[row[at]].astype(np.uint64) << np.uint64(24)) + (kind[row[at]].astype(np.uint64) << np.uint64(56)))
            found_rows.append(rows[row[at]])
            found.append(mix(content + place))
            again = np.bincount(row[at], minlength=len(rows)) <= differing
            rows, kind, differing, pieces = rows[again], kind[again], differing[again], 2 * pieces[again]
        return np.concatenate(found_rows), np.concatenate(found)


def _set_codes(bounds: np.ndarray, codes: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(codes), dtype=np.uint64)])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def shingle_members(documents: DataFrame, n: int, text: str = "text") -> DataFrame:
    """Every column but the text, with ``n_shingles`` and ``set_code`` (null for an empty set)."""
    kept = [c for c in documents.columns if c != text]

    def measure(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in records:
            sizes, sets = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for _, bounds, codes in shingle_sets(record.column(len(kept)), n):
                sizes.append(np.diff(bounds))
                sets.append(_set_codes(bounds, codes))
            size = np.concatenate(sizes)
            yield pa.RecordBatch.from_arrays(
                [*record.columns[:-1], pa.array(size), pa.array(np.concatenate(sets), mask=size == 0)], [*kept, "n_shingles", "set_code"]
            )

    kinds = "".join(f"`{c}` {documents.schema[c].dataType.simpleString()}, " for c in kept)
    return documents.select(*kept, text).mapInArrow(measure, f"{kinds}n_shingles bigint, set_code bigint")


def _fragment_rows(documents: DataFrame, n: int, least: int, text: str) -> DataFrame:
    fragments = Fragments(least)

    def cut(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in records:
            for _, bounds, codes in shingle_sets(record.column(0), n):
                rows, digests = fragments.digests(bounds, codes)
                sets = _set_codes(bounds, codes)[rows]
                yield pa.RecordBatch.from_arrays([pa.array(digests.view(np.int64)), pa.array(sets)], ["digest", "set_code"])

    return documents.select(text).mapInArrow(cut, "digest bigint, set_code bigint")


def meetings(fragments: DataFrame) -> DataFrame:
    """The distinct rows (digest, set_code) whose digest at least two sets have.
    Copies are combined before any row moves."""
    spark, met = fragments.sparkSession, new_work_dir(fragments.sparkSession, "met-fragments")
    with temporary_dir(spark, "fragments") as folder:
        fragments.distinct().write.parquet(folder)
        sets, digest = spark.read.parquet(folder), Window.partitionBy("digest")
        ends = sets.withColumns({"first": F.min("set_code").over(digest), "last": F.max("set_code").over(digest)})
        ends.where("first < last").drop("first", "last").write.parquet(met)
    return spark.read.parquet(met)


def _profiles(texts: DataFrame, n: int) -> DataFrame:
    """(set_code, size, profile): n-grams in each of 256 parts of the order, 255 at most."""

    def count(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in records:
            for first, bounds, codes in shingle_sets(record.column(1), n):
                sizes = np.diff(bounds)
                part = np.repeat(np.arange(len(sizes)), sizes) * 256 + (codes >> np.uint64(56)).astype(np.int64)
                parts = np.minimum(np.bincount(part, minlength=256 * len(sizes)), 255).astype(np.uint8).reshape(-1, 256)
                names = record.column(0).slice(first, len(sizes))
                yield pa.RecordBatch.from_arrays([names, pa.array(sizes), pa.array([p.tobytes() for p in parts], pa.binary())], ["set_code", "size", "profile"])

    return texts.select("set_code", "text").mapInArrow(count, "set_code bigint, size bigint, profile binary")


def _candidates(lists: DataFrame, profiles: DataFrame, least: int, leaders_only: bool) -> DataFrame:
    """Pairs (a, b) of sets in one list and different components whose profiles
    allow the similarity; with ``leaders_only``, those of each set with leaders.
    A set leads if no leader before it is close enough."""
    keys = ["digest", "low", "high"]
    block = F.pmod(F.xxhash64("set_code"), F.col("blocks"))
    others = F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
    rows = lists.withColumn("block", block).withColumn("other", F.explode(others)).where("blocks = 1 OR block != other")
    rows = rows.select("digest", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "set_code", "component")

    def compare(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(records, keys):
            names, sizes, component = (table.column(c).to_numpy() for c in ("set_code", "size", "component"))
            profiles = np.frombuffer(b"".join(table.column("profile").to_pylist()), np.uint8).reshape(-1, 256).astype(np.int16)
            found = [np.zeros((2, 0), np.int64)]
            for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                led = np.zeros(last - first, bool)
                for i in range(first, last - 1):
                    if leaders_only and led[i - first]:
                        continue
                    after = np.arange(i + 1, last)
                    after = after[component[after] != component[i]]
                    differing = np.abs(profiles[after] - profiles[i]).sum(1)
                    near = after[(100 + least) * differing <= (100 - least) * (sizes[after] + sizes[i])]
                    led[near - first] = True
                    found.append(np.stack([np.full(len(near), names[i]), names[near]]))
            a, b = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    held = rows.join(profiles, "set_code").repartition(*keys).sortWithinPartitions(*keys, "set_code")
    return held.mapInArrow(compare, "a bigint, b bigint").distinct()


def _similar(pairs: DataFrame, texts: DataFrame, n: int, least: int) -> DataFrame:
    """The pairs (a, b) of set codes whose similarity is high enough."""

    def count(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in records:
            for first in range(0, len(record), 256):
                part = record.slice(first, 256)
                sides = []
                for column in (2, 3):
                    chunks = list(shingle_sets(part.column(column), n))
                    sizes = np.concatenate([np.diff(b) for _, b, _ in chunks])
                    sides.append((sizes, np.repeat(np.arange(len(part)), sizes), np.concatenate([c for *_, c in chunks])))
                (size_a, row_a, code_a), (size_b, row_b, code_b) = sides
                shared, seen = np.zeros(len(part), np.int64), np.zeros(len(part), np.int64)
                alive = np.ones(len(part), bool)
                for i in range(PARTS):
                    here = [(code >> np.uint64(62) == i) & alive[row] for code, row in ((code_a, row_a), (code_b, row_b))]
                    rows = np.concatenate([row_a[here[0]], row_b[here[1]]])
                    codes = np.concatenate([code_a[here[0]], code_b[here[1]]])
                    order = np.lexsort((codes, rows))
                    rows, codes = rows[order], codes[order]
                    twice = (codes[1:] == codes[:-1]) & (rows[1:] == rows[:-1])
                    shared += np.bincount(rows[1:][twice], minlength=len(part))
                    seen += np.bincount(rows, minlength=len(part))
                    # Even if all that is left were shared, the pair must still be able to reach the bound.
                    most = shared + (size_a + size_b - seen) // 2
                    alive &= 100 * most >= least * (size_a + size_b - most)
                yield pa.RecordBatch.from_arrays([c.filter(pa.array(alive)) for c in part.columns[:2]], ["a", "b"])

    sides = [texts.select(F.col("set_code").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab"]
    joined = pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(count, "a bigint, b bigint")


def similar_groups(documents: DataFrame, n: int = 5, least: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, row_code, n_shingles, component_id, group_code) of every row: the smallest key
    reachable over links, where two rows are linked if the similarity of their
    n-gram sets is at least ``least`` percent.

    Words are split at ASCII blanks, A-Z in lower case. Texts that are null or
    have no word are linked with nothing and keep their own key. Repeated rows
    link like copies; a null key never becomes a component's id unless the
    component has no other. ``row_code`` tells rows with equal keys apart, and
    ``group_code`` tells components apart whose keys are equal.
    """
    spark = documents.sparkSession
    with batches_of(spark, ROWS_AT_ONCE), shuffles_freed(spark):  # a pair carries two whole texts
        return _grouped(documents, n, least, key, text)


def _grouped(documents: DataFrame, n: int, least: int, key: str, text: str) -> DataFrame:
    rows = documents.select(F.col(key).alias("_key"), F.xxhash64(key, text).alias("row_code"), F.col(text).alias("text"))
    members = cut_lineage(shingle_members(rows, n))
    met = meetings(_fragment_rows(rows, n, least, "text"))
    chosen = members.join(met.select("set_code").distinct(), "set_code").groupBy("set_code").agg(F.min("row_code").alias("row_code"))
    texts = cut_lineage(rows.join(chosen, "row_code").dropDuplicates(["row_code"]).select("set_code", "text"))
    profiles = cut_lineage(_profiles(texts, n))
    # Similar sets meet in many fragments; lists of the same sets are compared once.
    content = met.groupBy("digest").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("set_code")).alias("content"))
    chosen = content.groupBy("content", "n").agg(F.min("digest").alias("digest"))
    lists = cut_lineage(met.join(chosen.select("digest", F.ceil(F.col("n") / BLOCK).alias("blocks")), "digest"))
    links = cut_lineage(_similar(_candidates(lists.withColumn("component", F.col("set_code")), profiles, least, True), texts, n, least))
    found = connected_components(links).withColumnRenamed("node", "set_code")
    lists = lists.join(found, "set_code", "left").withColumn("component", F.coalesce("component", "set_code"))
    apart = lists.groupBy("digest").agg(F.min("component").alias("_low"), F.max("component").alias("_high")).where("_low < _high")
    lists = lists.join(apart.select("digest"), "digest")
    links = links.unionAll(_similar(_candidates(lists, profiles, least, False), texts, n, least))
    group = F.coalesce("component", "set_code")
    joined = cut_lineage(
        members.join(connected_components(links).withColumnRenamed("node", "set_code"), "set_code", "left").withColumn("_group", group)
    )
    names = joined.groupBy("_group").agg(F.min("_key").alias("_name")).where(F.col("_group").isNotNull())
    return joined.join(names, "_group", "left").select(
        F.col("_key").alias(key), "row_code", "n_shingles", F.coalesce("_name", "_key").alias("component_id"), F.coalesce("_group", "row_code").alias("group_code")
    )


def first_of_groups(documents: DataFrame, n: int = 5, least: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with one row of each group of ``similar_groups``, that with
    the smallest key. Documents without words are all kept, repeated rows once."""
    groups = similar_groups(documents, n, least, key, text)
    first = groups.groupBy("group_code").agg(F.min(F.struct(F.col(key).isNull(), F.col(key), F.col("row_code"))).alias("_first"))
    rows = documents.withColumn("_row", F.xxhash64(key, text))
    return rows.join(first.select(F.col("_first.row_code").alias("_row")), "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
