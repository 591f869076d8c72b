"""Language identification with character language models.

For every language an interpolated Kneser-Ney model gives the probability of a
letter after the letters before it in the same word. Every n-gram of the training
documents counts, however rare; counts and models are Spark tables.

Tasks that score texts share the log-probabilities of the most frequent n-grams,
as many as fit in a bounded array. What a text holds besides these, n-grams that
are rarer or were never seen, is looked up in the tables by a join. A text gets
the language with the lowest cross-entropy per letter. Texts that even the best
model finds unlikely, compared with the documents it was trained on, are marked
as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.llm.wordcodes import WordBatch, mix, ngram_codes, word_batches
from boletim.session import broadcast_if_small, cut_lineage

ORDER = 4
DISCOUNT = 0.75
ALPHABET = 10_000
UNDETERMINED = "und"
SHARED_VALUES = 2_000_000  # log-probabilities, one for each language and n-gram, that every task holds
# Marks belong to the letter before them; those on an emoji or a digit are no letters.
_NO_LETTER = regex.compile(r"[^\p{L}\p{M}\n]+|(?<![\p{L}\p{M}])\p{M}+")


def spell(batch: WordBatch, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(letters, word of each letter) of the given words in lower case.

    ORDER - 1 line feeds stand before each word and at the end, so that every
    letter has a full context and the first of them marks the word's end.
    """
    data, starts, ends = batch.data.tobytes(), batch.starts[words].tolist(), batch.ends[words].tolist()
    joined = b"\n".join([data[a:b] for a, b in zip(starts, ends)]).decode("utf-8", "replace").lower()
    padding = "\n" * (ORDER - 1)
    text = padding + _NO_LETTER.sub("", joined).replace("\n", padding) + padding
    letters = np.frombuffer(text.encode("utf-32-le"), "<u4")
    breaks = np.cumsum(letters == 10)
    return letters, (breaks - 1) // (ORDER - 1)


def scored_places(letters: np.ndarray) -> np.ndarray:
    """Places of letters and of the line feed that ends a word with letters."""
    is_letter = letters != 10
    is_letter[1:] |= is_letter[:-1]
    return np.flatnonzero(is_letter)


def _count_batch(texts: pa.Array, languages: np.ndarray) -> dict[tuple[str, bytes], int]:
    """Letters of a batch by (language, n-gram that they end)."""
    found: dict[tuple[str, bytes], int] = {}
    for batch in word_batches(texts):
        spoken = np.repeat(languages[batch.first_row : batch.first_row + batch.rows], np.diff(batch.bounds))
        for language in set(spoken):
            mine = np.flatnonzero(spoken == language)
            _, first, times = np.unique(batch.codes[mine], return_index=True, return_counts=True)
            letters, word = spell(batch, mine[first])
            at = scored_places(letters)
            grams = np.lib.stride_tricks.sliding_window_view(letters, ORDER)[at - ORDER + 1]
            owner = word[at] - (letters[at] == 10)
            _, kind, group = np.unique(ngram_codes(mix(letters.astype(np.uint64)), ORDER)[at - ORDER + 1], return_index=True, return_inverse=True)
            for gram, n in zip(grams[kind], np.bincount(group, times[owner]).astype(np.int64).tolist()):
                key = language, gram.tobytes()
                found[key] = found.get(key, 0) + n
    return found


def count_ngrams(documents: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """(language, ngram, n) over all documents that have a language and a text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _count_batch(batch.column(0), np.array(batch.column(1).to_pylist(), object))
            keys = [pa.array([k[i] for k in found], kind) for i, kind in enumerate((pa.string(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(found.values(), pa.int64())], ["language", "ngram", "n"])

    known = documents.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(text, language)
    counts = known.mapInArrow(count, "language string, ngram binary, n bigint")
    return counts.groupBy("language", "ngram").agg(F.sum("n").alias("n"))


@dataclass
class CommonNgrams:
    """Log-probabilities of frequent n-grams: rows sorted by hash, columns are languages."""

    codes: np.ndarray
    log_p: np.ndarray

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, whether it is the n-gram's) for each code."""
        at = np.minimum(np.searchsorted(self.codes, codes), max(0, len(self.codes) - 1))
        return at, self.codes[at] == codes if len(self.codes) else np.zeros(len(codes), bool)


@dataclass
class LanguageModels:
    """For each order, 1 first, two tables with an array over the languages:
    (gram, seen), the discounted share of a letter after its context, and
    (context, back), the weight of the next lower order."""

    languages: list[str]
    levels: list[tuple[DataFrame, DataFrame]]
    common: CommonNgrams | None = None

    def log_probabilities(self, ngrams: DataFrame) -> DataFrame:
        """(ngram, log_p): natural log-probability of each n-gram's last letter
        after the others, by language. Any n-gram has one, also if never seen."""
        table = ngrams.select("ngram", F.array_repeat(F.lit(1 / ALPHABET), len(self.languages)).alias("p"))
        for order, (seen, back) in enumerate(self.levels, 1):
            gram = _letters("ngram", ORDER - order, order)
            context = _letters("ngram", ORDER - order, order - 1)
            table = table.withColumns({"gram": gram, "context": context}).join(seen, "gram", "left").join(back, "context", "left")
            lower = F.when(F.col("back").isNull(), F.col("p")).otherwise(F.zip_with("back", "p", lambda b, p: b * p))
            p = F.when(F.col("seen").isNull(), lower).otherwise(F.zip_with("seen", lower, lambda s, p: s + p))
            table = table.select("ngram", p.alias("p"))
        return table.select("ngram", F.transform("p", lambda p: F.log(p).cast("float")).alias("log_p"))


def _letters(ngram: str, first: int, n: int) -> Column:
    """``n`` letters of a binary n-gram, four bytes each."""
    return F.substring(ngram, 4 * first + 1, 4 * n)


def fit_languages(counts: DataFrame, shared_values: int = SHARED_VALUES) -> LanguageModels:
    """Models from the result of ``count_ngrams``; none without counts."""
    languages = sorted(r["language"] for r in counts.select("language").distinct().collect())
    if not languages:
        return LanguageModels([], [])
    most = shared_values // len(languages)

    def by_language(value: Column, absent: float) -> Column:
        return F.array(*[F.coalesce(F.max(F.when(F.col("language") == name, value)), F.lit(absent)) for name in languages])

    levels: list[tuple[DataFrame, DataFrame]] = []
    counted = counts.select("language", F.col("ngram").alias("gram"), F.col("n").alias("times"))
    for order in range(ORDER, 0, -1):
        counted = counted.withColumn("context", _letters("gram", 0, order - 1))
        totals = cut_lineage(counted.groupBy("language", "context").agg(F.sum("times").alias("total"), F.count("*").alias("kinds")))
        share = F.greatest(F.col("times") - DISCOUNT, F.lit(0.0)) / F.col("total")
        seen = counted.join(totals, ["language", "context"]).groupBy("gram").agg(by_language(share, 0.0).alias("seen"))
        back = totals.groupBy("context").agg(by_language(DISCOUNT * F.col("kinds") / F.col("total"), 1.0).alias("back"))
        levels.insert(0, (broadcast_if_small(cut_lineage(seen), most), broadcast_if_small(cut_lineage(back), most)))
        # In how many distinct contexts the shorter n-gram occurs.
        counted = cut_lineage(counted.groupBy("language", _letters("gram", 1, order - 1).alias("gram")).agg(F.count("*").alias("times")))
    models = LanguageModels(languages, levels)
    models.common = _common_ngrams(counts, models, most)
    return models


def _common_ngrams(counts: DataFrame, models: LanguageModels, most: int) -> CommonNgrams:
    """The most frequent n-grams, down to the power of two that still leaves at most ``most``."""
    ngrams = counts.groupBy("ngram").agg(F.floor(F.log2(F.sum("n"))).alias("power"))
    least, held = None, 0
    for power, n in sorted(ngrams.groupBy("power").count().collect(), reverse=True):
        held += n
        if held > most:
            break
        least = power
    table = models.log_probabilities(ngrams.where(F.col("power") >= F.lit(least))).toArrow()
    letters = np.frombuffer(b"".join(table.column("ngram").to_pylist()), "<u4")
    codes = ngram_codes(mix(letters.astype(np.uint64)), ORDER)[::ORDER]
    log_p = table.column("log_p").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(models.languages))
    order = np.argsort(codes)
    return CommonNgrams(codes[order], log_p[order])


def _score_common(texts: pa.Array, common: CommonNgrams) -> list[pa.Array]:
    """Of every text: letters, sums of log-probabilities over the common
    n-grams, and its other n-grams with the times they occur."""
    rows, width = len(texts), common.log_p.shape[1]
    sums, letters_in = np.zeros((rows, width)), np.zeros(rows, np.int64)
    others, times, held = [np.zeros((0, ORDER), "<u4")], [np.zeros(0, np.int64)], np.zeros(rows, np.int64)
    for batch in word_batches(texts):
        if not len(batch.codes):
            continue
        _, first, kind = np.unique(batch.codes, return_index=True, return_inverse=True)
        letters, word = spell(batch, first)
        at = scored_places(letters)
        owner = word[at] - (letters[at] == 10)
        codes = ngram_codes(mix(letters.astype(np.uint64)), ORDER)[at - ORDER + 1]
        place, known = common.find(codes)
        row = np.repeat(np.arange(batch.rows), np.diff(batch.bounds)) + batch.first_row
        letters_in += np.bincount(row, np.bincount(owner, minlength=len(first))[kind], rows).astype(np.int64)
        for i in range(width if known.any() else 0):
            sums[:, i] += np.bincount(row, np.bincount(owner[known], common.log_p[place[known], i], len(first))[kind], rows)
        # The other n-grams stand in the order of their words: repeat them for each place of the word.
        grams, gram_at, gram = np.unique(codes[~known], return_index=True, return_inverse=True)
        in_word = np.bincount(owner[~known], minlength=len(first))
        n = in_word[kind]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        pairs = np.repeat(row, n) * len(grams) + gram[np.repeat((np.cumsum(in_word) - in_word)[kind], n) + within]
        pairs, often = np.unique(pairs, return_counts=True)
        windows = np.lib.stride_tricks.sliding_window_view(letters, ORDER)[at[~known][gram_at] - ORDER + 1]
        if len(pairs):
            others.append(windows[pairs % len(grams)])
            times.append(often)
            held += np.bincount(pairs // len(grams), minlength=rows)
    bounds = pa.array(np.append(0, np.cumsum(held)), pa.int32())
    ngrams = pa.array([g.tobytes() for g in np.concatenate(others)], pa.binary())
    return [
        pa.array(letters_in), pa.array(list(sums), pa.list_(pa.float64())),
        pa.ListArray.from_arrays(bounds, ngrams), pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(times))),
    ]


def identify(documents: DataFrame, models: LanguageModels, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, language, score, cross_entropy) of every whole text.

    ``score`` is the chosen language's share of the likelihoods of up to 50
    letters at the text's mean. A text that is null or has no letter, and any
    text when no language was learned, is undetermined with score 0 and a null
    cross-entropy. Ties go to the first language by name.
    """
    languages = models.languages
    if not languages:
        return documents.select(
            key, F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("cross_entropy")
        )
    shared = documents.sparkSession.sparkContext.broadcast(models.common)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in batches:
            columns = [*record.columns[:2], *_score_common(record.column(2), shared.value)]
            yield pa.RecordBatch.from_arrays(columns, ["_key", "_row", "letters", "sums", "ngrams", "times"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in batches:
            letters_in = record.column(1).to_numpy()
            some = letters_in > 0
            sums = record.column(2).flatten().to_numpy().reshape(-1, len(languages))
            mean = sums[some] / letters_in[some, None]
            weight = np.exp((mean - mean.max(1, keepdims=True)) * np.minimum(letters_in[some], 50)[:, None])
            names, scores, entropy = np.full(len(record), UNDETERMINED, object), np.zeros(len(record)), np.full(len(record), np.nan)
            names[some] = np.array(languages, object)[mean.argmax(1)]
            scores[some], entropy[some] = 1 / weight.sum(1), -mean.max(1)
            yield pa.RecordBatch.from_arrays(
                [record.column(0), pa.array(names, pa.string()), pa.array(scores), pa.array(entropy, from_pandas=True)],
                [key, "language", "score", "cross_entropy"],
            )

    kind = documents.schema[key].dataType.simpleString()
    rows = documents.select(F.col(key).alias("_key"), F.monotonically_increasing_id().alias("_row"), F.col(text).alias("_text"))
    scored = cut_lineage(rows.mapInArrow(
        score, f"_key {kind}, _row bigint, letters bigint, sums array<double>, ngrams array<binary>, times array<bigint>"
    ))
    others = scored.select("_row", F.explode(F.arrays_zip("ngrams", "times")).alias("o")).select("_row", "o.ngrams", "o.times")
    others = others.withColumnRenamed("ngrams", "ngram")
    found = broadcast_if_small(cut_lineage(models.log_probabilities(others.select("ngram").distinct())), SHARED_VALUES // len(languages))
    more = others.join(found, "ngram").groupBy("_row").agg(
        F.array(*[F.sum(F.col("times") * F.col("log_p")[i]) for i in range(len(languages))]).alias("more")
    )
    total = F.when(F.col("more").isNull(), F.col("sums")).otherwise(F.zip_with("sums", "more", lambda a, b: a + b))
    return scored.join(more, "_row", "left").select("_key", "letters", total.alias("sums")).mapInArrow(
        choose, f"`{key}` {kind}, language string, score double, cross_entropy double"
    )


def mark_rejected(identified: DataFrame, trained_on, quantile: float = 0.999) -> DataFrame:
    """Add ``rejected``: whether a text's cross-entropy lies above the given
    quantile of the documents its language was learned from (``trained_on``: a
    column that tells them). Undetermined texts are rejected."""
    limits = identified.where(trained_on).groupBy("language").agg(
        F.percentile_approx("cross_entropy", quantile, 10_000).alias("_limit")
    )
    over = F.coalesce(F.col("cross_entropy") > F.col("_limit"), F.col("language") == UNDETERMINED)
    return identified.join(F.broadcast(limits), "language", "left").withColumn("rejected", over).drop("_limit")
