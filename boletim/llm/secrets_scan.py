"""Secrets in texts: known formats, and values that are hard to guess.

Passwords, tokens and keys in their usual notations are found by patterns.
Other values that a text presents as a credential are judged by how many
guesses an attacker would need. The value is cut into words, dates, repeats,
keyboard walks and characters to be tried one by one; dynamic programming finds
the cheapest cut. A value made of common words is cheap and no secret; one that
stays dear is reported.

The words an attacker tries first are the most frequent ones of the documents
themselves, counted over all of them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from math import log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.llm.groups import batches_of
from boletim.llm.word_totals import word_totals
from boletim.session import cut_lineage

ASSIGNED, ACCESS_KEY, HEX, GUESSED = KINDS = ("assign", "access", "hex", "guess")
ASSIGNMENT = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEYS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_RUNS = re.compile(r"[0-9a-f]{24,}")
LEAST_ASSIGNED = 6

# What a text calls a credential, in the languages of the documents.
CREDENTIAL = re.compile(
    r"""(?ai)(?:password|passwd|passphrase|passcode|pwd|secret|token|api[ _-]?key|access[ _-]?key|private[ _-]?key|"""
    r"""credentials?|authorization|senha|contraseña|clave|mot de passe|passwort|kennwort)"""
    r"""["']?[ \t]*(?:[:=]|=>)[ \t]*(?:bearer |basic )?["']?([^\s"'<>,;]+)|://[^\s:/@]+:([^\s:/@]+)@"""
)
CLOSING = ".)]}!?:"
MIXED = re.compile(r"[0-9]|[a-z][A-Z]")
# Texts without any of these hold no secret; the patterns above need not run.
SIGNS = r"(?i)pass|secret|token|key|pwd|credential|authorization|senha|contrase|clave|kennwort|://[^\s:/@]+:|[0-9a-f]{24}|AKIA[A-Z0-9]{16}"

LEAST_BITS = 40.0
LEAST_LENGTH = 6
GUESSED_WORDS = 50_000
LONGEST_WORD = 20
LONGEST_BLOCK = 16
ALPHABETS = ((re.compile("[a-z]"), 26), (re.compile("[A-Z]"), 26), (re.compile("[0-9]"), 10), (re.compile(r"[^a-zA-Z0-9]"), 33))
YEARS = 120
DATES = (
    (re.compile(r"(?=((?:19|20)\d\d))"), log2(YEARS)),
    (re.compile(r"(?=((?:0?[1-9]|[12]\d|3[01])[-/._]?(?:0?[1-9]|1[0-2])[-/._]?(?:19|20)\d\d))"), log2(YEARS * 366)),
    (re.compile(r"(?=((?:19|20)\d\d[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:0[1-9]|[12]\d|3[01])))"), log2(YEARS * 366)),
)
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
KEYS = {key: (row, 2 * i + row) for row, keys in enumerate(KEY_ROWS) for i, key in enumerate(keys)}
NEIGHBOURS = {(0, 2), (0, -2), (1, 1), (1, -1), (-1, 1), (-1, -1)}
LETTERS = np.ones(256, bool)  # bytes that end a word of letters
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False

Span = tuple[int, int, float]  # start, end, bits
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(value: str, ranks: dict[str, int]) -> Iterator[Span]:
    lower = value.translate(_LOWER)
    for start in range(len(value)):
        for end in range(start + 3, min(start + LONGEST_WORD, len(value)) + 1):
            rank = ranks.get(lower[start:end])
            if rank:
                capitals = sum(a != b for a, b in zip(value[start:end], lower[start:end]))
                yield start, end, log2(rank + 1) + (1 if capitals in (1, end - start) else capitals)


def _dates(value: str) -> Iterator[Span]:
    for pattern, bits in DATES:
        for m in pattern.finditer(value):
            yield m.start(1), m.end(1), bits


def _repeats(value: str) -> Iterator[Span]:
    """Each run of copies of the block before it."""
    for block in range(1, min(LONGEST_BLOCK, len(value) // 2) + 1):
        start = block
        for i in range(block, len(value) + 1):
            if i == len(value) or value[i] != value[i - block]:
                if i - start >= max(block, 2):
                    yield start, i, log2(block) + log2(i - start)
                start = i + 1


def _walks(value: str) -> Iterator[Span]:
    """Each run of three or more neighbouring keys or consecutive letters, as long as it goes."""
    lower = value.translate(_LOWER)

    def on_keys(a: str, b: str) -> tuple[int, int] | None:
        if a in KEYS and b in KEYS:
            move = KEYS[b][0] - KEYS[a][0], KEYS[b][1] - KEYS[a][1]
            return move if move in NEIGHBOURS else None
        return None

    def in_order(a: str, b: str) -> int | None:
        return ord(b) - ord(a) if abs(ord(b) - ord(a)) == 1 else None

    for step in (on_keys, in_order):
        moves = [step(a, b) for a, b in zip(lower, lower[1:])] + [None]
        start = 0
        for i, move in enumerate(moves):
            if move is None:
                if i - start >= 2:
                    turns = 1 + sum(a != b for a, b in zip(moves[start:i], moves[start + 1 : i]))
                    yield start, i + 1, log2(len(KEYS)) + turns * log2(len(NEIGHBOURS)) + log2(i - start)
                start = i + 1


def cheapest_cut(length: int, spans: list[Span], character: float) -> float:
    """The fewest bits that cover 0 to ``length`` with spans and single characters."""
    ending = defaultdict(list)
    for start, end, bits in spans:
        ending[end].append((start, bits))
    best = [0.0]
    for end in range(1, length + 1):
        best.append(min([best[end - 1] + character, *(best[start] + bits for start, bits in ending[end])]))
    return best[length]


def guess_bits(value: str, ranks: dict[str, int]) -> float:
    """Binary logarithm of the guesses that reach ``value``; ``ranks`` numbers
    the known words from 1, most frequent first."""
    character = log2(sum(size for pattern, size in ALPHABETS if pattern.search(value)) or 1)
    return cheapest_cut(len(value), [*_words(value, ranks), *_dates(value), *_repeats(value), *_walks(value)], character)


def text_secrets(text: str, ranks: dict[str, int], least_bits: float = LEAST_BITS) -> list[tuple[int, int, int, float]]:
    """(start, kind, end, bits) of every secret, in order; kinds as numbered in ``KINDS``."""
    found = [(m.start(), 0, m.end(), guess_bits(m[2], ranks)) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    for kind, pattern in ((1, ACCESS_KEYS), (2, HEX_RUNS)):
        found += [(m.start(), kind, m.end(), guess_bits(m[0], ranks)) for m in pattern.finditer(text)]
    known = [(start, end) for start, _, end, _ in found]
    for m in CREDENTIAL.finditer(text):
        group = 1 if m[1] else 2
        value = m[group].rstrip(CLOSING)
        start, end = m.start(group), m.start(group) + len(value)
        if len(value) < LEAST_LENGTH or not MIXED.search(value) or any(a <= start and end <= b for a, b in known):
            continue
        bits = guess_bits(value, ranks)
        if bits >= least_bits:
            found.append((start, 3, end, bits))
    return sorted(found)


def frequent_words(texts: DataFrame, most: int = GUESSED_WORDS) -> dict[str, int]:
    """Ranks of the ``most`` frequent words of three letters or more in ``text``.

    A histogram of the counts first tells from which count on words can be
    among them, so that only those are sorted and sent to the driver.
    """
    counts = word_totals(texts.select(F.lit(0).cast("bigint").alias("word_group"), "text"), LETTERS)
    counts = cut_lineage(counts.where(F.length("word").between(3, LONGEST_WORD)).select("word", "n", F.floor(16 * F.log2("n")).alias("size")))
    left, least = most, 0
    for size, words in sorted(counts.groupBy("size").count().collect(), reverse=True):
        left, least = left - words, size
        if left <= 0:
            break
    first = counts.where(F.col("size") >= least).orderBy(F.desc("n"), "word").limit(most)
    return {row.word: i + 1 for i, row in enumerate(first.select("word").collect())}


def find_secrets(
    documents: DataFrame, key: str = "doc_id", text: str = "text", least_bits: float = LEAST_BITS, most_words: int = GUESSED_WORDS
) -> DataFrame:
    """(key, secrets) of every row; ``secrets`` is an array of (kind, start, end, bits).

    ``assign``, ``access`` and ``hex`` are the known formats. ``guess`` is a
    value in a credential's place that none of them covers, with a digit or an
    inner capital, and at least ``least_bits`` bits to guess. Positions count
    code points, the end is exclusive; order is by start, then by kind. Guessing
    tries the ``most_words`` most frequent words of all texts. Null and empty
    texts have no secrets; null keys and repeated rows are kept as they are.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(key).alias("_key"), F.col(text).alias("text"))
    kind = documents.schema[key].dataType.simpleString()
    with batches_of(spark, 2048):
        ranks = spark.sparkContext.broadcast(frequent_words(texts, most_words))

        def scan(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for record in records:
                held = pc.fill_null(pc.match_substring_regex(record.column(1), SIGNS), False)
                found = [[] for _ in range(len(record))]
                for i in np.flatnonzero(held.to_numpy(zero_copy_only=False)).tolist():
                    spans = text_secrets(record.column(1)[i].as_py(), ranks.value, least_bits)
                    found[i] = [{"kind": KINDS[k], "start": a, "end": b, "bits": bits} for a, k, b, bits in spans]
                kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("bits", pa.float64())]))
                yield pa.RecordBatch.from_arrays([record.column(0), pa.array(found, kinds)], ["_key", "secrets"])

        schema = f"_key {kind}, secrets array<struct<kind:string,start:bigint,end:bigint,bits:double>>"
        return cut_lineage(texts.mapInArrow(scan, schema)).withColumnRenamed("_key", key)
