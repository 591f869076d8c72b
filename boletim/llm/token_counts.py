"""Token counts of whole texts under a byte-level BPE vocabulary.

A text is cut into pre-tokens by the vocabulary's pattern. The distinct ones
that a task has not met yet are laid in one ragged array of symbols, and all
are merged in step: each round finds every sequence's lowest-ranked pair and
replaces all its occurrences at once, until no known pair is left. The number
of surviving symbols is the pre-token's number of tokens; a text's count is the
sum over its pre-tokens. Nothing is shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from boletim.llm.tokenizer_files import broadcast_file

# The split pattern of byte-level BPE vocabularies of this family.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BATCH_CHARS = 2_000_000
CACHED_PRE_TOKENS = 1_000_000
NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The character that stands for each byte in the vocabulary: printable
    Latin-1 characters stand for themselves, the others follow from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class MergeTable:
    """Ranked merges of a vocabulary, applied to many sequences in step."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        ids, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.symbols = len(ids)
        self.byte_ids = np.array([ids[c] for c in byte_letters()], np.int64)
        keys = np.array([ids[a] * self.symbols + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.pattern = regex.compile(PRE_TOKEN)
        self.known: dict[str, int] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.symbols + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)

    def count(self, pieces: list[bytes]) -> np.ndarray:
        """Symbols left of each non-empty piece once no pair can be merged."""
        counts = np.array([len(p) for p in pieces], np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), counts)
        while len(symbols) > 1:
            rank = np.full(len(symbols), NO_RANK)
            rank[:-1] = np.where(owner[1:] == owner[:-1], self._rank(symbols[:-1], symbols[1:]), NO_RANK)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(starts, append=len(owner))
            lowest = np.minimum.reduceat(rank, starts)
            hit = (rank == np.repeat(lowest, sizes)) & (rank != NO_RANK)
            # In a run such as "aaaa" the pairs overlap: take every other one.
            at = np.flatnonzero(hit)
            fresh = np.flatnonzero(np.diff(at, prepend=-2) > 1)
            place = np.arange(len(at)) - np.repeat(fresh, np.diff(fresh, append=len(at)))
            at = at[place % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            stay = np.repeat(lowest != NO_RANK, sizes)
            stay[at + 1] = False
            counts -= np.bincount(owner[at], minlength=len(counts))
            symbols, owner = symbols[stay], owner[stay]
        return counts

    def text_counts(self, texts: list[str]) -> list[int]:
        """Tokens of each text; strings of special tokens count one each."""
        parts = [self.special.split(t) if self.special else [t] for t in texts]
        split = [list(chain.from_iterable(map(self.pattern.findall, p))) for p in parts]
        if len(self.known) > CACHED_PRE_TOKENS:
            self.known.clear()
        new = list(set(chain.from_iterable(split)) - self.known.keys())
        self.known.update(zip(new, self.count([w.encode() for w in new]).tolist()))
        return [sum(map(self.known.__getitem__, s)) + len(p) - 1 for s, p in zip(split, parts)]


@lru_cache(maxsize=2)
def merge_table(vocabulary: str) -> MergeTable:
    return MergeTable(vocabulary)


def count_tokens(documents: DataFrame, vocabulary_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_tokens) for every row.

    A null or empty text has 0 bytes and 0 tokens. Repeated rows and null keys
    are kept as they are; other columns are left out.
    """
    vocabulary = broadcast_file(documents.sparkSession, vocabulary_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = merge_table(vocabulary.value)
        for batch in batches:
            texts = batch.column(1).fill_null("")
            counts, part, size = [], [], 0
            for value in texts.to_pylist():
                part.append(value)
                size += len(value)
                if size >= BATCH_CHARS:
                    counts += table.text_counts(part)
                    part, size = [], 0
            counts += table.text_counts(part)
            n_bytes = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), n_bytes, pa.array(counts, pa.int64())], [key, "n_bytes", "n_tokens"])

    schema = f"`{key}` {documents.schema[key].dataType.simpleString()}, n_bytes bigint, n_tokens bigint"
    return documents.select(key, text).mapInArrow(count, schema)
