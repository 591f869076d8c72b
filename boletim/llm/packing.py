"""Packing documents into training windows with minimum bin slack.

Each task tokenises its own documents and packs them, so nothing is shuffled.
A document longer than a window first fills whole windows; its remainder, and
every shorter document, is a piece to be combined with others. For a bounded
group of pieces the packer fills one window at a time: it takes the longest
piece left and finds, by dynamic programming over subset sums held as the bits
of one integer, the multiset of remaining lengths that comes closest to the
free space. A found combination is repeated while its lengths last, so the
work depends on the number of distinct lengths, not of documents.

When no combination comes within ``max_slack`` tokens, the pieces left are laid
end to end and cut at the window borders. The unfinished window passes on to
the task's next group; at the end of the task it is cut into sequences whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from boletim.llm.tokenizer_files import broadcast_file, tokenizer

WINDOW = 4096
GROUP_TOKENS = 1 << 21
BATCH_BYTES = 4 << 20
CACHED_WORDS = 300_000
CLOSED_WORD = re.compile(rb"([a-z\x80-\xff]*[a-z])([!-&(-/:-@\[-`{-~]+)")
PIECES = (
    "start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, sequence_length bigint"
)

Piece = tuple[int, int, int]  # document, first token, length
Placed = tuple[int, int, int, int, int]  # document, first token, length, sequence, offset


def closest_fill(lengths: list[int], counts: dict[int, int], space: int) -> dict[int, int]:
    """The multiset of available lengths whose sum is the largest within
    ``space``. ``lengths`` is in ascending order and may name used-up ones."""
    reached, steps, limit = 1, [], (1 << (space + 1)) - 1
    for i in range(bisect_right(lengths, space) - 1, -1, -1):
        length = lengths[i]
        left, part = min(counts.get(length, 0), space // length), 1
        while left and not reached >> space & 1:
            part = min(part, left)
            steps.append((length, part, reached))
            reached |= reached << (length * part) & limit
            left -= part
            part *= 2
        if reached >> space & 1:
            break
    total, used = reached.bit_length() - 1, Counter()
    for length, part, before in reversed(steps):
        if not before >> total & 1:
            used[length] += part
            total -= length * part
    return dict(used)


def plan_windows(counts: dict[int, int], window: int, max_slack: int) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths and how often each is used. Lengths for which
    no combination comes within ``max_slack`` of the window are left over."""
    counts, lengths, plan = dict(counts), sorted(counts), []
    for longest in reversed(lengths):
        while counts[longest]:
            counts[longest] -= 1
            used = Counter(closest_fill(lengths, counts, window - longest))
            counts[longest] += 1
            used[longest] += 1
            if window - sum(n * c for n, c in used.items()) > max_slack:
                break
            times = min(counts[n] // c for n, c in used.items())
            plan.append((dict(used), times))
            for n, c in used.items():
                counts[n] -= c * times
    return plan


class Packer:
    """Places pieces of documents in numbered sequences."""

    def __init__(self, window: int, max_slack: int, first_sequence: int = 0):
        self.window, self.max_slack = window, max_slack
        self.sequence = first_sequence
        self.lengths: dict[int, int] = {}
        self.open: list[Piece] = []

    def _close(self, pieces: Iterable[Piece], length: int) -> Iterator[Placed]:
        offset = 0
        for document, start, size in pieces:
            yield document, start, size, self.sequence, offset
            offset += size
        self.lengths[self.sequence] = length
        self.sequence += 1

    def add(self, documents: dict[int, int]) -> Iterator[Placed]:
        """Pack documents given by number and length; some tokens may stay open."""
        by_length: dict[int, list[Piece]] = defaultdict(list)
        for document, length in documents.items():
            whole = length - length % self.window
            for start in range(0, whole, self.window):
                yield from self._close([(document, start, self.window)], self.window)
            if length > whole:
                by_length[length - whole].append((document, whole, length - whole))
        for used, times in plan_windows({n: len(p) for n, p in by_length.items()}, self.window, self.max_slack):
            for _ in range(times):
                yield from self._close([by_length[n].pop() for n, c in used.items() for _ in range(c)], self.window)
        filled = sum(size for _, _, size in self.open)
        for piece in (p for pieces in by_length.values() for p in pieces):
            document, start, size = piece
            while filled + size >= self.window:
                head = self.window - filled
                yield from self._close([*self.open, (document, start, head)], self.window)
                self.open, filled, start, size = [], 0, start + head, size - head
            if size:
                self.open.append((document, start, size))
                filled += size

    def finish(self) -> Iterator[Placed]:
        """Cut the open window into sequences of power-of-two lengths."""
        left, pieces = sum(size for _, _, size in self.open), self.open[::-1]
        self.open = []
        while left:
            length = 1 << (left.bit_length() - 1)
            chosen, space = [], length
            while space:
                document, start, size = pieces.pop()
                taken = min(size, space)
                chosen.append((document, start, taken))
                if taken < size:
                    pieces.append((document, start + taken, size - taken))
                space -= taken
            yield from self._close(chosen, length)
            left -= length


class WordIds(dict):
    """Token ids (little-endian 32-bit) of blank-separated words.

    The tokenizer drops white space and never joins text across it, nor a
    letter with punctuation after it. So the ids of a text are those of its
    words and their closing punctuation, and each is tokenised once.
    """

    def __init__(self):
        super().__init__()
        self.older: dict[bytes, bytes] = {}

    def _unknown(self, words: set[bytes]) -> set[bytes]:
        """Words without ids. Those known from before the last renewal are taken over."""
        missing = words - self.keys()
        recalled = missing & self.older.keys()
        self.update((word, self.older[word]) for word in recalled)
        return missing - recalled

    def learn(self, model, words: set[bytes]) -> None:
        """Tokenise new words. Beyond ``CACHED_WORDS``, words not met again since
        the last renewal are forgotten; frequent ones stay."""
        if len(self) > CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        missing = self._unknown(words)
        closed = [(w, m[1], m[2]) for w in missing if (m := CLOSED_WORD.fullmatch(w))]
        new = missing.difference((w for w, *_ in closed)).union((p for _, *parts in closed for p in parts))
        new = list(self._unknown(new))
        for word, found in zip(new, model.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)):
            self[word] = np.array(found.ids, "<u4").tobytes()
        self.update((word, self[core] + self[end]) for word, core, end in closed)


_WORD_IDS: dict[int, WordIds] = {}


def text_ids(texts: list[bytes], vocabulary: str) -> Iterator[bytes]:
    """Ids of every text, as 32-bit little-endian integers."""
    model = tokenizer(vocabulary)
    ids = _WORD_IDS.setdefault(hash(vocabulary), WordIds())
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) <= BATCH_BYTES):
            size += len(texts[last])
            last += 1
        # Special strings are known by their case; the tokenizer lowers all else itself.
        split = [(text if b"<|" in text else text.lower()).split() for text in texts[first:last]]
        words = set()
        words.update(*split)
        ids.learn(model, words)
        yield from (b"".join(map(ids.__getitem__, text)) for text in split)
        first = last


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    window: int = WINDOW,
    max_slack: int = 8,
) -> DataFrame:
    """One row per piece of a document: the key, its first token, length, ids,
    the document's tokens, and its place (sequence, offset, sequence length).

    Every document ends with ``end_id``; a null or empty text is that id alone.
    Sequences have ``window`` tokens at most: those not filled to a power of
    two are to be padded to ``window``. Repeated rows are packed each on their
    own, null keys are kept, other columns are left out. The tokenizer must
    drop white space (each word is tokenised by itself).
    """
    spark = documents.sparkSession
    vocabulary = broadcast_file(spark, tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()
    schema = f"`{key}` {documents.schema[key].dataType.simpleString()}, {PIECES}"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(window, max_slack, TaskContext.get().partitionId() << 33)
        held: dict[int, tuple[object, bytes]] = {}
        fresh: dict[int, int] = {}
        number = tokens = 0

        def rows(placed: Iterable[Placed]) -> Iterator[pa.RecordBatch]:
            placed = list(placed)
            for i in range(0, len(placed), 2000):
                part = placed[i : i + 2000]
                columns = [pa.array([held[d][0] for d, *_ in part], key_type)]
                columns += [pa.array([p[1] for p in part], pa.int64()), pa.array([p[2] for p in part], pa.int64())]
                columns += [pa.array([held[d][1][4 * s : 4 * (s + n)] for d, s, n, *_ in part], pa.binary())]
                columns += [pa.array([len(held[d][1]) // 4 for d, *_ in part], pa.int64())]
                columns += [pa.array([p[i] for p in part], pa.int64()) for i in (3, 4)]
                columns += [pa.array([packer.lengths[p[3]] for p in part], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names)
            packer.lengths.clear()
            for document in held.keys() - {d for d, *_ in packer.open}:
                del held[document]

        names = [key, *(c.split()[0] for c in PIECES.split(", "))]
        key_type = None
        for batch in batches:
            key_type = batch.schema.field(0).type
            texts = batch.column(1).cast(pa.large_binary()).fill_null(b"").to_pylist()
            for name, ids in zip(batch.column(0).to_pylist(), text_ids(texts, vocabulary.value)):
                held[number] = name, ids + end
                fresh[number] = len(ids) // 4 + 1
                tokens += fresh[number]
                number += 1
                if tokens >= GROUP_TOKENS:
                    yield from rows(packer.add(fresh))
                    fresh, tokens = {}, 0
        if key_type is not None:
            yield from rows([*packer.add(fresh), *packer.finish()])

    return documents.select(key, text).mapInArrow(pack, schema)
