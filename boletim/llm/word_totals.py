"""Occurrences of every word of a text column, counted per group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.llm.wordcodes import WordBatch, mix, word_batches


def grouped_codes(batch: WordBatch, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, code) of each word; equal words of different groups differ in code."""
    row = np.repeat(np.arange(batch.rows), np.diff(batch.bounds))
    return row, mix(batch.codes ^ groups[batch.first_row + row].view(np.uint64))


def word_totals(texts: DataFrame, blank: np.ndarray) -> DataFrame:
    """(word_group, code, word, n) from ``texts`` (word_group bigint, text string).

    Words are runs of bytes that are not ``blank``, A-Z in lower case. Each task
    adds up its words before they are shuffled. A null text has no words.
    """

    def count(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in records:
            groups = record.column(0).to_numpy()
            for batch in word_batches(record.column(1), lower=True, blank=blank):
                row, codes = grouped_codes(batch, groups)
                found, at, times = np.unique(codes, return_index=True, return_counts=True)
                words = [batch.data[a:b].tobytes().decode() for a, b in zip(batch.starts[at].tolist(), batch.ends[at].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(groups[batch.first_row + row[at]]), pa.array(found.view(np.int64)), pa.array(words, pa.string()), pa.array(times)],
                    ["word_group", "code", "word", "n"],
                )

    parts = texts.mapInArrow(count, "word_group bigint, code bigint, word string, n bigint")
    return parts.groupBy("word_group", "code", "word").agg(F.sum("n").alias("n"))
