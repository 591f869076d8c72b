"""How rows reach Python: in batches of bounded size and in whole groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batches(spark: SparkSession, size: str = "8m") -> None:
    """Let all later jobs of the session exchange about ``size`` at a time with
    Python. This bounds memory however long the rows are and changes no result."""
    spark.conf.set(BATCH_BYTES, size)


@contextmanager
def batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs started inside exchange at most ``rows`` rows at a time with Python.
    Spark counts rows, not bytes, so rows that hold whole texts need fewer."""
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, min(rows, int(before)) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


def whole_groups(records: Iterable[pa.RecordBatch], keys: list[str], rows: int = 1, size: float = inf) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """(table, bounds): at least ``rows`` rows or ``size`` bytes at a time, if there
    are so many, never cutting a group of rows with equal ``keys``. Rows must come sorted by
    integer keys; group ``i`` lies between ``bounds[i]`` and ``bounds[i + 1]``.
    """
    held: list[pa.RecordBatch] = []
    for record in records:
        if not len(record):
            continue
        held.append(record)
        if sum(map(len, held)) < rows and sum(r.nbytes for r in held) < size:
            continue
        table = pa.Table.from_batches(held)
        starts = _starts(table, keys)
        if starts[-1]:
            yield table.slice(0, starts[-1]), starts
            held = table.slice(starts[-1]).to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, np.append(_starts(table, keys), len(table))


def _starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.ones(len(table), bool)
    new[1:] = False
    for key in keys:
        values = table.column(key).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)
