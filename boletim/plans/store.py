"""A gradebook store of Parquet snapshots, one after each load.

Plain Parquet has no upsert, and overwriting a table while reading it fails,
so the store never rewrites or deletes anything:

    <root>/BASE                                 tables folder and load of the base state
    <root>/runs/<run>/<table>/load_id=<L>/      changes and rejects written by one ingest run
    <root>/runs/<run>/_start/<table>/           offerings and assessments before the run
    <root>/snapshots/<L>-<run>/<table>/         the rows that load L added to them
    <root>/commits/load-<L>                     marker naming the run that finished load L

A load is finished before the next one begins: its snapshot is written, then its
marker. A run that stops leaves files no marker names; readers ignore them, and the
next run goes on after the last finished load. The few versions of the weights table
stay with the changes of their runs.

Snapshots share the rows that did not change. Each row carries ``replaced_in``, the load
of the run that writes its key again, found for all loads at once. The state after a
load is what the run found and added up to then, without the rows replaced by then. So
a run writes the stored tables once and then only what its loads change, however many
loads it has. This layout assumes one writer at a time.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, takewhile
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boletim.operators.merge import load_position, with_lives, with_stored_lives
from boletim.schema import ASSESSMENTS, OFFERINGS, WEIGHTS
from boletim.session import fs_exists, fs_list, fs_read_text, fs_write_text
from boletim.sources.tables import read_table

KEYS = {
    "offerings": ("student_id", "offering_id"),
    "assessments": ("student_id", "offering_id", "slot"),
}
SCHEMAS = {"offerings": OFFERINGS, "assessments": ASSESSMENTS, "weights": WEIGHTS}


def new_run_id() -> str:
    return uuid.uuid4().hex[:16]


def _replaced_in(loads: list[int], place: Column) -> Column:
    """The load at ``place`` of ``loads``, from 1; NULL for a row that stays."""
    return F.get(F.lit(loads).cast("array<bigint>"), place - 1)


@dataclass
class SnapshotStore:
    spark: SparkSession
    root: str

    # -- layout -----------------------------------------------------------
    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def initialise(self, base_tables_dir: str, base_load: int) -> "SnapshotStore":
        """Record the stored tables a new store starts from (not copied)."""
        if not fs_exists(self.spark, self.path("BASE")):
            fs_write_text(self.spark, self.path("BASE"), f"{base_tables_dir}\n{base_load}")
        return self

    def base(self) -> tuple[str, int]:
        folder, load = fs_read_text(self.spark, self.path("BASE")).splitlines()[:2]
        return folder, int(load)

    # -- writes -----------------------------------------------------------
    def write_changes(self, run: str, table: str, changes: DataFrame) -> None:
        """Write one table's changes of a run, partitioned by load. The
        rebalance hint lets adaptive execution size the files of each load
        (splitting large loads, merging small ones) instead of writing one file
        per task and load."""
        changes.hint("rebalance", "load_id").write.mode("errorifexists").partitionBy("load_id").parquet(
            self.path("runs", run, table)
        )

    def write_table_changes(self, run: str, table: str, changes: DataFrame, loads: list[int]) -> None:
        """As ``write_changes`` for the rows that ``loads`` put into a stored table."""
        lasting = with_lives(changes, KEYS[table], loads)
        ends = _replaced_in(loads, load_position(loads) + F.col("lives"))
        self.write_changes(run, table, lasting.withColumn("replaced_in", ends).drop("lives"))

    def begin_run(self, run: str, loads: list[int]) -> None:
        """Copy the last finished state, noting which of ``loads`` replaces each row."""
        for table, key in KEYS.items():
            changes = self._read_rows(table, "load_id bigint", self.path("runs", run, table))
            stored = with_stored_lives(self.read(table), changes, key, loads)
            stored.withColumn("replaced_in", _replaced_in(loads, F.col("lives"))).drop("lives").write.mode(
                "errorifexists"
            ).parquet(self.path("runs", run, "_start", table))

    def _read_rows(self, table: str, more: str, *paths: str) -> DataFrame:
        return self.spark.read.schema(StructType([*SCHEMAS[table], *StructType.fromDDL(more)])).parquet(*paths)

    def finish_load(self, run: str, load: int) -> None:
        """Write the snapshot after ``load``, the next of ``run``, its tables side by
        side, then its marker."""

        def write(table: str) -> None:
            changes = self.path("runs", run, table, f"load_id={load}")
            if fs_exists(self.spark, changes):
                rows = self._read_rows(table, "replaced_in bigint", changes)
                rows.write.mode("errorifexists").parquet(self._snapshot(load, run, table))

        with ThreadPoolExecutor(len(KEYS)) as pool:
            list(pool.map(write, KEYS))
        fs_write_text(self.spark, self._marker(load), run)

    def _marker(self, load: int) -> str:
        return self.path("commits", f"load-{load:06d}")

    def _snapshot(self, load: int, run: str, table: str) -> str:
        return self.path("snapshots", f"{load:06d}-{run}", table)

    # -- reads ------------------------------------------------------------
    def finished_loads(self, upto: int | None = None) -> list[int]:
        """Finished loads in order, up to ``upto``."""
        loads = [int(name[5:]) for name in fs_list(self.spark, self.path("commits")) if name.startswith("load-")]
        return sorted(load for load in loads if upto is None or load <= upto)

    def last_finished(self) -> int:
        return max([self.base()[1], *self.finished_loads()])

    def _run_of(self, load: int) -> str:
        return fs_read_text(self.spark, self._marker(load)).strip()

    def read(self, table: str, upto: int | None = None) -> DataFrame:
        """State of ``table`` after load ``upto`` (default: the last finished)."""
        loads, folder = self.finished_loads(upto), self.base()[0]
        if table == "weights":
            base, versions = read_table(self.spark, folder, table), self.changes(table, upto)
            return base if versions is None else weights_in_force(base, versions)
        if not loads:
            return read_table(self.spark, folder, table)
        last, run = loads[-1], self._run_of(loads[-1])
        added = [self._snapshot(load, run, table) for load in takewhile(lambda load: self._run_of(load) == run, reversed(loads))]
        start = self.path("runs", run, "_start", table)
        if fs_exists(self.spark, start):
            parts = [start, *(part for part in added if fs_exists(self.spark, part))]
        else:  # stores written before snapshots shared rows hold each of them whole
            parts = added[:1]
        rows = self._read_rows(table, "replaced_in bigint", *parts)
        return rows.where(F.col("replaced_in").isNull() | (F.col("replaced_in") > last)).select(*SCHEMAS[table].fieldNames())

    def changes(self, table: str, upto: int | None = None) -> DataFrame | None:
        """The changes or rejects of ``table`` in all finished loads up to ``upto``."""
        loads = sorted((self._run_of(load), load) for load in self.finished_loads(upto))
        parts = []
        for run, group in groupby(loads, itemgetter(0)):
            if fs_exists(self.spark, self.path("runs", run, table)):
                held = F.col("load_id").isin([load for _, load in group])
                parts.append(self.spark.read.parquet(self.path("runs", run, table)).where(held))
        return reduce(DataFrame.unionByName, parts) if parts else None


def weights_in_force(base: DataFrame, versions: DataFrame) -> DataFrame:
    """The newest weights version replaces the table whole; with no version
    the base stays. ``versions`` holds accepted lines with their load_id."""
    if versions.isEmpty():
        return base.select(*WEIGHTS.fieldNames())
    # A global aggregate: exactly one row, safe to broadcast.
    newest = versions.agg(F.max("load_id").alias("_v"))
    latest = versions.join(F.broadcast(newest), versions["load_id"] == newest["_v"], "inner")
    if "version_marker" in versions.columns:
        latest = latest.where(~F.col("version_marker"))
    return latest.select(*WEIGHTS.fieldNames())
