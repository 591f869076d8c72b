"""Apply raw loads to a snapshot store, load by load.

``ingest`` finds the loads after the store's last finished one. One distributed
pass turns them into per-load changes (``boletim.plans.loads``) and writes these
and the quarantined rejects into a fresh run folder. Each load is then finished
in turn: its snapshot is written, then its marker. Running it again after a stop
goes on after the last finished load, so finished loads are kept and the result
equals an uninterrupted run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.plans import loads as L
from boletim.plans.store import SnapshotStore, new_run_id
from boletim.sources.tables import GradebookTables, require_tables

RAW_TABLES = ("feed_documents", "override_lines", "weight_lines")
STORED_TABLES = ("offerings", "assessments", "weights")


@dataclass
class RawLoads:
    feed_documents: DataFrame
    override_lines: DataFrame | None = None
    weight_lines: DataFrame | None = None

    def restrict(self, after: int, upto: int | None) -> "RawLoads":
        def cut(df):
            if df is None:
                return None
            cond = F.col("load_id") > after
            if upto is not None:
                cond = cond & (F.col("load_id") <= upto)
            return df.where(cond)

        return RawLoads(cut(self.feed_documents), cut(self.override_lines), cut(self.weight_lines))

    def load_ids(self) -> list[int]:
        """Distinct load ids present in any raw input (one small aggregate)."""
        ids = self.feed_documents.select("load_id")
        for df in (self.override_lines, self.weight_lines):
            if df is not None:
                ids = ids.unionByName(df.select("load_id"))
        return sorted(r[0] for r in ids.distinct().collect() if r[0] is not None)


def raw_loads(tables: GradebookTables) -> RawLoads:
    return RawLoads(tables.feed_documents, tables.override_lines, tables.weight_lines)


def first_raw_load(raw: RawLoads) -> int:
    ids = raw.load_ids()
    return ids[0] if ids else 0


def write_run(store: SnapshotStore, raw: RawLoads, run: str) -> list[int]:
    """Write the changes and rejects of every load in ``raw`` into ``run``
    without finishing any; returns the loads written, in order."""
    spark = store.spark
    pending = raw.load_ids()
    if not pending:
        return []
    # Parse and unnest every document once: the scanned items are staged as a
    # table of the run and every later step reads them back. Bodies are kept
    # only for invalid documents, which go to the quarantine whole.
    parsed = L.feed.parse_documents(raw.feed_documents)
    staged = store.path("runs", run, "_scanned")
    L.scan_with_documents(parsed.withColumn("body", F.when(~F.col("valid"), F.col("body"))), keep_body=True).write.mode(
        "errorifexists"
    ).parquet(staged)
    scanned = spark.read.parquet(staged)
    invalid = scanned.where(~F.col("valid")).dropDuplicates(["doc_id"])
    writes = L.load_writes_scanned(scanned.drop("body"), raw.override_lines, invalid)
    store.write_table_changes(run, "offerings", L.load_changes(writes.offerings, L.OFFERING_KEY), pending)
    store.write_table_changes(run, "assessments", L.load_changes(writes.assessments, L.ASSESSMENT_KEY), pending)
    if raw.weight_lines is not None:
        accepted, rejected = L.weight_versions(raw.weight_lines)
        # One marker row per version, so that a version whose lines were all
        # rejected still replaces the table (with no rows).
        markers = raw.weight_lines.select("load_id").distinct().withColumn("version_marker", F.lit(True))
        store.write_changes(
            run,
            "weights",
            accepted.withColumn("version_marker", F.lit(False)).unionByName(markers, allowMissingColumns=True),
        )
        store.write_changes(run, "quarantine_weight_lines", rejected)
    store.write_changes(
        run,
        "quarantine_documents",
        writes.invalid_documents.select("doc_id", "student_id", "load_id", "received_at", "body"),
    )
    store.write_changes(
        run,
        "quarantine_items",
        writes.rejected_items.select("doc_id", "item_pos", "student_id", "load_id", "failed_columns"),
    )
    if writes.rejected_lines is not None:
        store.write_changes(
            run,
            "quarantine_override_lines",
            writes.rejected_lines.select("student_id", "load_id", "line_no", "failed_columns"),
        )
    return pending


def ingest(store: SnapshotStore, raw: RawLoads, upto: int | None = None) -> list[int]:
    """Apply every raw load after the last finished one (up to ``upto``), each
    before the next; returns the loads applied."""
    run = new_run_id()
    loads = write_run(store, raw.restrict(store.last_finished(), upto), run)
    if loads:
        store.begin_run(run, loads)
    for load in loads:
        store.finish_load(run, load)
    return loads


def open_store(spark: SparkSession, root: str, tables_dir: str, base_load: int) -> SnapshotStore:
    require_tables(spark, tables_dir, RAW_TABLES + STORED_TABLES)
    return SnapshotStore(spark, root).initialise(tables_dir, base_load)
