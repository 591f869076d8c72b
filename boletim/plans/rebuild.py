"""Rebuild the store from the raw loads alone.

A new store starts from empty tables and replays every raw load; the result
is written as a new complete snapshot, so a store being rebuilt never hides
the one in use until its marker exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.plans import ingest as ingest_plan
from boletim.plans.store import SnapshotStore
from boletim.schema import ASSESSMENTS, OFFERINGS, WEIGHTS
from boletim.sources.tables import GradebookTables, require_tables, table_path

KEYS = {
    "offerings": ("student_id", "offering_id"),
    "assessments": ("student_id", "offering_id", "slot"),
    "weights": ("course_code",),
}


def write_empty_tables(spark: SparkSession, folder: str) -> None:
    for name, schema in (("offerings", OFFERINGS), ("assessments", ASSESSMENTS), ("weights", WEIGHTS)):
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(table_path(folder, name))


def table_counts(store: SnapshotStore) -> DataFrame:
    """n_rows and the number of distinct non-NULL keys of each stored table."""
    parts = []
    for name, key in KEYS.items():
        df = store.read(name)
        complete = F.lit(True)
        for k in key:
            complete = complete & F.col(k).isNotNull()
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_distinct(F.when(complete, F.struct(*key))).alias("n_keys"),
            ).select(F.lit(name).alias("table_name"), "n_rows", "n_keys")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rebuild_counts(spark: SparkSession, tables_dir: str, work_dir: str) -> DataFrame:
    require_tables(spark, tables_dir, ingest_plan.RAW_TABLES)
    empty = f"{work_dir}/empty"
    write_empty_tables(spark, empty)
    t = GradebookTables(spark, tables_dir)
    raw = ingest_plan.raw_loads(t)
    store = SnapshotStore(spark, f"{work_dir}/store").initialise(empty, ingest_plan.first_raw_load(raw) - 1)
    ingest_plan.ingest(store, raw)
    return table_counts(store)
