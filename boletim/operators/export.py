"""Exports of reports as CSV or Parquet folders.

Rows are written to a folder beside the target, which takes the target's name
once it is complete: readers see the old export or the new one, never a mix,
and a failed export leaves the old one in place. A call that stops between
moving the old export away and the new one in is completed by the next call that
writes or reads the folder. The old export is kept as ``<folder>.replaced-<id>``,
for its owner to delete. Only folders that hold an
export are replaced; any other folder with content is refused.

CSV files follow RFC 4180: quotes are doubled and a quoted value may hold line
breaks. Read them in Spark with ``escape`` set to ``"`` and ``multiLine`` on.
Null is an empty value, an empty text is ``""``; Spark tells them apart if
``nullValue`` is set to a text that does not occur, as ``read_export`` does.

Row positions (``row_no``) are computed without a single-partition window:
the sorted rows are checkpointed, each partition's row count becomes an
offset, and a row's position is its partition's offset plus its place in
the partition.
"""

from __future__ import annotations

import unicodedata
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.session import broadcast_if_small, checkpoint_dir, fs_exists, fs_list, fs_rename, fs_write_text

# Tells an export from any other folder. Readers skip names with an underscore.
MARKER = "_EXPORT"

# Display headers of the detail report, in column order.
DETAIL_HEADERS = {
    "course_code": "Código",
    "course_name": "Disciplina",
    "p1": "P1",
    "p2": "P2",
    "p3": "P3",
    "p4": "P4",
    "t1": "T1",
    "t2": "T2",
    "t3": "T3",
    "t4": "T4",
    "pass_mark": "Meta",
    "score": "Nota Atual",
    "status": "Status",
}


def ascii_name(header: str) -> str:
    """'Nota Atual' -> 'nota_atual', 'Código' -> 'codigo'."""
    folded = unicodedata.normalize("NFKD", header).encode("ascii", "ignore").decode("ascii")
    return folded.lower().replace(" ", "_")


def _csv_options(io):
    """Header, UTF-8, and text kept exactly: Spark trims blanks around values
    and escapes quotes with a backslash unless told not to."""
    return io.options(header=True, encoding="UTF-8", escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def complete_swap(spark: SparkSession, folder: str) -> None:
    """Put a complete new export in place if a stopped call left the folder missing."""
    folder = folder.rstrip("/")
    if fs_exists(spark, folder):
        return
    parent, _, name = folder.rpartition("/")
    beside = fs_list(spark, parent)
    moved = [entry.rpartition("-")[2] for entry in beside if entry.startswith(f"{name}.replaced-")]
    for swap in moved:
        if f"{name}.new-{swap}" in beside:
            fs_rename(spark, f"{folder}.new-{swap}", folder)
            return


def _replace_export(rows: DataFrame, folder: str, fmt: str) -> None:
    spark, folder, name = rows.sparkSession, folder.rstrip("/"), uuid.uuid4().hex[:12]
    complete_swap(spark, folder)
    if fmt not in ("csv", "parquet"):
        raise ValueError(f"unknown export format {fmt!r}")
    if fs_list(spark, folder) and not fs_exists(spark, f"{folder}/{MARKER}"):
        raise FileExistsError(f"{folder} holds something other than an export")
    fresh = f"{folder}.new-{name}"
    _csv_options(rows.write).csv(fresh) if fmt == "csv" else rows.write.parquet(fresh)
    fs_write_text(spark, f"{fresh}/{MARKER}", fmt)
    if fs_exists(spark, folder):
        fs_rename(spark, folder, f"{folder}.replaced-{name}")
    fs_rename(spark, fresh, folder)


def with_positions(sorted_rows: DataFrame) -> DataFrame:
    """Adds ``row_no`` (1-based) to rows already sorted across partitions."""
    checkpoint_dir(sorted_rows.sparkSession)
    fixed = sorted_rows.checkpoint()
    tagged = fixed.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    # One count per partition: the running offsets are computed on the driver.
    sizes = sorted((r["_pid"], r["_n"]) for r in tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect())
    running, offsets_rows = 0, []
    for pid, n in sizes:
        offsets_rows.append((pid, running))
        running += n
    offsets = fixed.sparkSession.createDataFrame(offsets_rows, "_pid int, _offset bigint")
    pos = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return tagged.join(broadcast_if_small(offsets), "_pid").withColumn("row_no", (F.col("_offset") + pos + 1).cast("bigint")).drop(
        "_pid", "_mid", "_offset"
    )


def export_report(report: DataFrame, folder: str, fmt: str = "csv", keys=None) -> DataFrame:
    """Write ``report`` sorted by ``keys`` in place of the folder's last export
    and return the rows written with their 1-based ``row_no``."""
    keys = list(keys or report.columns)
    _replace_export(report.orderBy(*keys), folder, fmt)
    written = read_export(report.sparkSession, folder, fmt, schema=report.schema)
    return with_positions(written.orderBy(*keys)).select("row_no", *report.columns)


def read_export(spark: SparkSession, folder: str, fmt: str = "csv", schema=None) -> DataFrame:
    complete_swap(spark, folder)
    if fmt == "parquet":
        return spark.read.parquet(folder)
    reader = _csv_options(spark.read).options(multiLine=True, nullValue="\0")
    return reader.schema(schema).csv(folder) if schema is not None else reader.csv(folder)


def detail_for_export(detail: DataFrame) -> DataFrame:
    """Detail report under its display headers (student_id first)."""
    return detail.select("student_id", *[F.col(c).alias(h) for c, h in DETAIL_HEADERS.items()])


def detail_report_export(detail: DataFrame, folder: str) -> DataFrame:
    """Write the detail report as CSV with display headers sorted by student,
    code and name; return the rows written under ASCII column names."""
    shown = detail_for_export(detail)
    keys = ["student_id", DETAIL_HEADERS["course_code"], DETAIL_HEADERS["course_name"]]
    _replace_export(shown.orderBy(*keys), folder, "csv")
    back = read_export(detail.sparkSession, folder, "csv", schema=shown.schema)
    return back.select(*[F.col(f"`{c}`").alias(ascii_name(c)) for c in back.columns])


def profile_column_widths(detail: DataFrame) -> DataFrame:
    """Per display column of the detail export: the longest rendered value
    (header included; NULL and zero count as empty) and the display width
    max(max_len + 3, 10)."""
    shown = detail_for_export(detail).drop("student_id")
    lengths = []
    for c in shown.columns:
        col = F.col(f"`{c}`")
        dtype = shown.schema[c].dataType.typeName()
        empty = col.isNull() | (col == F.lit(0)) if dtype in ("decimal", "double", "integer", "long") else col.isNull()
        lengths.append(F.max(F.when(empty, F.lit(0)).otherwise(F.length(col.cast("string")))).alias(c))
    row = shown.agg(*lengths)
    stacked = row.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(f"`{c}`"), F.lit(0)).alias("v")) for c in shown.columns])).alias("s")
    )
    max_len = F.greatest(F.col("s.v"), F.length(F.col("s.column_name")))
    return stacked.select(
        F.col("s.column_name").alias("column_name"),
        max_len.cast("int").alias("max_len"),
        F.greatest(max_len + 3, F.lit(10)).cast("int").alias("width"),
    )
