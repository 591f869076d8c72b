"""Session helpers: where jobs write, and size-checked broadcasts.

Jobs that persist state (snapshot stores, exports, cut lineage) write under the
shared folder the cluster names in ``spark.checkpoint.dir``. Only a local-mode
session without that setting gets a private temporary folder, so tests and
notebooks work out of the box while cluster jobs never fall back to a
machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows we broadcast for a lookup table such as the weights
# catalog; beyond it the join falls back to a shuffle join.
BROADCAST_ROW_LIMIT = 200_000

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="boletim-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint folder, unique to this call."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_dir(spark: SparkSession, purpose: str) -> Iterator[str]:
    """As ``new_work_dir``, for tables that nothing reads after the block: the
    folder is removed at its end."""
    folder = new_work_dir(spark, purpose)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    try:
        yield folder
    finally:
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably has at most ``max_rows``
    rows (checked with a bounded count); otherwise leave the join to Spark."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def fs_write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file (markers, pointers); fails if it exists."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def fs_read_text(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def fs_list(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if absent)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def fs_rename(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or folder; fails if the file system refuses."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(p, jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"cannot rename {path} to {target}")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin repartition an input that arrives in fewer partitions than
    the cluster has cores (for example one large Parquet row group), so that
    CPU-heavy steps such as JSON parsing use every core. Inputs that already
    have enough splits are left alone: no extra shuffle at scale."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the checkpoint folder and continue from the
    written copy, so plans that use it in several branches compute it once and
    a lost executor recomputes from the copy, not from the raw input."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Jobs planned inside delete their shuffle files when they end, not when the
    driver next collects garbage. For plans of many steps that each write their
    result: the disks then hold the shuffles of one step, not of all."""
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
