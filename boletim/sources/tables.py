"""Readers for the gradebook's Parquet tables.

A tables folder holds one Parquet dataset per table (``<name>.parquet``, a file
or a folder of part files). Stored tables are conformed to their declared
schema on read, so that operators can rely on exact types whatever the writer
used (for example weights stored as ``DECIMAL(7,6)`` widen to ``DECIMAL(9,6)``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.schema import TABLE_SCHEMAS
from boletim.session import spread


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema) -> DataFrame:
    """Project ``df`` onto ``schema`` by column name with safe casts; a column
    the input lacks takes NULL."""
    cols = []
    present = set(df.columns)
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    schema = TABLE_SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def require_tables(spark: SparkSession, folder: str, names) -> None:
    """Fail before any work when an input table is missing."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    missing = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        if not path.getFileSystem(conf).exists(path):
            missing.append(name)
    if missing:
        raise FileNotFoundError(f"missing input tables in {folder}: {', '.join(missing)}")


@dataclass
class GradebookTables:
    """Lazy accessors for every table of one gradebook folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def feed_documents(self) -> DataFrame:
        return spread(self.table("feed_documents"))

    @property
    def override_lines(self) -> DataFrame:
        return self.table("override_lines")

    @property
    def weight_lines(self) -> DataFrame:
        return self.table("weight_lines")

    @property
    def offerings(self) -> DataFrame:
        return self.table("offerings")

    @property
    def assessments(self) -> DataFrame:
        return self.table("assessments")

    @property
    def weights(self) -> DataFrame:
        return self.table("weights")

    @property
    def grade_changes(self) -> DataFrame:
        return self.table("grade_changes")
