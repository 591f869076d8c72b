"""Weight and override files, as tables of lines or as CSV files.

Both inputs are CSV files with a header. In the gradebook tables they arrive
already split into one row per data line (``weight_lines``, ``override_lines``)
with the file's load and line number; the CSV readers below produce the same
layout from files, binding columns by header name, never by position, and
keeping every cell as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boletim.functions.convert import dot_decimal, dot_decimal_failed, integral_id, integral_id_failed
from boletim.schema import GRADE, OVERRIDE_FIELDS, WEIGHT, WEIGHT_COLUMNS, WEIGHT_FIELDS


def scan_weights(weight_lines: DataFrame) -> DataFrame:
    """load_id, line_no, course_code and w_p1..w_t4 as stored text."""
    return weight_lines.select(
        "load_id",
        "line_no",
        F.col("cod_disc").alias("course_code"),
        *[F.col(src).alias(dst) for src, dst in zip(WEIGHT_FIELDS[1:], WEIGHT_COLUMNS)],
    )


def scan_overrides(override_lines: DataFrame) -> DataFrame:
    """student_id, load_id, line_no and the eight cells as stored text."""
    return override_lines.select("student_id", "load_id", "line_no", *OVERRIDE_FIELDS)


def convert_weight_lines(scanned: DataFrame) -> DataFrame:
    """Typed weights plus ``failed_columns`` (cells that are not dot decimals)."""
    typed = {c: dot_decimal(F.col(c), WEIGHT) for c in WEIGHT_COLUMNS}
    failed = F.array_compact(F.array(*[F.when(dot_decimal_failed(F.col(c), WEIGHT), F.lit(c)) for c in WEIGHT_COLUMNS]))
    return scanned.withColumn("failed_columns", failed).withColumns(typed)


def convert_override_lines(scanned: DataFrame) -> DataFrame:
    """Assessment columns of each override line plus ``failed_columns``."""
    failed = F.array_sort(
        F.array_compact(
            F.array(
                F.when(integral_id_failed(F.col("id_turma_disc")), F.lit("id_turma_disc")),
                F.when(integral_id_failed(F.col("cod_prova")), F.lit("cod_prova")),
                F.when(dot_decimal_failed(F.col("valor_maximo"), GRADE), F.lit("valor_maximo")),
                F.when(dot_decimal_failed(F.col("nota_obtida"), GRADE), F.lit("nota_obtida")),
            )
        )
    )
    return scanned.select(
        "student_id",
        "load_id",
        "line_no",
        integral_id(F.col("id_turma_disc")).alias("offering_id"),
        integral_id(F.col("cod_prova")).alias("assessment_id"),
        F.col("disciplina").alias("course_name"),
        F.col("prova").alias("slot"),
        F.col("etapa").alias("stage"),
        dot_decimal(F.col("valor_maximo"), GRADE).alias("max_grade"),
        dot_decimal(F.col("nota_obtida"), GRADE).alias("grade"),
        F.col("data_prova").alias("assessed_on"),
        failed.alias("failed_columns"),
    )


def _read_csv_lines(spark: SparkSession, path: str, columns) -> DataFrame:
    """CSV files with a header, every cell as text, blank cells NULL, with the
    data line number of each row inside its file (1-based)."""
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("encoding", "UTF-8")
        .option("nullValue", "")
        .csv(path)
    )
    missing = [c for c in columns if c not in raw.columns]
    cells = [F.col(c) if c not in missing else F.lit(None).cast("string").alias(c) for c in columns]
    with_pos = raw.select(
        *cells,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    w = Window.partitionBy("_file").orderBy("_block", "_seq")
    return with_pos.withColumn("line_no", F.row_number().over(w).cast("int"))


def read_weights_csv(spark: SparkSession, path: str, load_id: int) -> DataFrame:
    """A weights CSV file as ``weight_lines`` rows of one load."""
    df = _read_csv_lines(spark, path, WEIGHT_FIELDS)
    return df.select(F.lit(load_id).cast("bigint").alias("load_id"), "line_no", *WEIGHT_FIELDS)


def read_overrides_csv(spark: SparkSession, path: str, load_id: int) -> DataFrame:
    """Override CSV files under ``student_id=<n>/`` folders as ``override_lines``."""
    df = _read_csv_lines(spark, path, OVERRIDE_FIELDS)
    student = F.regexp_extract("_file", r"student_id=([0-9]+)", 1)
    return df.select(
        F.when(student != "", student.cast("bigint")).alias("student_id"),
        F.lit(load_id).cast("bigint").alias("load_id"),
        "line_no",
        *OVERRIDE_FIELDS,
    )
