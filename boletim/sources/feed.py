"""Feed documents: parsing, unnesting, type conversion and rejects.

A feed document is one JSON object whose ``data`` array lists the student's
items. Parsing happens on the executors with Spark's JSON functions:

* ``parse_documents`` adds ``valid`` (the body is well-formed JSON) and the
  parsed ``items`` array. Every leaf is read as text, so ``"2"`` and ``2``
  both survive and nothing is lost to type guessing.
* ``scan_feed`` unnests valid documents into one row per array element,
  keeping the element's position.
* ``reject_bad_rows`` names, per item, the fields whose non-blank text does not
  convert; invalid bodies appear once with position -1 and ``['body']``.
* ``conform_schema``, ``project_offerings`` and ``project_assessments`` give
  the typed rows the loaders merge.

A multi-line JSON *file* cannot be split, so feeds read from files scale by
their number; ``read_feed_files`` reads a folder of ``student_id=<n>/``
subfolders into the same document layout as the ``feed_documents`` table.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boletim.functions.convert import dot_decimal, dot_decimal_failed, integral_id, integral_id_failed
from boletim.schema import FEED_FIELDS, GRADE

ITEM_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in FEED_FIELDS])
DOCUMENT_SCHEMA = T.StructType([T.StructField("data", T.ArrayType(ITEM_SCHEMA))])
# Bodies are read inside a list, since the JSON readers stop at the end of the first
# value: text after it breaks the list or adds a value to it.
WRAPPED_SCHEMA = T.StructType(
    [T.StructField("body", T.ArrayType(DOCUMENT_SCHEMA)), T.StructField("_corrupt", T.StringType())]
)

# A number that is the value of a feed field, or any string. Replaced by
# NUMBERS_AS_TEXT, the number gets quotes and the string stays as it is, so that the
# JSON reader can't print the number anew. Malformed numbers don't match and stay
# malformed.
NUMBER_OR_STRING = (
    rf'("(?:{"|".join(FEED_FIELDS)})"\s*+:\s*+)(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=[\s,}}])'
    r'|"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
)
NUMBERS_AS_TEXT = '$1"$2$3"'

# A number that the JSON reader might print anew. Whole numbers and short fractions
# without needless zeros keep their text anyway, so most bodies need no replacing.
USUAL_NUMBER = r"(?:0|-?[1-9][0-9]{0,17}+|-?(?:[1-9][0-9]{0,5}+|0(?!\.000))\.(?:0|[0-9]{0,3}[1-9]))"
UNUSUAL_NUMBER = rf'"\s*+:\s*+(?!{USUAL_NUMBER}[\s,}}])[-0-9]'

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

ITEM_COLUMNS = tuple(f.lower() for f in FEED_FIELDS)
DOC_COLUMNS = ("doc_id", "student_id", "load_id", "received_at")

# Fields that must convert, with their kind: identifiers are integral numbers,
# grades are dot decimals.
CHECKED_FIELDS = (("idturmadisc", "id"), ("codprova", "id"), ("valor", "grade"), ("nota", "grade"))


def parse_documents(documents: DataFrame) -> DataFrame:
    """Adds ``valid`` (the body is one well-formed JSON value) and ``items`` (NULL unless
    the body has a data array; an element that is not an object is an item
    of NULLs). Fields hold their text, numbers as the body writes them (10.00,
    1e2). Other top-level keys and extra item keys are ignored.

    Every body is parsed once, by ``from_json``. Only a body that parser flags
    as corrupt is checked again by the strict parser (``try_parse_json``),
    which tells well-formed JSON of another shape (valid, no items) from
    broken text (invalid) without a second full parse of every document."""
    body = F.when(F.col("body").rlike(UNUSUAL_NUMBER), F.regexp_replace("body", NUMBER_OR_STRING, NUMBERS_AS_TEXT)).otherwise(F.col("body"))
    wrapped = F.concat(F.lit('{"body":['), body, F.lit("]}"))
    parsed = documents.withColumn(
        "_p", F.from_json(wrapped, WRAPPED_SCHEMA, STRICT_JSON | {"columnNameOfCorruptRecord": "_corrupt"})
    )
    clean = F.col("_p").isNotNull() & F.col("_p._corrupt").isNull() & (F.size("_p.body") == 1)
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    single = F.try_variant_get(listed, "$[0]", "variant").isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    # A text that closes the list and opens another key is not one value. Only texts
    # with a key after a list can do so.
    keys = F.coalesce(F.size(F.json_object_keys(wrapped)), F.lit(0))
    alone = ~F.col("body").rlike(r'\]\s*,\s*"') | (keys == 1)
    valid = F.when(clean, alone).otherwise(single & alone)
    # One element that is not an object must not cost the others: read them singly.
    elements = F.from_json(body, "data array<string>", STRICT_JSON)["data"]
    singly = F.transform(elements, lambda e: F.from_json(e, ITEM_SCHEMA, STRICT_JSON))
    items = F.when(clean & alone, F.col("_p.body")[0]["data"]).when(valid, singly)
    return parsed.withColumn("valid", valid).withColumn("items", items).drop("_p")


def invalid_documents(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("valid"))


def scan_feed(parsed: DataFrame) -> DataFrame:
    """One row per element of each valid document's data array: document
    columns, ``item_pos`` (0-based) and the eleven fields as text, lower-cased
    names. Numbers keep their JSON text; absent or null keys give NULL."""
    doc_cols = [c for c in DOC_COLUMNS if c in parsed.columns]
    # ``items`` is NULL for invalid bodies, so they give no rows. The outer
    # form keeps the optimizer from inferring a filter on ``items`` and
    # pushing it (and the JSON parse inside it) below the repartition.
    exploded = parsed.select(*doc_cols, F.posexplode_outer("items").alias("item_pos", "item")).where(
        F.col("item_pos").isNotNull()
    )
    return exploded.select(
        *doc_cols,
        F.col("item_pos").cast("int").alias("item_pos"),
        *[F.col("item")[f].alias(f.lower()) for f in FEED_FIELDS],
    )


def failed_columns_expr(cell=F.col) -> F.Column:
    """Sorted names of the checked fields whose non-blank text fails to convert;
    ``cell`` gives the text of a field by its lower-case name. The names are only
    gathered for items with a failure."""
    failed = {
        name: integral_id_failed(cell(name)) if kind == "id" else dot_decimal_failed(cell(name), GRADE)
        for name, kind in CHECKED_FIELDS
    }
    names = F.array_compact(F.array(*[F.when(failed[name], F.lit(name)) for name in sorted(failed)]))
    return F.when(reduce(or_, failed.values()), names).otherwise(F.array().cast("array<string>"))


def with_failed_columns(items: DataFrame) -> DataFrame:
    return items.withColumn("failed_columns", failed_columns_expr())


def reject_bad_rows(parsed: DataFrame) -> DataFrame:
    """One row per item with ``failed_columns`` (empty when the item is good),
    plus one row per invalid body with item_pos -1 and ``['body']``."""
    rows = parsed.select("doc_id", "valid", F.posexplode_outer("items").alias("item_pos", "item"))
    is_item = F.col("item_pos").isNotNull()
    failed = failed_columns_expr(lambda name: F.col("item")[name.upper()])
    return rows.where(is_item | ~F.col("valid")).select(
        "doc_id",
        F.coalesce("item_pos", F.lit(-1)).alias("item_pos"),
        F.when(is_item, failed).otherwise(F.array(F.lit("body"))).alias("failed_columns"),
    )


def conform_schema(items: DataFrame) -> DataFrame:
    """Typed assessment columns of each item; a value that does not convert is
    NULL and no row is dropped."""
    return items.select(
        "doc_id",
        "item_pos",
        integral_id(F.col("idturmadisc")).alias("offering_id"),
        integral_id(F.col("codprova")).alias("assessment_id"),
        F.col("disciplina").alias("course_name"),
        F.col("prova").alias("slot"),
        F.col("etapa").alias("stage"),
        dot_decimal(F.col("valor"), GRADE).alias("max_grade"),
        dot_decimal(F.col("nota"), GRADE).alias("grade"),
        F.col("dtprova").alias("assessed_on"),
    )


def project_offerings(items: DataFrame, keep=("doc_id", "item_pos")) -> DataFrame:
    """The five course fields of each item as an offering row."""
    extra = [c for c in keep if c in items.columns]
    return items.select(
        *extra,
        "student_id",
        integral_id(F.col("idturmadisc")).alias("offering_id"),
        F.col("coddisc").alias("course_code"),
        F.col("disciplina").alias("course_name"),
        F.col("codturma").alias("section_code"),
        F.col("situacao").alias("enrollment_status"),
    )


def project_assessments(items: DataFrame, keep=("doc_id", "item_pos")) -> DataFrame:
    """The eight grade fields of each item as an assessment row."""
    extra = [c for c in keep if c in items.columns]
    return items.select(
        *extra,
        "student_id",
        integral_id(F.col("idturmadisc")).alias("offering_id"),
        integral_id(F.col("codprova")).alias("assessment_id"),
        F.col("disciplina").alias("course_name"),
        F.col("prova").alias("slot"),
        F.col("etapa").alias("stage"),
        dot_decimal(F.col("valor"), GRADE).alias("max_grade"),
        dot_decimal(F.col("nota"), GRADE).alias("grade"),
        F.col("dtprova").alias("assessed_on"),
    )


def read_feed_files(spark: SparkSession, folder: str, load_id: int | None = None) -> DataFrame:
    """Feed JSON files under ``student_id=<n>/`` subfolders as documents.

    Each file is one document; ``doc_id`` is derived from the file path so it
    is stable across reruns, and ``received_at`` is the file's modification
    time."""
    raw = (
        spark.read.option("wholetext", True)
        .option("recursiveFileLookup", False)
        .text(folder)
        .select(
            F.col("value").alias("body"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").alias("received_at"),
        )
    )
    student = F.regexp_extract("path", r"student_id=([0-9]+)", 1)
    return raw.select(
        F.xxhash64("path").alias("doc_id"),
        F.when(student != "", student.cast("bigint")).alias("student_id"),
        F.lit(load_id).cast("bigint").alias("load_id"),
        "received_at",
        "body",
    )
