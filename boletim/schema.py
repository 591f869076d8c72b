"""Declared schemas of the gradebook tables and of the raw inputs.

Grades are ``DECIMAL(9,4)`` and weights ``DECIMAL(9,6)`` so that scores are
computed exactly; reports cast to double only in their final projection.
"""

from __future__ import annotations

from pyspark.sql import types as T

GRADE = T.DecimalType(9, 4)
WEIGHT = T.DecimalType(9, 6)

# Field names of one feed item, in the order a feed document lists them.
FEED_FIELDS = (
    "IDTURMADISC",
    "CODDISC",
    "DISCIPLINA",
    "CODTURMA",
    "SITUACAO",
    "CODPROVA",
    "PROVA",
    "ETAPA",
    "VALOR",
    "NOTA",
    "DTPROVA",
)

# Header names of a manual override file, in file order.
OVERRIDE_FIELDS = (
    "id_turma_disc",
    "cod_prova",
    "disciplina",
    "prova",
    "etapa",
    "valor_maximo",
    "nota_obtida",
    "data_prova",
)

# Header names of a weights file: the course code and the eight slot weights.
WEIGHT_FIELDS = (
    "cod_disc",
    "peso_p1",
    "peso_p2",
    "peso_p3",
    "peso_p4",
    "peso_t1",
    "peso_t2",
    "peso_t3",
    "peso_t4",
)

WEIGHT_COLUMNS = ("w_p1", "w_p2", "w_p3", "w_p4", "w_t1", "w_t2", "w_t3", "w_t4")

OFFERINGS = T.StructType(
    [
        T.StructField("student_id", T.LongType()),
        T.StructField("offering_id", T.LongType()),
        T.StructField("course_code", T.StringType()),
        T.StructField("course_name", T.StringType()),
        T.StructField("section_code", T.StringType()),
        T.StructField("enrollment_status", T.StringType()),
    ]
)

ASSESSMENTS = T.StructType(
    [
        T.StructField("student_id", T.LongType()),
        T.StructField("offering_id", T.LongType()),
        T.StructField("assessment_id", T.LongType()),
        T.StructField("course_name", T.StringType()),
        T.StructField("slot", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("max_grade", GRADE),
        T.StructField("grade", GRADE),
        T.StructField("assessed_on", T.StringType()),
    ]
)

WEIGHTS = T.StructType(
    [T.StructField("course_code", T.StringType())]
    + [T.StructField(c, WEIGHT) for c in WEIGHT_COLUMNS]
)

GRADE_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("student_id", T.LongType()),
        T.StructField("offering_id", T.LongType()),
        T.StructField("assessment_id", T.LongType()),
        T.StructField("new_grade", GRADE),
        T.StructField("changed_at", T.TimestampType()),
    ]
)

FEED_DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("student_id", T.LongType()),
        T.StructField("load_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

OVERRIDE_LINES = T.StructType(
    [
        T.StructField("student_id", T.LongType()),
        T.StructField("load_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
    ]
    + [T.StructField(c, T.StringType()) for c in OVERRIDE_FIELDS]
)

WEIGHT_LINES = T.StructType(
    [T.StructField("load_id", T.LongType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in WEIGHT_FIELDS]
)

OFFERING_KEY = ("student_id", "offering_id")
ASSESSMENT_KEY = ("student_id", "offering_id", "slot")

TABLE_SCHEMAS = {
    "feed_documents": FEED_DOCUMENTS,
    "override_lines": OVERRIDE_LINES,
    "weight_lines": WEIGHT_LINES,
    "offerings": OFFERINGS,
    "assessments": ASSESSMENTS,
    "weights": WEIGHTS,
    "grade_changes": GRADE_CHANGES,
}
