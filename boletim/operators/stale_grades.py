"""Stored grades that a student's feed no longer lists.

Loads only add and replace. A grade that the portal withdraws, or moves to
another section or slot, stays stored and goes on counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.functions.convert import integral_id
from boletim.operators.course_stats import IN_PROGRESS

KEY = ["student_id", "offering_id", "slot"]


def stale_grade_audit(items: DataFrame, offerings: DataFrame, assessments: DataFrame) -> DataFrame:
    """Grades in running sections that the latest list of their student lacks.

    ``items`` are all scanned feed items; a student's latest list is that of the
    last document with any item, by load, arrival and document. An item counts as
    listed even if its grade does not convert. ``section_listed``: the latest list
    has the section under some slot; ``last_listed_load``: the last load whose
    documents listed the grade, if any did.

    Lists are compared by their last document only, so a feed that is sent again
    and again shrinks to one row per grade before it is shuffled.
    """
    listed = items.select(
        "student_id",
        integral_id(F.col("idturmadisc")).alias("offering_id"),
        F.col("prova").alias("slot"),
        "load_id",
        F.struct("load_id", "received_at", "doc_id").alias("list"),
    )
    grades = listed.groupBy(*KEY).agg(F.max("list").alias("list"), F.max("load_id").alias("last_listed_load"))
    sections = grades.groupBy("student_id", "offering_id").agg(F.max("list").alias("section_list"))
    latest = sections.groupBy("student_id").agg(F.max("section_list").alias("latest"))
    running = offerings.where(F.col("enrollment_status") == IN_PROGRESS).select("student_id", "offering_id").distinct()
    stored = assessments.where(F.col("slot").isNotNull()).groupBy(*KEY).agg(F.max("grade").alias("grade"))
    found = stored.join(running, ["student_id", "offering_id"]).join(latest, "student_id")
    found = found.join(sections, ["student_id", "offering_id"], "left").join(grades, KEY, "left")
    return found.where(F.col("list").isNull() | (F.col("list") < F.col("latest"))).select(
        *KEY, "grade", F.coalesce(F.col("section_list") == F.col("latest"), F.lit(False)).alias("section_listed"), "last_listed_load"
    )
