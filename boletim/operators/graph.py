"""Sections linked by shared students, for exam scheduling.

Two sections are linked when one student is enrolled in both. Pairing every two
sections of a student is not needed for components: each section is linked to
the student's smallest one, which gives one edge per enrollment at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.operators.components import connected_components
from boletim.operators.course_stats import IN_PROGRESS
from boletim.session import cut_lineage


def enrollment_edges(offerings: DataFrame, status: str = IN_PROGRESS) -> DataFrame:
    return (
        offerings.where((F.col("enrollment_status") == F.lit(status)) & F.col("offering_id").isNotNull())
        .select("student_id", "offering_id")
        .distinct()
    )


def co_enrollment_components(offerings: DataFrame) -> DataFrame:
    """Per in-progress section: its component (smallest section id in it), the
    number of sections and the distinct students of the component."""
    enrolled = cut_lineage(enrollment_edges(offerings))
    # Rows without a student show no shared student, so they link nothing.
    firsts = enrolled.groupBy("student_id").agg(F.min("offering_id").alias("first"))
    edges = enrolled.join(firsts, "student_id").select(F.col("offering_id").alias("a"), F.col("first").alias("b")).distinct()
    found = connected_components(edges).withColumnRenamed("node", "offering_id")
    sections = enrolled.select("offering_id").distinct().join(found, "offering_id", "left")
    sections = cut_lineage(sections.withColumn("component_id", F.coalesce("component", "offering_id")).drop("component"))
    sizes = sections.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    named = firsts.join(sections, F.col("first") == F.col("offering_id"))
    people = named.groupBy("component_id").agg(F.count("student_id").alias("n_students"))
    return sections.join(sizes, "component_id").join(people, "component_id", "left").select(
        "offering_id", "component_id", "component_size", F.coalesce("n_students", F.lit(0)).cast("bigint").alias("n_students")
    )
