"""What is missing or contradictory in the gradebook: silent feeds, courses
without weights, ungraded students, and records that disagree.

Grades that never arrive and courses that no weights file lists do not fail a
load; they only lower scores. These checks name them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boletim.operators.merge import key_is_complete
from boletim.operators.scoring import score_courses
from boletim.policy import DEFAULT_POLICY, GradingPolicy
from boletim.session import broadcast_if_small

IN_PROGRESS = "Cursando"
PASSED = "Aprovado"
FAILED = "Reprovado"

LOG_KEY = ("student_id", "offering_id", "assessment_id")


def student_feed_coverage(parsed: DataFrame, offerings: DataFrame, first_load: int, last_load: int) -> DataFrame:
    """One row per known student and load from ``first_load`` to ``last_load``,
    also where nothing arrived: documents, valid documents, items, and the last
    load so far in which the student had an item."""
    n_items = F.when(F.col("valid") & F.col("items").isNotNull(), F.size("items")).otherwise(0)
    received = parsed.groupBy("student_id", "load_id").agg(
        F.count(F.lit(1)).alias("n_documents"), F.count_if("valid").alias("n_valid"), F.sum(n_items).alias("n_items")
    )
    students = offerings.select("student_id").unionByName(parsed.select("student_id"))
    loads = F.explode(F.sequence(F.lit(first_load).cast("bigint"), F.lit(last_load).cast("bigint")))
    calendar = students.where(F.col("student_id").isNotNull()).distinct().withColumn("load_id", loads)
    so_far = Window.partitionBy("student_id").orderBy("load_id")
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("n_documents", "n_valid", "n_items")}
    return calendar.join(received, ["student_id", "load_id"], "left").withColumns(counts).select(
        "student_id", "load_id", *counts,
        (F.col("n_valid") > 0).alias("covered"),
        F.max(F.when(F.col("n_items") > 0, F.col("load_id"))).over(so_far).alias("last_items_load"),
    )


def course_weight_coverage(
    offering_intervals: DataFrame, weight_codes: DataFrame, versions: list[int], first_load: int, last_load: int
) -> DataFrame:
    """Per load, the course codes that students take but the weights in force do
    not list. ``offering_intervals`` are offerings with the loads in which they
    hold (``valid_from``, ``valid_to`` exclusive or NULL), ``weight_codes`` the
    (version_load_id, course_code) pairs, ``versions`` the ascending version
    loads, the stored table first. Only uncovered rows are shuffled."""
    start = F.greatest("valid_from", F.lit(first_load))
    end = F.least(F.col("valid_to") - 1, F.lit(last_load))
    held = offering_intervals.where(F.col("course_code").isNotNull() & (start <= end))
    in_force = F.array_max(F.filter(F.lit(versions).cast("array<bigint>"), lambda v: v <= F.col("load_id")))
    per_load = held.select("student_id", "course_code", F.explode(F.sequence(start, end)).alias("load_id")).withColumn(
        "version_load_id", in_force
    )
    missing = per_load.join(broadcast_if_small(weight_codes.distinct()), ["version_load_id", "course_code"], "left_anti")
    return missing.groupBy("load_id", "course_code", "version_load_id").agg(
        F.count_distinct("student_id").alias("n_students"), F.count(F.lit(1)).alias("n_offerings")
    )


def missing_grade_report(offerings: DataFrame, assessments: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Students in progress without a grade for an assessment that classmates of
    the same section already have graded."""
    enrolled = (
        offerings.where(F.col("enrollment_status") == IN_PROGRESS)
        .groupBy("student_id", "offering_id")
        .agg(F.min("course_code").alias("course_code"))
    )
    listed = (
        assessments.where(F.col("slot").isin(list(policy.slots)))
        .groupBy("student_id", "offering_id", "slot")
        .agg(F.max(F.col("grade").isNotNull()).alias("graded"))
        .join(enrolled, ["student_id", "offering_id"])
    )
    sections = listed.groupBy("offering_id", "slot").agg(
        F.count(F.lit(1)).alias("n_listed"), F.count_if("graded").alias("n_graded")
    )
    waiting = listed.where(~F.col("graded")).join(sections.where(F.col("n_graded") > 0), ["offering_id", "slot"])
    return waiting.select(
        "student_id", "offering_id", "slot", "course_code", "n_listed", "n_graded",
        (F.col("n_graded") / F.col("n_listed")).alias("share_graded"),
    )


def change_log_reconciliation(grade_changes: DataFrame, assessments: DataFrame) -> DataFrame:
    """Assessments whose stored grades and last logged grade disagree: logged but
    ``not_stored``, ``erased``, ``not_logged`` or ``different``."""
    key = list(LOG_KEY)
    logged = (
        grade_changes.where(key_is_complete(key) & F.col("new_grade").isNotNull())
        .groupBy(*key)
        .agg(F.max(F.struct("change_id", "new_grade"))["new_grade"].alias("logged_grade"))
    )
    stored = assessments.where(key_is_complete(key)).select(*key, "grade", F.lit(1).alias("stored"))
    both = stored.join(logged, key, "full_outer").groupBy(*key).agg(
        F.max("logged_grade").alias("logged_grade"),
        F.count("stored").alias("n_stored"),
        F.count("grade").alias("n_graded"),
        F.count_if(F.col("grade") == F.col("logged_grade")).alias("n_equal"),
    )
    in_log = F.col("logged_grade").isNotNull()
    issue = (
        F.when(in_log & (F.col("n_stored") == 0), "not_stored")
        .when(in_log & (F.col("n_graded") == 0), "erased")
        .when(~in_log & (F.col("n_graded") > 0), "not_logged")
        .when(in_log & (F.col("n_equal") == 0), "different")
    )
    return both.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(*key, "issue", "logged_grade", "n_stored")


def official_outcome_check(
    offerings: DataFrame, assessments: DataFrame, weights: DataFrame, policy: GradingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Past sections whose official outcome is not the one their weighted score
    gives, which points at wrong weights or grades. Each section is scored from
    its own grades; of several weights rows the smallest score counts."""
    past = offerings.where(F.col("enrollment_status").isin(PASSED, FAILED) & F.col("course_code").isNotNull())
    # Courses are scored per name: named by its section, each section is scored apart.
    apart = past.withColumn("course_name", F.col("offering_id").cast("string"))
    codes = weights.select("course_code", F.lit(True).alias("listed")).distinct()
    scores = (
        score_courses(apart, assessments, weights, policy)
        .groupBy("student_id", "course_code", F.col("course_name").cast("bigint").alias("offering_id"))
        .agg(F.min("score").alias("score"))
        .join(broadcast_if_small(codes), "course_code", "left")
    )
    outcomes = past.select("student_id", "offering_id", "course_code", F.col("enrollment_status").alias("official_status"))
    checked = outcomes.distinct().join(scores, ["student_id", "offering_id", "course_code"])
    agrees = (F.col("official_status") == PASSED) == (F.col("score") >= F.lit(policy.pass_mark))
    return checked.where(~agrees).select(
        "student_id", "offering_id", "course_code", "official_status", F.col("score").cast("double").alias("score"),
        F.coalesce("listed", F.lit(False)).alias("has_weights"),
    )


# Reference SQL (DuckDB) for the checks over stored tables.
MISSING_GRADE_REPORT_SQL = """
WITH enrolled AS (
    SELECT student_id, offering_id, MIN(course_code) AS course_code
    FROM offerings WHERE enrollment_status = 'Cursando' GROUP BY ALL
), listed AS (
    SELECT a.student_id, a.offering_id, a.slot, e.course_code, COUNT(a.grade) > 0 AS graded
    FROM assessments a JOIN enrolled e USING (student_id, offering_id)
    WHERE a.slot IN ('P1', 'P2', 'P3', 'P4', 'SUB1', 'SUB2', 'T1', 'T2', 'T3', 'T4')
    GROUP BY ALL
), counted AS (
    SELECT *, COUNT(*) OVER section AS n_listed, COUNT(*) FILTER (graded) OVER section AS n_graded
    FROM listed WINDOW section AS (PARTITION BY offering_id, slot)
)
SELECT student_id, offering_id, slot, course_code, n_listed, n_graded, n_graded / n_listed
FROM counted WHERE NOT graded AND n_graded > 0
"""

CHANGE_LOG_RECONCILIATION_SQL = """
WITH logged AS (
    SELECT student_id, offering_id, assessment_id, ARG_MAX(new_grade, change_id) AS logged_grade
    FROM grade_changes WHERE new_grade IS NOT NULL GROUP BY ALL
), stored AS (
    SELECT student_id, offering_id, assessment_id, COUNT(*) AS n_stored,
           COALESCE(LIST(grade) FILTER (grade IS NOT NULL), []) AS grades
    FROM assessments GROUP BY ALL
), compared AS (
    SELECT student_id, offering_id, assessment_id,
           CASE WHEN logged_grade IS NULL THEN CASE WHEN LEN(grades) > 0 THEN 'not_logged' END
                WHEN n_stored IS NULL THEN 'not_stored'
                WHEN LEN(grades) = 0 THEN 'erased'
                WHEN NOT LIST_CONTAINS(grades, logged_grade) THEN 'different' END AS issue,
           logged_grade, COALESCE(n_stored, 0) AS n_stored
    FROM logged FULL JOIN stored USING (student_id, offering_id, assessment_id)
)
SELECT * FROM compared
WHERE issue IS NOT NULL AND student_id IS NOT NULL AND offering_id IS NOT NULL AND assessment_id IS NOT NULL
"""
