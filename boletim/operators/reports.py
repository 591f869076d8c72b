"""Student-facing reports built on ``score_courses``.

* ``performance_summary``: per student and course, pass mark, score and a
  status whose missing points use the unrounded score.
* ``performance_detail``: the eight final slot grades as well, with a status
  whose missing points use the rounded score (the two can differ by 0.01).
* ``student_overview`` and ``rank_risk``: exact figures for the written
  diagnosis, per student.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boletim.operators.scoring import (
    GROUP,
    score_courses,
    status_from_raw_gap,
    status_from_rounded_gap,
    to_double,
)
from boletim.policy import DEFAULT_POLICY, GradingPolicy, slot_column

SUMMARY_COLUMNS = ("student_id", "course_code", "course_name", "pass_mark", "score", "status")


def summary_from_scores(scored: DataFrame, policy: GradingPolicy = DEFAULT_POLICY, keys: Sequence[str] = ()) -> DataFrame:
    return status_from_raw_gap(scored, policy).select(
        *keys, *GROUP, to_double("pass_mark"), to_double("score"), "status"
    )


def performance_summary(
    offerings: DataFrame,
    assessments: DataFrame,
    weights: DataFrame,
    policy: GradingPolicy = DEFAULT_POLICY,
    keys: Sequence[str] = (),
) -> DataFrame:
    """One row per (student, course code, course name) of coded offerings,
    repeated once per weights row of that exact code."""
    scored = score_courses(offerings, assessments, weights, policy, keys)
    return summary_from_scores(scored, policy, keys)


def performance_detail(
    offerings: DataFrame,
    assessments: DataFrame,
    weights: DataFrame,
    policy: GradingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Summary rows with the eight final slot grades (make-ups not shown); the
    status subtracts the rounded score."""
    scored = status_from_rounded_gap(score_courses(offerings, assessments, weights, policy), policy)
    return scored.select(
        *GROUP,
        *[slot_column(s) for s in policy.weighted_slots],
        to_double("pass_mark"),
        to_double("score"),
        "status",
    )


def student_overview(summary: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per student: courses, courses passed, mean score and total missing points
    over failing courses (exact, from the rounded score)."""
    mark = F.lit(policy.pass_mark)
    score = F.col("score").cast("decimal(12,2)")
    return summary.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("n_courses"),
        F.count_if(F.col("status") == F.lit(policy.passed_label)).alias("n_passed"),
        F.avg(score.cast("double")).alias("mean_score"),
        F.sum(F.greatest(mark - score, F.lit(0).cast("decimal(12,2)"))).cast("double").alias("total_gap"),
    )


def rank_risk(summary: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Failing courses of each student ranked by missing points, largest first.

    The window is per student; its rows are that student's failing courses,
    bounded by enrollment, never by raw data volume."""
    mark = F.lit(policy.pass_mark)
    failing = summary.where(F.col("score").cast("decimal(12,2)") < mark).withColumn(
        "gap", (mark - F.col("score").cast("decimal(12,2)")).cast("double")
    )
    w = Window.partitionBy("student_id").orderBy(F.desc("gap"), "course_code", "course_name")
    return failing.select(
        "student_id", "course_code", "course_name", "score", "gap",
        F.row_number().over(w).cast("int").alias("priority"),
    )


# Reference SQL (DuckDB) over tables offerings, assessments and weights; the
# tests run it as an independent statement of the scoring rules. It works on
# lists: the best grade of each slot is looked up in a map, and the score is the
# sum over a course's list of final grades against its list of weights.
MAKE_UPS = {"p1": "sub1", "p2": "sub1", "p3": "sub2", "p4": "sub2"}
COURSEWORK = ("t1", "t2", "t3", "t4")
WEIGHTED = (*MAKE_UPS, *COURSEWORK)


def _better(slot: str, make_up: str) -> str:
    missing = f"CASE WHEN {slot} IS NULL OR {make_up} IS NULL THEN 0 END"
    return f"GREATEST({slot}, {make_up}, {missing}) AS {slot}"


SCORED_SQL = f"""
WITH slot_best AS (
    SELECT student_id, course_code, course_name, slot, MAX(grade) AS grade
    FROM (SELECT student_id, offering_id, course_code, course_name FROM offerings WHERE course_code IS NOT NULL)
    LEFT JOIN (SELECT student_id, offering_id, slot, grade FROM assessments) USING (student_id, offering_id)
    GROUP BY ALL
), course_grades AS (
    SELECT student_id, course_code, course_name,
           MAP_FROM_ENTRIES(LIST(ROW(slot, grade)) FILTER (slot IS NOT NULL)) AS best
    FROM slot_best GROUP BY ALL
), graded AS (
    SELECT * EXCLUDE (best), {", ".join(f"best['{s.upper()}'] AS {s}" for s in (*WEIGHTED, "sub1", "sub2"))}
    FROM course_grades
), final AS (
    SELECT * REPLACE ({", ".join([_better(*m) for m in MAKE_UPS.items()] + [f"COALESCE({t}, 0) AS {t}" for t in COURSEWORK])})
    FROM graded
), course_weights AS (
    SELECT course_code AS weighted_code, [{", ".join(f"CAST(w_{s} AS DECIMAL(9,6))" for s in WEIGHTED)}] AS shares
    FROM weights
), scored AS (
    SELECT final.*, COALESCE((
        SELECT SUM(mark * share) FROM (SELECT UNNEST([{", ".join(WEIGHTED)}]) AS mark, UNNEST(shares) AS share)
    ), 0) AS raw
    FROM final LEFT JOIN course_weights ON weighted_code = course_code
)
"""

PERFORMANCE_SUMMARY_SQL = SCORED_SQL + """
SELECT student_id, course_code, course_name,
       CAST(6.0 AS DOUBLE) AS pass_mark,
       CAST(ROUND(raw, 2) AS DOUBLE) AS score,
       CASE WHEN ROUND(raw, 2) >= 6 THEN 'Aprovado'
            ELSE 'Faltam ' || CAST(CAST(ROUND(6 - raw, 2) AS DOUBLE) AS VARCHAR) || ' pts'
       END AS status
FROM scored
"""

PERFORMANCE_DETAIL_SQL = SCORED_SQL + """
SELECT student_id, course_code, course_name, p1, p2, p3, p4, t1, t2, t3, t4,
       CAST(6.0 AS DOUBLE) AS pass_mark,
       CAST(ROUND(raw, 2) AS DOUBLE) AS score,
       CASE WHEN ROUND(raw, 2) >= 6 THEN 'Aprovado'
            ELSE 'Faltam ' || CAST(CAST(ROUND(6 - ROUND(raw, 2), 2) AS DOUBLE) AS VARCHAR) || ' pts'
       END AS status
FROM scored
"""

PASS_MARK_WHAT_IF_SQL = SCORED_SQL + """
SELECT student_id, course_code, course_name,
       CAST(5.0 AS DOUBLE) AS pass_mark,
       CAST(ROUND(raw, 2) AS DOUBLE) AS score,
       CASE WHEN ROUND(raw, 2) >= 5 THEN 'Aprovado'
            ELSE 'Faltam ' || CAST(CAST(ROUND(5 - raw, 2) AS DOUBLE) AS VARCHAR) || ' pts'
       END AS status
FROM scored
"""


def over_summary(select_sql: str) -> str:
    """Reference SQL that reads the summary as a view named ``summary``."""
    return f"WITH summary AS ({PERFORMANCE_SUMMARY_SQL})\n{select_sql}"


STUDENT_OVERVIEW_SQL = over_summary("""
SELECT student_id, COUNT(*) AS n_courses,
       COUNT(*) FILTER (WHERE status = 'Aprovado') AS n_passed,
       AVG(score) AS mean_score,
       CAST(SUM(GREATEST(6 - CAST(score AS DECIMAL(12,2)), 0)) AS DOUBLE) AS total_gap
FROM summary GROUP BY student_id
""")
