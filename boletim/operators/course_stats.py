"""Per-course and per-section statistics over scores and stored grades.

Rank-based statistics (percentiles, top scores) are computed from counts per
(course, distinct score) rather than by sorting each course's rows: a course
taken by most students would otherwise sort a large share of all rows in one
task. Scores have two decimals, so a course has at most a few thousand
distinct values and the per-course windows below run over those counts only.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boletim.functions.convert import utc_date
from boletim.policy import DEFAULT_POLICY, GradingPolicy

SCORE = T.DecimalType(12, 2)


def _score():
    return F.col("score").cast(SCORE)


def course_pass_rates(summary: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Rows, distinct students, passes, pass rate and mean score per code."""
    passed = F.col("status") == F.lit(policy.passed_label)
    agg = summary.groupBy("course_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("student_id").alias("n_students"),
        F.count_if(passed).alias("n_passed"),
        F.avg(_score().cast("double")).alias("mean_score"),
    )
    return agg.select(
        "course_code", "n_rows", "n_students", "n_passed",
        (F.col("n_passed") / F.col("n_rows")).cast("double").alias("pass_rate"), "mean_score",
    )


def grade_distribution(summary: DataFrame) -> DataFrame:
    """Scores per code in one-point bins; negative scores in bin -1, 10 and
    above in bin 10."""
    s = _score()
    b = F.when(s < 0, F.lit(-1)).when(s >= 10, F.lit(10)).otherwise(F.floor(s)).cast("int")
    return summary.groupBy("course_code", b.alias("bin")).agg(F.count(F.lit(1)).alias("n_rows"))


def _score_counts(summary: DataFrame) -> DataFrame:
    """(course_code, score, n) with running totals per course in score order."""
    counts = summary.groupBy("course_code", _score().alias("s")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("course_code").orderBy("s")
    total = Window.partitionBy("course_code")
    return counts.withColumn("cum", F.sum("n").over(w)).withColumn("total", F.sum("n").over(total))


def score_percentiles(summary: DataFrame, points=(25, 50, 75, 90)) -> DataFrame:
    """Nearest-rank percentiles: the smallest score with at least p percent of
    the code's rows at or below it."""
    c = _score_counts(summary)
    aggs = [F.first("total").alias("n_rows")]
    for p in points:
        reached = F.col("cum") * 100 >= F.col("total") * p
        aggs.append(F.min(F.when(reached, F.col("s"))).cast("double").alias(f"p{p}"))
    return c.groupBy("course_code").agg(*aggs)


def top_students_per_course(summary: DataFrame, top: int = 3) -> DataFrame:
    """Rows whose rank (1 + rows of the code with a strictly higher score) is at
    most ``top``; everyone tied with a qualifying score is kept."""
    counts = summary.groupBy("course_code", _score().alias("s")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("course_code").orderBy(F.desc("s")).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("rank", (F.coalesce(F.sum("n").over(w), F.lit(0)) + 1).cast("int")).where(
        F.col("rank") <= top
    )
    joined = summary.withColumn("s", _score()).join(ranked.select("course_code", "s", "rank"), ["course_code", "s"])
    return joined.select("course_code", "student_id", "course_name", "score", "rank")


def at_risk_students(summary: DataFrame, min_failing: int = 3, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Students failing at least ``min_failing`` courses, with the total missing
    points and the course furthest below the pass mark."""
    failing = F.col("status") != F.lit(policy.passed_label)
    gap = F.lit(policy.pass_mark) - _score()
    agg = summary.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("n_courses"),
        F.count_if(failing).alias("n_failing"),
        F.sum(F.when(failing, gap)).cast("double").alias("total_gap"),
        F.min(F.when(failing, F.struct((-gap).alias("g"), F.col("course_code").alias("c")))).alias("_worst"),
    )
    return agg.where(F.col("n_failing") >= min_failing).select(
        "student_id", "n_courses", "n_failing", "total_gap", F.col("_worst.c").alias("worst_course_code")
    )


def exam_correlation(wide: DataFrame) -> DataFrame:
    """Pearson correlation of first and second exam grades per code, over
    pivoted rows (before make-up substitution) with both grades."""
    both = wide.where(F.col("p1").isNotNull() & F.col("p2").isNotNull()).select(
        "course_code", F.col("p1").cast("double").alias("x"), F.col("p2").cast("double").alias("y")
    )
    agg = both.groupBy("course_code").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.covar_samp("x", "y").alias("_cov"),
        F.var_samp("x").alias("_vx"),
        F.var_samp("y").alias("_vy"),
    )
    # Not ``corr``: it fails when all grades of an exam are equal.
    ok = (F.col("n_pairs") >= 3) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    r = F.col("_cov") / F.sqrt(F.col("_vx") * F.col("_vy"))
    return agg.select("course_code", "n_pairs", F.when(ok, r).alias("corr_p1_p2"))


def known_grades(assessments: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    return assessments.where(
        F.col("offering_id").isNotNull() & F.col("grade").isNotNull() & F.col("slot").isin(list(policy.slots))
    )


def section_grade_stats(assessments: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Count, students, mean, sample deviation and range of posted grades per
    section and known slot."""
    g = F.col("grade")
    return known_grades(assessments, policy).groupBy("offering_id", "slot").agg(
        F.count(F.lit(1)).alias("n_grades"),
        F.count_distinct("student_id").alias("n_students"),
        F.avg(g.cast("double")).alias("mean_grade"),
        F.stddev_samp(g.cast("double")).alias("stddev_grade"),
        F.min(g).alias("min_grade"),
        F.max(g).alias("max_grade"),
    )


def stage_grade_stats(assessments: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Posted grades per stage label (NULL its own group): count, mean and the
    share at or above the pass mark."""
    g = F.col("grade")
    return assessments.where(g.isNotNull()).groupBy("stage").agg(
        F.count(F.lit(1)).alias("n_grades"),
        F.avg(g.cast("double")).alias("mean_grade"),
        (F.count_if(g >= F.lit(policy.pass_mark)) / F.count(F.lit(1))).cast("double").alias("share_at_least_6"),
    )


def grade_outlier_audit(assessments: DataFrame, usual_max=10) -> DataFrame:
    """Stored grades that are negative, above their maximum, or whose maximum
    is not the usual scale."""
    g, m = F.col("grade"), F.col("max_grade")
    issues = F.array_sort(
        F.array_compact(
            F.array(
                F.when(g < 0, F.lit("negative")),
                F.when(g > m, F.lit("above_max")),
                F.when(m.isNotNull() & (m != F.lit(usual_max)), F.lit("unusual_max")),
            )
        )
    )
    return assessments.select("student_id", "offering_id", "slot", "grade", "max_grade", issues.alias("issues")).where(
        F.size("issues") > 0
    )


# Enrollment status labels of the offerings table.
IN_PROGRESS = "Cursando"
WITHDRAWN = "Trancado"
PAST_PASSED = "Aprovado"
PAST_FAILED = "Reprovado"


def retake_report(offerings: DataFrame) -> DataFrame:
    """Students enrolled again in a course code they took in an earlier term."""
    coded = offerings.where(F.col("course_code").isNotNull())
    status = F.col("enrollment_status")
    past = status.isin(PAST_PASSED, PAST_FAILED)
    agg = coded.groupBy("student_id", "course_code").agg(
        F.count_if(past).alias("n_past"),
        F.max(status == F.lit(PAST_PASSED)).alias("_any_pass"),
        F.count_if(past & (status == F.lit(PAST_PASSED))).alias("_n_pass"),
        F.min(F.when(status == F.lit(IN_PROGRESS), F.col("offering_id"))).alias("current_offering_id"),
        F.count_if(status == F.lit(IN_PROGRESS)).alias("_n_current"),
    )
    return agg.where((F.col("n_past") > 0) & (F.col("_n_current") > 0)).select(
        "student_id", "course_code", "n_past", (F.col("_n_pass") > 0).alias("past_passed"), "current_offering_id"
    )


def section_roster(offerings: DataFrame) -> DataFrame:
    """Per section: distinct students, in-progress and withdrawn rows,
    distinct names, and the most frequent code (ties to the smallest)."""
    status = F.col("enrollment_status")
    base = offerings.groupBy("offering_id").agg(
        F.count_distinct("student_id").alias("n_students"),
        F.count_if(status == F.lit(IN_PROGRESS)).alias("n_in_progress"),
        F.count_if(status == F.lit(WITHDRAWN)).alias("n_withdrawn"),
        F.count_distinct("course_name").alias("n_names"),
    )
    codes = (
        offerings.where(F.col("course_code").isNotNull())
        .groupBy("offering_id", "course_code")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("offering_id")
        .agg(F.min(F.struct((-F.col("n")).alias("n"), F.col("course_code").alias("c"))).alias("_top"))
    )
    return base.join(codes, "offering_id", "left").select(
        "offering_id", "n_students", "n_in_progress", "n_withdrawn", "n_names", F.col("_top.c").alias("course_code")
    )


@F.pandas_udf(T.StringType())
def normalise_name(names: pd.Series) -> pd.Series:
    """NFC, outer white space trimmed, inner runs collapsed, lower case."""
    return names.map(
        lambda s: None if s is None else " ".join(unicodedata.normalize("NFC", s).split()).lower()
    )


def course_name_variants(offerings: DataFrame) -> DataFrame:
    """Codes stored under several exact names, with whether the names agree
    once normalised. Python only sees the distinct (code, name) pairs."""
    pairs = (
        offerings.where(F.col("course_code").isNotNull())
        .groupBy("course_code", "course_name")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    w = Window.partitionBy("course_code")
    with_norm = pairs.withColumn("_norm", normalise_name("course_name"))
    stats = with_norm.withColumn("n_variants", F.size(F.collect_set("course_name").over(w)).cast("bigint")).withColumn(
        "_n_norm", F.size(F.collect_set("_norm").over(w))
    )
    return stats.where(F.col("n_variants") > 1).select(
        "course_code", "course_name", "n_rows", "n_variants", (F.col("_n_norm") == 1).alias("same_when_normalised")
    )


def parse_assessment_date(c) -> F.Column:
    """'YYYY-MM-DD' or 'DD/MM/YYYY' to a date; anything else is NULL."""
    iso = F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_timestamp(c, F.lit("yyyy-MM-dd")))
    br = F.when(c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_timestamp(c, F.lit("dd/MM/yyyy")))
    return F.to_date(F.coalesce(iso, br))


def grade_posting_latency(assessments: DataFrame, grade_changes: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Days from the assessment date to the first change-log entry of the
    grade, per section and known slot."""
    first_seen = grade_changes.groupBy("student_id", "offering_id", "assessment_id").agg(
        F.min("changed_at").alias("first_seen")
    )
    dated = assessments.where(F.col("slot").isin(list(policy.slots))).withColumn(
        "_on", parse_assessment_date(F.col("assessed_on"))
    ).where(F.col("_on").isNotNull())
    joined = dated.join(first_seen, ["student_id", "offering_id", "assessment_id"])
    days = F.datediff(utc_date(F.col("first_seen")), F.col("_on"))
    return joined.groupBy("offering_id", "slot").agg(
        F.count(F.lit(1)).alias("n_grades"),
        F.avg(days.cast("double")).alias("mean_days"),
        F.max(days).cast("int").alias("max_days"),
    )


# Reference SQL (DuckDB) for the statistics above; the summary-based ones
# read the summary through ``boletim.operators.reports.over_summary``.
def _over_summary(sql: str) -> str:
    from boletim.operators.reports import over_summary

    return over_summary(sql)


COURSE_PASS_RATES_SQL = _over_summary("""
SELECT course_code, COUNT(*) AS n_rows, COUNT(DISTINCT student_id) AS n_students,
       COUNT(*) FILTER (WHERE status = 'Aprovado') AS n_passed,
       COUNT(*) FILTER (WHERE status = 'Aprovado') / COUNT(*) AS pass_rate,
       AVG(score) AS mean_score
FROM summary GROUP BY course_code
""")

GRADE_DISTRIBUTION_SQL = _over_summary("""
SELECT course_code,
       CAST(CASE WHEN score < 0 THEN -1 WHEN score >= 10 THEN 10 ELSE FLOOR(score) END AS INTEGER) AS bin,
       COUNT(*) AS n_rows
FROM summary GROUP BY ALL
""")

SCORE_PERCENTILES_SQL = _over_summary("""
SELECT course_code, MAX(n) AS n_rows,
       MIN(score) FILTER (WHERE le * 100 >= n * 25) AS p25,
       MIN(score) FILTER (WHERE le * 100 >= n * 50) AS p50,
       MIN(score) FILTER (WHERE le * 100 >= n * 75) AS p75,
       MIN(score) FILTER (WHERE le * 100 >= n * 90) AS p90
FROM (
    SELECT course_code, score,
           COUNT(*) OVER (PARTITION BY course_code ORDER BY score RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
           COUNT(*) OVER (PARTITION BY course_code) AS n
    FROM summary
) GROUP BY course_code
""")

TOP_STUDENTS_PER_COURSE_SQL = _over_summary("""
SELECT course_code, student_id, course_name, score, rnk AS rank FROM (
    SELECT *, CAST(RANK() OVER (PARTITION BY course_code ORDER BY score DESC) AS INTEGER) AS rnk FROM summary
) WHERE rnk <= 3
""")

AT_RISK_STUDENTS_SQL = _over_summary("""
SELECT student_id, COUNT(*) AS n_courses,
       COUNT(*) FILTER (WHERE status <> 'Aprovado') AS n_failing,
       CAST(SUM(6 - CAST(score AS DECIMAL(12,2))) FILTER (WHERE status <> 'Aprovado') AS DOUBLE) AS total_gap,
       ARG_MIN(course_code, (score, course_code)) FILTER (WHERE status <> 'Aprovado') AS worst_course_code
FROM summary GROUP BY student_id
HAVING COUNT(*) FILTER (WHERE status <> 'Aprovado') >= 3
""")

SECTION_GRADE_STATS_SQL = """
SELECT offering_id, slot, COUNT(*) AS n_grades, COUNT(DISTINCT student_id) AS n_students,
       AVG(CAST(grade AS DOUBLE)) AS mean_grade, STDDEV_SAMP(CAST(grade AS DOUBLE)) AS stddev_grade,
       MIN(grade) AS min_grade, MAX(grade) AS max_grade
FROM assessments
WHERE offering_id IS NOT NULL AND grade IS NOT NULL
  AND slot IN ('P1','P2','P3','P4','SUB1','SUB2','T1','T2','T3','T4')
GROUP BY offering_id, slot
"""

STAGE_GRADE_STATS_SQL = """
SELECT stage, COUNT(*) AS n_grades, AVG(CAST(grade AS DOUBLE)) AS mean_grade,
       COUNT(*) FILTER (WHERE grade >= 6) / COUNT(*) AS share_at_least_6
FROM assessments WHERE grade IS NOT NULL GROUP BY stage
"""

GRADE_OUTLIER_AUDIT_SQL = """
SELECT * FROM (
    SELECT student_id, offering_id, slot, grade, max_grade,
           list_sort(list_filter([
               CASE WHEN grade < 0 THEN 'negative' END,
               CASE WHEN grade > max_grade THEN 'above_max' END,
               CASE WHEN max_grade IS NOT NULL AND max_grade <> 10 THEN 'unusual_max' END
           ], lambda x: x IS NOT NULL)) AS issues
    FROM assessments
) WHERE len(issues) > 0
"""

RETAKE_REPORT_SQL = """
SELECT student_id, course_code,
       COUNT(*) FILTER (WHERE enrollment_status IN ('Aprovado', 'Reprovado')) AS n_past,
       COUNT(*) FILTER (WHERE enrollment_status = 'Aprovado') > 0 AS past_passed,
       MIN(offering_id) FILTER (WHERE enrollment_status = 'Cursando') AS current_offering_id
FROM offerings WHERE course_code IS NOT NULL
GROUP BY student_id, course_code
HAVING COUNT(*) FILTER (WHERE enrollment_status IN ('Aprovado', 'Reprovado')) > 0
   AND COUNT(*) FILTER (WHERE enrollment_status = 'Cursando') > 0
"""

SECTION_ROSTER_SQL = """
WITH codes AS (
    SELECT offering_id, course_code, COUNT(*) AS n FROM offerings
    WHERE course_code IS NOT NULL GROUP BY offering_id, course_code
), top AS (
    SELECT offering_id, ARG_MIN(course_code, (-n, course_code)) AS course_code FROM codes GROUP BY offering_id
)
SELECT o.offering_id, COUNT(DISTINCT o.student_id) AS n_students,
       COUNT(*) FILTER (WHERE o.enrollment_status = 'Cursando') AS n_in_progress,
       COUNT(*) FILTER (WHERE o.enrollment_status = 'Trancado') AS n_withdrawn,
       COUNT(DISTINCT o.course_name) AS n_names, ANY_VALUE(t.course_code) AS course_code
FROM offerings o LEFT JOIN top t ON t.offering_id = o.offering_id
GROUP BY o.offering_id
"""

GRADE_POSTING_LATENCY_SQL = """
WITH first_seen AS (
    SELECT student_id, offering_id, assessment_id, MIN(changed_at) AS first_seen
    FROM grade_changes GROUP BY ALL
), dated AS (
    SELECT a.*, CAST(COALESCE(
        CASE WHEN regexp_full_match(assessed_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_STRPTIME(assessed_on, '%Y-%m-%d') END,
        CASE WHEN regexp_full_match(assessed_on, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN TRY_STRPTIME(assessed_on, '%d/%m/%Y') END
    ) AS DATE) AS on_date
    FROM assessments a
    WHERE slot IN ('P1','P2','P3','P4','SUB1','SUB2','T1','T2','T3','T4')
)
SELECT d.offering_id, d.slot, COUNT(*) AS n_grades,
       AVG(CAST(CAST(f.first_seen AS DATE) - d.on_date AS DOUBLE)) AS mean_days,
       CAST(MAX(CAST(f.first_seen AS DATE) - d.on_date) AS INTEGER) AS max_days
FROM dated d JOIN first_seen f
  ON f.student_id = d.student_id AND f.offering_id = d.offering_id AND f.assessment_id = d.assessment_id
WHERE d.on_date IS NOT NULL
GROUP BY d.offering_id, d.slot
"""

EXAM_CORRELATION_SQL = """
WITH exams AS (
    SELECT student_id, course_code, course_name, slot, CAST(MAX(grade) AS DOUBLE) AS grade
    FROM offerings JOIN (SELECT student_id, offering_id, slot, grade FROM assessments) USING (student_id, offering_id)
    WHERE course_code IS NOT NULL AND slot IN ('P1', 'P2') AND grade IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT a.course_code, a.grade AS first_exam, b.grade AS second_exam
    FROM exams a JOIN exams b
      ON a.slot = 'P1' AND b.slot = 'P2' AND a.student_id = b.student_id
     AND a.course_code = b.course_code AND a.course_name IS NOT DISTINCT FROM b.course_name
)
SELECT course_code, COUNT(*) AS n_pairs,
       CASE WHEN COUNT(*) >= 3 AND VAR_SAMP(first_exam) > 0 AND VAR_SAMP(second_exam) > 0
            THEN CORR(first_exam, second_exam) END AS corr_p1_p2
FROM pairs GROUP BY course_code
"""

GRADE_CHANGE_COUNTS_DAILY_SQL = """
SELECT CAST(changed_at AS DATE) AS day, COUNT(*) AS n_changes,
       COUNT(DISTINCT student_id) AS n_students, COUNT(DISTINCT offering_id) AS n_offerings
FROM grade_changes GROUP BY ALL
"""
