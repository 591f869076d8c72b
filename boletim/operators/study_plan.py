"""What a student can still do about failing courses.

Open work is an assessment that a running section has announced and that the
student has no grade for. Its gain is what the course's score would rise by if
this work alone were given full marks: a make-up exam counts for both exams it
can replace, and an exam that a make-up already covers gains only the difference.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.functions.convert import round_half_up
from boletim.operators.course_stats import IN_PROGRESS, parse_assessment_date
from boletim.operators.scoring import GROUP, filter_coded_offerings
from boletim.operators.whatif import graded_wide, score_with
from boletim.policy import DEFAULT_POLICY, GradingPolicy, slot_column
from boletim.schema import GRADE


def _gains(wide: DataFrame, policy: GradingPolicy) -> DataFrame:
    """One row per failing course and ungraded slot: ``gap`` and ``gain``. Of
    several weights rows of a course code, the lowest score and gain count."""
    full, raw = F.lit(policy.full_marks).cast(GRADE), score_with({}, policy)

    def gain(slot: str) -> Column:
        return F.min(F.when(F.col(slot_column(slot)).isNull(), score_with({slot: full}, policy) - raw))

    slots = [F.struct(F.lit(s).alias("slot"), gain(s).alias("gain")) for s in policy.slots]
    gap = F.lit(policy.pass_mark) - F.min(round_half_up(raw))
    courses = wide.groupBy(*GROUP).agg(gap.alias("gap"), F.array(*slots).alias("open")).where("gap > 0")
    return courses.select(*GROUP, "gap", F.inline("open")).where("gain > 0")


def _announced(offerings: DataFrame, assessments: DataFrame, policy: GradingPolicy) -> DataFrame:
    """Slots that a course's running sections list, with their earliest date."""
    running = filter_coded_offerings(offerings).where(F.col("enrollment_status") == IN_PROGRESS)
    listed = assessments.where(F.col("slot").isin(list(policy.slots)))
    listed = listed.groupBy("student_id", "offering_id", "slot").agg(F.min(parse_assessment_date(F.col("assessed_on"))).alias("due_on"))
    joined = running.select("offering_id", *GROUP).join(listed, ["student_id", "offering_id"])
    return joined.groupBy(*GROUP, "slot").agg(F.min("due_on").alias("due_on"))


def study_action_plan(
    offerings: DataFrame, assessments: DataFrame, weights: DataFrame, today: datetime.date, policy: GradingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Each student's open work in failing courses, numbered by date: work without
    a date comes last, and of work due on one day that of the course that misses
    most comes first. Work due before ``today`` is over and left out."""
    gains = _gains(graded_wide(offerings, assessments, weights, policy), policy).alias("g")
    work = _announced(offerings, assessments, policy).alias("w")
    same = [F.col(f"g.{c}").eqNullSafe(F.col(f"w.{c}")) for c in (*GROUP, "slot")]
    due = F.col("due_on").isNull() | (F.col("due_on") >= F.lit(today))
    found = gains.join(work, same).where(due).select("g.*", "due_on")
    order = "due_on NULLS LAST, gap DESC, course_code, course_name NULLS FIRST, slot"
    return found.select(
        "student_id",
        F.expr(f"row_number() OVER (PARTITION BY student_id ORDER BY {order})").alias("step"),
        "course_code",
        "course_name",
        "slot",
        "due_on",
        F.col("gap").cast("double").alias("gap"),
        F.col("gain").cast("double").alias("gain"),
    )
