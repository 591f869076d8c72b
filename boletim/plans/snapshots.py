"""Comparisons between two states of the gradebook, and override outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.operators import whatif
from boletim.operators.merge import key_is_complete
from boletim.operators.scoring import GROUP
from boletim.plans.loads import ASSESSMENT_KEY, LoadWrites
from boletim.policy import DEFAULT_POLICY, GradingPolicy


def _tag(df: DataFrame, side: str) -> DataFrame:
    return df.withColumn("_side", F.lit(side))


def status_flips(before, after, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Courses whose pass flag differs between two states, each given as
    (offerings, assessments, weights). Both states are scored in one plan,
    tagged by side; a course absent on one side has NULL score and flag there.
    A code with several weights rows counts its smallest score."""
    offerings = _tag(before[0], "before").unionByName(_tag(after[0], "after"))
    assessments = _tag(before[1], "before").unionByName(_tag(after[1], "after"))
    weights = _tag(before[2], "before").unionByName(_tag(after[2], "after"))
    wide = whatif.graded_wide(offerings, assessments, weights, policy, keys=("_side",))
    scored = whatif.min_score_per_course(wide, policy, keys=("_side",))
    pivot = scored.groupBy(*GROUP).agg(
        F.max(F.when(F.col("_side") == "before", F.col("score_dec"))).alias("_b"),
        F.max(F.when(F.col("_side") == "after", F.col("score_dec"))).alias("_a"),
    )
    pm = F.lit(policy.pass_mark)
    flags = pivot.withColumn("passed_before", F.col("_b") >= pm).withColumn("passed_after", F.col("_a") >= pm)
    return flags.where(~F.col("passed_before").eqNullSafe(F.col("passed_after"))).select(
        *GROUP,
        F.col("_b").cast("double").alias("score_before"),
        F.col("_a").cast("double").alias("score_after"),
        "passed_before",
        "passed_after",
    )


def override_survival(writes: LoadWrites) -> DataFrame:
    """Per applied override line with a complete key: its grade, the key's grade
    after the last load, and whether no later accepted write touched the key."""
    keyed = writes.assessments.where(key_is_complete(ASSESSMENT_KEY))
    last = keyed.groupBy(*ASSESSMENT_KEY).agg(F.max(F.struct("order", "grade")).alias("_last"))
    lines = writes.override_rows.where(key_is_complete(ASSESSMENT_KEY)).select(
        *ASSESSMENT_KEY, "load_id", "line_no", "order", F.col("grade").alias("override_grade")
    )
    joined = lines.join(last, list(ASSESSMENT_KEY))
    out = joined.select(
        "student_id", "load_id", F.col("line_no").cast("int"), "offering_id", "slot", "override_grade",
        F.col("_last.grade").alias("final_grade"),
        (F.col("_last.order") == F.col("order")).alias("survived"),
    )
    return out.dropDuplicates(["student_id", "load_id", "line_no"])
