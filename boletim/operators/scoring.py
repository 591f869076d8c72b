"""From stored offerings, assessments and weights to scored courses.

The steps, each usable on its own:

1. ``filter_coded_offerings``  offerings with a course code (an empty code passes)
2. ``join_assessments``        offerings left-joined to the same student's grades
3. ``pivot_best_grade``        one row per (student, course code, course name) with
                               the best grade of each of the ten slots
4. ``substitute_makeup``       exams lifted by their make-up exam, missing as 0
5. ``fill_missing_grades``     missing coursework as 0
6. ``join_weights``            left join to the weights catalog on the exact code
7. ``weighted_score``          exact weighted sum and its two-place rounding
8. ``classify_pass``           pass mark and the inclusive pass test
9. ``status_from_raw_gap`` / ``status_from_rounded_gap``  the status label

``score_courses`` chains them as one plan. Reports group by code *and* name,
so two sections of one course merge, and one code under two spellings gives
two rows. Nothing is normalised: the score is "points earned so far".

Every function accepts ``keys``: extra grouping columns carried through the
whole chain (for example an ``as_of_load`` column when scoring many snapshots
of the gradebook at once).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.functions.convert import decimal_zero, round_half_up, short_decimal_text
from boletim.policy import DEFAULT_POLICY, GradingPolicy, slot_column, weight_column
from boletim.schema import GRADE, WEIGHT, WEIGHT_COLUMNS
from boletim.session import broadcast_if_small

GROUP = ("student_id", "course_code", "course_name")


def _keys(keys: Sequence[str]) -> list[str]:
    return list(keys)


def filter_coded_offerings(offerings: DataFrame) -> DataFrame:
    """Offerings whose course code is not NULL; empty or blank codes pass."""
    return offerings.where(F.col("course_code").isNotNull())


def join_assessments(offerings: DataFrame, assessments: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Coded offerings left-joined to the same student's assessments on the
    offering id. Ungraded offerings give one row with NULL slot and grade;
    assessments whose offering is missing are dropped; repeats repeat."""
    k = _keys(keys)
    coded = filter_coded_offerings(offerings).select(
        *k, "student_id", "offering_id", "course_code", "course_name"
    )
    grades = assessments.select(*k, "student_id", "offering_id", "slot", "grade")
    return coded.join(grades, [*k, "student_id", "offering_id"], "left").select(
        *k, "student_id", "offering_id", "course_code", "course_name", "slot", "grade"
    )


def _slot_maxima(df: DataFrame, policy: GradingPolicy, source: str = "grade") -> list[Column]:
    return [
        F.max(F.when(F.col("slot") == F.lit(s), F.col(source))).alias(slot_column(s))
        for s in policy.slots
    ]


def pivot_joined(joined: DataFrame, policy: GradingPolicy = DEFAULT_POLICY, keys: Sequence[str] = ()) -> DataFrame:
    """Pivot rows of ``join_assessments`` into one row per (student, code, name)."""
    k = _keys(keys)
    return joined.groupBy(*k, *GROUP).agg(*_slot_maxima(joined, policy))


def pivot_best_grade(
    offerings: DataFrame,
    assessments: DataFrame,
    policy: GradingPolicy = DEFAULT_POLICY,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Best grade of each slot per (student, course code, course name).

    Same result as ``pivot_joined(join_assessments(...))``, planned cheaper:
    grades are first reduced to one wide row per (student, offering) with a
    map-side partial aggregate, so the join is one-to-one and the shuffle
    carries at most one row per offering instead of one per graded item.
    Rows whose slot is not an exact known label, or whose grade is NULL, cannot
    change a maximum and are dropped before the shuffle.
    """
    k = _keys(keys)
    known = (
        assessments.where(
            F.col("offering_id").isNotNull()
            & F.col("grade").isNotNull()
            & F.col("slot").isin(list(policy.slots))
        )
        .groupBy(*k, "student_id", "offering_id")
        .agg(*_slot_maxima(assessments, policy))
    )
    coded = filter_coded_offerings(offerings).select(
        *k, "student_id", "offering_id", "course_code", "course_name"
    )
    joined = coded.join(known, [*k, "student_id", "offering_id"], "left")
    cols = [slot_column(s) for s in policy.slots]
    return joined.groupBy(*k, *GROUP).agg(*[F.max(c).alias(c) for c in cols])


def substitute_makeup(wide: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Each exam becomes the larger of itself and its make-up exam, missing
    values counting as 0: a make-up never lowers an exam, and a negative exam
    without make-up becomes 0."""
    zero = decimal_zero(GRADE)
    replaced = {
        slot_column(exam): F.greatest(
            F.coalesce(F.col(slot_column(exam)), zero), F.coalesce(F.col(slot_column(sub)), zero)
        )
        for exam, sub in policy.makeup_for
    }
    return wide.withColumns(replaced)


def fill_missing_grades(wide: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Missing coursework grades become 0; negative coursework stays."""
    zero = decimal_zero(GRADE)
    return wide.withColumns(
        {slot_column(t): F.coalesce(F.col(slot_column(t)), zero) for t in policy.coursework}
    )


def join_weights(wide: DataFrame, weights: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Left join on the exact course code; a code listed twice gives two rows
    and a course without weights keeps NULL weights. The weights catalog is
    broadcast when its size is proven small. With ``keys`` the weights carry
    the same extra columns (for example one catalog per snapshot)."""
    k = _keys(keys)
    w = weights.select(*k, "course_code", *[F.col(c).cast(WEIGHT).alias(c) for c in WEIGHT_COLUMNS])
    return wide.join(broadcast_if_small(w), [*k, "course_code"], "left")


def raw_score_expr(policy: GradingPolicy = DEFAULT_POLICY, grade_prefix: str = "") -> Column:
    """Exact weighted sum of the eight weighted slots; a NULL weight is 0."""
    wzero = decimal_zero(WEIGHT)
    total = None
    for s in policy.weighted_slots:
        term = F.col(grade_prefix + slot_column(s)) * F.coalesce(F.col(weight_column(s)), wzero)
        total = term if total is None else total + term
    return total


def weighted_score(df: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Adds ``raw`` (exact decimal) and ``score`` (rounded half away from zero
    to two places). Grades are not scaled and the sum is not divided by the
    weight total."""
    return df.withColumn("raw", raw_score_expr(policy)).withColumn("score", round_half_up(F.col("raw")))


def classify_pass(df: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Adds the constant pass mark and ``passed``: the rounded score reaches it."""
    mark = F.lit(policy.pass_mark)
    return df.withColumn("pass_mark", mark).withColumn("passed", F.col("score") >= mark)


def _status(gap: Column, policy: GradingPolicy) -> Column:
    return F.when(F.col("passed"), F.lit(policy.passed_label)).otherwise(
        F.concat(F.lit(policy.gap_prefix), short_decimal_text(round_half_up(gap)), F.lit(policy.gap_suffix))
    )


def status_from_raw_gap(df: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """'Aprovado', or 'Faltam X pts' with X the pass mark minus the unrounded score."""
    return df.withColumn("status", _status(F.col("pass_mark") - F.col("raw"), policy))


def status_from_rounded_gap(df: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """As ``status_from_raw_gap`` but X is the pass mark minus the rounded score."""
    return df.withColumn("status", _status(F.col("pass_mark") - F.col("score"), policy))


def final_grades(
    offerings: DataFrame,
    assessments: DataFrame,
    policy: GradingPolicy = DEFAULT_POLICY,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Steps 1-5: per course, the slot grades as they enter the weighted sum."""
    wide = pivot_best_grade(offerings, assessments, policy, keys)
    return fill_missing_grades(substitute_makeup(wide, policy), policy)


def score_courses(
    offerings: DataFrame,
    assessments: DataFrame,
    weights: DataFrame,
    policy: GradingPolicy = DEFAULT_POLICY,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Steps 1-8 as one plan. Decimal columns ``raw``, ``score``, ``pass_mark``
    and the boolean ``passed`` are added to the final slot grades."""
    graded = final_grades(offerings, assessments, policy, keys)
    return classify_pass(weighted_score(join_weights(graded, weights, keys), policy), policy)


def to_double(c: str) -> Column:
    return F.col(c).cast("double").alias(c)
