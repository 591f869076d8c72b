"""What-if scores: the same courses scored under other assumptions.

All of them start from the pivoted best grades joined to the weights (one
row per summary row) and add columns, so each report is one plan with the
same shuffles as the summary itself.

* ``makeup_effect``       the score without make-up substitution
* ``remaining_weight``    weight already graded and still to be graded
* ``needed_grade_to_pass`` average still needed on the remaining work
* ``best_worst_score``    the best score still possible (ungraded work at full marks)
* ``makeup_rescue``       whether untaken make-ups at full marks could pass the course
* ``weights_change_impact`` scores under the stored and the newest weights
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boletim.functions.convert import decimal_zero, round_half_up
from boletim.operators.scoring import GROUP, join_weights, pivot_best_grade
from boletim.policy import DEFAULT_POLICY, GradingPolicy, slot_column, weight_column
from boletim.schema import GRADE, WEIGHT

REMAINING = T.DecimalType(12, 6)


def graded_wide(offerings: DataFrame, assessments: DataFrame, weights: DataFrame, policy: GradingPolicy = DEFAULT_POLICY, keys=()) -> DataFrame:
    """Pivoted best grades (before substitution) joined to the weights."""
    return join_weights(pivot_best_grade(offerings, assessments, policy, keys), weights, keys)


def _final(exam_or_cw: str, grades: dict[str, Column], policy: GradingPolicy) -> Column:
    zero = decimal_zero(GRADE)
    subs = dict(policy.makeup_for)
    g = F.coalesce(grades[exam_or_cw], zero)
    if exam_or_cw in subs:
        return F.greatest(g, F.coalesce(grades[subs[exam_or_cw]], zero))
    return g


def _score_of(grades: dict[str, Column], policy: GradingPolicy, substitute: bool = True) -> Column:
    """Exact weighted sum from per-slot grade expressions (before substitution)."""
    wzero = decimal_zero(WEIGHT)
    zero = decimal_zero(GRADE)
    total = None
    for s in policy.weighted_slots:
        g = _final(s, grades, policy) if substitute else F.coalesce(grades[s], zero)
        term = g * F.coalesce(F.col(weight_column(s)), wzero)
        total = term if total is None else total + term
    return total


def _grades(policy: GradingPolicy) -> dict[str, Column]:
    return {s: F.col(slot_column(s)) for s in policy.slots}


def score_with(marks: dict[str, Column], policy: GradingPolicy = DEFAULT_POLICY) -> Column:
    """The exact score of a ``graded_wide`` row if the slots in ``marks`` had these grades."""
    return _score_of(_grades(policy) | marks, policy)


def _is_graded(s: str, policy: GradingPolicy) -> Column:
    subs = dict(policy.makeup_for)
    own = F.col(slot_column(s)).isNotNull()
    return own | F.col(slot_column(subs[s])).isNotNull() if s in subs else own


def with_scores(wide: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    raw = _score_of(_grades(policy), policy)
    return wide.withColumn("raw", raw).withColumn("score_dec", round_half_up(F.col("raw")))


def _passed(policy: GradingPolicy) -> Column:
    return F.col("score_dec") >= F.lit(policy.pass_mark)


def makeup_effect(wide: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    s = with_scores(wide, policy).withColumn(
        "_without", round_half_up(_score_of(_grades(policy), policy, substitute=False))
    )
    return s.where(F.col("score_dec") > F.col("_without")).select(
        *GROUP,
        F.col("score_dec").cast("double").alias("score"),
        F.col("_without").cast("double").alias("score_without"),
        (F.col("score_dec") - F.col("_without")).cast("double").alias("lift"),
    )


def _weights_split(policy: GradingPolicy) -> tuple[Column, Column]:
    wzero = decimal_zero(WEIGHT)
    graded = None
    remaining = None
    for s in policy.weighted_slots:
        w = F.coalesce(F.col(weight_column(s)), wzero)
        g = F.when(_is_graded(s, policy), w).otherwise(wzero)
        r = F.when(_is_graded(s, policy), wzero).otherwise(w)
        graded = g if graded is None else graded + g
        remaining = r if remaining is None else remaining + r
    return graded.cast(REMAINING), remaining.cast(REMAINING)


def remaining_weight(wide: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    graded, remaining = _weights_split(policy)
    return wide.select(*GROUP, graded.alias("graded_weight"), remaining.alias("remaining_weight"))


def needed_grade_to_pass(wide: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    _, remaining = _weights_split(policy)
    s = with_scores(wide, policy).withColumn("remaining_weight", remaining)
    failing = s.where(~_passed(policy) & (F.col("remaining_weight") > 0))
    needed = round_half_up((F.lit(policy.pass_mark) - F.col("raw")) / F.col("remaining_weight"))
    return failing.select(
        *GROUP,
        F.col("score_dec").cast("double").alias("score"),
        "remaining_weight",
        needed.cast("double").alias("needed_average"),
        (needed <= F.lit(policy.full_marks)).alias("reachable"),
    )


def best_worst_score(wide: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    full = F.lit(policy.full_marks).cast(GRADE)
    grades = _grades(policy)
    hopeful = dict(grades)
    for s in policy.weighted_slots:
        hopeful[s] = F.when(_is_graded(s, policy), grades[s]).otherwise(full)
    best = round_half_up(_score_of(hopeful, policy))
    s = with_scores(wide, policy).withColumn("_best", best)
    return s.select(
        *GROUP,
        F.col("score_dec").cast("double").alias("score"),
        F.col("_best").cast("double").alias("best_score"),
        (F.col("_best") >= F.lit(policy.pass_mark)).alias("can_still_pass"),
    )


def makeup_rescue(wide: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    full = F.lit(policy.full_marks).cast(GRADE)
    grades = _grades(policy)
    rescued = dict(grades)
    missing_any = F.lit(False)
    for m in policy.makeups:
        rescued[m] = F.coalesce(grades[m], full)
        missing_any = missing_any | grades[m].isNull()
    s = with_scores(wide, policy).withColumn("_rescue", round_half_up(_score_of(rescued, policy)))
    return s.where(~_passed(policy) & missing_any).select(
        *GROUP,
        F.col("score_dec").cast("double").alias("score"),
        F.col("_rescue").cast("double").alias("rescue_score"),
        (F.col("_rescue") >= F.lit(policy.pass_mark)).alias("rescued"),
    )


def min_score_per_course(wide: DataFrame, policy: GradingPolicy = DEFAULT_POLICY, keys=()) -> DataFrame:
    """Score per (keys, student, code, name); a code with several weights rows
    counts its smallest score."""
    return with_scores(wide, policy).groupBy(*keys, *GROUP).agg(F.min("score_dec").alias("score_dec"))


def weights_change_impact(
    offerings: DataFrame,
    assessments: DataFrame,
    old_weights: DataFrame,
    new_weights: DataFrame,
    policy: GradingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Courses whose score changes when ``old_weights`` are replaced by
    ``new_weights``. Grades are pivoted once; both catalogs are joined to the
    same rows, tagged by side."""
    wide = pivot_best_grade(offerings, assessments, policy)
    both = old_weights.withColumn("_side", F.lit("old")).unionByName(new_weights.withColumn("_side", F.lit("new")))
    tagged = wide.withColumn("_side", F.explode(F.array(F.lit("old"), F.lit("new"))))
    scored = min_score_per_course(join_weights(tagged, both, ("_side",)), policy, ("_side",))
    pm = F.lit(policy.pass_mark)
    pivot = scored.groupBy(*GROUP).agg(
        F.max(F.when(F.col("_side") == "old", F.col("score_dec"))).alias("_old"),
        F.max(F.when(F.col("_side") == "new", F.col("score_dec"))).alias("_new"),
    )
    return pivot.where(~F.col("_old").eqNullSafe(F.col("_new"))).select(
        *GROUP,
        F.col("_old").cast("double").alias("old_score"),
        F.col("_new").cast("double").alias("new_score"),
        (F.col("_old") >= pm).alias("old_passed"),
        (F.col("_new") >= pm).alias("new_passed"),
    )


# Reference SQL (DuckDB) for the what-if scores, built on the shared scoring
# steps (``graded`` holds the best grades before substitution).
def _graded_with_weights(extra: str) -> str:
    from boletim.operators.reports import SCORED_SQL

    return SCORED_SQL + """, gw AS (
    SELECT g.*,
           COALESCE(CAST(w.w_p1 AS DECIMAL(9,6)), 0) AS w1, COALESCE(CAST(w.w_p2 AS DECIMAL(9,6)), 0) AS w2,
           COALESCE(CAST(w.w_p3 AS DECIMAL(9,6)), 0) AS w3, COALESCE(CAST(w.w_p4 AS DECIMAL(9,6)), 0) AS w4,
           COALESCE(CAST(w.w_t1 AS DECIMAL(9,6)), 0) AS v1, COALESCE(CAST(w.w_t2 AS DECIMAL(9,6)), 0) AS v2,
           COALESCE(CAST(w.w_t3 AS DECIMAL(9,6)), 0) AS v3, COALESCE(CAST(w.w_t4 AS DECIMAL(9,6)), 0) AS v4
    FROM graded g LEFT JOIN weights w ON w.course_code = g.course_code
)""" + extra


def _raw_sql(p1, p2, p3, p4, t1, t2, t3, t4, s1="sub1", s2="sub2") -> str:
    def sub(p, s):
        return f"GREATEST(COALESCE({p}, 0), COALESCE({s}, 0))"

    return (
        f"{sub(p1, s1)} * w1 + {sub(p2, s1)} * w2 + {sub(p3, s2)} * w3 + {sub(p4, s2)} * w4"
        f" + COALESCE({t1}, 0) * v1 + COALESCE({t2}, 0) * v2 + COALESCE({t3}, 0) * v3 + COALESCE({t4}, 0) * v4"
    )


_RAW = _raw_sql("p1", "p2", "p3", "p4", "t1", "t2", "t3", "t4")
_WITHOUT = "COALESCE(p1, 0) * w1 + COALESCE(p2, 0) * w2 + COALESCE(p3, 0) * w3 + COALESCE(p4, 0) * w4 + COALESCE(t1, 0) * v1 + COALESCE(t2, 0) * v2 + COALESCE(t3, 0) * v3 + COALESCE(t4, 0) * v4"
_GRADED = {
    "w1": "(p1 IS NOT NULL OR sub1 IS NOT NULL)", "w2": "(p2 IS NOT NULL OR sub1 IS NOT NULL)",
    "w3": "(p3 IS NOT NULL OR sub2 IS NOT NULL)", "w4": "(p4 IS NOT NULL OR sub2 IS NOT NULL)",
    "v1": "(t1 IS NOT NULL)", "v2": "(t2 IS NOT NULL)", "v3": "(t3 IS NOT NULL)", "v4": "(t4 IS NOT NULL)",
}
_GRADED_W = " + ".join(f"CASE WHEN {c} THEN {w} ELSE 0 END" for w, c in _GRADED.items())
_REMAINING_W = " + ".join(f"CASE WHEN {c} THEN 0 ELSE {w} END" for w, c in _GRADED.items())

MAKEUP_EFFECT_SQL = _graded_with_weights(f"""
SELECT student_id, course_code, course_name, CAST(s AS DOUBLE) AS score, CAST(s0 AS DOUBLE) AS score_without,
       CAST(s - s0 AS DOUBLE) AS lift
FROM (SELECT *, ROUND({_RAW}, 2) AS s, ROUND({_WITHOUT}, 2) AS s0 FROM gw) WHERE s > s0
""")

REMAINING_WEIGHT_SQL = _graded_with_weights(f"""
SELECT student_id, course_code, course_name,
       CAST({_GRADED_W} AS DECIMAL(12,6)) AS graded_weight, CAST({_REMAINING_W} AS DECIMAL(12,6)) AS remaining_weight
FROM gw
""")

# DuckDB divides decimals in binary floating point, so the needed average is
# rounded with exact integer arithmetic: n / d in hundredths, half up.
NEEDED_GRADE_TO_PASS_SQL = _graded_with_weights(f"""
SELECT student_id, course_code, course_name, CAST(ROUND(raw, 2) AS DOUBLE) AS score, rem AS remaining_weight,
       CAST(h AS DOUBLE) / 100 AS needed_average, h <= 1000 AS reachable
FROM (
    SELECT *, (2 * n * 100 + d) // (2 * d) AS h
    FROM (
        SELECT *, CAST((6 - raw) * 10000000000 AS HUGEINT) AS n, CAST(rem * 1000000 AS HUGEINT) * 10000 AS d
        FROM (SELECT *, {_RAW} AS raw, CAST({_REMAINING_W} AS DECIMAL(12,6)) AS rem FROM gw)
        WHERE ROUND(raw, 2) < 6 AND rem > 0
    )
)
""")

_BEST = _raw_sql(*[f"CASE WHEN {_GRADED[w]} THEN {g} ELSE 10 END" for w, g in zip(_GRADED, ("p1", "p2", "p3", "p4", "t1", "t2", "t3", "t4"))])

BEST_WORST_SCORE_SQL = _graded_with_weights(f"""
SELECT student_id, course_code, course_name, CAST(ROUND({_RAW}, 2) AS DOUBLE) AS score,
       CAST(ROUND({_BEST}, 2) AS DOUBLE) AS best_score, ROUND({_BEST}, 2) >= 6 AS can_still_pass
FROM gw
""")

_RESCUE = _raw_sql("p1", "p2", "p3", "p4", "t1", "t2", "t3", "t4", "COALESCE(sub1, 10)", "COALESCE(sub2, 10)")

MAKEUP_RESCUE_SQL = _graded_with_weights(f"""
SELECT student_id, course_code, course_name, CAST(ROUND({_RAW}, 2) AS DOUBLE) AS score,
       CAST(ROUND({_RESCUE}, 2) AS DOUBLE) AS rescue_score, ROUND({_RESCUE}, 2) >= 6 AS rescued
FROM gw WHERE ROUND({_RAW}, 2) < 6 AND (sub1 IS NULL OR sub2 IS NULL)
""")


def _accepted_weight_cell(c: str) -> str:
    blank = f"({c} IS NULL OR trim({c}) = '')"
    dot = f"regexp_full_match({c}, '" + r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*" + "')"
    return f"({blank} OR ({dot} AND TRY_CAST(trim({c}) AS DECIMAL(9,6)) IS NOT NULL))"


_PESOS = ("peso_p1", "peso_p2", "peso_p3", "peso_p4", "peso_t1", "peso_t2", "peso_t3", "peso_t4")

WEIGHTS_CHANGE_IMPACT_SQL = _graded_with_weights("").split(", gw AS (")[0] + f""", newest AS (
    SELECT cod_disc AS course_code,
           {", ".join(f"CASE WHEN trim({c}) = '' THEN NULL ELSE CAST(trim({c}) AS DECIMAL(9,6)) END AS w_{c[5:]}" for c in _PESOS)}
    FROM weight_lines
    WHERE load_id = (SELECT MAX(load_id) FROM weight_lines)
      AND {" AND ".join(_accepted_weight_cell(c) for c in _PESOS)}
), both_weights AS (
    SELECT 'old' AS side, course_code, w_p1, w_p2, w_p3, w_p4, w_t1, w_t2, w_t3, w_t4 FROM weights
    UNION ALL
    SELECT 'new', course_code, w_p1, w_p2, w_p3, w_p4, w_t1, w_t2, w_t3, w_t4 FROM newest
), sides AS (
    SELECT f.student_id, f.course_code, f.course_name, f.side,
           MIN(ROUND(
               f.p1 * COALESCE(CAST(w.w_p1 AS DECIMAL(9,6)), 0) + f.p2 * COALESCE(CAST(w.w_p2 AS DECIMAL(9,6)), 0)
             + f.p3 * COALESCE(CAST(w.w_p3 AS DECIMAL(9,6)), 0) + f.p4 * COALESCE(CAST(w.w_p4 AS DECIMAL(9,6)), 0)
             + f.t1 * COALESCE(CAST(w.w_t1 AS DECIMAL(9,6)), 0) + f.t2 * COALESCE(CAST(w.w_t2 AS DECIMAL(9,6)), 0)
             + f.t3 * COALESCE(CAST(w.w_t3 AS DECIMAL(9,6)), 0) + f.t4 * COALESCE(CAST(w.w_t4 AS DECIMAL(9,6)), 0), 2)) AS s
    FROM (SELECT *, 'old' AS side FROM final UNION ALL SELECT *, 'new' AS side FROM final) f
    LEFT JOIN both_weights w ON w.side = f.side AND w.course_code = f.course_code
    GROUP BY ALL
)
SELECT o.student_id, o.course_code, o.course_name, CAST(o.s AS DOUBLE) AS old_score, CAST(n.s AS DOUBLE) AS new_score,
       o.s >= 6 AS old_passed, n.s >= 6 AS new_passed
FROM sides o JOIN sides n
  ON o.side = 'old' AND n.side = 'new' AND o.student_id = n.student_id
 AND o.course_code = n.course_code AND o.course_name IS NOT DISTINCT FROM n.course_name
WHERE o.s <> n.s
"""
