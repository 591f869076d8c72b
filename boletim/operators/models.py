"""Statistical models over the gradebook.

``ability_difficulty_fit`` fits grade = student ability + course difficulty by
least squares. With the abilities eliminated, the difficulties solve a linear
system whose matrix is never built: conjugate gradients only need its product
with a vector, which is one pass over the grade sums per student and course.
The vectors are tables with one row per course, so neither the number of
students nor that of courses is limited by the driver's memory. Difficulties
are centred to mean zero within each connected group of students and courses,
which fixes the one free constant per group.

``pass_outcome_model`` is a logistic regression (Spark MLlib) on early grades
and course weights, trained on past-term outcomes.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boletim.operators.components import connected_components
from boletim.operators.course_stats import IN_PROGRESS, PAST_FAILED, PAST_PASSED
from boletim.policy import DEFAULT_POLICY, GradingPolicy
from boletim.schema import WEIGHT, WEIGHT_COLUMNS
from boletim.session import BROADCAST_ROW_LIMIT, broadcast_if_small, cut_lineage

# The fit ends when the remaining error, relative to that of equal difficulties,
# is below this.
PRECISION = 1e-8


def graded_rows(offerings: DataFrame, assessments: DataFrame, policy: GradingPolicy = DEFAULT_POLICY, low=0, high=10) -> DataFrame:
    """(student_id, course_code, grade) for known slots with grades in [low, high]."""
    a = assessments.where(
        F.col("slot").isin(list(policy.slots)) & F.col("grade").between(low, high) & F.col("offering_id").isNotNull()
    ).select("student_id", "offering_id", F.col("grade").cast("double").alias("grade"))
    o = offerings.where(F.col("course_code").isNotNull()).select("student_id", "offering_id", "course_code")
    return a.join(o, ["student_id", "offering_id"]).select("student_id", "course_code", "grade")


def _course_residual(sums: DataFrame, values: DataFrame, value: str, result: str) -> DataFrame:
    """(course_code, result): over all grades of a course, the sum of the
    course's value less the mean value of the student's grades."""
    mean = F.sum(F.col("cnt") * F.col(value)).over(Window.partitionBy("student_id")) / F.col("n_s")
    apart = sums.join(values, "course_code").withColumn("_apart", F.col("cnt") * (F.col(value) - mean))
    return apart.groupBy("course_code").agg(F.sum("_apart").alias(result))


def _difficulties(sums: DataFrame) -> DataFrame:
    """(course_code, d, n_grades) from the grade sums per student and course."""
    mean = F.sum("g_sum").over(Window.partitionBy("student_id")) / F.col("n_s")
    start = sums.withColumn("_b", F.col("g_sum") - F.col("cnt") * mean).groupBy("course_code").agg(
        F.sum("cnt").alias("n_grades"), F.sum("_b").alias("r")
    )
    state = cut_lineage(start.select("course_code", "n_grades", F.lit(0.0).alias("d"), "r", (F.col("r") / F.col("n_grades")).alias("p")))
    small, first = state.count() <= BROADCAST_ROW_LIMIT, None
    while True:
        vector = state.select("course_code", "p")
        product = _course_residual(sums, F.broadcast(vector) if small else vector, "p", "ap")
        state = cut_lineage(state.join(product, "course_code"))
        error, curve, cross, square = state.agg(
            F.sum(F.col("r") * F.col("r") / F.col("n_grades")),
            F.sum(F.col("p") * F.col("ap")),
            F.sum(F.col("r") * F.col("ap") / F.col("n_grades")),
            F.sum(F.col("ap") * F.col("ap") / F.col("n_grades")),
        ).first()
        first = error if first is None else first
        if not error or error <= PRECISION**2 * first or curve <= 0:
            return state.select("course_code", "d", "n_grades")
        step = error / curve
        turn = max(0.0, error - 2 * step * cross + step * step * square) / error
        r = F.col("r") - step * F.col("ap")
        state = state.select(
            "course_code", "n_grades", (F.col("d") + step * F.col("p")).alias("d"), r.alias("r"), (r / F.col("n_grades") + turn * F.col("p")).alias("p")
        )


def _centred(difficulties: DataFrame, sums: DataFrame) -> DataFrame:
    """Difficulties shifted to average zero over the courses of each group that
    students connect."""
    least = F.min("course_code").over(Window.partitionBy("student_id"))
    groups = connected_components(sums.select(F.col("course_code").alias("a"), least.alias("b")))
    grouped = difficulties.join(groups.withColumnRenamed("node", "course_code"), "course_code", "left")
    group = Window.partitionBy(F.coalesce("component", "course_code"))
    return grouped.select("course_code", (F.col("d") - F.avg("d").over(group)).alias("d"), "n_grades")


def ability_difficulty_fit(offerings: DataFrame, assessments: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """(entity, entity_key, estimate, n_grades) of every student and course code."""
    rows = graded_rows(offerings, assessments, policy)
    per_course = rows.groupBy("student_id", "course_code").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("grade").alias("g_sum")
    )
    sums = cut_lineage(per_course.withColumn("n_s", F.sum("cnt").over(Window.partitionBy("student_id"))))
    courses = cut_lineage(_centred(_difficulties(sums), sums))
    abilities = sums.join(broadcast_if_small(courses.select("course_code", "d")), "course_code").groupBy("student_id").agg(
        (F.sum(F.col("g_sum") - F.col("cnt") * F.col("d")) / F.sum("cnt")).alias("estimate"),
        F.sum("cnt").alias("n_grades"),
    )
    return abilities.select(
        F.lit("student").alias("entity"), F.col("student_id").cast("string").alias("entity_key"), "estimate", "n_grades"
    ).unionByName(
        courses.select(F.lit("course").alias("entity"), F.col("course_code").alias("entity_key"), F.col("d").alias("estimate"), "n_grades")
    )


FEATURES = ("p1", "p2", "t1", "has_p1", "has_p2", "has_t1", *WEIGHT_COLUMNS)


def offering_features(offerings: DataFrame, assessments: DataFrame, weights: DataFrame) -> DataFrame:
    """Per (student, offering): best P1, P2 and T1 (0 when missing, with
    indicators), the course weights (0 when missing) and the enrollment status."""
    best = assessments.where(F.col("offering_id").isNotNull() & F.col("grade").isNotNull()).groupBy("student_id", "offering_id").agg(
        *[F.max(F.when(F.col("slot") == s, F.col("grade"))).cast("double").alias(s.lower()) for s in ("P1", "P2", "T1")]
    )
    w = weights.where(F.col("course_code").isNotNull()).groupBy("course_code").agg(
        *[F.min(F.col(c).cast(WEIGHT)).cast("double").alias(c) for c in WEIGHT_COLUMNS]
    )
    base = offerings.where(F.col("offering_id").isNotNull()).select("student_id", "offering_id", "course_code", "enrollment_status")
    joined = base.join(best, ["student_id", "offering_id"], "left").join(broadcast_if_small(w), "course_code", "left")
    filled = joined.select(
        "student_id", "offering_id", "enrollment_status",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("p1", "p2", "t1")],
        *[F.col(c).isNotNull().cast("double").alias(f"has_{c}") for c in ("p1", "p2", "t1")],
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in WEIGHT_COLUMNS],
    )
    return filled


def fit_pass_model(features: DataFrame):
    train = features.where(F.col("enrollment_status").isin(PAST_PASSED, PAST_FAILED)).withColumn(
        "label", (F.col("enrollment_status") == F.lit(PAST_PASSED)).cast("double")
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(maxIter=100, regParam=0.001, featuresCol="features", labelCol="label").fit(assembler.transform(train))
    return assembler, model


def predict_pass(assembler, model, rows: DataFrame) -> DataFrame:
    scored = model.transform(assembler.transform(rows))
    return scored.select("student_id", "offering_id", vector_to_array("probability")[1].alias("p_pass"))


def pass_outcome_model(offerings: DataFrame, assessments: DataFrame, weights: DataFrame) -> DataFrame:
    """p_pass for every in-progress offering, from a model of past outcomes."""
    features = offering_features(offerings, assessments, weights)
    assembler, model = fit_pass_model(features)
    current = features.where(F.col("enrollment_status") == F.lit(IN_PROGRESS))
    return predict_pass(assembler, model, current)
