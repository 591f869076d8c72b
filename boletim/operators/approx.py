"""Sketches and samples over the summary.

* ``approx_score_quantiles`` uses Spark's mergeable quantile sketch
  (``percentile_approx``) with a rank error well under one percent.
* ``approx_distinct_students_per_course`` uses one theta sketch per code, large
  enough to count small courses exactly.
* ``approx_frequent_failed_courses`` needs no sketch: the number of course
  codes is small, so a grouped count with map-side combine is both exact and
  cheaper than a heavy-hitters summary.
* ``stratified_audit_sample`` draws an exact-size random sample per code
  without sorting any code's rows in one task: rows get a seeded uniform hash,
  per-code hash histograms locate the cut, and only the rows of one histogram
  bucket per code are ordered.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boletim.policy import DEFAULT_POLICY, GradingPolicy
from boletim.session import broadcast_if_small

QUANTILE_ACCURACY = 10_000
SKETCH_SIZE = 15
HASH_BUCKETS = 1 << 20


def approx_score_quantiles(summary: DataFrame, points=(0.5, 0.9)) -> DataFrame:
    q = F.percentile_approx(F.col("score"), list(points), QUANTILE_ACCURACY)
    agg = summary.groupBy("course_code").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
    cols = [F.col("_q")[i].alias(f"q{int(round(p * 100))}") for i, p in enumerate(points)]
    return agg.select("course_code", "n_rows", *cols)


def approx_distinct_students_per_course(offerings: DataFrame) -> DataFrame:
    """Distinct students per course code from one sketch each: exact up to
    about 2 ** ``SKETCH_SIZE`` students, within about one percent beyond."""
    coded = offerings.where(F.col("course_code").isNotNull())
    sketch = F.theta_sketch_agg("student_id", SKETCH_SIZE)
    return coded.groupBy("course_code").agg(F.theta_sketch_estimate(sketch).cast("bigint").alias("approx_students"))


def approx_frequent_failed_courses(summary: DataFrame, share: float = 0.01, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    failing = summary.where(F.col("status") != F.lit(policy.passed_label))
    counts = failing.groupBy("course_code").agg(F.count(F.lit(1)).alias("approx_failing"))
    # One row per course of the catalog: small enough for a window over all of them.
    total = F.sum("approx_failing").over(Window.partitionBy())
    return counts.withColumn("_total", total).where(F.col("approx_failing") >= F.col("_total") * share).drop("_total")


def stratified_sample(df: DataFrame, stratum: str, fraction: float, seed: int, columns) -> DataFrame:
    """Exactly max(1, round_half_up(fraction * n)) rows of each stratum of n
    rows, uniformly without replacement; the same seed gives the same rows."""
    # Exact duplicate rows are numbered (a window over each group of identical
    # rows only) so that each copy is drawn independently and the numbering,
    # like the hash, does not depend on partitioning.
    dup = Window.partitionBy(*[F.col(c) for c in columns]).orderBy(F.lit(1))
    rows = df.withColumn("_rid", F.row_number().over(dup))
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in columns], F.col("_rid")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    rows = rows.withColumn("_u", u).withColumn("_b", F.floor(F.col("_u") * HASH_BUCKETS).cast("bigint"))
    sizes = rows.groupBy(stratum).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_k", F.greatest(F.lit(1), F.round(F.col("_n").cast("decimal(20,0)") * F.lit(Decimal(str(fraction)))).cast("bigint"))
    )
    hist = rows.groupBy(stratum, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(stratum).orderBy("_b")
    cum = hist.withColumn("_cum", F.sum("_c").over(w)).join(sizes, stratum)
    cut = (
        cum.where(F.col("_cum") >= F.col("_k"))
        .groupBy(stratum)
        .agg(F.min(F.struct("_b", (F.col("_k") - F.col("_cum") + F.col("_c")).alias("_need"))).alias("_cut"))
        .select(stratum, F.col("_cut._b").alias("_cut_b"), F.col("_cut._need").alias("_need"))
    )
    tagged = rows.join(broadcast_if_small(cut), stratum)
    below = tagged.where(F.col("_b") < F.col("_cut_b"))
    edge = tagged.where(F.col("_b") == F.col("_cut_b"))
    ranked = edge.withColumn("_r", F.row_number().over(Window.partitionBy(stratum).orderBy("_u", "_rid"))).where(
        F.col("_r") <= F.col("_need")
    )
    return below.select(*df.columns).unionByName(ranked.select(*df.columns))


def stratified_audit_sample(summary: DataFrame, fraction: float = 0.05, seed: int = 7) -> DataFrame:
    cols = ["student_id", "course_code", "course_name", "pass_mark", "score", "status"]
    return stratified_sample(summary, "course_code", fraction, seed, cols)
