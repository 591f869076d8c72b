"""Keep a stored performance summary current, load by load.

A load can only change the summary rows of the students it wrote to, plus
the students of the courses whose weights a new version changed. Loads applied
by an earlier call are not computed again. For each load the store receives, for exactly those students, their complete set of
summary rows as of that load: the rows replace the student's previous rows
(courses that no longer exist disappear with them), and a student left with
no course gets a tombstone row. Rows are written per load under a run
folder, each load is committed with a marker, and ``applied/<load>`` records
the last load applied. The current summary is, per student, the rows of the
latest committed load that touched them, or the initial summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boletim.plans import asof
from boletim.plans.loads import OFFERING_KEY
from boletim.plans.store import new_run_id
from boletim.policy import DEFAULT_POLICY, GradingPolicy
from boletim.schema import WEIGHT_COLUMNS
from boletim.session import broadcast_if_small, cut_lineage, fs_exists, fs_list, fs_read_text, fs_write_text

SUMMARY = ("student_id", "course_code", "course_name", "pass_mark", "score", "status")


def reweighted_courses(term: asof.LoadedTerm) -> DataFrame:
    """(as_of, course_code): courses whose weights differ from the version before."""
    catalog, versions = asof.weights_catalog(term)
    rows = F.sort_array(F.collect_list(F.struct(*WEIGHT_COLUMNS)))
    listed = catalog.groupBy(F.col("version").alias("as_of"), "course_code").agg(rows.alias("rows"))
    following = F.lit(None).cast("bigint")
    for version, following_version in zip(versions, versions[1:]):
        following = F.when(F.col("as_of") == version, F.lit(following_version).cast("bigint")).otherwise(following)
    before = listed.select(following.alias("as_of"), "course_code", F.col("rows").alias("before")).where("as_of IS NOT NULL")
    both = listed.where(F.col("as_of") > term.base_load).join(before, ["as_of", "course_code"], "full")
    return both.where(~F.col("rows").eqNullSafe(F.col("before"))).select("as_of", "course_code")


def touched_students(term: asof.LoadedTerm, after: int | None = None) -> DataFrame:
    """(student_id, as_of) for every load later than ``after`` that can change a
    student's summary; without ``after``, the stored state of every student too."""
    changed = [c.select("student_id", F.col("load_id").alias("as_of")) for c in (term.offering_changes, term.assessment_changes)]
    taken = asof.intervals(term.base_offerings, term.offering_changes, OFFERING_KEY, ("course_code",), term.base_load)
    taken = taken.join(broadcast_if_small(reweighted_courses(term)), "course_code")
    in_force = (F.col("valid_from") <= F.col("as_of")) & (F.col("valid_to").isNull() | (F.col("as_of") < F.col("valid_to")))
    events = changed[0].unionAll(changed[1]).unionAll(taken.where(in_force).select("student_id", "as_of"))
    events = events.where(F.col("as_of") > (term.base_load if after is None else after))
    if after is None:
        events = events.unionAll(term.base_offerings.select("student_id", F.lit(term.base_load).cast("bigint").alias("as_of")))
    return events.distinct()


def write_refresh(spark: SparkSession, root: str, term: asof.LoadedTerm, policy: GradingPolicy = DEFAULT_POLICY) -> str:
    """Write the summary rows that every load after the last applied one replaces,
    commit the loads in order and record the last load applied."""
    run = new_run_id()
    events = cut_lineage(touched_students(term, last_applied(spark, root)))
    rows = asof.summaries_at(term, events, policy).select("as_of", *SUMMARY)
    tombstones = events.join(rows.select("student_id", "as_of").distinct(), ["student_id", "as_of"], "left_anti")
    marked = rows.withColumn("_tombstone", F.lit(False)).unionByName(
        tombstones.select(
            "as_of", "student_id",
            *[F.lit(None).cast(t).alias(c) for c, t in (("course_code", "string"), ("course_name", "string"), ("pass_mark", "double"), ("score", "double"), ("status", "string"))],
        ).withColumn("_tombstone", F.lit(True))
    )
    out = f"{root}/runs/{run}/summary"
    marked.withColumnRenamed("as_of", "load_id").hint("rebalance", "load_id").write.mode("errorifexists").partitionBy(
        "load_id"
    ).parquet(out)
    loads = sorted(r[0] for r in events.select("as_of").distinct().collect())
    for load in loads:
        marker = f"{root}/commits/load-{load:06d}"
        if not fs_exists(spark, marker):
            fs_write_text(spark, marker, run)
    if loads:
        fs_write_text(spark, f"{root}/applied/{loads[-1]:06d}-{run}", str(loads[-1]))
    return run


def last_applied(spark: SparkSession, root: str) -> int | None:
    names = fs_list(spark, f"{root}/applied")
    return int(names[-1].split("-")[0]) if names else None


def read_summary(spark: SparkSession, root: str) -> DataFrame:
    """The current summary: each student's rows from their latest committed load."""
    by_run: dict[str, list[int]] = {}
    for name in fs_list(spark, f"{root}/commits"):
        by_run.setdefault(fs_read_text(spark, f"{root}/commits/{name}").strip(), []).append(int(name[5:]))
    parts = [spark.read.parquet(f"{root}/runs/{run}/summary").where(F.col("load_id").isin(ls)) for run, ls in by_run.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    latest = F.max("load_id").over(Window.partitionBy("student_id"))
    current = rows.withColumn("_latest", latest).where((F.col("load_id") == F.col("_latest")) & ~F.col("_tombstone"))
    return current.select(*SUMMARY)
