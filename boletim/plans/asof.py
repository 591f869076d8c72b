"""The gradebook as it stood after any load, for many loads in one plan.

Per-load changes (``boletim.plans.loads``) give every key a sequence of
values; turned into validity intervals [valid_from, valid_to), the state
after load ``e`` is the set of intervals containing ``e``. A score can only
change at a load that wrote one of the student's rows or brought a weights
version, so scoring the state at those *event* loads, for those students
only, yields every score the term went through without replaying 60 loads.

The interval join is on ``student_id``: each student's intervals meet that
student's events, a number bounded by enrollment and loads, not by how often
a client re-sent its feed.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boletim.operators import merge
from boletim.operators.scoring import score_courses
from boletim.operators.weights import stored_weights, version_ids
from boletim.plans import loads as L
from boletim.policy import DEFAULT_POLICY, GradingPolicy
from boletim.schema import ASSESSMENTS, OFFERINGS, WEIGHT_COLUMNS
from boletim.session import broadcast_if_small, cut_lineage

OFFERING_VALUES = ("course_code", "course_name", "section_code", "enrollment_status")


@dataclass
class LoadedTerm:
    """Stored tables plus the per-load changes and weights versions of the raw loads."""

    base_offerings: DataFrame
    base_assessments: DataFrame
    base_weights: DataFrame
    offering_changes: DataFrame
    assessment_changes: DataFrame
    weight_lines: DataFrame
    base_load: int
    last_load: int

    def state(self, upto: int | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Offerings, assessments and weights after load ``upto`` (default: all)."""
        oc, ac = self.offering_changes, self.assessment_changes
        if upto is not None:
            oc = oc.where(F.col("load_id") <= upto)
            ac = ac.where(F.col("load_id") <= upto)
        offerings = merge.upsert(self.base_offerings, oc, L.OFFERING_KEY).select(*OFFERINGS.fieldNames())
        assessments = merge.upsert(self.base_assessments, ac, L.ASSESSMENT_KEY).select(*ASSESSMENTS.fieldNames())
        return offerings, assessments, self.weights_at(upto)

    def weights_at(self, upto: int | None) -> DataFrame:
        from boletim.operators.weights import refresh_weights

        return refresh_weights(self.base_weights, self.weight_lines, upto)


def loaded_term(tables, raw, base_load: int, materialise: bool = True, reuse_changes: bool = True) -> LoadedTerm:
    """Stored tables and per-load changes. ``materialise`` checkpoints the
    scanned feed once (its items, documents and rejects feed several branches);
    ``reuse_changes`` checkpoints the changes too, for plans that read them more
    than once (trajectories, incremental refreshes)."""
    w = L.load_writes(raw.feed_documents, raw.override_lines, materialise=materialise)
    ids = raw.load_ids()
    offering_changes = L.load_changes(w.offerings, L.OFFERING_KEY)
    assessment_changes = L.load_changes(w.assessments, L.ASSESSMENT_KEY)
    if materialise and reuse_changes:
        offering_changes, assessment_changes = cut_lineage(offering_changes), cut_lineage(assessment_changes)
    return LoadedTerm(
        base_offerings=tables.offerings,
        base_assessments=tables.assessments,
        base_weights=tables.weights,
        offering_changes=offering_changes,
        assessment_changes=assessment_changes,
        weight_lines=raw.weight_lines,
        base_load=base_load,
        last_load=ids[-1] if ids else base_load,
    )


def intervals(base: DataFrame, changes: DataFrame, key, values, base_load: int) -> DataFrame:
    """Validity intervals of every row: complete keys run until their next
    change; rows with a NULL key part are added at their load and never end."""
    k = list(key)
    complete = merge.key_is_complete(k)
    stored = base.select(*k, *values).withColumn("load_id", F.lit(base_load).cast("bigint"))
    loaded = changes.select(*k, *values, "load_id")
    rows = stored.unionByName(loaded)
    # The next strictly later load of the key ends a row; stored rows that
    # repeat a key all end at the key's first change.
    later = Window.partitionBy(*k).orderBy("load_id").rangeBetween(1, Window.unboundedFollowing)
    keyed = rows.where(complete).withColumn("valid_to", F.min("load_id").over(later))
    loose = rows.where(~complete).withColumn("valid_to", F.lit(None).cast("bigint"))
    return keyed.unionByName(loose).withColumnRenamed("load_id", "valid_from")


def student_events(term: LoadedTerm) -> DataFrame:
    """(student_id, as_of): the base load for every student, each load that
    wrote one of the student's rows, and every weights version load."""
    base_students = term.base_offerings.select("student_id").unionByName(term.base_assessments.select("student_id"))
    changed = term.offering_changes.select("student_id", "load_id").unionByName(
        term.assessment_changes.select("student_id", "load_id")
    )
    students = base_students.unionByName(changed.select("student_id")).distinct()
    events = changed.where(F.col("load_id") > term.base_load).distinct()
    base_events = students.withColumn("load_id", F.lit(term.base_load).cast("bigint"))
    versions = [v for v in version_ids(term.weight_lines) if v > term.base_load]
    out = base_events.unionByName(events)
    if versions:
        every = students.withColumn("load_id", F.explode(F.array(*[F.lit(v).cast("bigint") for v in versions])))
        out = out.unionByName(every)
    return out.distinct().withColumnRenamed("load_id", "as_of")


def weights_catalog(term: LoadedTerm) -> tuple[DataFrame, list[int]]:
    """Every version of the weights with its ``version`` (the load that brought
    it), and the versions in order; the stored weights are the first."""
    accepted, _ = L.weight_versions(term.weight_lines)
    catalog = stored_weights(term.base_weights).withColumn("version", F.lit(term.base_load).cast("bigint")).unionByName(
        accepted.where(F.col("load_id") > term.base_load).select(F.col("load_id").alias("version"), "course_code", *WEIGHT_COLUMNS)
    )
    return catalog, [term.base_load] + [v for v in version_ids(term.weight_lines) if v > term.base_load]


def weights_by_event(term: LoadedTerm, as_of_loads: DataFrame) -> DataFrame:
    """The weights catalog in force at each distinct ``as_of``."""
    catalog, versions = weights_catalog(term)
    in_force = F.lit(term.base_load).cast("bigint")
    for v in versions[1:]:
        in_force = F.when(F.col("as_of") >= v, F.lit(v).cast("bigint")).otherwise(in_force)
    per_as_of = as_of_loads.select("as_of").distinct().withColumn("version", in_force)
    return per_as_of.join(broadcast_if_small(catalog), "version").drop("version")


def summaries_at(term: LoadedTerm, events: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Summary rows (as_of, student, code, name, pass_mark, score, status, and
    the decimal ``score_dec``) for every (student_id, as_of) event."""
    off_iv = intervals(term.base_offerings, term.offering_changes, L.OFFERING_KEY, OFFERING_VALUES, term.base_load)
    ass_iv = intervals(
        term.base_assessments.where(F.col("grade").isNotNull()),
        term.assessment_changes,
        L.ASSESSMENT_KEY,
        ("grade",),
        term.base_load,
    )

    def at_events(iv: DataFrame) -> DataFrame:
        live = (F.col("valid_from") <= F.col("as_of")) & (F.col("valid_to").isNull() | (F.col("as_of") < F.col("valid_to")))
        return iv.join(events, "student_id").where(live).drop("valid_from", "valid_to")

    offerings = at_events(off_iv)
    assessments = at_events(ass_iv)
    weights = weights_by_event(term, events)
    scored = score_courses(offerings, assessments, weights, policy, keys=("as_of",))
    return summary_with_decimal(scored, policy)


def summary_with_decimal(scored: DataFrame, policy: GradingPolicy) -> DataFrame:
    from boletim.operators.scoring import status_from_raw_gap

    s = status_from_raw_gap(scored, policy)
    return s.select(
        "as_of", "student_id", "course_code", "course_name",
        F.col("pass_mark").cast("double").alias("pass_mark"),
        F.col("score").cast("double").alias("score"),
        "status",
        F.col("score").alias("score_dec"),
    )


def without_repeats(base: DataFrame, changes: DataFrame, key, values, base_load: int) -> DataFrame:
    """``changes`` without those that leave a key's ``values`` as they were.
    Feeds send the whole grade list at every load, so most changes go."""
    k = list(key)
    stored = base.select(*k, *values, F.lit(base_load).cast("bigint").alias("load_id"))
    by_load = Window.partitionBy(*k).orderBy("load_id")
    value = F.struct(*values)
    # The first change after repeated stored rows ends them all, whatever its values.
    repeated = F.coalesce(F.lag("load_id", 2).over(by_load) == base_load, F.lit(False)) & (F.lag("load_id").over(by_load) == base_load)
    same = F.lag(value).over(by_load).eqNullSafe(value) & ~repeated
    complete = merge.key_is_complete(k)
    rows = stored.where(complete).unionByName(changes.where(complete).select(*stored.columns)).withColumn("_same", same)
    kept = rows.where((F.col("load_id") > base_load) & ~F.col("_same")).drop("_same")
    return kept.unionByName(changes.where(~complete).select(*stored.columns))


def score_trajectory(term: LoadedTerm, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Each course's score after the base load and after every later load
    where it changed; a course appearing counts as a change. A code with
    several weights rows counts its smallest score."""
    o = without_repeats(term.base_offerings, term.offering_changes, L.OFFERING_KEY, OFFERING_VALUES, term.base_load)
    a = without_repeats(term.base_assessments, term.assessment_changes, L.ASSESSMENT_KEY, ("grade",), term.base_load)
    term = replace(term, offering_changes=cut_lineage(o), assessment_changes=cut_lineage(a))
    events = student_events(term)
    rows = summaries_at(term, events, policy)
    per_course = rows.groupBy("as_of", "student_id", "course_code", "course_name").agg(F.min("score_dec").alias("s"))
    prev_event = events.withColumn(
        "_prev_event", F.lag("as_of").over(Window.partitionBy("student_id").orderBy("as_of"))
    )
    tagged = per_course.join(prev_event, ["student_id", "as_of"])
    w = Window.partitionBy("student_id", "course_code", "course_name").orderBy("as_of")
    seen_prev = F.lag("as_of").over(w)
    prev_score = F.lag("s").over(w)
    changed = (
        F.col("_prev_event").isNull()
        | seen_prev.isNull()
        | (seen_prev != F.col("_prev_event"))
        | (prev_score != F.col("s"))
    )
    out = tagged.withColumn("_changed", changed).where("_changed")
    return out.select(
        "student_id", "course_code", "course_name", F.col("as_of").alias("load_id"), F.col("s").cast("double").alias("score")
    )
