"""Named jobs: one function of ``(spark, tables_dir)`` per job.

Each job reads the gradebook tables under ``tables_dir`` (see
``boletim.sources.tables``) and returns a lazy DataFrame; nothing is collected.
Jobs that persist intermediate state write under the session's checkpoint
folder (``boletim.session.checkpoint_dir``). Jobs that store tables or rejected
rows besides what they return take the folder for them as ``output_dir``; by
default that is a new folder under the checkpoint folder.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.operators import approx, audits, completeness, course_stats, diagnosis, export, graph, merge, models, reports, scoring, stale_grades, study_plan, whatif
from boletim.operators import weights as weights_ops
from boletim.plans import asof, history, loads, refresh, snapshots
from boletim.plans import ingest as ingest_plan
from boletim.plans.calendar import DEFAULT_CALENDAR
from boletim.policy import DEFAULT_POLICY
from boletim.functions.convert import utc_date
from boletim.schema import ASSESSMENTS, OFFERINGS, WEIGHT_COLUMNS
from boletim.session import cut_lineage, new_work_dir
from boletim.sources import feed, lines
from boletim.sources.tables import GradebookTables
from boletim.streaming import gradebook_stream, student_streams


def _tables(spark: SparkSession, tables_dir: str) -> GradebookTables:
    return GradebookTables(spark, tables_dir)


def performance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every student's courses with make-up substitution and status."""
    t = _tables(spark, tables_dir)
    return reports.performance_summary(t.offerings, t.assessments, t.weights)


def performance_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final slot grades, score and the rounded-gap status per student course."""
    t = _tables(spark, tables_dir)
    return reports.performance_detail(t.offerings, t.assessments, t.weights)


# ---------------------------------------------------------------------------
# Raw inputs: scanning, conversion and rejects
# ---------------------------------------------------------------------------

ITEM_OUT = ("doc_id", "student_id", "load_id", "item_pos", *feed.ITEM_COLUMNS)


def _parsed(t: GradebookTables):
    return feed.parse_documents(t.feed_documents)


def scan_feed(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every item of every valid feed document, fields kept as text. The ids of
    documents that are not valid JSON are written to ``rejected_documents``."""
    output_dir = output_dir or new_work_dir(spark, "feed-scan")
    loads.scan_with_documents(_parsed(_tables(spark, tables_dir))).write.parquet(f"{output_dir}/scanned")
    scanned = spark.read.parquet(f"{output_dir}/scanned")
    rejected = scanned.where(~F.col("valid")).select("doc_id", "student_id", "load_id")
    rejected.write.parquet(f"{output_dir}/rejected_documents")
    return scanned.where(F.col("item_pos").isNotNull()).select(*ITEM_OUT)


def scan_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight file lines: course code and eight weight cells as text."""
    return lines.scan_weights(_tables(spark, tables_dir).weight_lines)


def scan_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manual override lines with their eight cells as text, in file order."""
    return lines.scan_overrides(_tables(spark, tables_dir).override_lines)


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed items cast to the assessment types; failures become NULL."""
    return feed.conform_schema(feed.scan_feed(_parsed(_tables(spark, tables_dir))))


def project_offerings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed items as typed offering rows."""
    return feed.project_offerings(feed.scan_feed(_parsed(_tables(spark, tables_dir))))


def project_assessments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed items as typed assessment rows."""
    return feed.project_assessments(feed.scan_feed(_parsed(_tables(spark, tables_dir))))


def reject_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item, the fields whose text fails to convert; invalid bodies once."""
    return feed.reject_bad_rows(_parsed(_tables(spark, tables_dir)))


# ---------------------------------------------------------------------------
# Keyed merges of one load, and of all loads
# ---------------------------------------------------------------------------


def _raw(t: GradebookTables) -> ingest_plan.RawLoads:
    return ingest_plan.raw_loads(t)


def _first_load(t: GradebookTables) -> int:
    return ingest_plan.first_raw_load(_raw(t))


def upsert_offerings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored offerings after merging the course fields of the first raw load."""
    t = _tables(spark, tables_dir)
    first = _first_load(t)
    w = loads.load_writes(t.feed_documents.where(F.col("load_id") == first), None)
    return merge.upsert_offerings(t.offerings, w.offerings.drop("load_id")).select(*OFFERINGS.fieldNames())


def upsert_assessments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored assessments after merging the accepted feed grades of the first raw load."""
    t = _tables(spark, tables_dir)
    first = _first_load(t)
    w = loads.load_writes(t.feed_documents.where(F.col("load_id") == first), None)
    return merge.upsert_assessments(t.assessments, w.feed_assessments.drop("load_id")).select(*ASSESSMENTS.fieldNames())


def apply_overrides(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stored assessments after applying every accepted override line in
    (load, student, line) order, without feed documents. The other lines are
    written to ``rejected_lines`` with the names of their failing cells."""
    t = _tables(spark, tables_dir)
    converted = lines.convert_override_lines(lines.scan_overrides(t.override_lines))
    rejected = converted.where(F.size("failed_columns") > 0).select("student_id", "load_id", "line_no", "failed_columns")
    rejected.write.parquet(f"{output_dir or new_work_dir(spark, 'overrides')}/rejected_lines")
    accepted = converted.where(F.size("failed_columns") == 0).withColumn(
        "order", F.struct(F.col("load_id"), F.col("line_no"))
    )
    return merge.apply_overrides(t.assessments, accepted.select(*ASSESSMENTS.fieldNames(), "order")).select(
        *ASSESSMENTS.fieldNames()
    )


def _ingested_store(spark: SparkSession, tables_dir: str, folder: str | None = None):
    t = _tables(spark, tables_dir)
    raw = _raw(t)
    folder = folder or new_work_dir(spark, "gradebook-store")
    store = ingest_plan.open_store(spark, folder, tables_dir, ingest_plan.first_raw_load(raw) - 1)
    ingest_plan.ingest(store, raw)
    return store


def ingest_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored assessments after applying every raw load in order, through the
    snapshot store (changes, quarantine, a snapshot and a marker for each load)."""
    return _ingested_store(spark, tables_dir).read("assessments")


def load_and_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply every raw load to the stored gradebook, then write the detail report.

    The store keeps the updated tables, after each load, and the rejects; the
    loads' grade changes are appended to ``grade_changes`` and the report
    replaces that in ``detail_report``. Returns the report's rows."""
    output_dir = output_dir or new_work_dir(spark, "gradebook")
    t = _tables(spark, tables_dir)
    store = _ingested_store(spark, tables_dir, f"{output_dir}/store")
    changes = store.changes("assessments")
    if changes is not None:
        timeline = history.key_timeline(t.assessments, changes, loads.ASSESSMENT_KEY, ("grade", "assessment_id"), store.base()[1])
        history.append_changes(history.grade_changes(timeline, history.last_change_ids(t.grade_changes)), f"{output_dir}/grade_changes")
    detail = cut_lineage(reports.performance_detail(*(store.read(name) for name in ("offerings", "assessments", "weights"))))
    export.detail_report_export(detail, f"{output_dir}/detail_report")
    return detail


def upsert_offerings_all_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored offerings after applying every raw load in order."""
    t = _tables(spark, tables_dir)
    writes = loads.load_writes(t.feed_documents, None).offerings
    return merge.upsert(t.offerings, writes, loads.OFFERING_KEY).select(*OFFERINGS.fieldNames())


def rebuild_store_from_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every raw load from empty tables into a new store; row and key
    counts of the rebuilt tables."""
    from boletim.plans.rebuild import rebuild_counts

    return rebuild_counts(spark, tables_dir, new_work_dir(spark, "gradebook-rebuild"))


def refresh_weights(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Weights in force after the last weights file version, written whole to
    ``weights``; the rejected lines of all versions go to ``rejected_lines``."""
    t = _tables(spark, tables_dir)
    output_dir = output_dir or new_work_dir(spark, "weights")
    loads.weight_versions(t.weight_lines)[1].write.parquet(f"{output_dir}/rejected_lines")
    weights_ops.refresh_weights(t.weights, t.weight_lines).write.parquet(f"{output_dir}/weights")
    return spark.read.parquet(f"{output_dir}/weights")


# ---------------------------------------------------------------------------
# Change log and histories
# ---------------------------------------------------------------------------


def _assessment_timeline(t: GradebookTables, upto: int | None = None):
    raw = _raw(t)
    base_load = ingest_plan.first_raw_load(raw) - 1
    if upto is not None:
        raw = raw.restrict(base_load, upto)
    w = loads.load_writes(raw.feed_documents, raw.override_lines, materialise=True)
    changes = loads.load_changes(w.assessments, loads.ASSESSMENT_KEY)
    timeline = history.key_timeline(t.assessments, changes, loads.ASSESSMENT_KEY, ("grade", "assessment_id"), base_load)
    return timeline, base_load


def _appended_changes(t: GradebookTables, output_dir: str | None, upto: int | None = None) -> DataFrame:
    timeline, _ = _assessment_timeline(t, upto)
    rows = history.grade_changes(timeline, history.last_change_ids(t.grade_changes), DEFAULT_CALENDAR)
    return history.append_changes(rows, f"{output_dir or new_work_dir(t.spark, 'change-log')}/grade_changes")


def grade_change_log(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Grades new or changed by the first raw load, numbered after each
    student's existing change log and appended to ``grade_changes``."""
    t = _tables(spark, tables_dir)
    rows = _appended_changes(t, output_dir, upto=_first_load(t))
    return rows.select("change_id", "student_id", "offering_id", "assessment_id", "slot", "new_grade", "changed_at")


def change_log_incremental(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The change log of every raw load in turn, numbering continued per
    student, appended to ``grade_changes``."""
    rows = _appended_changes(_tables(spark, tables_dir), output_dir)
    return rows.select("change_id", "student_id", "offering_id", "assessment_id", "slot", "new_grade", "load_id")


def assessment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity history of every assessment grade from the stored state on."""
    t = _tables(spark, tables_dir)
    timeline, _ = _assessment_timeline(t)
    return history.validity_history(timeline, loads.ASSESSMENT_KEY, "grade").select(
        "student_id", "offering_id", "slot", "grade", "valid_from", "valid_to"
    )


# ---------------------------------------------------------------------------
# Reports and statistics over the summary
# ---------------------------------------------------------------------------


def _summary(spark: SparkSession, tables_dir: str, policy=None) -> DataFrame:
    t = _tables(spark, tables_dir)
    if policy is None:
        return reports.performance_summary(t.offerings, t.assessments, t.weights)
    return reports.performance_summary(t.offerings, t.assessments, t.weights, policy)


def _wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return whatif.graded_wide(t.offerings, t.assessments, t.weights)


def student_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Courses, passes, mean score and total missing points per student."""
    return reports.student_overview(_summary(spark, tables_dir))


def rank_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's failing courses ordered by missing points."""
    return reports.rank_risk(_summary(spark, tables_dir))


def pass_mark_what_if(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary under a pass mark of 5.0."""
    return _summary(spark, tables_dir, DEFAULT_POLICY.with_pass_mark("5.0"))


def course_pass_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, students, passes, pass rate and mean score per course code."""
    return course_stats.course_pass_rates(_summary(spark, tables_dir))


def grade_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of scores per course code in one-point bins."""
    return course_stats.grade_distribution(_summary(spark, tables_dir))


def score_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank quartiles and 90th percentile per course code."""
    return course_stats.score_percentiles(_summary(spark, tables_dir))


def top_students_per_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best scores per course code, ties kept."""
    return course_stats.top_students_per_course(cut_lineage(_summary(spark, tables_dir)))


def at_risk_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students failing three or more courses."""
    return course_stats.at_risk_students(_summary(spark, tables_dir))


def exam_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of first and second exam grades per course code."""
    t = _tables(spark, tables_dir)
    return course_stats.exam_correlation(scoring.pivot_best_grade(t.offerings, t.assessments))


def section_grade_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posted-grade statistics per section and slot."""
    return course_stats.section_grade_stats(_tables(spark, tables_dir).assessments)


def stage_grade_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posted-grade statistics per stage label."""
    return course_stats.stage_grade_stats(_tables(spark, tables_dir).assessments)


def grade_outlier_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored grades that are negative, above their maximum or off-scale."""
    return course_stats.grade_outlier_audit(_tables(spark, tables_dir).assessments)


def retake_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students retaking a course they took in an earlier term."""
    return course_stats.retake_report(_tables(spark, tables_dir).offerings)


def section_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students by status and names used, per section."""
    return course_stats.section_roster(_tables(spark, tables_dir).offerings)


def course_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course codes stored under several names."""
    return course_stats.course_name_variants(_tables(spark, tables_dir).offerings)


def makeup_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Courses whose score the make-up exams raised."""
    return whatif.makeup_effect(_wide(spark, tables_dir))


def remaining_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight graded so far and still to be graded per course."""
    return whatif.remaining_weight(_wide(spark, tables_dir))


def needed_grade_to_pass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average grade still needed on the remaining work of failing courses."""
    return whatif.needed_grade_to_pass(_wide(spark, tables_dir))


def best_worst_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current score and best score still possible per course."""
    return whatif.best_worst_score(_wide(spark, tables_dir))


def makeup_rescue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing courses that an untaken make-up exam could still save."""
    return whatif.makeup_rescue(_wide(spark, tables_dir))


def study_action_plan(spark: SparkSession, tables_dir: str, today: datetime.date = datetime.date(2026, 10, 1)) -> DataFrame:
    """Coming assessments that can still raise each student's failing courses.
    ``today`` is by default the day of the stored tables."""
    t = _tables(spark, tables_dir)
    return study_plan.study_action_plan(t.offerings, t.assessments, t.weights, today)


def stale_grade_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grades stored after all raw loads that the students' latest feeds lack."""
    t = _tables(spark, tables_dir)
    w = loads.load_writes(t.feed_documents, t.override_lines, materialise=True)
    offerings = merge.upsert(t.offerings, w.offerings, loads.OFFERING_KEY)
    assessments = merge.upsert(t.assessments, w.assessments, loads.ASSESSMENT_KEY)
    return stale_grades.stale_grade_audit(w.items, offerings, assessments)


def weights_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores and outcomes that change under the newest weights file."""
    t = _tables(spark, tables_dir)
    new = weights_ops.refresh_weights(t.weights, t.weight_lines)
    return whatif.weights_change_impact(t.offerings, t.assessments, t.weights, new)


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of scores per course code."""
    return approx.approx_score_quantiles(_summary(spark, tables_dir))


def approx_distinct_students_per_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct students per course code."""
    return approx.approx_distinct_students_per_course(_tables(spark, tables_dir).offerings)


def approx_frequent_failed_courses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course codes holding at least one percent of failing rows."""
    return approx.approx_frequent_failed_courses(_summary(spark, tables_dir))


def stratified_audit_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible five percent sample of summary rows per course code."""
    return approx.stratified_audit_sample(cut_lineage(_summary(spark, tables_dir)))


# ---------------------------------------------------------------------------
# Feed and store audits
# ---------------------------------------------------------------------------


def feed_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Control totals per load."""
    return audits.feed_load_audit(_parsed(_tables(spark, tables_dir)))


def late_document_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that arrived after the next load started."""
    return audits.late_document_audit(_tables(spark, tables_dir).feed_documents)


def within_load_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys written with different grades within one load."""
    w = loads.load_writes(_tables(spark, tables_dir).feed_documents, None)
    return audits.within_load_conflicts(w.feed_assessments)


def slot_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed items with an unknown slot label, per load and label."""
    return audits.slot_label_audit(feed.scan_feed(_parsed(_tables(spark, tables_dir))))


def malformed_value_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed values that do not convert, per load and field."""
    items = feed.with_failed_columns(feed.scan_feed(_parsed(_tables(spark, tables_dir))))
    return audits.malformed_value_audit(items)


def feed_document_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-sent identical documents collapsed to the earliest copy."""
    return audits.feed_document_dedup(_tables(spark, tables_dir).feed_documents)


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan assessments and repeated weight codes."""
    t = _tables(spark, tables_dir)
    return audits.check_constraints(t.offerings, t.assessments, t.weights)


def weights_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity history of each course's weights across file versions."""
    return weights_ops.weights_history(_tables(spark, tables_dir).weight_lines)


def effective_weights_per_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights version in force per load and course code."""
    t = _tables(spark, tables_dir)
    return weights_ops.effective_weights_per_load(t.feed_documents, t.weight_lines, t.weights, _first_load(t) - 1)


def weights_sanity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight file lines with parsing, coding or sum problems."""
    return weights_ops.weights_sanity(_tables(spark, tables_dir).weight_lines)


def grade_change_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade changes, students and sections per calendar day."""
    gc = _tables(spark, tables_dir).grade_changes
    return gc.groupBy(utc_date(F.col("changed_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count_distinct("student_id").alias("n_students"),
        F.count_distinct("offering_id").alias("n_offerings"),
    )


def grade_posting_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from assessment date to first appearance in the change log."""
    t = _tables(spark, tables_dir)
    return course_stats.grade_posting_latency(t.assessments, t.grade_changes)


# ---------------------------------------------------------------------------
# The scoring steps one at a time
# ---------------------------------------------------------------------------

WIDE_COLUMNS = ("student_id", "course_code", "course_name", "p1", "p2", "p3", "p4", "sub1", "sub2", "t1", "t2", "t3", "t4")


def filter_coded_offerings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored offerings with a course code."""
    return scoring.filter_coded_offerings(_tables(spark, tables_dir).offerings)


def join_assessments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coded offerings left-joined to the student's assessments."""
    t = _tables(spark, tables_dir)
    return scoring.join_assessments(t.offerings, t.assessments)


def pivot_best_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best grade per slot per student, course code and name."""
    t = _tables(spark, tables_dir)
    return scoring.pivot_best_grade(t.offerings, t.assessments).select(*WIDE_COLUMNS)


def substitute_makeup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exams lifted by their make-up exam."""
    t = _tables(spark, tables_dir)
    return scoring.substitute_makeup(scoring.pivot_best_grade(t.offerings, t.assessments)).select(*WIDE_COLUMNS)


def fill_missing_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing coursework as zero after make-up substitution."""
    t = _tables(spark, tables_dir)
    return scoring.final_grades(t.offerings, t.assessments).select(*WIDE_COLUMNS)


def join_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pivoted grades left-joined to the weights catalog."""
    t = _tables(spark, tables_dir)
    wide = scoring.pivot_best_grade(t.offerings, t.assessments)
    return scoring.join_weights(wide, t.weights).select(*WIDE_COLUMNS, *WEIGHT_COLUMNS)


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return scoring.score_courses(t.offerings, t.assessments, t.weights)


def weighted_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact weighted sum and two-place score per course row."""
    return _scored(spark, tables_dir).select(*scoring.GROUP, scoring.to_double("raw").alias("raw_score"), scoring.to_double("score"))


def classify_pass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass mark and inclusive pass test on the rounded score."""
    return _scored(spark, tables_dir).select(*scoring.GROUP, scoring.to_double("score"), scoring.to_double("pass_mark"), "passed")


def status_from_raw_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status whose missing points use the unrounded score."""
    return scoring.status_from_raw_gap(_scored(spark, tables_dir)).select(*scoring.GROUP, scoring.to_double("score"), "status")


def status_from_rounded_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status whose missing points use the rounded score."""
    return scoring.status_from_rounded_gap(_scored(spark, tables_dir)).select(*scoring.GROUP, scoring.to_double("score"), "status")


# ---------------------------------------------------------------------------
# The gradebook at other loads
# ---------------------------------------------------------------------------

# The load after which the point-in-time summary is taken.
POINT_IN_TIME_LOAD = 90


def _term(spark: SparkSession, tables_dir: str, reuse_changes: bool = False, upto: int | None = None) -> asof.LoadedTerm:
    t = _tables(spark, tables_dir)
    raw = _raw(t)
    base_load = ingest_plan.first_raw_load(raw) - 1
    return asof.loaded_term(t, raw.restrict(base_load, upto), base_load, reuse_changes=reuse_changes)


def point_in_time_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The performance summary as it stood right after load 90."""
    offerings, assessments, weights = _term(spark, tables_dir, upto=POINT_IN_TIME_LOAD).state(POINT_IN_TIME_LOAD)
    return reports.performance_summary(offerings, assessments, weights)


def status_flips_between_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Courses whose pass outcome differs between the stored state and the
    state after every raw load."""
    term = _term(spark, tables_dir)
    after = term.state()
    return snapshots.status_flips(
        (term.base_offerings, term.base_assessments, term.base_weights), after
    )


def score_trajectory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each course's score after the stored state and after each load that changed it."""
    return asof.score_trajectory(_term(spark, tables_dir))


def incremental_summary_refresh(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """A stored summary kept current load by load, read after the last load. With
    the ``output_dir`` of an earlier call, only the loads since then are applied."""
    root = output_dir or new_work_dir(spark, "summary-store")
    refresh.write_refresh(spark, root, _term(spark, tables_dir, reuse_changes=True))
    return refresh.read_summary(spark, root)


def override_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each applied override still decides its grade after the last load."""
    t = _tables(spark, tables_dir)
    return snapshots.override_survival(loads.load_writes(t.feed_documents, t.override_lines, materialise=True))


# ---------------------------------------------------------------------------
# Exports and report text
# ---------------------------------------------------------------------------

SUMMARY_KEYS = ("student_id", "course_code", "course_name", "score")


def export_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary written as a CSV export (twice, the second replacing the
    first), returned with each row's position in key order."""
    folder = new_work_dir(spark, "summary-export")
    summary = _summary(spark, tables_dir)
    export.export_report(summary, folder, "parquet", SUMMARY_KEYS)
    return export.export_report(summary, folder, "csv", SUMMARY_KEYS)


def detail_report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail report written as CSV with display headers, read back."""
    t = _tables(spark, tables_dir)
    detail = reports.performance_detail(t.offerings, t.assessments, t.weights)
    return export.detail_report_export(detail, new_work_dir(spark, "detail-export"))


def profile_column_widths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest rendered value and display width of each detail column."""
    t = _tables(spark, tables_dir)
    return export.profile_column_widths(reports.performance_detail(t.offerings, t.assessments, t.weights))


def render_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's summary as a plain-text table."""
    return diagnosis.render_report_text(_summary(spark, tables_dir))


def build_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's report text wrapped in the analyst prompt."""
    return diagnosis.build_prompts(diagnosis.render_report_text(_summary(spark, tables_dir)))


# ---------------------------------------------------------------------------
# Streaming
# ---------------------------------------------------------------------------


def stream_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assessments kept current from streamed feed documents and override lines."""
    return gradebook_stream.stream_feed_ingest(spark, tables_dir, new_work_dir(spark, "stream-ingest"))


def stream_reject_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid documents and unconvertible items diverted while streaming."""
    return gradebook_stream.stream_reject_quarantine(spark, tables_dir, new_work_dir(spark, "stream-quarantine"))


def stream_windowed_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, students and bytes per hour of arrival, from a stream."""
    return gradebook_stream.stream_windowed_load_counts(spark, tables_dir, new_work_dir(spark, "stream-hourly"))


def stream_change_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade change alerts from streamed documents and override lines."""
    return student_streams.stream_change_alerts(spark, tables_dir, new_work_dir(spark, "stream-alerts"))


def stream_summary_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The performance summary maintained from streamed feed, override and weights lines."""
    return student_streams.stream_summary_updates(spark, tables_dir, new_work_dir(spark, "stream-summary"))


# ---------------------------------------------------------------------------
# Graphs and models
# ---------------------------------------------------------------------------


def co_enrollment_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sections grouped into components linked by shared in-progress students."""
    return graph.co_enrollment_components(_tables(spark, tables_dir).offerings)


def ability_difficulty_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares student abilities and course difficulties."""
    t = _tables(spark, tables_dir)
    return models.ability_difficulty_fit(t.offerings, t.assessments)


def pass_outcome_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each in-progress enrollment passes."""
    t = _tables(spark, tables_dir)
    return models.pass_outcome_model(t.offerings, t.assessments, t.weights)


def override_line_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Override lines per load: applied, rejected, or ignored for want of a document."""
    t = _tables(spark, tables_dir)
    return audits.override_line_audit(t.override_lines, _parsed(t))


# ---------------------------------------------------------------------------
# What is missing or contradictory
# ---------------------------------------------------------------------------

# The loads of the term after the stored state.
FIRST_LOAD, LAST_LOAD = 61, 120


def student_feed_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student and load of the term, whether a valid feed document arrived."""
    t = _tables(spark, tables_dir)
    return completeness.student_feed_coverage(_parsed(t), t.offerings, FIRST_LOAD, LAST_LOAD)


def course_weight_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load of the term, course codes taken that the weights in force do not list."""
    t = _tables(spark, tables_dir)
    base = FIRST_LOAD - 1
    changes = loads.load_changes(loads.load_writes(t.feed_documents, None).offerings, loads.OFFERING_KEY)
    held = asof.intervals(t.offerings, changes, loads.OFFERING_KEY, ("course_code",), base)
    codes = weights_ops.weights_by_version(t.weights, t.weight_lines, base).select("version_load_id", "course_code")
    versions = [base, *weights_ops.version_ids(t.weight_lines)]
    return completeness.course_weight_coverage(held, codes, versions, FIRST_LOAD, LAST_LOAD)


def missing_grade_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students still without a grade that classmates of their section have."""
    t = _tables(spark, tables_dir)
    return completeness.missing_grade_report(t.offerings, t.assessments)


def change_log_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assessments whose stored grade is not the last one in the change log."""
    t = _tables(spark, tables_dir)
    return completeness.change_log_reconciliation(t.grade_changes, t.assessments)


def official_outcome_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past sections whose official outcome contradicts their weighted score."""
    t = _tables(spark, tables_dir)
    return completeness.official_outcome_check(t.offerings, t.assessments, t.weights)
