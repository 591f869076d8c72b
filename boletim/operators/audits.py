"""Data-quality audits of the raw feed and of the stored tables.

Each audit is a grouped count over the parsed documents or items, so it
runs as one pass with map-side partial aggregation. Grouping keys that a
re-sending client can make very hot (one student, one body) are combined on
the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.operators.merge import key_is_complete
from boletim.plans.calendar import DEFAULT_CALENDAR, LoadCalendar
from boletim.policy import DEFAULT_POLICY, GradingPolicy
from boletim.sources import feed


def feed_load_audit(parsed: DataFrame) -> DataFrame:
    """Control totals per load: documents, invalid documents, items, rejected
    items, distinct students and valid documents without items."""
    n_items = F.when(F.col("items").isNull(), F.lit(0)).otherwise(F.size("items"))
    rejected = F.filter("items", lambda item: F.size(feed.failed_columns_expr(lambda name: item[name.upper()])) > 0)
    n_rejected = F.when(F.col("items").isNull(), F.lit(0)).otherwise(F.size(rejected))
    return parsed.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.count_if(~F.col("valid")).alias("n_invalid"),
        F.sum(n_items).cast("bigint").alias("n_items"),
        F.sum(n_rejected).cast("bigint").alias("n_rejected_items"),
        F.count_distinct("student_id").alias("n_students"),
        F.count_if(F.col("valid") & (n_items == 0)).alias("n_empty"),
    )


def late_document_audit(documents: DataFrame, calendar: LoadCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Documents received at or after the start of the following load."""
    next_start = calendar.start_of(F.col("load_id") + 1)
    late = documents.where(F.col("received_at") >= next_start)
    hours = (F.unix_micros(F.col("received_at")) - F.unix_micros(next_start)) / F.lit(3_600_000_000.0)
    return late.select("doc_id", "student_id", "load_id", "received_at", hours.cast("double").alias("hours_late"))


def within_load_conflicts(feed_assessments: DataFrame) -> DataFrame:
    """Keys written more than once in a load with different grades (NULL is a
    grade), with the grade of the last write. ``feed_assessments`` are the
    accepted feed writes with ``load_id`` and ``order``."""
    keyed = feed_assessments.where(key_is_complete(("student_id", "offering_id", "slot")))
    agg = keyed.groupBy("load_id", "student_id", "offering_id", "slot").agg(
        F.count(F.lit(1)).alias("n_writes"),
        (F.count_distinct("grade") + F.max(F.col("grade").isNull().cast("int"))).alias("n_grades"),
        F.max(F.struct("order", "grade")).alias("_last"),
    )
    return agg.where(F.col("n_grades") > 1).select(
        "load_id", "student_id", "offering_id", "slot", "n_writes", F.col("n_grades").cast("bigint"),
        F.col("_last.grade").alias("final_grade"),
    )


def slot_label_audit(items: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Items per load whose slot label is not a known label, by label."""
    unknown = items.where(F.col("prova").isNull() | ~F.col("prova").isin(list(policy.slots)))
    return unknown.groupBy("load_id", F.col("prova").alias("slot")).agg(
        F.count(F.lit(1)).alias("n_items"), F.count_distinct("student_id").alias("n_students")
    )


def malformed_value_audit(items_with_failures: DataFrame) -> DataFrame:
    """Per load and field, failing values: count, distinct texts, smallest text."""
    failed = items_with_failures.where(F.size("failed_columns") > 0).select(
        "load_id",
        F.explode("failed_columns").alias("field"),
        F.create_map(*[x for c, _ in feed.CHECKED_FIELDS for x in (F.lit(c), F.col(c))]).alias("_values"),
    )
    values = failed.select("load_id", "field", F.col("_values")[F.col("field")].alias("value"))
    return values.groupBy("load_id", "field").agg(
        F.count(F.lit(1)).alias("n_failed"),
        F.count_distinct("value").alias("n_distinct_values"),
        F.min("value").alias("example"),
    )


def feed_document_dedup(documents: DataFrame) -> DataFrame:
    """Documents re-sent with byte-identical bodies for one student and load,
    collapsed to the earliest copy. Bodies are shuffled as SHA-256 digests."""
    agg = documents.groupBy("student_id", "load_id", F.sha2("body", 256).alias("_body")).agg(
        F.min(F.struct("received_at", "doc_id")).alias("_first"),
        F.count(F.lit(1)).alias("n_copies"),
        F.max("received_at").alias("last_received_at"),
    )
    return agg.select(
        F.col("_first.doc_id").alias("doc_id"), "student_id", "load_id",
        F.col("_first.received_at").alias("received_at"), "n_copies", "last_received_at",
    )


def check_constraints(offerings: DataFrame, assessments: DataFrame, weights: DataFrame) -> DataFrame:
    """Assessments without their offering, and weight codes listed more than once."""
    known = offerings.select("student_id", "offering_id").where(F.col("offering_id").isNotNull()).distinct()
    orphans = assessments.join(known, ["student_id", "offering_id"], "left_anti")
    orphan_rows = orphans.groupBy("student_id", "offering_id").agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("orphan_assessment").alias("rule"),
        F.concat(F.col("student_id").cast("string"), F.lit(":"), F.coalesce(F.col("offering_id").cast("string"), F.lit("null"))).alias("key"),
        "n_rows",
    )
    dup = weights.where(F.col("course_code").isNotNull()).groupBy("course_code").agg(F.count(F.lit(1)).alias("n_rows"))
    dup_rows = dup.where(F.col("n_rows") > 1).select(
        F.lit("duplicate_weight_code").alias("rule"), F.col("course_code").alias("key"), "n_rows"
    )
    return orphan_rows.unionByName(dup_rows)


# Reference SQL (DuckDB) for the audits that SQL states directly.
LATE_DOCUMENT_AUDIT_SQL = """
SELECT doc_id, student_id, load_id, received_at,
       EPOCH_US(received_at - (TIMESTAMPTZ '2026-08-03 02:00:00+00' + to_days(CAST(load_id AS INTEGER))))
         / 3600000000.0 AS hours_late
FROM feed_documents
WHERE received_at >= TIMESTAMPTZ '2026-08-03 02:00:00+00' + to_days(CAST(load_id AS INTEGER))
"""

FEED_DOCUMENT_DEDUP_SQL = """
SELECT ARG_MIN(doc_id, (received_at, doc_id)) AS doc_id, student_id, load_id,
       MIN(received_at) AS received_at, COUNT(*) AS n_copies, MAX(received_at) AS last_received_at
FROM feed_documents GROUP BY student_id, load_id, body
"""

CHECK_CONSTRAINTS_SQL = """
SELECT 'orphan_assessment' AS rule,
       CAST(a.student_id AS VARCHAR) || ':' || COALESCE(CAST(a.offering_id AS VARCHAR), 'null') AS key,
       COUNT(*) AS n_rows
FROM assessments a
WHERE NOT EXISTS (
    SELECT 1 FROM offerings o WHERE o.student_id = a.student_id AND o.offering_id = a.offering_id
)
GROUP BY a.student_id, a.offering_id
UNION ALL
SELECT 'duplicate_weight_code', course_code, COUNT(*)
FROM weights WHERE course_code IS NOT NULL GROUP BY course_code HAVING COUNT(*) > 1
"""


def override_line_audit(override_lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per load: override lines received, applied, rejected for a cell that does
    not convert, and ignored because their student sent no valid document in
    that load; plus the distinct students whose lines were ignored."""
    from boletim.sources import lines

    conv = lines.convert_override_lines(lines.scan_overrides(override_lines))
    seen = parsed.where(F.col("valid")).select("student_id", "load_id").distinct().withColumn("_doc", F.lit(True))
    tagged = conv.join(seen, ["student_id", "load_id"], "left")
    has_doc = F.coalesce(F.col("_doc"), F.lit(False))
    bad = F.size("failed_columns") > 0
    return tagged.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(has_doc & ~bad).alias("n_applied"),
        F.count_if(has_doc & bad).alias("n_rejected"),
        F.count_if(~has_doc).alias("n_ignored"),
        F.count_distinct(F.when(~has_doc, F.col("student_id"))).alias("n_students_ignored"),
    )
