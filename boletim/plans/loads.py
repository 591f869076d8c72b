"""Turn raw loads into ordered writes and per-load changes.

A load brings feed documents, override lines and possibly a weights file
version. The rules that decide what a load writes:

* A body that is not valid JSON is rejected whole.
* Every item of a valid document writes its offering (five course fields);
  its assessment (eight grade fields) is written only if every checked field
  converts, so a bad grade does not cost the offering.
* A student's override file applies only if that student has a valid document
  in the same load; a line with an unconvertible cell is rejected.
* Order of precedence: load, then documents before overrides, then documents
  by arrival time, document id and item position, overrides by line number.

``load_writes`` returns every accepted write with its ``order`` struct;
``load_changes`` reduces them to the last write per key *within each load*,
which is what a load contributes to the stored state whatever came before.
Both run as single distributed passes over all loads at once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.operators.merge import latest_per_key
from boletim.schema import ASSESSMENTS, OFFERINGS, WEIGHT_COLUMNS
from boletim.session import new_work_dir
from boletim.sources import feed, lines

ASSESSMENT_KEY = ("student_id", "offering_id", "slot")
OFFERING_KEY = ("student_id", "offering_id")
FEED_SOURCE = 0
OVERRIDE_SOURCE = 1


def _order(load, source, arrival, doc, pos, line) -> F.Column:
    return F.struct(
        load.cast("bigint").alias("load_id"),
        F.lit(source).cast("int").alias("source"),
        arrival.cast("bigint").alias("arrival"),
        doc.cast("bigint").alias("doc"),
        pos.cast("int").alias("pos"),
        line.cast("int").alias("line"),
    )


@dataclass
class LoadWrites:
    """Accepted writes and rejects of a set of loads."""

    parsed: DataFrame | None  # documents with ``valid`` and ``items``, when at hand
    items: DataFrame         # scanned items with ``failed_columns``
    offerings: DataFrame     # offering rows + load_id + order
    assessments: DataFrame   # assessment rows (feed and overrides) + load_id + order
    feed_assessments: DataFrame  # the feed part only
    override_rows: DataFrame     # accepted override rows that apply
    rejected_items: DataFrame
    rejected_lines: DataFrame
    invalid_documents: DataFrame


def load_writes(feed_documents: DataFrame, override_lines: DataFrame | None, materialise: bool = False) -> LoadWrites:
    return load_writes_parsed(feed.parse_documents(feed_documents), override_lines, materialise)


def scan_with_documents(parsed: DataFrame, keep_body: bool = False) -> DataFrame:
    """One row per item of each valid document plus one row (``item_pos`` NULL)
    per document without items, valid or not: items, the documents a student
    sent and the rejects all come from this single pass over the JSON."""
    wanted = (*feed.DOC_COLUMNS, "body") if keep_body else feed.DOC_COLUMNS
    doc_cols = [c for c in wanted if c in parsed.columns]
    exploded = parsed.select(*doc_cols, "valid", F.posexplode_outer("items").alias("item_pos", "item"))
    fields = [F.col("item")[f].alias(f.lower()) for f in feed.ITEM_SCHEMA.fieldNames()]
    return feed.with_failed_columns(
        exploded.select(*doc_cols, "valid", F.col("item_pos").cast("int").alias("item_pos"), *fields)
    )


def load_writes_parsed(parsed: DataFrame, override_lines: DataFrame | None, materialise: bool = False) -> LoadWrites:
    """As ``load_writes`` for documents already passed through ``parse_documents``.
    With ``materialise`` the scanned items are written once as a table, for plans
    that read them in several branches: each branch reads only its columns."""
    scanned = scan_with_documents(parsed)
    if materialise:
        spark, staged = scanned.sparkSession, new_work_dir(scanned.sparkSession, "scanned-items")
        scanned.write.parquet(staged)
        scanned = spark.read.schema(scanned.schema).parquet(staged)
    return load_writes_scanned(scanned, override_lines, feed.invalid_documents(parsed))


def load_writes_scanned(scanned: DataFrame, override_lines: DataFrame | None, invalid_documents: DataFrame) -> LoadWrites:
    """As ``load_writes`` from the output of ``scan_with_documents``."""
    items = scanned.where(F.col("item_pos").isNotNull()).drop("valid")
    arrival = F.unix_micros(F.col("received_at"))
    feed_order = _order(F.col("load_id"), FEED_SOURCE, arrival, F.col("doc_id"), F.col("item_pos"), F.lit(0))

    offerings = feed.project_offerings(items.withColumn("order", feed_order), keep=("load_id", "order"))
    offerings = offerings.select(*OFFERINGS.fieldNames(), "load_id", "order")

    good = items.where(F.size("failed_columns") == 0).withColumn("order", feed_order)
    feed_assess = feed.project_assessments(good, keep=("load_id", "order")).select(
        *ASSESSMENTS.fieldNames(), "load_id", "order"
    )
    rejected_items = items.where(F.size("failed_columns") > 0)

    if override_lines is not None:
        converted = lines.convert_override_lines(lines.scan_overrides(override_lines))
        with_doc = (
            scanned.where(F.col("valid")).select("student_id", "load_id").distinct()
            .withColumn("_has_doc", F.lit(True))
        )
        # As many rows as documents: too many to broadcast.
        converted = converted.join(with_doc.hint("merge"), ["student_id", "load_id"], "left")
        applies = F.coalesce(F.col("_has_doc"), F.lit(False))
        ok = F.size("failed_columns") == 0
        line_order = _order(F.col("load_id"), OVERRIDE_SOURCE, F.lit(0), F.lit(0), F.lit(0), F.col("line_no"))
        override_rows = converted.where(applies & ok).withColumn("order", line_order)
        override_assess = override_rows.select(*ASSESSMENTS.fieldNames(), "load_id", "order")
        rejected_lines = converted.where(applies & ~ok).drop("_has_doc")
        assessments = feed_assess.unionByName(override_assess)
        override_rows = override_rows.drop("_has_doc")
    else:
        override_rows = None
        rejected_lines = None
        assessments = feed_assess

    return LoadWrites(
        parsed=None,
        items=items,
        offerings=offerings,
        assessments=assessments,
        feed_assessments=feed_assess,
        override_rows=override_rows,
        rejected_items=rejected_items,
        rejected_lines=rejected_lines,
        invalid_documents=invalid_documents,
    )


def load_changes(writes: DataFrame, key) -> DataFrame:
    """Last write per key within each load (NULL-key writes all kept)."""
    return latest_per_key(writes, key, "order", group=("load_id",))


def weight_versions(weight_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted weight lines of every version (load_id, line_no, course_code,
    w_p1..w_t4) and the rejected lines with their failing cells."""
    converted = lines.convert_weight_lines(lines.scan_weights(weight_lines))
    ok = F.size("failed_columns") == 0
    accepted = converted.where(ok).select("load_id", "line_no", "course_code", *WEIGHT_COLUMNS)
    return accepted, converted.where(~ok)
