"""What one student sent, as keyed stream state.

Spark keeps one state per student and gives it only the student's own new documents
and override lines, so a micro-batch costs what its students need, however long the
stream has run. The state holds the stored rows the stream began with and each
different document and line by load, as text: it never looks inside. A micro-batch
returns all of this for its students, and the loading rules of the batch jobs
(``boletim.plans.loads``) then apply to it. So a late document changes what its own
load wrote, and overrides wait until the student's document of their load has come.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

from boletim.operators.merge import key_is_complete
from boletim.plans import loads as L
from boletim.schema import OVERRIDE_FIELDS
from boletim.sources import feed

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
KEYED_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

COURSE = "offering_id bigint, course_code string, course_name string"
GRADE = "offering_id bigint, slot string, grade decimal(9,4), assessment_id bigint"
STORED = f"courses array<struct<{COURSE}>>, grades array<struct<{GRADE}>>, last_change_id bigint"
# ``sent`` places a delivery within its load: arrival and document, or line.
DELIVERY = "load_id bigint, kind string, sent array<bigint>, content string"


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in the store that keyed state needs."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, KEYED_STORE)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def student_rows(documents: DataFrame, override_lines: DataFrame) -> DataFrame:
    """What the state takes: one row per document and per override line. ``kind`` is
    NULL for invalid documents."""
    from_feed = feed.parse_documents(documents).select(
        "student_id", "load_id", F.when(F.col("valid"), "document").alias("kind"),
        F.array(F.unix_micros("received_at"), F.col("doc_id")).alias("sent"), F.to_json("items").alias("content"),
    )
    overrides = override_lines.select(
        "student_id", "load_id", F.lit("override").alias("kind"),
        F.array(F.col("line_no").cast("bigint")).alias("sent"), F.to_json(F.struct(*OVERRIDE_FIELDS)).alias("content"),
    )
    return from_feed.unionByName(overrides).where(F.col("student_id").isNotNull())


def stored_rows(offerings: DataFrame, assessments: DataFrame, grade_changes: DataFrame | None = None) -> DataFrame:
    """One row per student with what is stored when a stream begins. Of repeated
    grades of one key the greatest stays, as in the histories and the reports."""
    courses = offerings.groupBy("student_id").agg(
        F.collect_set(F.struct("offering_id", "course_code", "course_name")).alias("courses")
    )
    greatest = assessments.where(key_is_complete(L.ASSESSMENT_KEY)).groupBy(*L.ASSESSMENT_KEY).agg(
        F.max(F.struct("grade", "assessment_id")).alias("best")
    )
    grades = greatest.groupBy("student_id").agg(
        F.collect_list(F.struct("offering_id", "slot", "best.grade", "best.assessment_id")).alias("grades")
    )
    stored = courses.join(grades, "student_id", "full")
    if grade_changes is None:
        stored = stored.withColumn("last_change_id", F.lit(0).cast("bigint"))
    else:
        last = grade_changes.groupBy("student_id").agg(F.max("change_id").alias("last_change_id"))
        stored = stored.join(last, "student_id", "full")
    content = F.to_json(F.struct("courses", "grades", "last_change_id"))
    return stored.where("student_id IS NOT NULL").select("student_id", content.alias("content"))


class StudentDeliveries(StatefulProcessor):
    """Returns all that was stored for and sent by each student of a micro-batch.
    ``first_load`` is the earliest load the micro-batch brought rows of: nothing
    before it has changed."""

    SCHEMA = f"student_id bigint, {DELIVERY}, first_load bigint"

    def init(self, handle) -> None:
        self._stored = handle.getValueState("stored", "content string")
        self._sent = handle.getListState("sent", DELIVERY)

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self._stored.update((initialState.content,))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        new = [(r.load_id, r.kind, r.sent, r.content) for r in rows if r.kind is not None]
        if not new:
            return
        # Of equal deliveries of one load the last one decides, so only that is kept.
        last: dict[tuple, list[int]] = {}
        for load_id, kind, sent, content in (*self._sent.get(), *new):
            same = (load_id, kind, content)
            last[same] = max(last.get(same, []), list(sent))
        kept = [(load_id, kind, sent, content) for (load_id, kind, content), sent in last.items()]
        self._sent.put(kept)
        stored = self._stored.get()
        if stored is not None:
            kept.append((None, "stored", None, stored[0]))
        first_load = min(row[0] for row in new)
        for load_id, kind, sent, content in kept:
            yield Row(student_id=key[0], load_id=load_id, kind=kind, sent=sent, content=content, first_load=first_load)

    def close(self) -> None:
        pass


def by_student(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Run streamed ``student_rows`` through each student's state."""
    return rows.groupBy("student_id").transformWithState(
        StudentDeliveries(), StudentDeliveries.SCHEMA, "update", "None", initialState=stored.groupBy("student_id")
    )


def stored_part(batch: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stored courses, grades and last change ids of a micro-batch's students."""
    stored = batch.where(F.col("kind") == "stored").select("student_id", F.from_json("content", STORED).alias("_s"))
    return (
        stored.select("student_id", F.inline("_s.courses")),
        stored.select("student_id", F.inline("_s.grades")),
        stored.select("student_id", F.col("_s.last_change_id").alias("max_change_id")),
    )


def sent_writes(batch: DataFrame) -> L.LoadWrites:
    """What the documents and override lines of a micro-batch's students write."""
    documents = batch.where(F.col("kind") == "document").select(
        "student_id", "load_id", F.col("sent")[1].alias("doc_id"), F.timestamp_micros(F.col("sent")[0]).alias("received_at"),
        F.lit(True).alias("valid"), F.from_json("content", T.ArrayType(feed.ITEM_SCHEMA)).alias("items"),
    )
    cells = F.from_json("content", ", ".join(f"{name} string" for name in OVERRIDE_FIELDS))
    lines = batch.where(F.col("kind") == "override").select(
        "student_id", "load_id", F.col("sent")[0].cast("int").alias("line_no"), cells.alias("_c")
    )
    return L.load_writes_parsed(documents, lines.select("student_id", "load_id", "line_no", "_c.*"))
