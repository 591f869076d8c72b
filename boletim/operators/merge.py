"""Keyed merges: last write wins, whole row replaced.

Rows carry an ``order`` struct that says which write came last. For the
gradebook it is (load, source, arrival, document, position): loads apply in
load order whatever the arrival time, and within a load overrides (source 1)
come after feed documents (source 0).

``latest_per_key`` keeps the last row of every non-NULL key with
``row_number() == 1``, which Spark limits map-side before the shuffle: a key
written a million times by a client that re-sends the same feed costs one row
per task on the wire. Rows with a NULL key part never collide and pass through.

``upsert`` then replaces stored rows whose key was written and keeps the rest
unchanged (stored duplicates included), in one window per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def key_is_complete(key: Sequence[str]) -> Column:
    cond = None
    for k in key:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return cond


def _loose_tag(key: Sequence[str]) -> Column:
    """NULL for rows with a complete key; a distinct number for every other row,
    so that rows with a NULL key part never share a window partition."""
    return F.when(~key_is_complete(key), F.monotonically_increasing_id())


def latest_per_key(rows: DataFrame, key: Sequence[str], order: str = "order", group: Sequence[str] = ()) -> DataFrame:
    """One row per non-NULL ``(group, key)``: the row with the greatest ``order``.
    Rows with a NULL key part are all kept.

    ``row_number() == 1`` lets Spark keep only the best row of each key in
    every map task before the shuffle (a group limit on both sides), so a key
    written a million times costs one row per task on the wire. The input is
    read once: rows with a NULL key part carry a unique tag in the window key
    instead of taking a second branch, and spread evenly over partitions."""
    tagged = rows.withColumn("_loose", _loose_tag(key))
    best = Window.partitionBy(*group, *key, "_loose").orderBy(F.col(order).desc())
    winners = tagged.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1)
    return winners.select(*rows.columns)


def upsert(current: DataFrame, incoming: DataFrame, key: Sequence[str], order: str = "order") -> DataFrame:
    """Stored rows whose key is written by ``incoming`` are replaced by the
    last incoming row of that key; other stored rows (repeats included) stay;
    rows with a NULL key part are kept from both sides.

    The incoming rows are first reduced to one per key, then stored and
    incoming rows meet in one window per key: a stored row survives only when
    no incoming row shares its key."""
    latest = latest_per_key(incoming, key, order).select(*current.columns)
    both = current.withColumn("_incoming", F.lit(False)).unionByName(latest.withColumn("_incoming", F.lit(True)))
    both = both.withColumn("_loose", _loose_tag(key))
    per_key = Window.partitionBy(*key, "_loose")
    both = both.withColumn("_written", F.max(F.col("_incoming").cast("int")).over(per_key) == 1)
    return both.where(F.col("_incoming") | ~F.col("_written")).select(*current.columns)


def load_position(loads: Sequence[int]) -> Column:
    """The place of ``load_id`` among ``loads``, from 1."""
    return F.array_position(F.lit(list(loads)).cast("array<bigint>"), F.col("load_id").cast("bigint"))


def with_lives(changes: DataFrame, key: Sequence[str], loads: Sequence[int]) -> DataFrame:
    """Adds ``lives`` to ``changes`` that hold one row per load and complete key: after
    how many more of ``loads`` the row's key is written again. NULL when it never is."""
    per_key = Window.partitionBy(*key, "_loose").orderBy("load_id")
    tagged = changes.withColumns({"_loose": _loose_tag(key), "_at": load_position(loads)})
    return tagged.withColumn("lives", F.lead("_at").over(per_key) - F.col("_at")).drop("_loose", "_at")


def with_stored_lives(current: DataFrame, changes: DataFrame, key: Sequence[str], loads: Sequence[int]) -> DataFrame:
    """As ``with_lives`` for the rows stored before the first of ``loads``. The keys
    written grow with the loads, so they are never broadcast."""
    first = changes.where(key_is_complete(key)).groupBy(*key).agg(F.min(load_position(loads)).alias("lives"))
    return current.join(first.hint("merge"), list(key), "left").select(*current.columns, "lives")


def upsert_offerings(current: DataFrame, incoming: DataFrame, order: str = "order") -> DataFrame:
    """Merge offering rows on (student_id, offering_id)."""
    return upsert(current, incoming, ("student_id", "offering_id"), order)


def upsert_assessments(current: DataFrame, incoming: DataFrame, order: str = "order") -> DataFrame:
    """Merge assessment rows on (student_id, offering_id, slot), slot text exact;
    a later NULL grade erases an earlier one."""
    return upsert(current, incoming, ("student_id", "offering_id", "slot"), order)


def apply_overrides(assessments: DataFrame, overrides: DataFrame, order: str = "order") -> DataFrame:
    """Override rows replace the assessment with their key or are added; they
    never create offerings."""
    return upsert_assessments(assessments, overrides, order)
