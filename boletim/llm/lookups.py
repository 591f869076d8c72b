"""Joins to a table with unique keys that stay balanced when one key is common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARES = 1000


def look_up(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` left-joined to ``table``, which has at most one row for a key.

    A key of more than a thousandth of all rows is dealt over several tasks, and
    its row of ``table`` copied to each. There are fewer than a thousand such
    keys at any size, so their list is small enough to broadcast. ``rows`` is
    read twice; null keys find nothing.
    """
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    share = max(rows.count() // SHARES, 1)
    common = counts.where(F.col("_rows") > share).select(*keys, F.ceil(F.col("_rows") / share).alias("_parts"))
    common = F.broadcast(common.where(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
    parts = F.coalesce("_parts", F.lit(1).cast("bigint"))
    dealt = rows.join(common, keys, "left").withColumn("_part", F.pmod(F.xxhash64(*rows.columns), parts)).drop("_parts")
    copied = table.join(common, keys, "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)))
    return dealt.join(copied.drop("_parts"), [*keys, "_part"], "left").drop("_part")
