"""Shuffling a table into shards of equal row counts, in two passes.

Pass one scatters the rows evenly over buckets that fit in memory, by a seeded
hash of each row's place in the input. Hashing the place, not the content,
keeps a bucket small even when a third of the table is one repeated row. Pass
two puts each bucket in order of that place and applies Spark's array
``shuffle``, a seeded Fisher-Yates shuffle, and writes the bucket. Buckets laid
end to end are one random permutation of the table; shards are its equal
slices, so their row counts differ by one at most and each shard reads a run of
neighbouring buckets.

The order depends on the seed, the input files and how they are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boletim.session import new_work_dir

BUCKET_BYTES = 16 << 20


def shuffle_into_shards(
    rows: DataFrame, shards: int, size: str, seed: int = 17, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from
    0 within the shard).

    ``size`` names the column with a row's bytes, which sets the number of
    buckets; a null counts as 0. Every row is kept, repeated ones and rows of
    nulls too. Columns named ``shard`` or ``slot`` are replaced. An empty table
    gives an empty table.
    """
    spark = rows.sparkSession
    total = rows.agg(F.sum(F.coalesce(size, F.lit(0)))).first()[0] or 0
    buckets = max(1, -(-int(total) // bucket_bytes))
    record = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    folder = new_work_dir(spark, "shuffled")
    (
        rows.select(F.monotonically_increasing_id().alias("place"), record.alias("record"))
        .groupBy(F.pmod(F.xxhash64(F.lit(seed), "place"), F.lit(buckets)).alias("bucket"))
        .agg(F.sort_array(F.collect_list(F.struct("place", "record"))).alias("held"))
        .select("bucket", F.size("held").alias("n"), F.shuffle("held", F.lit(seed)).alias("held"))
        .write.parquet(folder)
    )
    written = spark.read.parquet(folder)
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = written.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    n = written.agg(F.sum("n")).first()[0] or 1
    place = F.col("start") + F.col("at")
    shard = F.expr(f"(start + at) * {shards} div {n}")
    kept = [F.col(f"held.record.`{c}`").alias(c) for c in rows.columns if c not in ("shard", "slot")]
    return (
        written.join(starts, "bucket")
        .select("start", F.posexplode("held").alias("at", "held"))
        .select(*kept, shard.cast("int").alias("shard"), (place - F.ceil(shard * n / shards)).alias("slot"))
    )
