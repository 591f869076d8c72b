"""The trie of shared beginnings of conversations.

Chats that start alike can share the work on their common turns, in a cache or
in training. Each distinct beginning is a node of a trie. Identical
conversations are first collapsed into one sequence with a weight and a list of
its members, so the trie is built from distinct sequences. Those that no other
sequence continues are its leaves. The sequences' beginnings are then added up
by weight.

Sums over subtrees need no pass per level: each node belongs to the sequence of
its smallest conversation, which adds the node's value to all its ancestors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boletim.llm.groups import batches_of
from boletim.llm.lookups import look_up
from boletim.session import cut_lineage, shuffles_freed

NODE = ["code_a", "code_b"]
PARENT = ["parent_a", "parent_b"]
BLOCK_BITS = 10
BLOCKS_AT_ONCE = 1024
EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


def _steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth, from 0, with the codes of its beginning.

    A beginning's two 64-bit codes are sums (exclusive or) of hashes of its
    turns with their places.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "one", "two")
    placed = turns.select(
        "conv_id",
        "turn",
        F.xxhash64("role", "text").alias("one"),
        F.xxhash64("text", F.lit(1), "role").alias("two"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"),
    ).withColumn("depth", F.row_number().over(order).cast("bigint"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    codes = placed.withColumns({"a": F.xxhash64("depth", "one", "two"), "b": F.xxhash64("two", "depth", "one")}).select(
        "conv_id", "depth", "words", "a", "b", F.bit_xor("a").over(so_far).alias("code_a"), F.bit_xor("b").over(so_far).alias("code_b")
    )
    below = codes.select(
        "conv_id", "depth", "words", *NODE, F.col("code_a").bitwiseXOR(F.col("a")).alias("parent_a"), F.col("code_b").bitwiseXOR(F.col("b")).alias("parent_b")
    )
    zero, none = F.lit(0).cast("bigint"), F.lit(None).cast("bigint")
    tops = conversations.select("conv_id", *(zero.alias(c) for c in ("depth", "words", *NODE)), *(none.alias(c) for c in PARENT))
    return below.unionAll(tops)


def _end_digests(ends: DataFrame) -> DataFrame:
    """(code_a, code_b, ends_sha256): digest of the members' ids, ascending.

    Ids are joined in blocks of neighbouring numbers, so that no list of all
    members is ever held; one task then digests the blocks as they pass.
    """
    blocks = ends.groupBy(*NODE, F.shiftright("conv_id", BLOCK_BITS).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def digest(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"code_a": node[0], "code_b": node[1], "ends_sha256": state.hexdigest()}])

        for record in records:
            for a, b, _, ids in zip(*(column.to_pylist() for column in record.columns)):
                if node == (a, b):
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    yield finished()
                node, state = (a, b), hashlib.sha256(ids.encode())
        if node is not None:
            yield finished()

    held = blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block")
    return held.mapInArrow(digest, "code_a bigint, code_b bigint, ends_sha256 string")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    conv_id: its smallest member; depth: its turns; parent_conv_id: conv_id of
    the beginning one turn shorter; n_convs: members, that is conversations that
    start with it; n_children: beginnings one turn longer; n_leaves: beginnings
    without children in its subtree; saved_tokens: over its subtree, the words
    of each last turn once for every member but one; ends_sha256: digest of the
    ids of the members that end here.

    ``conversations`` (conv_id) names those to count even without a turn. Turns
    are in order of ``turn``, null first, ties by a hash; null roles and texts
    are empty; repeated rows are repeated turns. Rows without an integer
    ``conv_id`` belong to no conversation. Other columns are ignored.
    """
    spark = turns.sparkSession
    empty = F.lit("")
    rows = turns.select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    rows = rows.where(F.col("conv_id").isNotNull())
    ids = rows.select("conv_id")
    if conversations is not None:
        ids = ids.unionAll(conversations.select("conv_id").where(F.col("conv_id").isNotNull()))
    with shuffles_freed(spark), batches_of(spark, BLOCKS_AT_ONCE):
        steps = cut_lineage(_steps(rows, ids.distinct()))
        ends = cut_lineage(steps.groupBy("conv_id").agg(F.max(F.struct("depth", *NODE)).alias("end")).select("conv_id", "end.*"))
        sequences = ends.groupBy(*NODE, "depth").agg(F.count(F.lit(1)).alias("weight"), F.min("conv_id").alias("conv_id"))
        paths = steps.join(sequences.select("conv_id", "weight", F.col("depth").alias("length")), "conv_id")
        paths = cut_lineage(paths)
        continued = paths.where("depth < length").select(*NODE).distinct()
        leaves = sequences.join(continued, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
        nodes = paths.join(leaves, "conv_id", "left").groupBy(*NODE).agg(
            *(F.min(c).alias(c) for c in ("conv_id", "depth", "words", *PARENT)),
            F.sum("weight").alias("n_convs"),
            F.count("leaf").alias("n_leaves"),
        )
        nodes = cut_lineage(nodes)
        values = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("value"))
        upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
        given = paths.select("conv_id", "depth", *NODE).join(values, ["conv_id", "depth"], "left")
        saved = given.withColumn("value", F.sum("value").over(upwards)).groupBy(*NODE).agg(F.sum("value").alias("saved_tokens"))
        children = nodes.where("depth > 0").groupBy(*PARENT).agg(F.count(F.lit(1)).alias("n_children"))
        children = children.withColumnsRenamed(dict(zip(PARENT, NODE)))
        parents = nodes.select(F.col("conv_id").alias("parent_conv_id"), *(F.col(n).alias(p) for n, p in zip(NODE, PARENT)))
        found = look_up(nodes, parents, PARENT).join(saved, NODE, "left").join(children, NODE, "left")
        found = found.join(_end_digests(ends), NODE, "left")
        zero = F.lit(0).cast("bigint")
        return cut_lineage(found.select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", zero).alias("n_children"),
            "n_leaves",
            F.coalesce("saved_tokens", zero).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256"),
        ))
