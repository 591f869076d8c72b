"""Near-duplicate vectors of equal label, by product quantisation.

Unit vectors are assigned to the nearest coarse centroid; what remains is coded
by one centroid in each of several subspaces. A vector is compared with a list
through lookup tables of distances from its own, uncoded parts to the subspace
centroids. The distance between a member and its code is stored, so the table
distance bounds the true one and no near pair is lost. Likewise a list is
probed whenever a point within the allowed distance can lie in its cell. What
passes is measured again by the exact cosine in double precision.

Vectors of different lengths are never near; each length has its own centroids.
Copies of a vector count as one with a weight. Lists are cut into blocks and
every block of queries meets every block of members in a task of its own. A
task returns link counts and one link per vector to the first of its local
component, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.operators.components import connected_components
from boletim.session import cut_lineage

SAMPLE = 20_000  # vectors that centroids are fitted to
MAX_LISTS = 256
PARTS = 8
CODES = 256
BLOCK = 2048
ROUNDING = 1e-4


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def centroids(points: np.ndarray, k: int, rounds: int = 8, seed: int = 5) -> np.ndarray:
    """At most k centroids by Lloyd's method; empty ones keep their place."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.random.default_rng(seed).permutation(len(distinct))[:k]]
    for _ in range(rounds):
        nearest = squared_distances(points, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        n = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(n > 0, sums / np.maximum(n, 1), centres)
    return centres


@dataclass
class Quantiser:
    coarse: np.ndarray
    fine: list[np.ndarray]  # centroids of each subspace

    @classmethod
    def fit(cls, points: np.ndarray) -> Quantiser:
        coarse = centroids(points, int(min(MAX_LISTS, max(1, len(points) ** 0.5))))
        rest = points - coarse[squared_distances(points, coarse).argmin(1)]
        return cls(coarse, [centroids(part, CODES) for part in np.array_split(rest, min(PARTS, points.shape[1]), axis=1)])

    def encode(self, points: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(codes, distance between each point and its coded form)"""
        rest = np.array_split(points - self.coarse[lists], len(self.fine), axis=1)
        near = [squared_distances(part, fine) for part, fine in zip(rest, self.fine)]
        return np.column_stack([d.argmin(1) for d in near]).astype(np.uint8), np.sqrt(sum(d.min(1) for d in near))

    def probes(self, points: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """(own list, whether a point within ``radius`` can lie in each list)"""
        far = squared_distances(points, self.coarse)
        own = far.argmin(1)
        between = np.sqrt(squared_distances(self.coarse, self.coarse))[own]
        return own, far - far[np.arange(len(own)), own][:, None] <= 2 * radius * between + ROUNDING

    def table_distances(self, points: np.ndarray, coarse_list: int, codes: np.ndarray) -> np.ndarray:
        """Distances between uncoded points and the coded members of a list."""
        rest = np.array_split(points - self.coarse[coarse_list], len(self.fine), axis=1)
        return np.sqrt(sum(squared_distances(part, fine)[:, codes[:, i]] for i, (part, fine) in enumerate(zip(rest, self.fine))))


def unit(vectors: pa.Array | pd.Series) -> np.ndarray:
    points = np.stack([np.asarray(v, float) for v in vectors])
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def first_of_component(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest node reachable from each of n nodes over the links a-b."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def fit_by_length(kinds: DataFrame) -> dict[int, Quantiser]:
    """A quantiser for each length of the vectors, from a sample of each."""
    lengths = [r["length"] for r in kinds.select("length").distinct().collect()]
    models = {}
    for n in lengths:
        sample = kinds.where(F.col("length") == n).orderBy(F.xxhash64("code")).limit(SAMPLE).select("vector").toPandas()["vector"]
        models[n] = Quantiser.fit(unit(sample))
    return models


def _compare(group: pd.DataFrame, models: dict[int, Quantiser], least: float, radius: float) -> pd.DataFrame:
    """Links between the queries and members of one block."""
    coarse_list, model = int(group["list"].iloc[0]), models[int(group["length"].iloc[0])]
    queries, members = group[group["asks"]], group[~group["asks"]]
    out = pd.DataFrame({"code": [], "links": [], "root": []}).astype("int64")
    if queries.empty or members.empty:
        return out
    q, m = unit(queries["vector"]), unit(members["vector"])
    codes, error = model.encode(m, np.full(len(m), coarse_list))
    found = []
    for i in range(0, len(q), 256):
        near = model.table_distances(q[i : i + 256], coarse_list, codes) <= radius + error + ROUNDING
        a, b = np.nonzero(near)
        cosine = np.concatenate([np.einsum("ij,ij->i", q[i + a[j : j + 65536]], m[b[j : j + 65536]]) for j in range(0, len(a), 65536)] or [np.zeros(0)])
        found.append(np.column_stack([i + a, b])[cosine >= least])
    a, b = np.concatenate(found).T
    names_q, names_m = queries["code"].to_numpy(), members["code"].to_numpy()
    other = names_q[a] != names_m[b]
    a, b = a[other], b[other]
    # Inside a list both ends ask; across lists only one does, so the other is counted here too.
    across = queries["own"].to_numpy()[a] != coarse_list
    ends = np.concatenate([names_q[a], names_m[b][across]])
    weights = np.concatenate([members["copies"].to_numpy()[b], queries["copies"].to_numpy()[a][across]])
    nodes, place = np.unique(np.concatenate([names_q[a], names_m[b]]), return_inverse=True)
    root = first_of_component(place[: len(a)], place[len(a) :], len(nodes))
    links = np.bincount(np.searchsorted(nodes, ends), weights, len(nodes)).astype(np.int64)
    return pd.DataFrame({"code": nodes, "links": links, "root": nodes[root]})


def vector_groups(
    vectors: DataFrame, least: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """(key, n_links, component_id, kept) for every row.

    Two rows are linked if their labels are equal and the cosine of their
    vectors is at least ``least``. Rows without a label, and vectors that are
    null, zero or hold a null or non-finite number, are linked with nothing.
    Vectors of different lengths are not linked. Copies and repeated rows are
    linked with each other.
    """
    spark = vectors.sparkSession
    radius = float(np.sqrt(max(0.0, 2 - 2 * least)))
    column = F.col(vector)
    finite = ~F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(column, lambda x: x != 0)
    usable = F.coalesce(finite & F.col(label).isNotNull(), F.lit(False))
    rows = vectors.select(
        F.col(key).alias("_key"), F.when(usable, F.xxhash64(label, vector)).alias("code"), F.col(label).alias("label"), column.alias("vector")
    )
    rows = cut_lineage(rows)
    valid = rows.where(F.col("code").isNotNull())
    kinds = valid.groupBy("code").agg(
        F.count("*").alias("copies"), F.any_value("label").alias("label"), F.any_value("vector").alias("vector")
    )
    kinds = cut_lineage(kinds.withColumn("length", F.size("vector")))
    fitted = fit_by_length(kinds)
    if not fitted:
        return rows.select(F.col("_key").alias(key), F.lit(0).cast("bigint").alias("n_links"), F.col("_key").alias("component_id"), F.lit(True).alias("kept"))
    models = spark.sparkContext.broadcast(fitted)

    def assign(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in records:
            lengths = record.column("length")
            alike = ((n, record.filter(pc.equal(lengths, n))) for n in lengths.unique().to_pylist())
            for n, part in ((n, rows.slice(i, 2000)) for n, rows in alike for i in range(0, len(rows), 2000)):
                own, near = models.value[n].probes(unit(part.column("vector").to_pylist()), radius)
                near &= np.arange(near.shape[1]) >= own[:, None]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(own, pa.int32()), pa.array([np.flatnonzero(n) for n in near], pa.list_(pa.int32()))],
                    [*part.schema.names, "own", "probes"],
                )

    kind = rows.schema["label"].dataType.simpleString(), rows.schema["vector"].dataType.simpleString()
    placed = kinds.mapInArrow(assign, f"code bigint, copies bigint, label {kind[0]}, vector {kind[1]}, length int, own int, probes array<int>")
    placed = cut_lineage(placed)
    asked = placed.withColumn("list", F.explode("probes")).drop("probes").withColumn("asks", F.lit(True))
    held = placed.withColumn("list", F.col("own")).drop("probes").withColumn("asks", F.lit(False))
    both = asked.unionByName(held)
    sizes = both.groupBy("label", "length", "list").agg(*[
        F.greatest(F.lit(1), F.ceil(F.count_if(F.col("asks") == side) / BLOCK)).cast("int").alias(name)
        for side, name in ((True, "_asking"), (False, "_holding"))
    ])
    own_block = F.pmod(F.xxhash64("code"), F.when(F.col("asks"), F.col("_asking")).otherwise(F.col("_holding"))).cast("int")
    blocks = both.join(sizes, ["label", "length", "list"]).withColumn("_own", own_block)
    blocks = blocks.withColumn("_other", F.explode(F.sequence(F.lit(0), F.when(F.col("asks"), F.col("_holding")).otherwise(F.col("_asking")) - 1)))
    blocks = blocks.select(
        "label", "length", "list", "code", "copies", "vector", "own", "asks",
        F.when(F.col("asks"), F.col("_own")).otherwise(F.col("_other")).alias("_q"),
        F.when(F.col("asks"), F.col("_other")).otherwise(F.col("_own")).alias("_m"),
    )
    links = cut_lineage(
        blocks.groupBy("label", "length", "list", "_q", "_m").applyInPandas(
            lambda group: _compare(group, models.value, least, radius), "code bigint, links bigint, root bigint"
        )
    )
    linked = links.groupBy("code").agg(F.sum("links").alias("_links"))
    components = connected_components(links, "code", "root").withColumnRenamed("node", "code")
    measured = kinds.select("code", "copies").join(linked, "code", "left").join(components, "code", "left")
    named = cut_lineage(rows.select("_key", "code").join(measured, "code", "left").withColumn("_group", F.coalesce("component", "code")))
    names = named.where(F.col("copies").isNotNull()).groupBy("_group").agg(F.min("_key").alias("_name"))
    component = F.when(F.col("copies").isNotNull(), F.col("_name")).otherwise(F.col("_key"))
    return named.join(names, "_group", "left").select(
        F.col("_key").alias(key),
        (F.coalesce("_links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("_key") == component, F.lit(True)).alias("kept"),
    )
