"""Near-duplicate embeddings by comparing tiles of vectors, leading dimensions first.

Vectors are scaled to length 1 and turned so that their variance lies in the leading dimensions
(principal components, fitted on a bounded sample; any rotation leaves cosines as they are). Every
pair of tiles is compared. The product over the leading dimensions plus the product of the
remaining lengths is an upper bound of the cosine, so most pairs are settled after a quarter of the
dimensions, and only pairs that can still reach the threshold go on to the next ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow.llm.components import components
from martflow.llm.storage import stage

TILE_ROWS = 4096
#: Vectors that the principal components are fitted on.
SAMPLE_ROWS = 20_000
#: Parts of the dimensions after which the bound is checked.
CHECKPOINTS = (0.25, 0.5)
ROUNDING = 1e-5


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def unit(vectors: pa.Array) -> pa.Array:
    """Each vector as doubles of length 1; null if it is null, zero or holds null or non-finite parts."""
    units = []
    for vector in vectors:
        values = np.array(vector.as_py() or [0.0], np.float64)  # null parts become NaN
        largest = np.abs(values).max()
        usable = 0 < largest < np.inf
        units.append((values / largest) / np.linalg.norm(values / largest) if usable else None)
    return pa.array(units, pa.list_(pa.float64()))


def rotation(vectors: DataFrame) -> np.ndarray:
    """Principal axes of ``vectors(unit)`` as columns, the widest first."""
    rate = min(1.0, SAMPLE_ROWS / max(1, vectors.count()))
    rows = vectors.where(F.pmod(F.xxhash64("unit"), F.lit(1 << 20)) < rate * (1 << 20)).select("unit").limit(2 * SAMPLE_ROWS).toPandas()
    sample = np.stack(rows["unit"]) if len(rows) else np.eye(1)
    return np.linalg.eigh(sample.T @ sample)[1][:, ::-1]


def tile_links(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of turned unit vectors with cosine ``threshold`` or more."""
    steps = [max(1, int(left.shape[1] * part)) for part in CHECKPOINTS]

    def lead(rows: np.ndarray) -> np.ndarray:
        rest = np.linalg.norm(rows[:, steps[0]:], axis=1, keepdims=True)
        return np.hstack([rows[:, :steps[0]], rest]).astype(np.float32)

    rests = [[np.linalg.norm(x[:, step:], axis=1) for x in (left, right)] for step in steps[1:]]
    first, second, found = lead(left), lead(right).T, []
    for start in range(0, len(left), 512):
        a, b = np.nonzero(first[start:start + 512] @ second >= threshold - ROUNDING)
        a += start
        for step, rest in zip(steps[1:], rests):
            bound = _products(left[:, :step], right[:, :step], a, b) + rest[0][a] * rest[1][b]
            a, b = a[bound >= threshold - ROUNDING], b[bound >= threshold - ROUNDING]
        near = _products(left, right, a, b) >= threshold
        found.append((a[near], b[near]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _products(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    parts = [np.einsum("ij,ij->i", left[a[i:i + 65536]], right[b[i:i + 65536]]) for i in range(0, len(a), 65536)]
    return np.concatenate(parts) if parts else np.array([])


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row number linked with each row, directly or not."""
    root = np.arange(size)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        np.minimum.at(root, before[a], low)
        np.minimum.at(root, before[b], low)
        root = root[root]
        if np.array_equal(root, before):
            break
    return root


def near_vectors(vectors: DataFrame, threshold: float) -> DataFrame:
    """``vectors(id, vector)`` with ``n_links`` and ``component_id`` for links of cosine ``threshold`` or more.

    Equal vectors are compared once, and a pair of tiles reports link counts and one link per row
    to its component, so large groups never become pairs. Vectors are compared with those of as many
    dimensions; unusable ones (see ``unit``) have no links. ``component_id`` is the smallest id
    reachable, the row's own included; repeated ids count as rows of their own. No rows give no rows.
    """
    spark = vectors.sparkSession
    same = F.struct(F.xxhash64("vector").alias("x"), F.xxhash64(F.lit("second"), "vector").alias("y"))
    rows = stage(vectors.select("id", unit(F.col("vector")).alias("unit"), same.alias("same")), "vectors")
    classes = stage(rows.where("unit is not null").groupBy("same").agg(F.first("unit").alias("unit"), F.count("*").alias("copies")).withColumns({
        "node": F.monotonically_increasing_id(), "dimensions": F.size("unit")}), "classes")
    # One row per number of dimensions: few, however many vectors there are.
    counts = sorted((r.dimensions, r["count"]) for r in classes.groupBy("dimensions").count().collect())
    axes = spark.sparkContext.broadcast({n: rotation(classes.where(F.col("dimensions") == n)) for n, count in counts if count > TILE_ROWS})
    plan, tiles = [], 0
    for n, count in counts:
        plan.append((n, tiles, -(-count // TILE_ROWS)))
        tiles += plan[-1][2]

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        turned, tile = np.stack(part["unit"]), part["tile"].to_numpy()
        if turned.shape[1] in axes.value:
            turned = turned @ axes.value[turned.shape[1]]
        rows_of = [np.flatnonzero(tile == t) for t in (tile.min(), tile.max())]
        a, b = tile_links(turned[rows_of[0]], turned[rows_of[1]], threshold)
        a, b = rows_of[0][a], rows_of[1][b]
        if tile.min() == tile.max() and part["other"].iloc[0] == tile.min():
            a, b = a[a < b], b[a < b]
        elif tile.min() == tile.max():
            a = b = a[:0]
        copies, links = part["copies"].to_numpy(), np.zeros(len(part), np.int64)
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        nodes, linked = part["node"].to_numpy(), links > 0
        return pd.DataFrame({"node": nodes, "root": nodes[_roots(len(part), a, b)], "links": links})[linked]

    tile = F.col("first") + F.pmod(F.xxhash64("node"), F.col("tiles"))
    partners = F.explode(F.sequence(F.col("first"), F.col("first") + F.col("tiles") - 1)).alias("other")
    pairs = classes.join(F.broadcast(spark.createDataFrame(plan, "dimensions int, first long, tiles long")), "dimensions").select(
        "node", "unit", "copies", tile.alias("tile"), partners)
    found = stage(pairs.groupBy(F.least("tile", "other"), F.greatest("tile", "other")).applyInPandas(
        compare, "node long, root long, links long"), "found")

    reached = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = classes.select("same", "node", "copies").join(
        found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(reached, "node", "left").select(
        "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"))
    named = rows.join(linked, "same", "left").select("id", "n_links", "component")
    named = named.withColumn("component", F.coalesce("component", -1 - F.xxhash64("id").bitwiseAND((1 << 62) - 1)))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    return named.join(smallest, "component").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id")
