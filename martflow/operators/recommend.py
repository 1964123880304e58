"""SKUs that users may want next, by factorising what all users ordered, put into carts and favoured."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What an order line, a cart entry and a favourite say about a user's interest.
ORDERED, CARTED, FAVOURED = 3.0, 2.0, 1.0
RANK, PASSES, REGULARISATION, CONFIDENCE = 16, 10, 0.1, 10.0
#: SKUs whose factors a task holds at once; a larger catalogue is scored in several passes.
SKUS_PER_PASS = 50_000
BUCKETS = 1024


def interests(lines: DataFrame, carts: DataFrame, favourites: DataFrame, day: _dt.date) -> DataFrame:
    """``user_id, sku_id, strength, lines`` for every pair of the days up to D; daily copies of an entry count once."""
    def entries(df: DataFrame, strength: float, is_line: int) -> DataFrame:
        return df.where(F.col("dt") <= F.lit(day)).select("id", "user_id", "sku_id").distinct().select(
            "user_id", "sku_id", F.lit(strength).alias("strength"), F.lit(is_line).alias("is_line"))

    rows = entries(lines, ORDERED, 1).unionByName(entries(carts, CARTED, 0)).unionByName(entries(favourites, FAVOURED, 0))
    return rows.where("user_id IS NOT NULL").groupBy("user_id", "sku_id").agg(F.sum("strength").alias("strength"), F.sum("is_line").alias("lines"))


def _numbered(pairs: DataFrame, key: str) -> DataFrame:
    """A 32-bit number for each value of ``key``, as the factorisation takes no longer ids; hashed buckets count on their own."""
    bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS))
    return pairs.select(key, bucket.alias("bucket")).distinct().select(
        key, ((F.row_number().over(Window.partitionBy("bucket").orderBy(key)) - 1) * BUCKETS + F.col("bucket")).cast("int").alias(f"{key}_number"))


def ties(pairs: DataFrame) -> DataFrame:
    """``a, b``: the links between users and SKUs, as texts that tell both kinds apart."""
    return pairs.where("sku_id IS NOT NULL").select(_node("user", "user_id").alias("a"), _node("sku", "sku_id").alias("b"))


def _node(kind: str, key: str) -> Column:
    return F.concat(F.lit(kind), F.col(key).cast("string"))


def recommend(pairs: DataFrame, groups: DataFrame, catalogue: DataFrame, day: _dt.date, count: int = 10) -> DataFrame:
    """``user_id, rank, sku_id, dt``: for each user the ``count`` best SKUs of ``catalogue(sku_id)`` that they never ordered.

    ``pairs`` come from ``interests`` and are read several times, so they should be stored. A SKU's score is the user's
    predicted interest times its popularity. ``groups(node, component)`` tells which
    of the nodes of ``ties`` hang together: SKUs that no chain of customers ties to the user come last.
    """
    users, skus = _numbered(pairs, "user_id"), _numbered(pairs, "sku_id")
    als = ALS(rank=RANK, maxIter=PASSES, regParam=REGULARISATION, alpha=CONFIDENCE, implicitPrefs=True, nonnegative=True, seed=1,
              userCol="user_id_number", itemCol="sku_id_number", ratingCol="strength")
    model = als.fit(pairs.where("sku_id IS NOT NULL").join(users, "user_id").join(skus, "sku_id").select("user_id_number", "sku_id_number", "strength"))
    bought = pairs.groupBy("user_id").agg(F.collect_list(F.when(F.col("lines") > 0, F.col("sku_id"))).alias("bought"))
    tastes = bought.join(users, "user_id").join(model.userFactors.withColumnRenamed("id", "user_id_number"), "user_id_number", "left").join(
        groups.withColumnRenamed("node", "user"), _node("user", "user_id") == F.col("user"), "left").select(
        "user_id", "bought", "features", F.coalesce("component", F.lit("")).alias("component"))
    popular = pairs.groupBy("sku_id").agg(F.sum("lines").alias("lines"))
    offers = catalogue.select("sku_id").distinct().join(popular, "sku_id", "left").join(skus, "sku_id", "left").join(
        model.itemFactors.withColumnRenamed("id", "sku_id_number"), "sku_id_number", "left").join(
        groups.withColumnRenamed("node", "sku"), _node("sku", "sku_id") == F.col("sku"), "left").select(
        "sku_id", F.coalesce("lines", F.lit(0)).alias("lines"), "features", "component")

    passes = -(-offers.count() // SKUS_PER_PASS) or 1
    best = None
    for number in range(passes):
        part = offers.where(F.pmod(F.xxhash64("sku_id"), F.lit(passes)) == number).orderBy("sku_id").toPandas()
        found = tastes.mapInPandas(_scorer(part, count), "user_id bigint, sku_id bigint, score double, lines bigint")
        best = found if best is None else best.unionByName(found)
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), F.desc("lines"), "sku_id")
    return best.select("user_id", F.row_number().over(order).cast("bigint").alias("rank"), "sku_id").where(
        F.col("rank") <= count).select("user_id", "rank", "sku_id", F.lit(day).alias("dt"))


def _scorer(offers: pd.DataFrame, count: int):
    """A function that gives each user of a batch the best ``count`` of ``offers``."""
    ids, lines = offers["sku_id"].to_numpy(np.int64), offers["lines"].to_numpy(np.int64)
    factors = _matrix(offers["features"], RANK)
    weight, groups = lines + 1.0, offers["component"].to_numpy(object)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                users = batch.iloc[start:start + 256]
                scores = np.maximum(_matrix(users["features"], factors.shape[1]) @ factors.T, 0) * weight
                scores[users["component"].to_numpy(object)[:, None] != groups] = -1
                rows = []
                for user, bought, row in zip(users["user_id"], users["bought"], scores):
                    order = np.lexsort((ids, -lines, -row))
                    kept = order[~np.isin(ids[order], bought)][:count]
                    rows.append(pd.DataFrame({"user_id": user, "sku_id": ids[kept], "score": row[kept], "lines": lines[kept]}))
                yield pd.concat(rows)
    return score


def _matrix(features: pd.Series, rank: int) -> np.ndarray:
    """One row per vector; a missing one is zero."""
    return np.array([np.zeros(rank) if f is None else f for f in features], float).reshape(-1, rank)
