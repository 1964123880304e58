"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.plans.workspace import shared_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared folder and read back, so that no later pass computes it again."""
    path = f"{shared_root(df.sparkSession)}/martflow/links/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """One row ``node, component`` per node of ``links(a, b)``; nodes share a component if a chain of links joins them.

    The component is named by one of its nodes. In each pass every node joins the neighbour whose hash is lowest, or stays
    itself, and only links between what is left go on. Hashes are in random order, so a chain of n nodes takes about log n
    passes and a star one. Rows with a null end and nodes linked only with themselves are left out.
    """
    links, members = _links(links), None
    while members is None or not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = F.min_by("b", F.xxhash64("b"))
        joins = stored(both.groupBy("a").agg(lowest.alias("near")).select(
            F.col("a").alias("node"), F.when(F.xxhash64("near") < F.xxhash64("a"), F.col("near")).otherwise(F.col("a")).alias("component")), "joins")
        if members is None:
            members = joins
        else:
            onward = joins.select(F.col("node").alias("component"), F.col("component").alias("next"))
            members = stored(members.join(onward, "component", "left").select("node", F.coalesce("next", "component").alias("component")), "members")
        for end in ("a", "b"):
            moved = joins.select(F.col("node").alias(end), F.col("component").alias("next"))
            links = links.join(moved, end).drop(end).withColumnRenamed("next", end)
        links = _links(links)
    return members


def _links(links: DataFrame) -> DataFrame:
    """Each link between different nodes once, whatever its direction."""
    return stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
