"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.storage import stage


def components(links: DataFrame) -> DataFrame:
    """One row ``node, component`` per node of ``links(a, b)``; nodes share a component if linked.

    The component is named by one of its nodes. Each pass merges every node into its
    neighbour of lowest hash (or itself) and keeps the links between what remains. Hash order
    is random, so a chain of n nodes takes about log n passes and a star takes one. Loops and
    repeated links are allowed; rows with a null end are ignored; no links give no rows.
    """
    links = _between(links.select("a", "b"))
    members = None
    while True:
        ends = F.array(*[F.struct(F.col(x).alias("node"), F.col(y).alias("near"))
                         for x in "ab" for y in "ab"])
        nearest = stage(links.select(F.explode(ends).alias("end")).groupBy("end.node").agg(
            F.min_by("end.near", F.xxhash64("end.near")).alias("component")), "merged")
        if members is None:
            members = nearest
        else:
            onward = nearest.select(F.col("node").alias("component"), F.col("component").alias("next"))
            members = stage(members.join(onward, "component", "left").select(
                "node", F.coalesce("next", "component").alias("component")), "members")
        for end in "ab":
            merged = nearest.select(F.col("node").alias(end), F.col("component").alias(f"new_{end}"))
            links = links.join(merged, end)
        links = _between(links.select(F.col("new_a").alias("a"), F.col("new_b").alias("b")))
        if links.isEmpty():
            return members


def _between(links: DataFrame) -> DataFrame:
    """Distinct links between different nodes, each once whatever its direction."""
    return stage(links.where("a <> b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
