"""Mixing sources to target weights by Pareto order sampling.

A source that is to give more words than it has first takes whole copies of all its documents.
What is left of its target is a sample without replacement: every document draws a random number
u, documents are ranked by the odds u / (1 - u) divided by the odds of being included, and the
first ones that make up the missing words are taken. Within a source, a document's odds of being
included grow with its size, as long documents carry more context.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.storage import stage

#: Mean number of documents in one slice of a source's ranking.
SLICE = 1000
#: The odds of a document are those of its source times its size over the mean, within these bounds.
LEAST_FAVOUR, MOST_FAVOUR = 0.5, 2.0


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """``sizes(source, source_size, documents)`` with ``target``, the words each source is to give.

    Sources in code-point order, null last, take ``weights`` in turn and share ``share`` times
    all words by weight. No target exceeds ``most`` times its source's size; the excess goes to
    the other sources by weight. Sources are few next to documents: one row each.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(order) - 1
    everything = Window.partitionBy()
    by_need = Window.orderBy(F.col("limit") / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    earlier = by_need.rowsBetween(Window.unboundedPreceding, -1)

    def left(total: Column, part: str) -> Column:
        return total - F.coalesce(F.sum(part).over(earlier), F.lit(0))

    def kept(part: str) -> Column:
        return F.sum(F.when(~F.col("capped"), F.col(part))).over(everything)

    return sizes.withColumns({
        "weight": F.get(F.array(*map(F.lit, weights)), turn % len(weights)).cast("double"),
        "limit": F.col("source_size") * F.lit(float(most)),
        "total": F.sum("source_size").over(everything) * F.lit(float(share)),
    }).withColumn(
        "level", left(F.col("total"), "limit") / left(F.sum("weight").over(everything), "weight"),
    ).withColumn(
        "capped", F.col("limit") <= F.col("level") * F.col("weight"),
    ).withColumn(
        "spare", F.col("total") - F.coalesce(F.sum(F.when(F.col("capped"), F.col("limit"))).over(everything), F.lit(0)),
    ).withColumn(
        "target", F.when(F.col("capped"), F.col("limit")).otherwise(F.least(
            "limit", F.col("spare") * F.col("weight") / kept("weight"))),
    ).select("source", "source_size", "documents", "target")


def mix(docs: DataFrame, source: Column, size: Column, identity: Column,
        weights: list[int], share: float, most: float) -> DataFrame:
    """``doc`` (the whole row), ``size``, ``source_size``, ``target`` and ``copies``, for every row of ``docs``.

    Documents come whole, so a source's words miss its target by a little, which no exchange of one document
    for another in the last slice would lessen. Draws are hashes of ``identity``: reruns agree, and rows alike in
    it are taken or left together. Null sources form a source of their own; null sizes count 0.
    An empty table gives an empty table. ``docs`` is read more than once.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit("mix"), identity), 11) + 0.5) / float(1 << 53)
    rows = docs.select(F.struct("*").alias("doc"), source.alias("source"),
                       F.coalesce(size, F.lit(0)).cast("long").alias("size"), draw.alias("draw"))
    sizes = stage(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents")), "sources")
    # A source without a word has no share to give, and one taken whole no odds: both divisions are by 0.
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plan = stage(targets(sizes, weights, share, most).withColumn("whole", whole).withColumns({
        "missing": F.col("target") - F.col("whole") * F.col("source_size"),
        "slices": F.ceil(F.col("documents") / SLICE),
    }).withColumn("chance", F.coalesce(F.try_divide("missing", "source_size"), F.lit(0.0))), "targets")

    def alike(left: DataFrame, right: DataFrame, *more: str) -> Column:
        on = left.source.eqNullSafe(right.source)
        for name in more:
            on &= left[name] == right[name]
        return on

    favour = F.greatest(F.lit(LEAST_FAVOUR), F.least(F.lit(MOST_FAVOUR), F.try_divide(
        F.col("size") * F.col("documents"), F.col("source_size"))))
    ranked = rows.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "rank", F.try_divide(F.col("draw") / (1 - F.col("draw")), favour * F.try_divide(F.col("chance"), 1 - F.col("chance"))),
    ).withColumn("slice", F.floor(F.col("rank") / (1 + F.col("rank")) * F.col("slices"))).drop("of")
    slices = ranked.where("chance > 0").groupBy("source", "missing", "slice").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("slice"))
    last = stage(slices.withColumn("upto", upto).where("upto - words <= missing and upto > missing").select(
        "source", F.col("slice").alias("last"), (F.col("missing") - F.col("upto") + F.col("words")).alias("open")), "slices")

    in_last = ranked.select("source", "slice", "rank", "draw", "size").join(
        last.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("last")))
    units = in_last.groupBy("source", "open", "rank", "draw").agg(F.sum("size").alias("words"))
    taken = stage(units.groupBy("source").applyInPandas(_fill, f"source {rows.schema['source'].dataType.simpleString()}, draw double"), "taken")

    taken, last = taken.withColumnRenamed("source", "of").withColumn("taken", F.lit(1)), last.withColumnRenamed("source", "of")
    marked = ranked.join(last, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    marked = marked.join(taken.withColumnRenamed("draw", "at"), F.col("source").eqNullSafe(F.col("of")) & (F.col("draw") == F.col("at")), "left")
    sampled = (F.col("chance") > 0) & (F.col("last").isNull() | (F.col("slice") < F.col("last")) | F.col("taken").isNotNull())
    return marked.select("doc", "size", "source_size", "target",
                         (F.col("whole") + F.when(sampled, 1).otherwise(0)).cast("int").alias("copies"))


def _fill(units: pd.DataFrame) -> pd.DataFrame:
    """Of one slice, the units to take for the open words.

    In order of rank, each unit that still fits is taken. Then taken units (or none) are exchanged for others
    (or none), one pair at a time, as long as that brings the words nearer to the open ones.
    """
    units = units.sort_values(["rank", "draw"])
    words = units["words"].to_numpy()
    left, taken = units["open"].iloc[0], np.zeros(len(units), bool)
    for i, size in enumerate(words):
        if size <= left:
            taken[i] = True
            left -= size
    sizes = np.append(words, 0)
    while left:
        leave, enter = np.append(np.flatnonzero(taken), -1), np.append(np.flatnonzero(~taken), -1)
        rest = left + sizes[leave][:, None] - sizes[enter][None, :]
        out, into = np.unravel_index(np.abs(rest).argmin(), rest.shape)
        if abs(rest[out, into]) >= abs(left):
            break
        left = rest[out, into]
        if leave[out] >= 0:
            taken[leave[out]] = False
        if enter[into] >= 0:
            taken[enter[into]] = True
    return units.loc[taken, ["source", "draw"]]
