"""How text filters interact: what each removes in every order of application, and what it costs.

A document's failures are a set of letters, kept as bits. Four filters look at the text alone. The
fifth fails copies: a left-semi join finds documents whose text a smaller id has too. The report
needs no document again, only how often each combination of failures occurs.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.storage import stage

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")


def text_failures(text: Column) -> Column:
    """Bits of the filters that look at one text: few words (A), few distinct ones (B), capitals (C), symbols (D)."""
    words = F.regexp_extract_all(text, F.lit(r"([^\x20\x09-\x0D]+)"))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    fails = [F.size(words) < 50, 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
             100 * capitals > 5 * F.length(text), text.rlike("[#$%&*|]")]
    bits = [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(fails)]
    return bits[0] + bits[1] + bits[2] + bits[3]


def copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs(doc_id, hash, text)`` whose text some row with a smaller ``doc_id`` has too.

    Only texts whose hash occurs twice are compared. The compared side has one row per text, with its smallest id, so a
    text with many copies is large on the left side only, where adaptive execution splits it. Null ids are never smaller.
    """
    repeated = docs.groupBy("hash").agg(F.count("*").alias("rows")).where("rows > 1")
    candidates = stage(docs.join(repeated, "hash", "left_semi"), "repeated-texts")
    first = candidates.groupBy("hash", "text").agg(F.min("doc_id").alias("first")).select(
        F.col("hash").alias("same_hash"), F.col("text").alias("same_text"), "first")
    return candidates.join(first, (F.col("hash") == F.col("same_hash")) & (F.col("text") == F.col("same_text"))
                           & (F.col("first") < F.col("doc_id")), "left_semi")


def combinations(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failures, good, toxic, documents``: how often each set of failures occurs in each source.

    ``docs(doc_id, text, source)`` and ``labels(doc_id, quality, toxic)``. Null texts and sources count as empty; repeated
    rows count each; documents without a label or an id are neither good nor toxic, and any of several labels counts.
    """
    text, source = F.coalesce("text", F.lit("")), F.coalesce("source", F.lit(""))
    rows = docs.select("doc_id", source.alias("part"), text.alias("text"), F.xxhash64(text).alias("hash"))
    failed = rows.select("doc_id", "part", "hash", text_failures(F.col("text")).alias("failures"), F.lit(1).alias("documents"))
    failed = failed.unionByName(copies(rows).select("doc_id", "part", "hash", F.lit(COPY).alias("failures"), F.lit(0).alias("documents")))
    # Rows alike in id, part and text fail alike.
    joined = failed.groupBy("doc_id", "part", "hash").agg(F.bit_or("failures").alias("failures"), F.sum("documents").alias("documents"))
    marks = labels.groupBy(F.col("doc_id").alias("of")).agg(*[
        F.coalesce(F.max(F.col(mark) == 1), F.lit(False)).alias(name) for mark, name in (("quality", "good"), ("toxic", "toxic"))])
    marked = joined.join(marks, F.col("doc_id") == F.col("of"), "left").select(
        "part", "failures", *[F.coalesce(mark, F.lit(False)).alias(mark) for mark in ("good", "toxic")], "documents")
    return marked.groupBy("part", "failures", "good", "toxic").agg(F.sum("documents").alias("documents"))


def _steps() -> list[tuple[str, int, int, int]]:
    """Every order of the filters with each step's filter and the filters before it, as bits: 600 rows."""
    steps = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            steps.append(("".join(order), step, 1 << FILTERS.index(name), before))
            before |= steps[-1][2]
    return steps


def interactions(counted: DataFrame) -> DataFrame:
    """Per part, order of the filters and step, what the step's filter does to ``counted`` of ``combinations``.

    ``kept`` after the step, ``removed`` by it, ``redundant`` (failing, but removed earlier), ``unique_fails`` (failing this
    filter only), ``good_lost`` and ``toxic_lost`` among the removed, and ``shapley``: what the filter removes over all orders.
    A filter that finds k failures in a document removes it in one of k orders. No documents give no rows.
    """
    steps = _steps()
    cases = sorted({(own, before) for _, _, own, before in steps})
    case = F.explode(F.array(*[F.struct(F.lit(own).alias("own"), F.lit(before).alias("before")) for own, before in cases]))
    each = counted.withColumn("case", case).select("*", "case.*")
    fails, gone = F.col("failures").bitwiseAND(F.col("own")) > 0, F.col("failures").bitwiseAND(F.col("before")) > 0
    orders = len(steps) // len(FILTERS)

    def total(condition: Column, documents: Column = F.col("documents")) -> Column:
        return F.sum(F.when(condition, documents).otherwise(0)).cast("long")

    done = each.groupBy("part", "own", "before").agg(
        total(~gone & ~fails).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("failures") == F.col("own")).alias("unique_fails"), total(fails & ~gone & F.col("good")).alias("good_lost"),
        total(fails & ~gone & F.col("toxic")).alias("toxic_lost"),
        total(fails, F.expr(f"documents * {orders} div greatest(bit_count(failures), 1)")).alias("shapley"))
    table = counted.sparkSession.createDataFrame(steps, "filter_order string, step int, own int, before int")
    return done.join(F.broadcast(table), ["own", "before"]).select("part", "filter_order", "step", *done.columns[3:])
