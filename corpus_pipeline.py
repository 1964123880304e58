"""Pipeline from raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)`` and returns what is left of ``docs``; its result is written as
Parquet before the next stage reads it. The last stage returns the packed pieces of text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm import lines, mixing, packing, queries, rules, simhash
from martflow.llm.storage import bound_batches, stage
from martflow.sources.tables import read_input


def _with_text(docs: DataFrame, done: DataFrame, text: str) -> DataFrame:
    """The columns of ``docs`` from ``done.doc``, with another text and its length."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return done.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the current policy accepts, unchanged."""
    return rules.ledger(docs).where(~rules.fails(F.col("entry.failures"), queries.POLICY)).select("doc.*")


def line_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the lines that many of them share; null texts become empty."""
    bound_batches(spark)
    return _with_text(docs, lines.drop_shared_lines(docs, queries.SHARED_BY), "kept_text")


def near_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates, unchanged."""
    bound_batches(spark)
    return simhash.keep_one(docs, queries.SHINGLE_WORDS, queries.SIMHASH_BITS)


def source_mixing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as the mix takes it: never, once or twice."""
    mixed = mixing.mix(docs, F.col("source"), mixing.word_count(F.col("text")), F.struct("doc_id", "text"),
                       queries.MIX_WEIGHTS, queries.MIX_SHARE, queries.MOST_COPIES)
    return mixed.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def sequence_packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every piece of text with its token ids and its place in a sequence."""
    bound_batches(spark)
    return packing.place(packing.tokenize(docs, queries.tokenizer_path(), queries.CAPACITY), queries.CAPACITY)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate documents", near_dedup),
    ("source mixing", source_mixing),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``."""
    docs = read_input(spark, root, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, root), name.replace(" ", "-"))
    return docs
