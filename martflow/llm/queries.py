"""Corpus queries as ``(spark, root)``: each applies one operator to a whole table of ``root``.

``root`` is the folder of landed tables (``<root>/documents.parquet`` and so on).
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm import audit, infill, language, lines, mixing, packing, pseudonyms, ranking, rules, simhash, vectors
from martflow.llm.byte_bpe import ByteTokenizer
from martflow.llm.storage import bound_batches, stage
from martflow.sources.tables import read_input

SHINGLE_WORDS, SIMHASH_BITS = 4, 4
CAPACITY = 2048
MIX_WEIGHTS, MIX_SHARE, MOST_COPIES = [3, 1, 2], 1.5, 2.0
SHARED_BY = 10
COSINE = 0.9
POLICY = "2025-06"
GOOD_FROM = 0.3
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 90, 20


def tokenizer_path() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _documents(spark: SparkSession, root: str) -> DataFrame:
    bound_batches(spark)
    return read_input(spark, root, "documents")


def _fold(doc_id: Column, folds: int) -> Column:
    return F.crc32(doc_id.cast("string")) % folds


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the smallest doc_id among its near-duplicates."""
    docs = _documents(spark, root)
    prints = docs.select(F.col("doc_id").alias("id"), simhash.fingerprint(F.col("text"), SHINGLE_WORDS).alias("fingerprint"))
    return simhash.near_duplicates(prints, SIMHASH_BITS).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Per piece of text, its place in a token sequence and a checksum of its token ids."""
    pieces = packing.tokenize(_documents(spark, root), tokenizer_path(), CAPACITY)
    return packing.place(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"), CAPACITY).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the words that a mix of all sources takes from it, with its source's target."""
    docs = _documents(spark, root)
    # Sized once: the operator reads its input more than once, and needs no text.
    sized = stage(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"),
                                     F.xxhash64("text").alias("content")), "sized")
    mixed = mixing.mix(sized, F.col("source"), F.col("size"), F.struct("doc_id", "content"), MIX_WEIGHTS, MIX_SHARE, MOST_COPIES)
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Per embedding, how many others are close to it, its group, and whether it stands for the group."""
    rows = read_input(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return vectors.near_vectors(rows, COSINE).select(
        F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its predicted language; a third of the documents is held out of the training."""
    docs = _documents(spark, root).select(
        "doc_id", "text", "lang", F.coalesce(_fold(F.col("doc_id"), 3) == 1, F.lit(False)).alias("held_out"))
    model = language.train(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def quality_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the measurements and failure bits of all quality rules and the current policy's verdict."""
    entries = rules.ledger(_documents(spark, root).select("doc_id", "text"))
    measures = [F.col(f"entry.measures.{m}") for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    failures = F.col("entry.failures")
    return entries.select("doc.doc_id", *measures, rules.fails(failures, "base").alias("base_failed"),
                          (~rules.fails(failures, POLICY)).alias("kept"), failures)


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its lines, how many of them are boilerplate, and a digest of the text without those."""
    done = lines.drop_shared_lines(_documents(spark, root).select("doc_id", "text"), SHARED_BY)
    return done.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document, a learned quality score and its class; a fifth of the documents is held out of the training."""
    docs = _documents(spark, root).select(
        "doc_id", "text", F.coalesce(_fold(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"))
    labels = read_input(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    seen = docs.where("not held_out").select("doc_id", ranking.features(F.col("text")).alias("x"))
    model = ranking.train(seen.join(labels, "doc_id"), GOOD_FROM)
    scored = docs.select("doc_id", "held_out", ranking.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def pseudonymous_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its text with personal data replaced by pseudonyms, and how many were.

    The session setting ``spark.martflow.pseudonyms.key`` holds the secret key. Without it every call draws a new one,
    so pseudonyms are linked within the result but not with those of other calls.
    """
    key = spark.conf.get("spark.martflow.pseudonyms.key", None) or secrets.token_hex(32)
    docs = _documents(spark, root).select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, key).select("doc.doc_id", F.col("safe_text").alias("text"), "n_replaced")


def infilled_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the form and digest of its fill-in-the-middle example, and the digest of the text rebuilt from it."""
    key = F.concat(F.lit("1:"), F.col("doc_id").cast("string"))
    made = infill.infill(_documents(spark, root).select("doc_id", "text"), key, CUT_PERCENT, SUFFIX_FIRST_PERCENT)
    return made.select("doc.doc_id", "n", "form", *[F.length(F.col("parts")[part]).cast("long").alias(f"{part}_chars") for part in ("prefix", "middle")],
                       F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def byte_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its number of byte-level tokens, with digests of their ids and of what they decode to."""
    tokenizer = ByteTokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = _documents(spark, root).select("doc_id", tokenizer.encode(F.col("text")).alias("ids"))
    return encoded.select("doc_id", F.expr("length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(tokenizer.decode(F.col("ids")), 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Per source and order of five text filters, what each step removes, repeats and loses."""
    counted = audit.combinations(read_input(spark, root, "documents"), read_input(spark, root, "labels"))
    return audit.interactions(counted)
