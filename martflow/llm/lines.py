"""Dropping lines that many documents share, by probing a sharded minimal perfect hash.

Lines found in too many documents are boilerplate. Their hashes are dealt into shards, and each
shard gets a minimal perfect hash: it maps its n line hashes to the slots 0 to n - 1 of two
arrays, a 64-bit fingerprint and a document count. That takes about 13 bytes a line, so the index
fits into a worker's memory and documents look their lines up where they are read; neither texts
nor lines are shuffled. Lines in fewer documents can never be dropped and need no slot.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.storage import stage

SHARD_LINES = 1_000_000
#: Bytes of the index that are broadcast at once; a larger index takes several passes.
INDEX_BYTES = 256 << 20
WHITE = b" \t\n\x0b\x0c\r"
SLOTS = "shard long, sizes array<long>, bits binary, prints binary, counts binary"


def line_hashes(text: bytes) -> list[int]:
    """A hash per line of its key (white space stripped at both ends, A-Z lower-cased); 0 if the key is empty."""
    digest = xxhash.xxh3_64_intdigest
    return [digest(key) or 1 if (key := line.strip(WHITE)) else 0 for line in text.lower().split(b"\n")]


def frequent_lines(docs: DataFrame, min_documents: int) -> DataFrame:
    """``hash, documents`` of the lines found in at least ``min_documents`` rows of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.array(list(set(line_hashes(t.as_buffer().to_pybytes()))), np.uint64)
                     for t in batch.column(0) if t.is_valid]
            hashes, documents = np.unique(np.concatenate(found or [np.array([], np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(documents)], ["hash", "documents"])

    counted = docs.select(F.col("text").cast("binary")).mapInArrow(count, "hash long, documents long")
    return counted.where("hash <> 0").groupBy("hash").agg(F.sum("documents").alias("documents")).where(
        F.col("documents") >= min_documents)


def _spread(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    """Positions below ``size``, independent for each level."""
    x = hashes ^ np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Minimal perfect hash: levels of bits, where a hash owns the first bit that only it falls on."""

    def __init__(self, sizes: list[int], bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        ones = np.bitwise_count(bits).astype(np.int64)
        self.before = np.concatenate([[0], np.cumsum(ones)])

    @classmethod
    def build(cls, hashes: np.ndarray) -> PerfectHash:
        """``hashes`` are distinct."""
        sizes, levels = [], []
        while len(hashes):
            size = -(-2 * len(hashes) // 8) * 8
            at = _spread(hashes, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(alone))
            hashes = hashes[~alone[at]]
        return cls(sizes, np.concatenate(levels) if levels else np.array([], np.uint8))

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each hash; any slot or -1 for hashes it was not built from."""
        found, start, left = np.full(len(hashes), -1), 0, np.arange(len(hashes))
        for level, size in enumerate(self.sizes):
            at = start + _spread(hashes[left], level, size)
            byte, bit = self.bits[at >> 3], (7 - (at & 7)).astype(np.uint8)
            own = (byte >> bit) & 1 == 1
            rank = self.before[at >> 3] + np.bitwise_count((byte.astype(np.int64) >> bit) >> 1)
            found[left[own]] = rank[own]
            left, start = left[~own], start + size
        return found


def build_index(lines: DataFrame) -> DataFrame:
    """One row per shard of ``lines(hash, documents)``: its perfect hash, fingerprints and counts."""
    shards = max(1, -(-lines.count() // SHARD_LINES))

    def build(shard: tuple, part: pd.DataFrame) -> pd.DataFrame:
        hashes = part["hash"].to_numpy().view(np.uint64)
        table = PerfectHash.build(hashes)
        slots = table.slots(hashes)
        prints, counts = np.empty(len(hashes), np.uint64), np.empty(len(hashes), np.uint32)
        prints[slots] = hashes
        counts[slots] = part["documents"].clip(upper=(1 << 32) - 1)
        return pd.DataFrame([{"shard": shard[0], "sizes": table.sizes, "bits": table.bits.tobytes(),
                              "prints": prints.tobytes(), "counts": counts.tobytes()}])

    return lines.groupBy(F.pmod("hash", F.lit(shards)).alias("shard")).applyInPandas(build, SLOTS).withColumn(
        "shards", F.lit(shards))


class LineIndex:
    """Document counts of lines, from rows of ``build_index``."""

    def __init__(self, rows: list):
        self.shards = rows[0].shards if rows else 1
        self.tables = [(r.shard, PerfectHash(r.sizes, np.frombuffer(r.bits, np.uint8)),
                        np.frombuffer(r.prints, np.uint64), np.frombuffer(r.counts, np.uint32)) for r in rows]

    def documents(self, hashes: np.ndarray) -> np.ndarray:
        """The count of each unsigned line hash, 0 if the index lacks it."""
        found = np.zeros(len(hashes), np.int64)
        shard = hashes.view(np.int64) % self.shards
        for number, table, prints, counts in self.tables:
            own = np.flatnonzero((shard == number) & (hashes != 0))
            slots = table.slots(hashes[own])
            own, slots = own[slots >= 0], slots[slots >= 0]
            same = prints[slots] == hashes[own]
            found[own[same]] = counts[slots[same]]
        return found


def drop_shared_lines(docs: DataFrame, min_documents: int) -> DataFrame:
    """``doc`` (the whole row), ``kept_text``, ``n_lines`` and ``n_dropped`` for every row of ``docs``.

    Lines whose key at least ``min_documents`` rows hold go from every text; the others stay as they
    are, joined by newlines. Lines with an empty key always stay. A null text is one empty line. Lines are
    told apart by 64-bit hashes of their keys. ``docs`` is read twice. An empty table gives an empty table.
    """
    spark = docs.sparkSession
    index = stage(build_index(stage(frequent_lines(docs, min_documents), "lines")), "line-index")
    sizes = index.select("shard", F.expr("length(bits) + length(prints) + length(counts)").alias("bytes")).collect()
    passes, filled = [[]], 0
    for shard, size in sorted(sizes):
        if passes[-1] and filled + size > INDEX_BYTES:
            passes.append([])
            filled = 0
        passes[-1].append(shard)
        filled += size

    done = docs.select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("kept_text"),
                       F.lit(None).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped"))
    for number, shards in enumerate(passes):
        table = spark.sparkContext.broadcast(index.where(F.col("shard").isin(shards)).collect())
        done = done.withColumn("now", _drop(table, min_documents)(F.col("kept_text").cast("binary"))).select(
            "doc", F.col("now.text").alias("kept_text"), F.coalesce("n_lines", "now.lines").alias("n_lines"),
            (F.col("n_dropped") + F.col("now.dropped")).alias("n_dropped"))
        if number + 1 < len(passes):
            done = stage(done, "pass")
    return done


@functools.lru_cache(maxsize=1)
def _index(table: Broadcast) -> LineIndex:
    """The index that all batches of a task share."""
    return LineIndex(table.value)


def _drop(table: Broadcast, min_documents: int):
    @F.arrow_udf("text string, lines long, dropped long")
    def of(texts: pa.Array) -> pa.Array:
        index = _index(table)
        data = [t.as_buffer().to_pybytes() for t in texts]
        hashes = [line_hashes(text) for text in data]
        lines = np.array([len(h) for h in hashes], np.int64)
        gone = index.documents(np.array([h for own in hashes for h in own], np.uint64)) >= min_documents
        ends = np.cumsum(lines)
        dropped = np.array([np.count_nonzero(gone[e - n:e]) for e, n in zip(ends, lines)], np.int64)
        for i in np.flatnonzero(dropped):
            keep = ~gone[ends[i] - lines[i]:ends[i]]
            data[i] = b"\n".join(line for line, stays in zip(data[i].split(b"\n"), keep) if stays)
        return pa.StructArray.from_arrays(
            [pa.array(data, pa.binary()).cast(pa.string()), pa.array(lines), pa.array(dropped)], ["text", "lines", "dropped"])
    return of
