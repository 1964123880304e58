"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint has 64 bits; documents whose fingerprints differ in at most ``max_bits`` bits are
linked. The bits are cut into ``max_bits + 1`` segments that form a ring. If two fingerprints
differ in at most ``max_bits`` bits, then from some segment on, every chain of l consecutive
segments differs in at most l - 1 bits (its share of the budget, rounded down). So that first
segment is equal and the next differs in one bit at most: an equality join finds all such pairs,
and the budgets of longer chains discard candidates before the whole fingerprints are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.components import components
from martflow.llm.storage import stage

SEED = 42
CHUNK = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """Fingerprint of one text, as a signed 64-bit integer.

    A-Z become lower case, words are runs without ASCII white space, and shingles are
    ``shingle_words`` words joined by spaces, repeats included (all words if there are fewer).
    A bit is set if more than half of the shingles' XXH64 hashes have it. No word gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    count = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate([[0], gaps + 1])[:count]
    ends = np.append(gaps, len(joined))[-count:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, count, CHUNK):
        spans = zip(starts[i:i + CHUNK].tolist(), ends[i:i + CHUNK].tolist())
        hashes = np.array([digest(joined[s:e], SEED) for s, e in spans], np.uint64)
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash of a text column as a bigint; a null text has the fingerprint 0."""
    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(x.as_buffer().to_pybytes() if x.is_valid else b"", shingle_words)
                         for x in texts], pa.int64())
    return of(text.cast("binary"))


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Every pair ``a < b`` of distinct values of ``prints(bits)`` within ``max_bits`` bits."""
    count = max_bits + 1
    edges = [64 * i // count for i in range(count + 1)]
    widths = [hi - lo for lo, hi in zip(edges, edges[1:])]
    masks = [((1 << w) - 1) << lo for lo, w in zip(edges, widths)]

    def signed(mask: int) -> Column:
        return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")

    def key(start: int, flipped: int = 0) -> Column:
        chain = masks[start] | masks[(start + 1) % count]
        return F.xxhash64(F.lit(start), F.col("bits").bitwiseXOR(signed(flipped)).bitwiseAND(signed(chain)))

    following = [(s + 1) % count for s in range(count)]
    near = [key(s, flip) for s, n in enumerate(following)
            for flip in [0, *(1 << (edges[n] + i) for i in range(widths[n]))]]
    left = prints.select(F.col("bits").alias("a"), F.explode(F.array(*near)).alias("key"))
    right = prints.select(F.col("bits").alias("b"), F.posexplode(
        F.array(*[key(s) for s in range(count)])).alias("start", "key"))

    differing = F.col("a").bitwiseXOR(F.col("b"))
    within = F.col("a") < F.col("b")
    for length in range(3, count):
        chains = [signed(sum(masks[(s + i) % count] for i in range(length))) for s in range(count)]
        within &= F.bit_count(differing.bitwiseAND(F.get(F.array(*chains), F.col("start")))) < length
    within &= F.bit_count(differing) <= max_bits
    return left.join(right, (left.key == right.key) & within).select("a", "b").distinct()


def near_duplicates(prints: DataFrame, max_bits: int) -> DataFrame:
    """``prints(id, fingerprint)`` with ``component_id``, the smallest id reachable by links.

    Equal fingerprints are compared once, so copies cost nothing beyond their rows. Repeated ids
    stay as they are; rows with a null id get the smallest id of their component, null if
    it has none. No rows give no rows. ``max_bits`` is at least 1.
    """
    prints = stage(prints.select("id", "fingerprint"), "fingerprints")
    links = close_pairs(prints.select(F.col("fingerprint").alias("bits")).distinct(), max_bits)
    reached = components(links).withColumnRenamed("node", "fingerprint")
    # Ids meet once per fingerprint first, so that a group of copies is no hot key among the components.
    component = F.coalesce("component", "fingerprint").alias("component")
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("first")).join(reached, "fingerprint", "left").select(
        "fingerprint", "first", component)
    smallest = first.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stage(first.join(smallest, "component").select("fingerprint", "component_id"), "groups")
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, its columns unchanged.

    The first row of a group in the table's order stays, whatever its ``doc_id``, so null and
    repeated ids are safe.
    """
    rows = stage(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("id")), "rows")
    prints = rows.select("id", fingerprint(F.col("doc.text"), shingle_words).alias("fingerprint"))
    extra = near_duplicates(prints, max_bits).where("id <> component_id").select("id")
    return rows.join(stage(extra, "copies"), "id", "left_anti").select("doc.*")
