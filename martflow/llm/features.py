"""Numeric features of whole texts, computed on their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK = 1 << 20


def trigrams(text: bytes, size: int) -> np.ndarray:
    """Square roots of the shares of byte trigrams (ASCII in lower case), hashed to ``size`` positions (a power of two)."""
    counts = np.zeros(size)
    data = np.frombuffer(text.lower(), np.uint8)
    for start in range(0, max(0, len(data) - 2), CHUNK):
        part = data[start:start + CHUNK + 2].astype(np.uint32)
        mixed = (part[:-2] * np.uint32(961) + part[1:-1] * np.uint32(31) + part[2:]) * np.uint32(2654435761)
        counts += np.bincount(mixed >> np.uint32(33 - size.bit_length()), minlength=size)
    return np.sqrt(counts / max(1.0, counts.sum()))


def style(text: bytes) -> np.ndarray:
    """Shares of byte classes and the shape of words and lines, for any language.

    Per byte: each ASCII character that is no letter or digit, then capitals, small letters, digits and
    others. Then mean word length, mean line length, distinct words, rows of five words seen before,
    repeated lines, and the logarithm of the number of words.
    """
    counts = np.zeros(256)
    for start in range(0, len(text), CHUNK):
        counts += np.bincount(np.frombuffer(text, np.uint8, min(CHUNK, len(text) - start), start), minlength=256)
    classes = np.concatenate([counts[PUNCTUATION], [counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum(), counts[128:].sum()]])
    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
    n = len(words)
    passages = max(0, n - 4)
    repeated = passages - len(set(zip(*(words[i:] for i in range(5)))))
    return np.concatenate([np.sqrt(classes / max(1, len(text))), [
        min(len(text) / max(1, n), 50) / 50, np.log1p(len(text) / max(1, len(lines))) / 10, len(set(words)) / max(1, n),
        repeated / max(1, passages), 1 - len(set(lines)) / max(1, len(lines)), np.log1p(n) / 10]])


PUNCTUATION = np.array([b for b in range(128) if not chr(b).isalnum()])


def vectors(text: Column, of: Callable[[bytes], np.ndarray]) -> Column:
    """``of`` every text as an array of doubles; a null text counts as empty."""
    @F.arrow_udf("array<double>")
    def rows(texts: pa.Array) -> pa.Array:
        found = [of(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in texts]
        width = len(found[0]) if found else 0
        return pa.ListArray.from_arrays(pa.array(np.arange(0, width * len(found) + 1, max(1, width)), pa.int32()),
                                        pa.array(np.concatenate(found) if found else np.array([])))
    return rows(text.cast("binary"))
