"""Byte-level BPE with two tiers: whole words by a minimal perfect hash, all others by merging bytes.

A split pattern cuts a text into words. Most words are tokens themselves: the minimal perfect hash
over the vocabulary finds all of a text's new words at once. The others start as single bytes in a
linked list, and a heap yields the pair of neighbours with the lowest rank until none can be merged.
"""

from __future__ import annotations

import base64
import functools
import re
from array import array
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from martflow.llm.lines import PerfectHash

#: Contractions, letters, digits or other signs with at most one space before them, and white space.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The letters, numbers and white space below U+0250, as ranges for a character class.
LETTERS, NUMBERS, SPACES = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", "\t-\r \x85\xa0"
#: ``WORDS`` for texts of Latin letters and common punctuation, which the faster standard library can split.
LATIN_WORDS = (rf" ?[{LETTERS}]+|'(?:s|t|re|ve|m|ll|d)| ?[{NUMBERS}]+| ?[^{SPACES}{LETTERS}{NUMBERS}]+"
               rf"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
#: Characters that ``LATIN_WORDS`` cannot tell apart.
NOT_LATIN = "[^\x00-ɏ\u2010-\u2027\u2030-\u205e]"
#: Characters of a text that are split at once.
SEGMENT = 1 << 18
#: Characters of all words that a Python worker remembers; beyond that it forgets those not seen lately.
REMEMBERED = 16 << 20


class ByteEncoder:
    """Token ids of texts and back, for a vocabulary of lines ``base64 of the token, rank``; ids are the ranks."""

    def __init__(self, vocabulary: bytes):
        pairs = map(bytes.split, vocabulary.splitlines())
        self.ranks = {base64.b64decode(pair[0]): int(pair[1]) for pair in pairs if pair}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        hashes = self._hashes(list(self.ranks))
        self.table = PerfectHash.build(hashes)
        self.slots = [b""] * len(hashes)
        for slot, token in zip(self.table.slots(hashes), self.ranks):
            self.slots[slot] = token
        self.pairs = {(*token,): rank for token, rank in self.ranks.items() if len(token) == 2}
        self.latin, self.any_script = re.compile(LATIN_WORDS).findall, regex.compile(WORDS).findall
        self.not_latin = re.compile(NOT_LATIN).search
        self.gap = regex.compile(r"(?<=\S)\s").search
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.remembered = 0

    @staticmethod
    def _hashes(tokens: list[bytes]) -> np.ndarray:
        return np.array([xxhash.xxh3_64_intdigest(token) for token in tokens], np.uint64)

    def split(self, text: str) -> list[str]:
        return (self.any_script if self.not_latin(text) else self.latin)(text)

    def segments(self, text: str) -> Iterator[str]:
        """Parts of a text, cut only between a word and white space: no match of the pattern spans such a place."""
        start = 0
        while len(text) - start > SEGMENT and (gap := self.gap(text, start + SEGMENT)):
            yield text[start:gap.start()]
            start = gap.start()
        yield text[start:]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers.

        Texts are taken in groups of about one segment, so that the new words of many short ones are found at once.
        """
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= SEGMENT:
                yield from self._encode(group)
                group, size = [], 0
        yield from self._encode(group)

    def _encode(self, group: list[str]) -> Iterator[bytes]:
        if len(group) > 1 and sum(map(len, group)) <= 2 * SEGMENT:
            split = list(map(self.split, group))
            self.learn(chain.from_iterable(split))
            for words in split:
                yield b"".join(map(self.known.__getitem__, words))
        else:
            for text in group:
                yield b"".join(map(self._segment, self.segments(text)))

    def _segment(self, segment: str) -> bytes:
        words = self.split(segment)
        self.learn(words)
        return b"".join(map(self.known.__getitem__, words))

    def learn(self, words: Iterable[str]) -> None:
        """Remembers the ids of new words; when there are too many, only those of late stay."""
        if self.remembered > REMEMBERED // 2:
            self.older, self.known, self.remembered = self.known, {}, 0
        missing = set(words).difference(self.known)
        self.remembered += sum(map(len, missing))
        self.known.update((word, self.older[word]) for word in missing if word in self.older)
        if new := [word for word in missing if word not in self.older]:
            data = [word.encode() for word in new]
            for word, token, slot in zip(new, data, self.table.slots(self._hashes(data)).tolist()):
                ids = [self.ranks[token]] if self.slots[slot] == token else self.merge(token)
                self.known[word] = array("I", ids).tobytes()

    def merge(self, word: bytes) -> list[int]:
        """The ids of a word that is no token itself.

        A part is known by where it starts. ``after`` and ``before`` link it to its neighbours, and ``joined`` holds the
        rank that it has together with the next one, if that is a token. The heap orders pairs by rank, then by start;
        those that are no longer what ``joined`` says are passed over.
        """
        rank, size = self.ranks.get, len(word)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        joined = [*map(self.pairs.get, zip(word, word[1:])), None]
        heap = [found * size + i for i, found in enumerate(joined) if found is not None]
        heapify(heap)
        while heap:
            found, left = divmod(heappop(heap), size)
            if joined[left] != found:
                continue
            middle = after[left]
            after[left] = end = after[middle]
            joined[left] = joined[middle] = None
            if end < size:
                before[end] = left
                if (found := rank(word[left:after[end]])) is not None:
                    joined[left] = found
                    heappush(heap, found * size + left)
            if left:
                start = before[left]
                joined[start] = found = rank(word[start:end])
                if found is not None:
                    heappush(heap, found * size + start)
        ids, start = [], 0
        while start < size:
            ids.append(self.ranks[word[start:after[start]]])
            start = after[start]
        return ids

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=1)
def byte_encoder(vocabulary: bytes) -> ByteEncoder:
    """The encoder that all tasks of a Python worker share."""
    return ByteEncoder(vocabulary)


class ByteTokenizer:
    """Columns of token ids and of decoded bytes, for the vocabulary in the file ``path`` on the driver."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            self.vocabulary = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Ids as little-endian unsigned 32-bit integers in a binary; a null text counts as empty."""
        vocabulary = self.vocabulary

        @F.arrow_udf("binary")
        def ids(texts: pa.Array) -> pa.Array:
            encoder = byte_encoder(vocabulary.value)
            return pa.array(encoder.encode(t.as_py() or "" for t in texts), pa.binary())
        return ids(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that ``ids`` of ``encode`` stand for; null stays null."""
        vocabulary = self.vocabulary

        @F.arrow_udf("binary")
        def data(rows: pa.Array) -> pa.Array:
            encoder = byte_encoder(vocabulary.value)
            return pa.array([encoder.decode(r.as_buffer().to_pybytes()) if r.is_valid else None for r in rows], pa.binary())
        return data(ids)
