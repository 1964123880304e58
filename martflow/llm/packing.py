"""Packing documents into token sequences of fixed capacity with as little waste as possible.

Best-fit packing looks only at lengths, and there are at most ``capacity`` different ones. So the
plan is made over a histogram of lengths, whatever the number of documents, and each piece of
text then takes the planned slot with its own rank among the pieces of its length.
"""

from __future__ import annotations

import bisect
import functools
import json
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martflow.llm.storage import stage

#: Words whose token ids a Python worker remembers; beyond that it forgets those not seen lately.
REMEMBERED_WORDS = 200_000
PIECES = "piece int, start long, length long, token_ids binary, task int, rank long"


class WordEncoder:
    """Token ids of whole texts for a byte-level BPE tokenizer that drops white space.

    Texts repeat most of their words, so ids are looked up per word and only new words are
    encoded. Printable words in Latin-1 letters need no normalisation beyond lower case: the
    tokenizer's split pattern, byte alphabet and merges give their ids. All other words go
    through the whole tokenizer. ``ids`` gives little-endian unsigned 32-bit integers.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        split = json.loads(tokenizer_json)["pre_tokenizer"]["pretokenizers"][0]
        self.parts = regex.compile(split["pattern"]["Regex"]).findall
        # Bytes that are no visible Latin-1 characters stand for themselves as characters from 256 on.
        hidden = [b for b in range(256) if not 33 <= b <= 126 and not 161 <= b <= 172 and b < 174]
        self.alphabet = {b: 256 + i for i, b in enumerate(hidden)}
        self.known: dict[bytes, bytes] = {}
        self.known_parts: dict[str, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.older_parts: dict[str, bytes] = {}

    def ids(self, text: bytes) -> bytes:
        words = text.lower().split()
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            if len(self.known) > REMEMBERED_WORDS // 2:
                self.older, self.older_parts = self.known, self.known_parts
                self.known, self.known_parts = {}, {}
            for word in set(words).difference(self.known):
                self.known[word] = self.older.get(word) or self._encode(word.decode())
            return b"".join(map(self.known.__getitem__, words))

    def _encode(self, word: str) -> bytes:
        if (word.isascii() or max(word) < "\u0100") and word.isprintable() and "<|" not in word:
            word = word.lower()
            # The split pattern never cuts a run of letters.
            return self._part(word) if word.isalpha() else b"".join(map(self._part, self.parts(word)))
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _part(self, part: str) -> bytes:
        if (ids := self.known_parts.get(part)) is None:
            if (ids := self.older_parts.get(part)) is None:
                symbols = part if part.isascii() else part.encode().decode("latin-1").translate(self.alphabet)
                ids = array("I", [t.id for t in self.model.tokenize(symbols)]).tobytes()
            self.known_parts[part] = ids
        return ids


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder that all tasks of a Python worker share."""
    return WordEncoder(tokenizer_json)


def tokenize(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Pieces of ``docs(doc_id, text)`` of at most ``capacity`` tokens, stored once.

    Each document's ids are followed by ``end_id``; only longer ones are cut, into full pieces
    and a rest. Null and empty texts are the end token alone; null and repeated ids keep their
    rows. ``token_ids`` holds little-endian 32-bit ids; ``task`` and ``rank`` number the pieces of one length.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = word_encoder(tokenizer_json.value), TaskContext.get().partitionId(), defaultdict(int)
        for whole in batches:
            for batch in (whole.slice(i, 256) for i in range(0, whole.num_rows, 256)):
                rows, columns = [], [[] for _ in range(6)]
                for row, text in enumerate(batch.column(1)):
                    ids = encoder.ids(text.as_buffer().to_pybytes() if text.is_valid else b"") + end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at:at + 4 * capacity]
                        length = len(part) // 4
                        rows.append(row)
                        for column, value in zip(columns, (piece, at // 4, length, part, task, seen[length])):
                            column.append(value)
                        seen[length] += 1
                types = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, columns, types)],
                    ["doc_id", "piece", "start", "length", "token_ids", "task", "rank"])

    texts = docs.select("doc_id", F.col("text").cast("binary"))
    return stage(texts.mapInArrow(pieces, f"doc_id {id_type}, {PIECES}"), "pieces")


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths, as runs of alike placements.

    A run ``(length, first, count, each, sequence, offset)`` puts the pieces ranked ``first`` to
    ``first + count - 1`` among those of ``length`` into consecutive sequences from ``sequence``
    on, ``each`` of them side by side in a sequence from ``offset`` on.
    """
    runs, sequences = [], 0
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: (first sequence, number of sequences)
    free: list[int] = []  # the keys of room, in order
    for length in sorted(counts, reverse=True):
        first, left = 0, counts[length]
        while left:
            if (i := bisect.bisect_left(free, length)) < len(free):
                space = free[i]
                start, number = room[space].pop()
                if not room[space]:
                    del room[space], free[i]
            else:
                space, start, number = capacity, sequences, -(-left // (capacity // length))
                sequences += number
            each = min(space // length, left)
            used = min(number, left // each)
            runs.append((length, first, used * each, each, start, capacity - space))
            first, left = first + used * each, left - used * each
            for rest, begin, size in ((space - each * length, start, used), (space, start + used, number - used)):
                if rest and size:
                    if rest not in room:
                        bisect.insort(free, rest)
                    room.setdefault(rest, []).append((begin, size))
    return runs


def place(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` of ``tokenize`` with ``sequence_id`` and ``offset``; other columns are kept.

    The histogram has at most ``capacity`` rows and the plan a few runs for each, so both are
    small for any corpus.
    """
    spark = pieces.sparkSession
    counted = stage(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "lengths")
    lengths = counted.groupBy("length").agg(F.sum("n").alias("n")).collect()
    runs = spark.createDataFrame(
        plan({r.length: r.n for r in lengths}, capacity),
        "run_length long, first long, count long, each long, sequence long, from long")
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counted.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["task", "length"]).withColumn("rank", F.col("rank") + F.col("before"))
    index = F.col("rank") - F.col("first")
    return ranked.join(
        F.broadcast(runs),
        (F.col("length") == F.col("run_length")) & (index >= 0) & (index < F.col("count")),
    ).withColumns({
        "sequence_id": F.expr("sequence + (rank - first) div each"),
        "offset": F.col("from") + index % F.col("each") * F.col("length"),
    }).drop("task", "rank", "before", *runs.columns)
