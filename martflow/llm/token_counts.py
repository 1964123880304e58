"""Token counts that follow edits: only what an edit touches is encoded again.

A text is cut before white space, where no token spans, into leaves of about ``LEAF`` characters.
A segment tree over the leaves holds their token counts and the sums above them. An edit encodes
the leaves it touches and their neighbours again and updates the sums on the way to the root.
"""

from __future__ import annotations

import bisect
import itertools

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.packing import WordEncoder, word_encoder

LEAF = 128
_gap = regex.compile(r"\s")


def cut(text: str, leaves: int) -> list[int]:
    """Lengths of ``leaves`` consecutive parts of a text, cut only before white space; the last parts may be empty."""
    size, start, lengths = max(1, -(-len(text) // leaves)), 0, []
    for _ in range(leaves - 1):
        gap = _gap.search(text, start + size) if start + size < len(text) else None
        end = gap.start() if gap else len(text)
        lengths.append(end - start)
        start = end
    return [*lengths, len(text) - start]


class TokenTree:
    """Leaf lengths and token sums of one text; ``sums[1]`` is the root and node i has the children 2i and 2i + 1."""

    def __init__(self, lengths: list[int], sums: list[int]):
        self.lengths, self.sums, self.encoded = lengths, sums, 0

    @classmethod
    def build(cls, text: str, encoder: WordEncoder) -> TokenTree:
        leaves = 1 << max(0, (len(text) // LEAF).bit_length())
        tree = cls([0] * leaves, [0] * (2 * leaves))
        tree._encode(text, 0, leaves, encoder)
        return tree

    def _encode(self, text: str, first: int, end: int, encoder: WordEncoder) -> None:
        """Fills the leaves ``first`` to ``end - 1`` from their text and updates the sums above them."""
        leaves, start = len(self.lengths), 0
        for leaf, length in zip(range(first, end), cut(text, end - first)):
            self.lengths[leaf] = length
            self.sums[leaves + leaf] = len(encoder.ids(text[start:start + length].encode())) // 4
            start += length
        self.encoded += len(text)
        low, high = (leaves + first) // 2, (leaves + end - 1) // 2
        while low:
            for node in range(low, high + 1):
                self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]
            low, high = low // 2, high // 2

    def edit(self, text: str, at: int, removed: int, inserted: str, encoder: WordEncoder) -> str:
        """The text with ``removed`` characters from ``at`` on replaced; positions past the end mean the end."""
        at = min(max(at, 0), len(text))
        removed = min(max(removed, 0), len(text) - at)
        ends = list(itertools.accumulate(self.lengths))
        first = max(0, bisect.bisect_left(ends, at) - 1)
        last = min(len(ends) - 1, bisect.bisect_left(ends, at + removed) + 1)
        while first and not text[ends[first - 1]:ends[first - 1] + 1].isspace():
            first -= 1
        while last < len(ends) - 1 and not text[ends[last]:ends[last] + 1].isspace():
            last += 1
        start, end = ends[first] - self.lengths[first], ends[last]
        self._encode(text[start:at] + inserted + text[at + removed:end], first, last + 1, encoder)
        return text[:at] + inserted + text[at + removed:]


COUNTS = ("before", "after", "n_chars", "encoded_chars")
TREE_TYPE = pa.struct([("lengths", pa.list_(pa.int32())), ("sums", pa.list_(pa.int64()))])
TREE = "struct<lengths: array<int>, sums: array<long>>"


def _stored_tree(tree: dict | None, text: str, encoder: WordEncoder) -> TokenTree:
    """The stored tree of a text, or a new one if there is none or it belongs to another text."""
    if tree and sum(tree["lengths"]) == len(text):
        return TokenTree(tree["lengths"], tree["sums"])
    return TokenTree.build(text, encoder)


def token_trees(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``docs(text)`` with its column ``tree``, to be stored with the texts: leaf lengths in characters, and token sums.

    ``tree.sums[1]`` is the number of tokens. Null texts count as empty. A column of that name is replaced.
    """
    tokenizer_json = _tokenizer(docs, tokenizer_path)

    @F.arrow_udf(TREE)
    def built(texts: pa.Array) -> pa.Array:
        encoder = word_encoder(tokenizer_json.value)
        trees = (TokenTree.build(text.as_py() or "", encoder) for text in texts)
        return pa.array([{"lengths": tree.lengths, "sums": tree.sums} for tree in trees], TREE_TYPE)

    return docs.withColumn("tree", built("text"))


def recount(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc`` (the whole row) and ``counted`` for ``docs(text, tree, edits)``, where ``tree`` comes from ``token_trees`` or from here.

    ``edits`` is an array of ``at, removed, inserted``, applied in order to the text as it then is. ``counted``
    holds ``before`` and ``after`` (tokens), ``n_chars`` of the final text, ``encoded_chars``, what the edits encoded again,
    and the new ``text`` and ``tree``, from which later edits go on. Null texts count as empty, null arrays as no edits, null
    insertions as deletions. A tree that is null or whose length differs from its text's is built anew.
    """
    tokenizer_json = _tokenizer(docs, tokenizer_path)

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS) + f", text string, tree {TREE}")
    def counted(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
        encoder, rows = word_encoder(tokenizer_json.value), []
        for text, stored, changes in zip(texts, trees, edits):
            text = text.as_py() or ""
            tree = _stored_tree(stored.as_py(), text, encoder)
            before, tree.encoded = tree.sums[1], 0
            for change in changes.as_py() or []:
                text = tree.edit(text, change["at"] or 0, change["removed"] or 0, change["inserted"] or "", encoder)
            rows.append({"before": before, "after": tree.sums[1], "n_chars": len(text), "encoded_chars": tree.encoded,
                         "text": text, "tree": {"lengths": tree.lengths, "sums": tree.sums}})
        return pa.array(rows, pa.struct([*((name, pa.int64()) for name in COUNTS), ("text", pa.string()), ("tree", TREE_TYPE)]))

    return docs.select(F.struct("*").alias("doc"), counted("text", "tree", "edits").alias("counted"))


def _tokenizer(docs: DataFrame, path: str) -> Broadcast[str]:
    with open(path, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())
