"""Byte-level BPE against the tiktoken library. All texts are made up for the test."""

from __future__ import annotations

import array
import base64
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from martflow.llm import byte_bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
ODD = ["", " ", "\n\n \t x", "it's we'll I'D", "žluťoučký kůň 日本語 العربية", "👩‍👩‍👧    é", "a" * 3000, "\x00\x01 <|endoftext|>", "1234567 12.5%", "xyzzyq" * 50]


@pytest.fixture(scope="module")
def library():
    with open(PATH, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=byte_bpe.WORDS, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def encoder():
    with open(PATH, "rb") as file:
        return byte_bpe.ByteEncoder(file.read())


def random_texts(count: int) -> list[str]:
    rng = random.Random(4)
    letters = "etaoin shrdlu  \n\t'.,-19éüßñ日本語кйع😀‍"
    return ["".join(rng.choices(letters, k=rng.randint(0, 400))) for _ in range(count)]


def test_ids_equal_the_library_and_decode_to_the_text(library, encoder):
    for text in ODD + random_texts(1500):
        ids = b"".join(encoder.encode([text]))
        assert array.array("I", ids).tolist() == library.encode_ordinary(text)
        assert encoder.decode(ids).decode() == text


def test_both_split_patterns_agree_on_every_latin_character(library, encoder):
    rng = random.Random(5)
    characters = [chr(i) for i in [*range(0x250), *range(0x2010, 0x2028), *range(0x2030, 0x205f)]]
    for _ in range(2000):
        text = "".join(rng.choices(characters, k=50)) + "".join(rng.choices(" 'sltvermd\n", k=20))
        assert not encoder.not_latin(text) and encoder.latin(text) == encoder.any_script(text)
        assert array.array("I", b"".join(encoder.encode([text]))).tolist() == library.encode_ordinary(text)


def test_long_texts_are_split_in_segments_without_a_trace(library, encoder, monkeypatch):
    monkeypatch.setattr(byte_bpe, "SEGMENT", 7)
    for text in ODD + random_texts(300):
        assert array.array("I", b"".join(encoder.encode([text]))).tolist() == library.encode_ordinary(text)


def test_forgetting_words_changes_nothing(library, encoder, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 10)
    for text in random_texts(50):
        assert array.array("I", b"".join(encoder.encode([text]))).tolist() == library.encode_ordinary(text)


def test_columns_take_nulls_repeats_and_empty_tables(spark, library):
    texts = ["two words", None, "", "two words", "long " * 300_000]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, ids string")
    tokenizer = byte_bpe.ByteTokenizer(spark, PATH)
    found = docs.select("text", tokenizer.encode(F.col("text")).alias("token_ids")).withColumn("back", tokenizer.decode(F.col("token_ids")))
    for r in found.collect():
        assert r.back.decode() == (r.text or "") and array.array("I", r.token_ids).tolist() == library.encode_ordinary(r.text or "")
    assert found.limit(0).count() == 0 and docs.limit(0).select(tokenizer.encode(F.col("text"))).count() == 0
