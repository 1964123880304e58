"""Fill-in-the-middle examples against a cut made by hand. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from martflow.llm import infill

TEXTS = ["one two, three\n\nfour 5", "", None, "a", "  ", "x <P> y", "ends with <", "<S", "P> starts so", "žluťoučký 日本 𝒳𝒴 z", "$1 \\ $2 {3}", "ab " * 200_000]


def expected(key: str, text: str) -> tuple:
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(key.encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", text, None
    if h[3] % 100 < 20:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", (prefix, middle, suffix)
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", (prefix, middle, suffix)


@pytest.fixture(scope="module")
def made(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], i, "clash") for i in range(20 * len(TEXTS))] + [(3, "a", 3, "repeated")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long, form string")
    return infill.infill(docs, F.concat(F.lit("1:"), "doc_id"), 90, 20).collect()


def test_outputs_equal_cuts_by_hand(made):
    assert {r.form for r in made} == {"plain", "psm", "spm"} and len(made) == 20 * len(TEXTS) + 1
    for r in made:
        cut = tuple(r.parts) if r.parts else None
        assert (r.n, r.form, r.output, cut) == expected(f"1:{r.doc.doc_id}", r.doc.text or "")


def test_texts_are_restored_from_the_output(made):
    assert all(r.restored == (r.doc.text or "") for r in made)


def test_null_keys_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "some text here")], "doc_id long, text string")
    assert infill.infill(docs, F.col("doc_id"), 100, 0).first().output == expected("", "some text here")[2]
    assert infill.infill(docs.limit(0), F.col("doc_id"), 100, 0).count() == 0
