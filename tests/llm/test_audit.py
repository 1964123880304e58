"""Filter interactions against a replay of every order, document by document. All texts are made up for the test."""

from __future__ import annotations

import itertools
import random
import re
from collections import defaultdict

import pytest

from martflow.llm import audit

MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def replay(docs: list[tuple], labels: list[tuple]) -> dict[tuple, list[int]]:
    """The report by applying the filters to the documents one after another."""
    quality, toxic = ({row[0] for row in labels if row[0] is not None and row[i] == 1} for i in (1, 2))
    parts = defaultdict(list)
    for doc_id, text, source, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = doc_id is not None and any(o[0] is not None and o[0] < doc_id and (o[1] or "") == text for o in docs)
        failures = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                    "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": copy}
        parts[source or ""].append((doc_id, {name for name, fails in failures.items() if fails}))
    report, shapley = {}, defaultdict(int)
    for part, rows in parts.items():
        for order in itertools.permutations("ABCDE"):
            left, removed_before = list(rows), []
            for step, name in enumerate(order, 1):
                removed = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                shapley[part, name] += len(removed)
                report[part, "".join(order), step] = [
                    len(left), len(removed), sum(name in r[1] for r in removed_before), sum(r[1] == {name} for r in rows),
                    sum(r[0] in quality for r in removed), sum(r[0] in toxic for r in removed)]
                removed_before += removed
    return {key: [*values, shapley[key[0], key[1][key[2] - 1]]] for key, values in report.items()}


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(6)
    words = ["alpha", "Beta", "gamma", "DELTA", "$5", "eta", "thé", "日本"] + [f"w{i}" for i in range(80)]
    texts = [" ".join(rng.choices(words[rng.randrange(9):], k=rng.choice([3, 49, 50, 51, 120]))) for _ in range(60)]
    texts += [" ".join(words[8:66]), None, "", " \n "]
    docs = [(i, rng.choice(texts), rng.choice(["web", "books", None, ""]), 1, "x") for i in range(250)]
    docs += [docs[7], docs[7], (None, texts[0], "web", 1, "x"), (None, None, None, None, None), (900, "long words " * 40_000, "web", 1, "x")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 250, 2)] + [(4, 1, 0), (5000, 1, 1), (None, 1, 1)]
    return docs, labels


def test_report_equals_a_replay(spark, tables):
    docs, labels = tables
    report = audit.interactions(audit.combinations(
        spark.createDataFrame(docs, "doc_id long, text string, source string, documents int, part string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int")))
    assert {(r.part, r.filter_order, r.step): [r[m] for m in MEASURES] for r in report.collect()} == replay(docs, labels)


def test_texts_that_share_a_hash_are_told_apart(spark):
    rows = [(1, 7, "one"), (2, 7, "two"), (3, 7, "two"), (4, 7, "one"), (5, 8, "one")]
    found = audit.copies(spark.createDataFrame(rows, "doc_id long, hash long, text string"))
    assert sorted(r.doc_id for r in found.collect()) == [3, 4]


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit.interactions(audit.combinations(docs, labels)).count() == 0
