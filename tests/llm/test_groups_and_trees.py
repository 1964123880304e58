"""Near-duplicate groups against a plain search, and token trees that are stored between edits."""

from __future__ import annotations

import random
import re

import xxhash
from tokenizers import Tokenizer

from martflow.llm import queries, simhash, token_counts


def plain_fingerprint(text: str | None) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_groups_equal_a_search_over_all_pairs(spark):
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " \t", "One", "one", "É a b c d", "é a b c d"]
    for _ in range(12):
        words = rng.choices(["alpha", "Beta", "gamma", "déjà", "42", " x"], k=rng.randint(3, 400))
        for _ in range(rng.randint(1, 6)):
            texts.append(" ".join(words))
            words = [*words, rng.choice(["tail", "end"])]
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(5)
    rows = simhash.near_duplicates(docs.select("id", simhash.fingerprint(docs.text, 4).alias("fingerprint")), 4).collect()
    assert {r.id: (r.fingerprint % (1 << 64), r.component_id) for r in rows} == dict(enumerate(zip(prints, group)))
    assert len(rows) == len(texts) and len(set(group)) < len(set(prints))


def test_stored_token_trees_encode_only_what_later_edits_touch(spark):
    tokenizer, rng = Tokenizer.from_file(queries.tokenizer_path()), random.Random(3)
    texts = [None, "", "x", "".join(rng.choices("abc é\n1.'s", k=20_000)), "word " * 5000]
    edits = "array(named_struct('at', 700L, 'removed', 9L, 'inserted', ' new words'), named_struct('at', 5L, 'removed', null, 'inserted', null)) AS edits"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    trees = token_counts.token_trees(docs, queries.tokenizer_path())
    for _ in range(2):
        rows = token_counts.recount(trees.selectExpr("doc_id", "text", "tree", edits), queries.tokenizer_path()).collect()
        for r in rows:
            old, new = r.doc.text or "", r.counted.text
            assert new == (old[:700] + " new words" + old[709:])
            assert (r.counted.before, r.counted.after) == tuple(len(tokenizer.encode(t, add_special_tokens=False).ids) for t in (old, new))
            assert r.counted.encoded_chars < 3000 and r.counted.n_chars == len(new)
        trees = spark.createDataFrame([(r.doc.doc_id, r.counted.text, r.counted.tree) for r in rows], trees.schema)


def test_trees_that_are_missing_or_of_another_text_are_built_anew(spark):
    rows = spark.sql("""SELECT 'two words' AS text, tree, CAST(null AS array<struct<at: long, removed: long, inserted: string>>) AS edits
        FROM VALUES (null), (named_struct('lengths', array(3), 'sums', array(0L, 7L))) AS t(tree)""")
    counts = [r.counted.after for r in token_counts.recount(rows, queries.tokenizer_path()).collect()]
    assert counts == [len(Tokenizer.from_file(queries.tokenizer_path()).encode("two words", add_special_tokens=False).ids)] * 2
