"""Corpus operators against brute force, exact round trips and odd rows. All texts, numbers and addresses are made up for the tests."""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from martflow.llm import language, lines, mixing, packing, pseudonyms, queries, ranking, rules, simhash, token_counts, vectors
from martflow.llm.components import components

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, id long, size long, slice long, "
          "component string, failures int, found string, rank long, task int")
CLASH = (1, 2, 3, "x", 4, "y", 5, 6)


def document(doc_id, text, lang="en", source="a"):
    return (doc_id, text, lang, source, len(text or ""), *CLASH)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and very long texts, repeated rows, and columns named like the operators' own."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(400)]
    prose = [" ".join(rng.choices(words, k=60)) + "\nshared line" for _ in range(12)]
    rows = [document(i, t, source="ab"[i % 2]) for i, t in enumerate(prose)]
    rows += [rows[0], document(50, prose[0]), document(51, None), document(52, ""), document(None, " \n "), document(None, prose[1]),
             document(53, " ".join(rng.choices(words, k=60_000)), None, None), document(54, "žluťoučký 日本 x", None, "b")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.tokenizer_path())


def test_every_stage_takes_odd_rows_and_empty_tables(spark, odd_docs, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("root"))
    for docs in (odd_docs, odd_docs.limit(0)):
        for name, step in corpus_pipeline.STAGES:
            out = corpus_pipeline.stage(step(spark, docs, root), "test")
            assert name == "sequence packing" or out.columns == odd_docs.columns
            assert (out.count() > 0) == (docs is odd_docs)


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(200, 200), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    groups = collections.defaultdict(set)
    for node, component in found.items():
        groups[component].add(node)
    assert sorted(map(len, groups.values())) == [21, 30]


def test_close_fingerprints_equal_brute_force(spark):
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(260):
        bits = rng.choice(prints)
        for _ in range(rng.randint(1, 6)):
            bits ^= 1 << rng.randrange(64)
        prints.append(bits)
    prints = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    expected = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    found = simhash.close_pairs(spark.createDataFrame([(p,) for p in prints], "bits long"), 4)
    assert {tuple(r) for r in found.collect()} == expected


def test_one_document_of_each_near_duplicate_group_stays(odd_docs):
    kept = simhash.keep_one(odd_docs.where("length(text) > 100"), 4, 4).collect()
    assert len(kept) == 13 and len({r.text for r in kept}) == 13


def test_packing_places_every_token_once(odd_docs, tokenizer):
    pieces = packing.place(packing.tokenize(odd_docs, queries.tokenizer_path(), 64), 64).collect()
    sequences = collections.defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    expected = sum(len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in odd_docs.collect())
    assert sum(p.length for p in pieces) == expected


def test_plan_uses_no_more_sequences_than_best_fit_by_document():
    rng = random.Random(7)
    for _ in range(20):
        lengths = sorted((rng.randint(1, 50) for _ in range(200)), reverse=True)
        bins = []
        for n in lengths:
            fits = [i for i, free in enumerate(bins) if free >= n]
            if fits:
                bins[min(fits, key=lambda i: bins[i])] -= n
            else:
                bins.append(50 - n)
        runs = packing.plan(collections.Counter(lengths), 50)
        assert max(s + -(-count // each) for _, _, count, each, s, _ in runs) == len(bins)


def test_mix_meets_its_targets(spark):
    rng = random.Random(9)
    rows = [(i, rng.choice("aaabc"), rng.randint(1, 400)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix(docs, F.col("source"), F.col("size"), F.col("doc_id"), [3, 1, 2], 1.5, 2.0)
    for r in mixed.groupBy("doc.source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"),
                                             F.first("source_size").alias("size"), F.max("copies").alias("most")).collect():
        assert abs(r.taken - r.target) <= 5 and r.target <= 2 * r.size and r.most <= 2


def test_targets_equal_sharing_by_hand(spark):
    rng = random.Random(12)
    for _ in range(3):
        sizes = [(s, rng.randint(0, 1000), 5) for s in "abcde"] + [(None, 70, 5)]
        weights, total = [(3, 1, 2)[i % 3] for i in range(6)], 1.5 * sum(n for _, n, _ in sizes)
        expected, capped = {}, set()
        while len(expected) < len(sizes):
            spare = total - sum(2 * sizes[i][1] for i in capped)
            free = [i for i in range(6) if i not in capped]
            over = [i for i in free if spare * weights[i] / sum(weights[j] for j in free) > 2 * sizes[i][1]]
            capped |= set(over)
            if not over:
                expected = {sizes[i][0]: 2 * sizes[i][1] if i in capped else spare * weights[i] / sum(weights[j] for j in free) for i in range(6)}
        found = mixing.targets(spark.createDataFrame(sizes, "source string, source_size long, documents long"), [3, 1, 2], 1.5, 2.0)
        assert {r.source: r.target for r in found.collect()} == pytest.approx(expected)


def test_no_exchange_would_fill_the_last_slice_better():
    rng = np.random.default_rng(8)

    def fill(words, missing):
        units = pd.DataFrame({"source": "a", "open": float(missing), "rank": range(len(words)), "draw": range(len(words)), "words": words})
        return set(mixing._fill(units)["draw"])

    assert fill([10, 100], 8) == {0} and fill([10, 100], 4) == set() and fill([5, 5, 5], 15) == {0, 1, 2}
    for _ in range(100):
        words, missing = rng.integers(1, 60, 9).tolist(), int(rng.integers(1, 200))
        taken = fill(words, missing)
        miss = missing - sum(words[i] for i in taken)
        leave, enter = [0] + [words[i] for i in taken], [0] + [w for i, w in enumerate(words) if i not in taken]
        assert abs(miss) == min(abs(miss + out - into) for out in leave for into in enter)


def test_longer_documents_are_taken_more_often(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "if(id % 2 = 0, 'a', 'b') AS source", "if(id % 4 < 2, 10, 40) AS size")
    mixed = mixing.mix(docs, F.col("source"), F.col("size"), F.col("doc_id"), [1, 3], 0.5, 2.0)
    share = {(r.source, r.size): r.share for r in mixed.groupBy("doc.source", "size").agg(F.avg("copies").alias("share")).collect()}
    assert all(share[source, 40] > 1.3 * share[source, 10] for source in "ab")


def test_mix_takes_a_source_without_words(spark):
    rows = [(i, "a" if i % 2 else "b", "three short words") for i in range(200)] + [(300, "empty", ""), (301, "empty", None), (302, None, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mixing.mix(docs, F.col("source"), mixing.word_count(F.col("text")), F.col("doc_id"), [3, 1, 2], 1.5, 2.0).collect()
    assert len(mixed) == len(rows) and all((r.target, r.copies) == (0, 0) for r in mixed if r.doc.doc_id >= 300)
    assert abs(sum(r.copies * r.size for r in mixed) - 900) <= 6


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 24))
    points = centres[rng.integers(0, 30, 300)] + rng.normal(size=(300, 24)) * rng.choice([0, .2, .4], (300, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(points)] + [(400, None), (401, [0.0] * 24), (402, [float("nan")] * 24), (403, [None] * 24), (404, [1.0])]
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = unit @ unit.T >= .9
    group = np.arange(300)
    for _ in range(300):
        group = np.array([group[near[i]].min() for i in range(300)])
    found = {r.id: (r.n_links, r.component_id) for r in
             vectors.near_vectors(spark.createDataFrame(rows, "id long, vector array<double>"), .9).collect()}
    assert all(found[i] == (near[i].sum() - 1, group[i]) for i in range(300))
    assert all(found[i] == (0, i) for i in range(400, 405))
    assert vectors.near_vectors(spark.createDataFrame([], "id long, vector array<double>"), .9).count() == 0


def test_vectors_are_compared_with_those_of_their_own_length(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE_ROWS", 16)
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=size).tolist()) for i, size in enumerate([3] * 60 + [2] * 40 + [5])]
    found = {r.id: r.n_links for r in vectors.near_vectors(spark.createDataFrame(rows, "id long, vector array<double>"), .9).collect()}
    unit = [np.array(v) / np.linalg.norm(v) for _, v in rows]
    assert found == {i: sum(len(a) == len(b) and a @ b >= .9 for b in unit) - 1 for i, a in enumerate(unit)}


def test_shared_lines_equal_brute_force(odd_docs):
    found = lines.drop_shared_lines(odd_docs, 10).collect()
    for r in found:
        whole = (r.doc.text or "").split("\n")
        kept = [x for x in whole if x.strip() != "shared line"]
        assert (r.kept_text, r.n_lines, r.n_dropped) == ("\n".join(kept), len(whole), len(whole) - len(kept))


def test_line_index_counts_more_than_65535_documents(spark):
    index = lines.LineIndex(lines.build_index(spark.createDataFrame([(77, 70_000), (78, 12)], "hash long, documents long")).collect())
    assert index.documents(np.array([77, 78], np.uint64)).tolist() == [70_000, 12]


def test_perfect_hash_is_minimal():
    hashes = np.unique(np.random.default_rng(2).integers(1, 1 << 62, 5000, dtype=np.uint64))
    assert sorted(lines.PerfectHash.build(hashes).slots(hashes)) == list(range(len(hashes)))


def test_ledger_measures_equal_brute_force(odd_docs):
    for r in rules.ledger(odd_docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.doc.text or "")
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        counts = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
        m = r.entry.measures
        assert (m.n_words, m.word_chars, m.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))


def test_ablation_counts_what_only_one_rule_rejects(spark):
    entries = spark.createDataFrame([(0,), (1,), (3,), (2,), (2,)], "failures int").select(F.struct("failures").alias("entry"))
    found = {r.rule: (r.failed, r.failed_alone) for r in rules.ablation(entries, "base").collect()}
    assert found == {"few_words": (2, 1), "repeated_passages": (3, 2)}


def test_pseudonyms_keep_formats_and_links(spark, odd_docs):
    text = "card 4111111111111111, again 4111111111111111, born 1980-02-29, from 10.0.0.1; no card 4111111111111112, no day 2021-02-30"
    safe = pseudonyms.pseudonymise(spark.createDataFrame([(text,), (None,)], "text string"), "k").collect()
    cards = re.findall(r"card (\d{16}), again (\d{16})", safe[0].safe_text)[0]
    assert cards[0] == cards[1] != "4111111111111111" and safe[0].n_replaced == 4
    assert sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, cards[0]))) % 10 == 0
    assert "4111111111111112" in safe[0].safe_text and "2021-02-30" in safe[0].safe_text and safe[1].safe_text is None
    assert pseudonyms.pseudonymise(odd_docs, "k").where("not safe_text <=> doc.text").count() == 0
    mapped = spark.range(7 * 11).select(pseudonyms.permute(F.col("id"), 7, 11, "k", "t").alias("x"))
    assert sorted(r.x for r in mapped.collect()) == list(range(77))


def test_one_value_in_several_layouts_gets_one_pseudonym_in_those_layouts(spark):
    groups = [["+1 (415) 555-0132", "+14155550132", "(415) 555-0132", "415-555-0132", "415.555.0132", "1 415 555 0132"],
              ["+44 20 7946 0958", "+442079460958", "+44 (0)20 7946 0958", "020 7946 0958", "(020) 7946 0958"],
              ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111"],
              ["31.12.1999", "1999-12-31", "12/31/1999", "31/12/1999", "31-12-1999", "1999/12/31"]]
    rows = [(g, x, f"on {x}, 7 of 2021") for g, group in enumerate(groups) for x in group]
    found = collections.defaultdict(set)
    for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "kind int, value string, text string"), "k").collect():
        new = re.fullmatch(r"on (.*), 7 of 2021", r.safe_text)[1]
        assert r.n_replaced == 1 and new != r.doc.value and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", r.doc.value)
        digits = re.sub(r"\D", "", new)
        found[r.doc.kind].add("".join(sorted(digits)) if r.doc.kind == 3 else digits[-9:])
    assert [len(found[g]) for g in range(4)] == [1] * 4
    others = "30.02.2021 300.1.1.1 4111 1111 1111 1112; v 1.2.3, 0.123456789, 12:30:45, 1234567890, 1,234,567.89"
    assert pseudonyms.pseudonymise(spark.createDataFrame([(others,)], "text string"), "k").first().safe_text == others


def test_one_search_finds_what_the_patterns_find_in_turn(spark):
    rng = random.Random(5)
    # Made-up texts, dense in what may look like personal data.
    parts = ["+1 (415) 555-0132", "(020) 7946 0958", "(0)", "10.0.0.1", "4111 1111 1111 1111", "31.12.1999", "a.b@c.org",
             *"0123456789+()@.-/ ax\xa0é"]
    texts = [(i, "".join(rng.choices(parts, k=rng.randrange(40)))) for i in range(2000)] + [(-1, None), (-2, ""), (-3, "no match"), (-3, "no match")]
    docs = spark.createDataFrame(texts, "id int, text string")
    plain = "|".join(pseudonyms.PATTERNS.values())
    found, expected = (F.regexp_extract_all("text", F.lit(p), F.lit(0)) for p in (pseudonyms.SEARCH, plain))
    assert docs.where(~found.eqNullSafe(expected)).count() == 0 and docs.where(F.size(expected) > 1).count() > 100
    safe = pseudonyms.pseudonymise(docs, "k")
    assert sorted((r.doc.id, r.safe_text, r.n_replaced) for r in safe.where("doc.id < -1").collect()) == [
        (-3, "no match", 0), (-3, "no match", 0), (-2, "", 0)]
    assert safe.where("doc.id = -1").select("safe_text", "n_replaced").first() == (None, 0)
    # Only digits change in a text without email addresses, and each stays in its place.
    safe_layout, layout = (F.regexp_replace(c, r"\d+", "0") for c in ("safe_text", "doc.text"))
    assert safe.where(~safe_layout.eqNullSafe(layout) & ~F.col("doc.text").contains("@")).count() == 0


def test_a_pseudonym_reads_its_digits_once(spark):
    made = str(pseudonyms._digits(F.col("found_digits"), "k", "phone"))
    assert made.count("found_digits") == 1


def test_recounting_edits_equals_counting_anew(tokenizer):
    rng = random.Random(11)
    with open(queries.tokenizer_path(), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    for size in (0, 1, 50, 3000):
        text = "".join(rng.choices("abc é\n1.'s", k=size))
        tree = token_counts.TokenTree.build(text, encoder)
        for _ in range(40):
            text = tree.edit(text, rng.randint(0, size), rng.randint(0, 200), "".join(rng.choices("xy z", k=rng.randint(0, 300))), encoder)
            assert tree.sums[1] == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_language_of_held_out_texts(spark, sf01):
    found = queries.document_languages(spark, sf01).join(spark.read.parquet(os.path.join(sf01, "documents.parquet")), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    empty = language.train(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert empty.predict(b"some text") == ("und", 0.0)


def test_a_rare_language_is_learned_from_a_large_table(spark):
    common = spark.range(200_000).selectExpr("id AS doc_id", "concat('the weather of day ', id) AS text", "'en' AS lang")
    rare = spark.range(5).selectExpr("-id AS doc_id", "concat('päivän sää numero ', id) AS text", "'fi' AS lang")
    model = language.train(common.union(rare))
    assert model.predict("päivän sää".encode())[0] == "fi" and model.predict(b"the weather")[0] == "en"


def test_confidence_follows_the_shares_of_all_documents(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'the same text' AS text", "IF(id % 5 = 0, 'fi', 'en') AS lang")
    language_, score = language.train(docs).predict(b"the same text")
    assert language_ == "en" and score == pytest.approx(0.8, abs=0.01)


def test_quality_of_held_out_texts(spark, sf01):
    found = queries.quality_scores(spark, sf01).join(spark.read.parquet(os.path.join(sf01, "labels.parquet")), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95
    model = ranking.train(spark.createDataFrame([], "doc_id long, text string, label int"), 0.3)
    assert model.score(b"") == pytest.approx(0.3)


def test_a_rare_label_is_learned_from_a_large_table(spark):
    good = spark.range(200_000).selectExpr("id AS doc_id", "concat('the weather of day ', id, ' was mild and dry') AS text", "1 AS label")
    bad = spark.range(5).selectExpr("-id - 1 AS doc_id", "concat('$$$ !!! ', id, ' ### BUY ###') AS text", "0 AS label")
    model = ranking.train(good.union(bad), 0.3)
    assert model.score(b"$$$ !!! 77 ### BUY ###") < 0.3 <= model.score(b"the weather of day 5 was mild and dry")


def test_as_many_texts_are_rejected_as_are_labelled_bad_in_a_large_table(spark):
    docs = spark.range(60_000).selectExpr("id AS doc_id", "pmod(hash(id, 1), 60) AS marks", "sha2(string(id), 256) AS code").selectExpr(
        "doc_id", "concat(repeat('ab ', 1 + pmod(hash(code), 90)), code, repeat('!', marks)) AS text",
        "int(pmod(hash(code, 2), 80) > marks) AS label").localCheckpoint()
    model = ranking.train(docs, 0.3)
    rejected = docs.where(ranking.quality(F.col("text"), model) < 0.3).count()
    assert abs(rejected - docs.where("label = 0").count()) <= 2


def test_every_document_takes_part_in_preferences(spark):
    for good, bad in ((3000, 1203), (4, 900), (1, 1)):
        points = spark.range(good + bad).selectExpr("id AS doc_id", f"int(id < {good}) AS label", f"IF(id < {good}, array(double(id), 0D), array(0D, double(id))) AS x")
        met = [(r.label, *r.features) for r in ranking.preferences(points, {1: good, 0: bad}).collect()]
        met = [(a, -b) if label else (-a, b) for label, a, b in met]
        assert len(met) == 5 * max(good, bad)
        assert {a for a, _ in met} == set(range(good)) and {b for _, b in met} == set(range(good, good + bad))
        often = collections.Counter(pair[int(good >= bad)] for pair in met)
        assert max(often.values()) - min(often.values()) <= -(-max(good, bad) * 5 // min(good, bad))
