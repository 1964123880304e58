"""Quality rules kept as a ledger of failure bits, so that policies are applied and compared later.

Every rule is evaluated once per document. The ledger stores the measurements and one bit per
failed rule; a policy is a set of rules, so a verdict is one bitwise test, and what a rule does
within a policy is an aggregate over the few bit patterns that occur.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
WINDOW = 5

#: Each rule's condition for failure, by its bit in the ledger. New rules are appended, never reordered.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m["n_words"] < 10,
    "repeated_passages": lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"],
    "many_symbols": lambda m: 10 * m["n_symbols"] > 3 * m["n_words"],
    "odd_word_length": lambda m: ~m["word_chars"].between(2 * m["n_words"], 15 * m["n_words"]),
    "repeated_lines": lambda m: (m["n_dup_lines"] > 10) & (2 * m["n_dup_lines"] > m["n_lines"]),
    "shouting": lambda m: (m["n_capitals"] > 20) & (2 * m["n_capitals"] > m["word_chars"]),
}
#: Policies by version; a published version never changes.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_passages"),
    "2025-06": tuple(RULES),
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` refers to it per element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more, from each text's window hashes."""
    def starts(ordered: Column) -> Column:
        alike = F.filter(ordered, lambda x, i: (F.get(ordered, i - 1)["hash"] == x["hash"])
                         | (F.get(ordered, i + 1)["hash"] == x["hash"]))
        return F.sort_array(F.transform(alike, lambda x: x["at"]))

    def covered(at: Column) -> Column:
        added = F.transform(at, lambda x, i: F.least(F.lit(WINDOW), x - F.coalesce(F.get(at, i - 1), F.lit(-WINDOW))))
        return F.aggregate(added, F.lit(0), lambda total, x: total + x)

    pairs = F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        _let(_let(F.sort_array(pairs), lambda x: F.coalesce(starts(x), F.array().cast("array<int>"))), covered))


def measure(text: Column) -> Column:
    """The measurements of a text, as a struct of bigints.

    ``n_words`` words (runs without ASCII white space) of ``word_chars`` characters, ``n_symbols`` characters
    ``#*$%&|<>``, ``n_capitals`` letters A-Z, ``n_lines`` lines with a word, ``n_dup_lines`` of them equal to an earlier one,
    and ``n_repeat_words`` words in passages of five words found twice or more. A null text measures 0 throughout.
    """
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")

    def repeated(words: Column) -> Column:
        windows = F.transform(words, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, WINDOW)]))
        return _let(F.slice(windows, F.lit(1), F.greatest(F.size(words) - WINDOW + 1, F.lit(0))), _repeated_words)

    def of_words(words: Column) -> Column:
        return F.struct(F.size(words).alias("n"), F.length(F.array_join(words, "")).alias("chars"), repeated(words).alias("repeated"))

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).alias("n"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("repeated"))

    def named(parts: Column) -> Column:
        values = {"n_words": parts["words"]["n"], "word_chars": parts["words"]["chars"], "n_repeat_words": parts["words"]["repeated"],
                  "n_lines": parts["lines"]["n"], "n_dup_lines": parts["lines"]["repeated"],
                  "n_symbols": parts["symbols"], "n_capitals": parts["capitals"]}
        return F.struct(*[value.cast("long").alias(name) for name, value in values.items()])

    return _let(F.struct(
        _let(words, of_words).alias("words"), _let(lines, of_lines).alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("symbols"), F.regexp_count(text, F.lit("[A-Z]")).alias("capitals")), named)


def ledger(docs: DataFrame) -> DataFrame:
    """``doc`` (the whole row) and its ``entry``: measurements, and ``failures``, where bit i is set if the i-th of ``RULES`` failed.

    The entry is one expression, so that a filter on it evaluates it once, wherever Spark moves the filter.
    """
    def failures(measures: Column) -> Column:
        bits = F.array(*[F.when(failed(measures), 1 << i).otherwise(0) for i, failed in enumerate(RULES.values())])
        return F.struct(measures.alias("measures"), F.aggregate(bits, F.lit(0), lambda a, b: a.bitwiseOR(b)).alias("failures"))

    return docs.select(F.struct("*").alias("doc")).select("doc", _let(measure(F.col("doc.text")), failures).alias("entry"))


def fails(failures: Column, policy: str) -> Column:
    """Whether a document fails any rule of a policy."""
    return failures.bitwiseAND(_mask(POLICIES[policy])) != 0


def _mask(rules: tuple[str, ...]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and documents that only it rejects.

    ``entries`` is a ledger; it is reduced to its distinct bit patterns first. An empty ledger gives no rows.
    """
    rules = POLICIES[policy]
    patterns = entries.groupBy(F.col("entry.failures").bitwiseAND(_mask(rules)).alias("bits")).agg(F.count("*").alias("n"))
    known = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(_mask((r,))).alias("bit")) for r in rules])
    return patterns.select("bits", "n", F.explode(known).alias("rule")).groupBy("rule.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("rule.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("rule.bit"), F.col("n")).otherwise(0)).alias("failed_alone"))
