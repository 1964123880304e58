"""Fill-in-the-middle examples: a text is cut into prefix, middle and suffix, and the middle goes last.

A text is counted in units by one pattern. A second pattern, made for each row, takes ``a`` units as
prefix and ``b - a`` as middle, so a single match yields all three parts in their new order. The
counted groups are possessive: matching never goes back, and needs no more stack for longer texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run of letters or any other single character.
UNIT = "[A-Za-z]+|[^A-Za-z]"
#: What may not occur in a text that is cut, as these mark the parts.
MARK = "<[PSM]>"
#: The parts of each form in the order of the output: prefix 1, middle 2, suffix 3.
FORMS = {"psm": "<P>$1<S>$3<M>$2", "spm": "<S>$3<P>$1<M>$2"}


def draws(key: Column, count: int) -> list[Column]:
    """``count`` (up to 8) numbers below 2**32, taken from the SHA-256 of ``key``; a null key counts as empty."""
    digest = F.sha2(F.coalesce(key.cast("string"), F.lit("")), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(count)]


def parts(output: Column, form: Column) -> Column:
    """``prefix, middle, suffix`` of an output; null for the form ``plain``."""
    found = F.split(output, MARK, -1)
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    structs = {name: F.struct(*[F.get(found, F.lit(i)).alias(part) for i, part in zip(at, ("prefix", "middle", "suffix"))])
               for name, at in order.items()}
    return F.when(form == "psm", structs["psm"]).when(form == "spm", structs["spm"])


def infill(docs: DataFrame, key: Column, cut_percent: int, suffix_first_percent: int) -> DataFrame:
    """``doc`` (the whole row), ``n`` units, ``form``, ``output``, ``parts`` and ``restored`` for ``docs(text)``.

    Both cuts, and whether a text is cut and in which form, are drawn from ``key``, so reruns agree. Texts stay
    ``plain`` if they are empty, hold a mark of the parts, or are not among the ``cut_percent``. ``parts`` and
    ``restored`` are read back from the output alone. A null text counts as empty; rows with equal keys are cut alike.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("text"), F.array(*draws(key, 4)).alias("draw"))
    counted = rows.withColumn("n", F.regexp_count("text", F.lit(UNIT)).cast("long"))
    ends = [F.col("draw")[i] % (F.col("n") + 1) for i in (0, 1)]
    plain = (F.col("n") == 0) | F.col("text").rlike(MARK) | (F.col("draw")[2] % 100 >= cut_percent)
    chosen = counted.select("doc", "text", "n", F.least(*ends).alias("a"), F.greatest(*ends).alias("b"), F.when(plain, "plain").when(
        F.col("draw")[3] % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"))

    group = f"((?:{UNIT}){{%d}}+)"
    pattern = F.format_string(f"(?s)^{group}{group}(.*)$", F.col("a"), F.col("b") - F.col("a"))
    order = F.when(F.col("form") == "spm", FORMS["spm"]).otherwise(FORMS["psm"])
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order))
    made = chosen.select("doc", "n", "form", output.alias("output"))
    made = made.withColumn("parts", parts(F.col("output"), F.col("form")))
    whole = F.concat(*[F.col("parts")[part] for part in ("prefix", "middle", "suffix")])
    return made.withColumn("restored", F.when(F.col("form") == "plain", F.col("output")).otherwise(whole))
