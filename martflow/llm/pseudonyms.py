"""Format-preserving pseudonyms for personal data, as Spark expressions.

Numbers and dates are first validated (a card by its check digit, an address by its parts, a date by
the calendar) and then permuted within their format by a keyed Feistel network: a card number becomes
another valid card number, a date another date. The permutation is one-to-one and the same in
every document, so equal values stay linked and different ones stay apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: What may stand between two digits of a phone number.
GAP = r"[ \xA0./()-]{0,3}"
#: Country codes whose numbers have one length, by that length: what follows such a number is not part of it.
FIXED = {8: "45|47|65", 9: "27|31|33|34|41|48|61", 10: "1|7|44|90|91"}
#: A country code at the start of an international number.
COUNTRY = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"


def _dates(gap: str) -> str:
    """Dates of three numbers with ``gap`` between them and the year first or last."""
    return rf"(?<!\d)(?<!\d{gap})(?:\d{{4}}{gap}\d{{1,2}}{gap}\d{{1,2}}|\d{{1,2}}{gap}\d{{1,2}}{gap}\d{{4}})(?!{gap}?\d)"


#: What may be personal data, by kind; of two kinds that match at one place, the first counts. National phone
#: numbers need gaps or brackets, as a bare row of digits can be any number.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "international": r"\+(?:" + "|".join(rf"(?:{codes})(?: ?\(0\))?(?:{GAP}\d){{{n}}}" for n, codes in FIXED.items())
                     + r"|\d{1,3}[ \xA0./-]?(?:\(\d{1,5}\))?(?:[ \xA0./-]?\d){6,12})(?!\d)",
    "address": r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\d]|\.\d)",
    "date": "|".join(map(_dates, ("-", "/", r"\."))),
    "card": r"(?<!\d)(?:\d{13,19}|(?!(?:19|20)\d\d[ \xA0.-])\d{4}(?:(?:[ \xA0.-]\d{4}){3}(?:[ \xA0.-]\d{3})?|[ \xA0.-]\d{6}[ \xA0.-]\d{4,5}))(?!\d)",
    "national": r"(?<!\d)(?<!\d[.,:/-])(?:(?:1[ \xA0.-])?(?:\(\d{3}\)[ \xA0-]?|[2-9]\d\d[ \xA0./-])\d{3}[ \xA0.-]\d{4}"
                rf"|(?=\(0\d{{1,4}}\)|0[1-9]\d{{0,3}}[ \xA0./-])\(?0(?:{GAP}\d){{8,10}})(?!\d)",
}
#: The patterns as one search. All but email addresses start with a digit, a plus sign or a bracket; testing
#: that first spares most places of a text their patterns.
SEARCH = PATTERNS["email"] + r"|(?=[\d+(])(?:" + "|".join(p for kind, p in PATTERNS.items() if kind != "email") + ")"
FIRST_DAY = "1700-01-01"
#: Days of the 400 years from FIRST_DAY on, as two factors.
DAYS = (189, 773)


def permute(value: Column, left: Column | int, right: Column | int, key: str, kind: str) -> Column:
    """A one-to-one map of 0 .. left * right - 1 onto itself (an unbalanced Feistel network)."""
    left, right = (F.lit(x).cast("long") if isinstance(x, int) else x for x in (left, right))

    def mixed(turn: Column, half: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn, half), 256)
        return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long") % size

    def step(state: Column, turn: Column) -> Column:
        a = (state["a"] + mixed(turn, state["b"], left)) % left
        b = (state["b"] + mixed(turn, state["a"], right)) % right
        even = turn % 2 == 0
        return F.struct(F.when(even, a).otherwise(state["a"]).alias("a"), F.when(even, state["b"]).otherwise(b).alias("b"))

    start = F.struct(F.floor(value / right).cast("long").alias("a"), (value % right).alias("b"))
    exact = F.struct(((value - value % right) / right).cast("long").alias("a"), start["b"].alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), exact, step, lambda s: s["a"] * right + s["b"])


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _digits(digits: Column, key: str, kind: str) -> Column:
    """A string of up to 18 digits permuted among those of its length."""
    def permuted(digits: Column) -> Column:
        length = F.length(digits)
        right = F.rpad(F.lit("1"), F.floor(length / 2).cast("int") + 1, F.lit("0")).cast("long")
        left = F.rpad(F.lit("1"), (length - F.floor(length / 2)).cast("int") + 1, F.lit("0")).cast("long")
        return F.lpad(permute(digits.cast("long"), left, right, key, kind).cast("string"), length, F.lit("0"))

    return _once(digits, permuted)


def _fill(found: Column, digits: Column) -> Column:
    """``found`` with its digits replaced by ``digits`` in turn."""
    return F.array_join(F.flatten(F.zip_with(F.split(found, r"\d"), F.regexp_extract_all(digits, F.lit(r"\d"), F.lit(0)),
                                             lambda gap, digit: F.array(gap, F.coalesce(digit, F.lit(""))))), "")


def _phone(found: Column, key: str) -> Column:
    """Country code and trunk prefix stay, so the forms of one number get forms of one pseudonym."""
    plain = F.regexp_replace(found, r"\D", "")
    code = F.when(found.startswith("+"), F.regexp_extract(plain, COUNTRY, 0)).otherwise("")
    trunk = F.when(found.startswith("+"), F.when(found.contains("(0)"), "0").otherwise("")).otherwise(
        F.regexp_extract(plain, r"^(?:0|1(?=\d{10}$))", 0))
    kept = F.length(code) + F.length(trunk)
    return F.when(F.length(plain).between(8, 16), _fill(found, F.concat(
        code, trunk, _digits(F.substring(plain, kept + 1, F.length(plain) - kept), key, "phone"))))


def _date(found: Column, key: str) -> Column:
    """A date in the order and width of the found one.

    With the year last, the month comes first after a slash and the day otherwise, unless only the other order is a date.
    """
    parts, slash = F.split(found, r"\D"), found.contains("/")

    def day_number(year: int, month: int, day: int) -> Column:
        iso = F.concat_ws("-", parts[year], F.lpad(parts[month], 2, "0"), F.lpad(parts[day], 2, "0"))
        return F.datediff(F.try_to_date(iso, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date")).cast("long")

    year_first, month_first, day_first = day_number(0, 1, 2), day_number(2, 0, 1), day_number(2, 1, 0)
    by_month = F.when(slash, month_first.isNotNull()).otherwise(day_first.isNull())
    day = F.when(F.length(parts[0]) == 4, year_first).when(by_month, month_first).otherwise(day_first)
    new = F.date_add(F.lit(FIRST_DAY).cast("date"), permute(day, *DAYS, key, "date").cast("int"))
    narrow = F.exists(parts, lambda part: F.length(part) == 1)

    def written(order: str) -> Column:
        wide = order.replace("M", "MM").replace("d", "dd")
        return F.when(narrow, F.date_format(new, order)).otherwise(F.date_format(new, wide))

    text = F.when(F.length(parts[0]) == 4, written("yyyy-M-d")).when(by_month, written("M-d-yyyy")).otherwise(written("d-M-yyyy"))
    return F.when(day.between(0, DAYS[0] * DAYS[1] - 1), F.replace(text, F.lit("-"), F.regexp_extract(found, r"\D", 0)))


def _card(found: Column, key: str) -> Column:
    """Three digits after a card in groups of four belong to it only if the check digit says so."""
    plain = F.regexp_replace(found, r"\D", "")
    first = F.left(plain, F.lit(16))
    number = F.when(F.call_function("luhn_check", plain), plain).when(
        (F.length(found) > F.length(plain)) & F.call_function("luhn_check", first), first)
    body = _digits(F.substring(number, F.lit(1), F.length(number) - 1), key, "card")
    card = _once(body, lambda body: F.get(F.filter(F.transform(
        F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string"))), lambda x: F.call_function("luhn_check", x)), F.lit(0)))
    return _fill(found, F.concat(card, F.substring(plain, F.length(number) + 1, F.length(plain))))


def pseudonym(found: Column, key: str) -> Column:
    """The replacement of one match of ``PATTERNS``, null if it does not pass its validation.

    Only digits are permuted; they go back into the layout that was found, so one value in two layouts stays linked.
    The local part of an email address is no number: it becomes ``user`` and 12 digits of a keyed hash.
    """
    address = F.lower(F.substring_index(found, "@", 1))
    digest = F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), address), 256), 1, 12), 16, 10)
    email = F.concat(F.lit("user"), F.lpad(F.right(digest, F.lit(12)), 12, "0"), F.lit("@"), F.substring_index(found, "@", -1))

    parts = F.transform(F.split(found, r"\."), lambda x: x.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda total, x: total * 256 + x)
    mapped = permute(number, 65536, 65536, key, "address")
    dotted = F.array_join(F.transform(F.array(*[F.lit(s) for s in (24, 16, 8, 0)]), lambda s: F.call_function(
        "shiftright", mapped, s).bitwiseAND(255).cast("string")), ".")

    def of(kind: str) -> Column:
        return found.rlike(f"^(?:{PATTERNS[kind]})$")

    return (F.when(found.contains("@"), email)
            .when(found.startswith("+"), _phone(found, key))
            .when(of("address"), F.when(F.array_max(parts) < 256, dotted))
            .when(of("date"), _date(found, key))
            .when(of("card"), _card(found, key))
            .otherwise(_phone(found, key)))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``doc`` (the whole row), ``safe_text`` and ``n_replaced`` for every row of ``docs``.

    A null text stays null with 0 replacements; values that fail validation stay as they are. Columns
    other than ``text`` are not looked at. No shuffle, and only matches cost more than the search.
    """
    text = F.col("doc.text")
    rows = docs.select(F.struct("*").alias("doc")).select("doc", F.regexp_extract_all(text, F.lit(SEARCH), F.lit(0)).alias("found"))
    replaced = F.transform("found", lambda x: F.struct(x.alias("old"), pseudonym(x, key).alias("new")))
    rows = rows.select("doc", F.when(F.size("found") > 0, replaced).otherwise(
        F.array().cast("array<struct<old:string,new:string>>")).alias("found"))
    joined = F.array_join(F.flatten(F.zip_with(F.split(text, SEARCH), "found", lambda part, x: F.array(
        part, F.coalesce(x["new"], x["old"], F.lit(""))))), "")
    return rows.select("doc", F.when(F.size("found") > 0, joined).otherwise(text).alias("safe_text"),
                       F.size(F.filter("found", lambda x: x["new"].isNotNull())).alias("n_replaced"))
