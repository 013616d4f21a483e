"""Format-preserving pseudonyms for personal data, with DataFrame functions only.

Numbers and dates are permuted by a keyed Feistel network within their own
format: a card number stays a card number, a date a date. Equal values get equal
pseudonyms in every document, and different values different ones. Whoever knows
the key can undo them, so it is kept out of query plans and their logs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)  # 17 * 4297 days later it is 2100

OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
# What counts as personal data; at one place the first that matches is taken.
PATTERNS = {
    "secret": r"""(?i:\b(?:password|passwd|secret|token|api[_-]?key)\s?[=:]\s?["']?)[\w+/.-]{8,}["']?|\bAKIA[0-9A-Z]{16}\b""",
    "email": r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++)++",
    "ip": rf"(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?![\d.]*\d)",
    "date": r"(?<![\d-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)|\+\d{8,15}(?!\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
}
# A row of numbers with 13 digits or more, up to where other personal data begins; it may hold cards.
PATTERNS["numbers"] = (r"(?<![\w.])(?=\d(?:[ -]?\d){12})\d++(?!\w)"
                       rf"(?:[ -](?!{'|'.join(PATTERNS.values())})\d++(?!\w))*+")
# How cards are written when other numbers stand beside them.
CARD = r"^[ -]?(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,4}(?:\1\d{3})?|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{6}[ -]\d{13})$"
CARD_PARTS = 5
ANY = "|".join(PATTERNS.values())


def keyed(key: Column, *parts: Column) -> Column:
    """A keyed 60-bit number of the parts."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", key, *parts), 256), 1, 15), 16, 10).cast("long")


def permuted(number: Column, high: Column | int, low: Column | int, key: Column, kind: str) -> Column:
    """A keyed permutation of the numbers below ``high * low``: halves are shifted in turn by a hash of the other."""
    high, low = (F.lit(x).cast("long") if isinstance(x, int) else x for x in (high, low))
    start = F.struct(F.floor(number / low).cast("long").alias("high"), F.pmod(number, low).alias("low"))

    def shifted(half: Column, i: Column) -> Column:
        left, right = half["high"], half["low"]
        return F.when(i % 2 == 0, F.struct(F.pmod(left + keyed(key, F.lit(kind), i, right), high).alias("high"), right.alias("low"))
                      ).otherwise(F.struct(left.alias("high"), F.pmod(right + keyed(key, F.lit(kind), i, left), low).alias("low")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, shifted, lambda half: half["high"] * low + half["low"])


def permuted_digits(digits: Column, key: Column, kind: str) -> Column:
    """A keyed permutation of the strings of as many digits (18 at most)."""
    size = F.length(digits)
    low = F.pow(F.lit(10), F.floor(size / 2)).cast("long")
    high = F.pow(F.lit(10), size - F.floor(size / 2)).cast("long")
    return F.lpad(permuted(digits.cast("long"), high, low, key, kind).cast("string"), size, "0")


def luhn_digit(digits: Column) -> Column:
    """The digit that makes a number with these leading digits pass the Luhn test."""
    weighted = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")).otherwise(d.cast("int")))
    return F.pmod(-F.aggregate(weighted, F.lit(0), lambda a, b: a + b), F.lit(10))


def with_digits(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order; the other characters stay."""
    start = F.struct(F.lit("").alias("done"), F.lit(1).alias("next"))

    def placed(acc: Column, c: Column) -> Column:
        is_digit = c.between("0", "9")
        return F.struct(F.concat(acc["done"], F.when(is_digit, F.substr(digits, acc["next"], F.lit(1))).otherwise(c)).alias("done"),
                        (acc["next"] + is_digit.cast("int")).alias("next"))

    return F.aggregate(F.split(value, ""), start, placed, lambda acc: acc["done"])


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def passes_luhn(value: Column) -> Column:
    digits = digits_of(value)
    return luhn_digit(F.substr(digits, F.lit(1), F.length(digits) - 1)) == F.substr(digits, F.length(digits)).cast("int")


def card_pseudonym(value: Column, key: Column) -> Column:
    """Another number that passes the Luhn test, written in the same way."""
    digits = digits_of(value)
    payload = permuted_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    return with_digits(value, F.concat(payload, luhn_digit(payload).cast("string")))


def without_cards(numbers: Column, key: Column) -> Column:
    """A row of numbers with its cards replaced, as ``done``, and their count ``n``.

    A card passes the Luhn test. It is the whole row, however that is spaced, or a
    part of it that is written as cards are. All other numbers stay. The work grows
    with the length of the row: each number is marked with a letter that tells how many
    numbers a card starting there takes (a: none), and one pattern then cuts the
    marked row into cards and other numbers from left to right.
    """
    def mark(parts: Column, i: Column) -> Column:
        found = F.lit("a")
        for size in range(1, CARD_PARTS + 1):
            card = F.array_join(F.slice(parts, i + 1, F.lit(size)), "")
            found = F.when((i + size <= F.size(parts)) & card.rlike(CARD) & passes_luhn(card), "abcdef"[size]).otherwise(found)
        return found

    def marked(parts: Column) -> Column:
        return F.array_join(F.transform(parts, lambda part, i: F.concat(mark(parts, i), part)), "")

    one = "[a-f][^a-f]*+"
    cut = "|".join(f"{'abcdef'[size]}[^a-f]*+(?:{one}){{{max(size - 1, 0)}}}" for size in range(CARD_PARTS + 1))
    # A function's argument is worked out once; an expression used in it would be for every number.
    pieces = F.flatten(F.transform(F.array(F.split(numbers, "(?=[ -])")), lambda parts: F.regexp_extract_all(marked(parts), F.lit(cut), F.lit(0))))
    replaced = F.transform(F.array(pieces), lambda found: F.struct(
        F.array_join(F.transform(found, lambda piece: F.when(piece.startswith("a"), F.substring(piece, 2, 2 ** 31 - 1)).otherwise(
            card_pseudonym(F.regexp_replace(piece, "[a-f]", ""), key))), "").alias("done"),
        F.size(F.filter(found, lambda piece: ~piece.startswith("a"))).alias("n")))
    whole = F.length(digits_of(numbers)).between(13, 19) & passes_luhn(numbers)
    return F.when(whole, F.struct(card_pseudonym(numbers, key).alias("done"), F.lit(1).alias("n"))).otherwise(F.get(replaced, F.lit(0)))


def pseudonym(value: Column, key: Column) -> Column:
    """What stands for one matched value, by the kind of data it is, as ``done``; ``n`` counts what was replaced."""
    digits = digits_of(value)
    size = F.length(digits)
    kept = F.greatest(size - 10, F.lit(0))  # a phone's country code
    phone = F.concat(F.substr(digits, F.lit(1), kept), permuted_digits(F.substr(digits, kept + 1), key, "phone"))
    octets = F.split(value, r"\.")
    address = permuted(reduce(lambda a, i: a * 256 + octets[i].cast("long"), range(1, 4), octets[0].cast("long")),
                       65536, 65536, key, "ip")
    ip = F.aggregate(F.array(*[F.lit(n) for n in (16777216, 65536, 256, 1)]), F.struct(F.lit("").alias("done"), address.alias("rest")),
                     lambda acc, n: F.struct(F.concat(acc["done"], F.when(acc["done"] == "", "").otherwise("."),
                                                      F.floor(acc["rest"] / n).cast("string")).alias("done"),
                                             F.pmod(acc["rest"], n.cast("long")).alias("rest")), lambda acc: acc["done"])
    day = F.datediff(F.try_to_date(value), F.lit(FIRST_DAY).cast("date")).cast("long")
    date = F.date_add(F.lit(FIRST_DAY).cast("date"), permuted(day, *DAYS, key, "date").cast("int")).cast("string")
    tag = F.substring(F.sha2(F.concat_ws("|", key, value), 256), 1, 16)

    def full(kind: str) -> Column:
        return value.rlike(f"^(?:{PATTERNS[kind]})$")

    new = (F.when(full("secret"), F.concat(F.lit("[SECRET "), tag, F.lit("]")))
           .when(value.contains("@"), F.concat(F.lit("person-"), tag, F.lit("@example.invalid")))
           .when(full("ip"), ip)
           .when(full("date") & day.isNotNull(), date)
           .when(full("phone"), with_digits(value, phone))
           .when(full("ssn"), with_digits(value, permuted_digits(digits, key, "number"))))
    return F.when(new.isNotNull(), F.struct(new.alias("done"), F.lit(1).alias("n"))).otherwise(without_cards(value, key))


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text", count_col: str = "n_replaced") -> DataFrame:
    """Replace personal data in every whole text, and add ``count_col``, the number of values replaced.

    Covers e-mail and IP addresses, valid ISO dates, phone and social security numbers,
    card numbers that pass the Luhn test, and secrets. Null texts stay null with 0
    replaced; other columns pass through, except an earlier ``count_col``, which is
    overwritten. Rows are handled one by one, without a shuffle. The key must not be empty.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    columns = [c for c in docs.columns if c != count_col]
    text, secret, found = (F.col(c) for c in (text_col, "key of pseudonyms", "values found"))
    likely = text.rlike("[0-9@=:]")  # every kind of value has one of these
    # As a subquery over a row of data the key never becomes a literal, which plans would show.
    keys = docs.sparkSession.createDataFrame([(key,)], "key string")
    replaced = (docs.withColumn("key of pseudonyms", keys.select("key").scalar())
                .withColumn("values found", F.when(likely, F.transform(
                    F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda value: pseudonym(value, secret)))))
    pieces = F.zip_with(F.split(text, ANY, -1), found["done"], lambda piece, new: F.concat(piece, F.coalesce(new, F.lit(""))))
    new_text = F.when(F.size(found) > 0, F.array_join(pieces, "")).otherwise(text)
    return replaced.select(*[new_text.alias(c) if c == text_col else docs[c] for c in columns],
                           F.coalesce(F.aggregate(found["n"], F.lit(0), lambda a, n: a + n), F.lit(0)).alias(count_col))
