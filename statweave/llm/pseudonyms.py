"""Keyed pseudonyms for personal numbers, dates and addresses, in the format of the original.

Every value is read as a row of symbols, each with its own range (a digit has 10
values, a letter 26, a byte of an IP address 256), and a Feistel network
permutes the rows of that shape: in each round one half of the symbols is
shifted by amounts that a keyed hash derives from the other half. So equal
values get equal pseudonyms in all documents, different values different ones,
and only the key leads back. Long numbers count if their check digit is right, and
dates if they are days of the calendar; their pseudonyms are valid too.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statweave.llm.storage import read_table

ROUNDS = 8
_BYTE = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: Kinds of values, in the order in which they are tried. A host name has at most 127 labels; the bound also keeps
#: Java's matcher, which calls itself for each label, from running out of stack.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]+\.){1,126}[A-Za-z]{2,}",
    "ip": rf"(?<![\d.])(?:{_BYTE}\.){{3}}{_BYTE}(?!\.?\d)",
    "phone": r"(?<!\d)(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}|\d{3}-\d{2}-\d{4})(?!\d)",
    "iso_date": r"(?<!\d)\d{4}-\d\d-\d\d(?!\d)",
    "day_first": r"(?<![\d.])\d\d\.\d\d\.\d{4}(?!\d)",
    "month_first": r"(?<!\d)\d\d/\d\d/\d{4}(?!\d)",
    "number": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
    "secret": r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,}(?![0-9A-Za-z])",
}
DATES = {"iso_date": "yyyy-MM-dd", "day_first": "dd.MM.yyyy", "month_first": "MM/dd/yyyy"}
#: Dates are permuted within 270 x 270 days from this one on, to August 2099.
FIRST_DATE, DATE_BASE = "1900-01-01", 270


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def permuted(values: Column, ranges: Column, key: str) -> Column:
    """The Feistel network: an array of values, each from 0 to below its entry in ``ranges``, permuted."""
    def shifted(state: Column, step: Column, half: Column, ranges: Column) -> Column:
        first = step % 2 == 0
        other = F.when(first, F.slice(state, half + 1, F.size(state))).otherwise(F.slice(state, F.lit(1), half))
        seed = F.concat_ws(",", F.lit(key), step, F.array_join(other, "."), F.array_join(ranges, "."))
        shift = lambda seed, i: F.conv(F.substring(F.sha2(F.concat_ws(",", seed, i), 256), 1, 14), 16, 10).cast("long")
        return _let(F.sha2(seed, 256), lambda seed: F.transform(state, lambda x, i: F.when(
            (i < half) == first, F.pmod(x + shift(seed, i), F.get(ranges, i))).otherwise(x)))

    rounds = F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    return _let(ranges.cast("array<long>"), lambda ranges: _let(F.floor(F.size(ranges) / 2).cast("int"), lambda half: F.aggregate(
        rounds, values.cast("array<long>"), lambda state, step: shifted(state, step, half, ranges))))


def _text_permuted(text: Column, key: str) -> Column:
    """Digits stay digits, letters stay letters of their case, and all else stays as it is."""
    low = lambda c: F.when(c.between(48, 57), 48).when(c.between(65, 90), 65).when(c.between(97, 122), 97)

    def refilled(codes: Column) -> Column:
        symbols = F.filter(codes, lambda c: low(c).isNotNull())
        new = _let(symbols, lambda symbols: permuted(
            F.transform(symbols, lambda c: c - low(c)), F.transform(symbols, lambda c: F.when(c.between(48, 57), 10).otherwise(26)), key))
        place = lambda i: F.size(F.filter(F.slice(codes, F.lit(1), i), lambda c: low(c).isNotNull()))
        return _let(new, lambda new: F.array_join(
            F.transform(codes, lambda c, i: F.char(F.coalesce(low(c) + F.get(new, place(i)), c))), ""))

    return _let(F.transform(F.split(text, ""), lambda c: F.ascii(c)), refilled)


def luhn_digit(digits: Column) -> Column:
    """The check digit that belongs behind a string of digits."""
    value = lambda c, i: c.cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
    total = F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda s, x: s + F.floor(x / 10).cast("int") + x % 10)
    return F.pmod(-total, F.lit(10))


def _check_digit(number: Column) -> Column:
    """The check digit of a number that may be written in groups."""
    return luhn_digit(F.regexp_replace(number, "[ -]", "")).cast("string")


def _date(day: Column, pattern: Column, key: str) -> Column:
    """The pseudonym of a date given by its days since ``FIRST_DATE``."""
    base, first = F.lit(DATE_BASE), F.lit(FIRST_DATE).cast("date")
    parts = permuted(F.array(F.floor(day / base), day % base), F.array(base, base), key)
    return _let(parts, lambda p: F.call_function(
        "date_format", F.date_add(first, (F.get(p, 0) * base + F.get(p, 1)).cast("int")), pattern))


def _by_kind(kind: Column, forms: dict[str, Column], other: Column) -> Column:
    return reduce(lambda rest, k: F.when(kind == k, forms[k]).otherwise(rest), forms, other)


def pseudonym(match: Column, key: str) -> Column:
    """The pseudonym of one value that matches one of ``PATTERNS``.

    Null for a number with a wrong check digit, and for what is no day from ``FIRST_DATE`` to August 2099.
    """
    kind = F.coalesce(*[F.when(match.rlike(f"^(?:{p})$"), k) for k, p in PATTERNS.items()])

    def of_kind(kind: Column) -> Column:
        # The last label of an email address and the last digit of a number don't take part in the permutation.
        ending = _by_kind(kind, {"email": F.regexp_extract(match, r"\.[A-Za-z]+$", 0), "number": F.right(match, F.lit(1))}, F.lit(""))
        body = F.left(match, F.length(match) - F.length(ending))
        address = permuted(F.split(match, r"\.").try_cast("array<int>"), F.array_repeat(F.lit(256), 4), key)
        pattern = _by_kind(kind, {k: F.lit(p) for k, p in DATES.items()}, F.lit(None).cast("string"))
        day = F.date_diff(F.call_function("try_to_timestamp", match, pattern).cast("date"), F.lit(FIRST_DATE).cast("date"))
        general = _let(_text_permuted(body, key), lambda new: F.concat(
            new, F.when(kind == "number", _check_digit(new)).otherwise(ending)))
        return F.when(kind == "ip", F.array_join(address, ".")).when(kind.isin(list(DATES)), _let(day, lambda day: F.when(
            day.between(0, DATE_BASE**2 - 1), _date(day, pattern, key)))).when((kind != "number") | (ending == _check_digit(body)), general)

    return _let(kind, of_kind)


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with all values in ``text`` replaced and their number in ``n_replaced``.

    All other characters and columns stay as they are (a column called
    ``n_replaced`` is replaced); a null text stays null and has 0 values.
    """
    pattern = "|".join(f"(?:{p})" for p in PATTERNS.values())
    possible = F.col(text).rlike("[0-9@]")  # each kind of value has one of these, and most texts have none
    docs = docs.withColumns({
        "_found": F.when(possible, F.regexp_extract_all(text, F.lit(pattern), 0)).otherwise(F.array().cast("array<string>")),
        "_between": F.when(possible, F.split(text, pattern, -1))})
    docs = docs.withColumn("_new", F.transform("_found", lambda m: pseudonym(m, key)))
    pairs = F.arrays_zip("_between", "_found", "_new")
    joined = F.array_join(F.flatten(F.transform(pairs, lambda p: F.array(
        p["_between"], F.coalesce(p["_new"], p["_found"], F.lit(""))))), "")
    return docs.withColumns({text: F.when(F.size("_found") > 0, joined).otherwise(F.col(text)),
                             "n_replaced": F.size(F.array_compact("_new")).cast("long")}).drop("_found", "_between", "_new")


def pseudonymous_documents(spark: SparkSession, sf_dir: str, key: str = "change-this-key") -> DataFrame:
    """The ``documents`` table with personal values replaced: doc_id, text, n_replaced.

    Pass a secret ``key`` of your own in production, as whoever has it can link pseudonyms to values.
    """
    return pseudonymize(read_table(spark, sf_dir, "documents").select("doc_id", "text"), key)
