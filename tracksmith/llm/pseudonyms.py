"""Pseudonyms for personal data that keep its format, as column expressions.

Numbers and dates that pass the checks of their kind are permuted within their kind by a keyed Feistel
network.  Equal values get equal pseudonyms in every document, different values get different ones, and a
card number stays a card number.  Addresses and secrets, which are not numbers, get characters of the same
kinds from a keyed digest of the whole value.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, DAYS = "1900-01-01", (150, 487)  # 150 * 487 days: up to 2100-01-01

_BEFORE, _AFTER = r"(?<![\p{L}\d.+-])", r"(?![\p{L}\d-]|\.\d)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SERVICES = "(?:AKIA|ASIA|gh[opsu]_|github_pat_|glpat-|sk-|sk_live_|sk_test_|xox[abp]-|AIza)"
_NAME = r"[\p{L}\p{M}\p{N}_.%+-]"
PATTERNS = {
    "email": rf"(?<!{_NAME}){_NAME}{{1,64}}+@[\p{{L}}\p{{N}}-]{{1,63}}(?:\.[\p{{L}}\p{{N}}-]{{1,63}}){{1,8}}",
    # Keys of public services begin with a name of their kind.
    "service_key": rf"(?<![\p{{L}}\d]){_SERVICES}[A-Za-z\d_-]{{16,128}}+",
    "iban": r"(?<![\p{L}\d])[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)(?![\p{L}\d])",
    "ipv6": r"(?<![\p{L}\d:.])(?:[A-Fa-f\d]{1,4}:){3,7}(?::?[A-Fa-f\d]{1,4}){1,4}(?![\p{L}\d:])",
    "secret": r"(?<![\p{L}\d])(?=\d*[A-Fa-f])[A-Fa-f\d]{32,128}+(?![\p{L}\d])",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}(?!\d)",
    "date": rf"{_BEFORE}(?:19|20)\d\d-\d\d-\d\d(?:(?=[Tt]\d\d)|{_AFTER})",
    "written_date": rf"{_BEFORE}[0-3]\d(?:/[0-3]\d/|\.[0-3]\d\.)(?:19|20)\d\d{_AFTER}",
    "ssn": rf"{_BEFORE}(?!000|666|9)\d{{3}}-(?!00)\d\d-(?!0000)\d{{4}}{_AFTER}",
    "ip": rf"{_BEFORE}{_OCTET}(?:\.{_OCTET}){{3}}{_AFTER}",
    "card": rf"{_BEFORE}(?:\d{{13,19}}|\d{{4}}(?: \d{{4}}){{3}}|\d{{4}}(?:-\d{{4}}){{3}}){_AFTER}",
    # Phone numbers without a country code: North American ones, then those that begin with 0.
    "national": rf"{_BEFORE}(?:(?:1[ .-])?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{{4}}"
    rf"|(?:\(0\d{{2,4}}\) ?|0\d{{2,4}}[ /-])\d{{3,4}}[ -]?\d{{3,4}}|0\d(?:[ .-]\d\d){{4}}){_AFTER}",
}
ANY = "|".join(PATTERNS.values())


def pseudonym_key(spark: SparkSession) -> str:
    """The secret in the session's setting ``spark.tracksmith.pseudonymKey``.

    Without one, a random key serves this call alone: its pseudonyms link equal values within one result, and
    nobody can reverse them or link them with another result.
    """
    return spark.conf.get("spark.tracksmith.pseudonymKey", None) or secrets.token_hex(32)


def _digest(key: str, *parts: Column, bits: int = 256) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *parts).cast("binary"), bits)


def _hex(digest: Column, start: Column | int, length: int) -> Column:
    return F.conv(F.substring(digest, start, length), 16, 10).cast("long")


def feistel(a: Column, b: Column, high: Column, low: Column, key: str, kind: str) -> Column:
    """Permute the whole numbers ``a * low + b`` below ``high * low``, each size and kind in its own way."""

    def step(state: Column, turn: Column) -> Column:
        even = turn % 2 == 0
        source, size = F.when(even, state["b"]).otherwise(state["a"]), F.when(even, high).otherwise(low)
        parts = (high, low, turn, source)
        add = _hex(_digest(key, F.lit(kind), *(x.cast("string") for x in parts)), 1, 15) % size
        a = F.when(even, (state["a"] + add) % size).otherwise(state["a"])
        b = F.when(even, state["b"]).otherwise((state["b"] + add) % size)
        return F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))

    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda state: state["a"] * low + state["b"])


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Permute strings of 2 to 18 digits among those of their length."""
    size = F.length(digits)
    half = F.floor(size / 2)
    high, low = F.pow(F.lit(10), half).cast("long"), F.pow(F.lit(10), size - half).cast("long")
    a, b = F.substring(digits, 1, half.cast("int")), F.substring(digits, half.cast("int") + 1, 18)
    return F.lpad(feistel(a.cast("long"), b.cast("long"), high, low, key, kind).cast("string"), size, "0")


def _characters(text: Column, change) -> Column:
    """``text`` with ``change(character, place)`` for each of its characters."""
    places = F.sequence(F.lit(1), F.length(text))
    return F.array_join(F.transform(places, lambda i: change(F.substring(text, i, 1), i)), "")


def _in_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced by ``digits``, in order."""

    def change(c: Column, i: Column) -> Column:
        seen = F.length(F.regexp_replace(F.substring(value, 1, i), r"\D", ""))
        return F.when(c.rlike(r"^\d$"), F.substring(digits, seen, 1)).otherwise(c)

    return _characters(value, change)


def _luhn(digits: Column) -> Column:
    """The Luhn sum, modulo 10; 0 for valid numbers."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, 1).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10


def _card(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, r"\D", "")
    body = permuted_digits(F.substring(digits, 1, F.length(digits) - 1), key, "card")
    check = (10 - _luhn(F.concat(body, F.lit("0")))) % 10
    changed = _in_format(value, F.concat(body, check.cast("string")))
    return F.when(_luhn(digits) == 0, changed).otherwise(value)


def _american(digits: Column, key: str) -> Column:
    """Permute ten-digit North American numbers among those whose area and exchange begin with 2 to 9."""
    areas, lines = F.lit(800 * 800).cast("long"), F.lit(10_000).cast("long")
    area, exchange, line = (F.substring(digits, *at).cast("long") for at in ((1, 3), (4, 3), (7, 4)))
    moved = feistel((area - 200) * 800 + exchange - 200, line, areas, lines, key, "american phone")
    place = F.floor(moved / lines)
    return F.concat((F.floor(place / 800) + 200).cast("string"), (place % 800 + 200).cast("string"), F.lpad((moved % lines).cast("string"), 4, "0"))


def _phone_digits(rest: Column, american: Column, key: str) -> Column:
    digits = F.regexp_replace(rest, r"\D", "")
    return F.when(american & digits.rlike(r"^[2-9]\d\d[2-9]\d{6}$"), _american(digits, key)).otherwise(permuted_digits(digits, key, "phone"))


def _phone(value: Column, key: str) -> Column:
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=\D)|^\+\d", 0)
    rest = F.substring(value, F.length(country) + 1, 64)
    return F.concat(country, _in_format(rest, _phone_digits(rest, country == "+1", key)))


def _national(value: Column, key: str) -> Column:
    """As ``_phone``, so that a number has the same digits with and without its country code."""
    prefix = F.regexp_extract(value, r"^(?:1[ .-]|\(?0)?", 0)
    rest = F.substring(value, F.length(prefix) + 1, 64)
    return F.concat(prefix, _in_format(rest, _phone_digits(rest, ~prefix.contains("0"), key)))


def _date(value: Column, key: str) -> Column:
    day = F.datediff(value.try_cast("date"), F.lit(FIRST_DAY).cast("date")).cast("long")
    moved = feistel(F.floor(day / DAYS[1]), day % DAYS[1], *(F.lit(n).cast("long") for n in DAYS), key, "date")
    return F.coalesce(F.date_add(F.lit(FIRST_DAY).cast("date"), moved.cast("int")).cast("string"), value)


def _written_date(value: Column, key: str) -> Column:
    """Dates such as 31/12/1999, as ``_date``; the day comes first unless only the other order gives a date."""
    mark, year = F.substring(value, 3, 1), F.substring(value, 7, 4)
    one, two = F.substring(value, 1, 2), F.substring(value, 4, 2)
    day_first, month_first = F.concat_ws("-", year, two, one), F.concat_ws("-", year, one, two)
    is_day_first = day_first.try_cast("date").isNotNull()
    moved = _date(F.when(is_day_first, day_first).otherwise(month_first), key)
    day, month = F.substring(moved, 9, 2), F.substring(moved, 6, 2)
    order = F.when(is_day_first, F.concat(day, mark, month)).otherwise(F.concat(month, mark, day))
    return F.when(is_day_first | month_first.try_cast("date").isNotNull(), F.concat(order, mark, F.substring(moved, 1, 4))).otherwise(value)


def _remainder_97(account: Column) -> Column:
    """An IBAN without blanks, its first four characters last and letters as 10 to 35, modulo 97; 1 for valid ones."""
    turned = F.concat(F.substring(account, 5, 30), F.substring(account, 1, 4))
    numbers = F.transform(F.split(turned, ""), lambda c: F.conv(c, 36, 10))
    return F.aggregate(numbers, F.lit(0), lambda rest, n: (rest * F.when(F.length(n) > 1, 100).otherwise(10) + F.coalesce(n.try_cast("int"), F.lit(0))) % 97)


def _iban(value: Column, key: str) -> Column:
    """Another account of the same country, with the right check digits; what is no valid IBAN stays."""
    account = F.regexp_replace(value, " ", "")
    body = F.upper(_alike(F.substring(account, 5, 30), key, "iban"))
    check = 98 - _remainder_97(F.concat(F.substring(account, 1, 2), F.lit("00"), body))
    changed = F.concat(F.substring(account, 1, 2), F.lpad(check.cast("string"), 2, "0"), body)
    blanks = _characters(value, lambda c, i: F.when(c == " ", c).otherwise(F.substring(changed, F.length(F.regexp_replace(F.substring(value, 1, i), " ", "")), 1)))
    return F.when(_remainder_97(account) == 1, blanks).otherwise(value)


def _service_key(value: Column, key: str) -> Column:
    name = F.regexp_extract(value, f"^{_SERVICES}", 0)
    return F.concat(name, _alike(F.substring(value, F.length(name) + 1, 128), key, "service key"))


def _ssn(value: Column, key: str) -> Column:
    area, group, serial = (F.substring(value, *at).cast("long") for at in ((1, 3), (5, 2), (8, 4)))
    areas, others = F.lit(898).cast("long"), F.lit(99 * 9999).cast("long")  # 001 to 899 without 666
    place = area - F.when(area > 666, 2).otherwise(1)
    moved = feistel(place, (group - 1) * 9999 + serial - 1, areas, others, key, "ssn")
    area, rest = F.floor(moved / others) + 1, moved % others
    area = area + F.when(area >= 666, 1).otherwise(0)
    parts = ((area, 3), (F.floor(rest / 9999) + 1, 2), (rest % 9999 + 1, 4))
    return F.concat_ws("-", *(F.lpad(x.cast("string"), n, "0") for x, n in parts))


def _ip(value: Column, key: str) -> Column:
    octet = [F.split_part(value, F.lit("."), F.lit(i)).cast("long") for i in (1, 2, 3, 4)]
    half = F.lit(65536).cast("long")
    moved = feistel(octet[0] * 256 + octet[1], octet[2] * 256 + octet[3], half, half, key, "ip")
    return F.concat_ws(".", *(F.shiftright(moved, n).bitwiseAND(F.lit(255)).cast("string") for n in (24, 16, 8, 0)))


def _alike(value: Column, key: str, kind: str) -> Column:
    """Letters for letters and digits for digits, from a digest of the whole value in lower case."""
    digest = _digest(key, F.lit(kind), F.lower(value), bits=512)
    letters = 6 if kind in ("secret", "ipv6") else 26

    def change(c: Column, i: Column) -> Column:
        drawn = _hex(digest, 2 * ((i - 1) % 64) + 1, 2)
        letter = F.char(F.when(c.rlike(r"^\p{Lu}$"), 65).otherwise(97) + drawn % letters)
        return F.when(c.rlike(r"^\d$"), (drawn % 10).cast("string")).when(c.rlike(r"^\p{L}$"), letter).otherwise(c)

    return _characters(value, change)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value found by ``ANY``; a value that fails its kind's checks stays as it is."""
    local = F.substring_index(value, "@", 1)

    def whole(kind: str) -> Column:
        return value.rlike(f"^(?:{PATTERNS[kind]})$")

    return (
        F.when(F.instr(value, "@") > 0, F.concat(_alike(local, key, "email"), F.substring(value, F.length(local) + 1, 1024)))
        .when(F.substring(value, 1, 1) == "+", _phone(value, key))
        .when(whole("secret"), _alike(value, key, "secret"))
        .when(whole("service_key"), _service_key(value, key))
        .when(whole("iban"), _iban(value, key))
        .when(whole("ipv6"), _alike(value, key, "ipv6"))
        .when(whole("date"), _date(value, key))
        .when(whole("written_date"), _written_date(value, key))
        .when(whole("ssn"), _ssn(value, key))
        .when(whole("ip"), _ip(value, key))
        .when(whole("national"), _national(value, key))
        .otherwise(_card(value, key))
    )


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; rows, order and other columns stay.

    Handles card numbers and IBANs with right check digits, phone numbers with a country code or in common
    national formats, IP addresses, US social security numbers, dates that exist (1999-12-31, 31/12/1999 or
    31.12.1999), e-mail addresses (their domain stays), hexadecimal secrets and keys of public services.  ``key`` must be kept secret; the same key gives the same pseudonyms in every run.  A NULL text
    stays NULL, and a text without personal data is unchanged.
    """
    column = F.col(text)
    found = F.transform(F.regexp_extract_all(column, F.lit(ANY), F.lit(0)), lambda value: pseudonym(value, key))
    rebuilt = F.array_join(F.zip_with(F.split(column, ANY, -1), found, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return docs.withColumn(text, F.when(column.rlike(ANY), rebuilt).otherwise(column))
