"""Replacing personal data by keyed pseudonyms of the same format.

Card, phone, bank account and social security numbers, IP addresses, dates, e-mail
names and long hexadecimal secrets are recognised, validated, and permuted among the
values of their own format by a Feistel network: two halves in turn are shifted
by amounts drawn from a keyed hash of the other half. Equal values get equal
pseudonyms in all documents, different values different ones, and only the
key's owner can undo it. Blanks, dashes and the like between digits don't count, so a number has
one pseudonym however it is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROUNDS = 10

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# What may be personal data. Each kind begins and ends at a border of its own characters.
_KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "secret": r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![A-Za-z0-9])",
    "ip": rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\w)",
    "ipv6": r"(?<![\w:])(?:(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}|(?:[0-9a-fA-F]{1,4}:){2,6}(?::[0-9a-fA-F]{1,4}){1,5})(?![\w:])",
    "date": r"(?<![\w/.-])(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?![\w/-]|\.\d)",
    "ssn": r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)",
    "foreign phone": r"(?<![\w+])\+\d(?:[ .()/-]{0,2}\d){7,14}(?!\w)",
    "account": r"(?<!\w)[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: \d[A-Z0-9]{3}){1,6}(?: \d{1,3})?)(?!\w)",
    "card": r"(?<!\w)(?:\d{13,19}|\d{4}(?<gap>[ -])\d{4}\k<gap>\d{4}\k<gap>\d{4}|\d{4}(?<space>[ -])\d{6}\k<space>\d{5})(?!\w)",
}
# Only texts with one of these can hold any of them.
_HINT = r"\d\d|@|\d\.\d|:[0-9a-fA-F]{0,4}:"
_ANY = "|".join(f"(?:{pattern})" for pattern in _KINDS.values())


def _is(value: Column, kind: str) -> Column:
    return value.rlike(f"^(?:{_KINDS[kind]})$")


def _hash(key: str, kind: str, turn: Column, other: Column) -> Column:
    """64 hexadecimal digits that depend on the key, the kind, the round and the other half."""
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"), other.cast("string"), F.lit(key)), 256)


def permute_number(left: Column, right: Column, lefts: int, rights: int, key: str, kind: str) -> Column:
    """Permute pairs of numbers below ``lefts`` and ``rights``; a struct of left and right."""

    def drawn(turn: Column, other: Column) -> Column:
        return F.conv(F.substring(_hash(key, kind, turn, other), 1, 15), 16, 10).cast("long")

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_ROUNDS)),
        F.struct(left.cast("long").alias("left"), right.cast("long").alias("right")),
        lambda s, i: F.struct(
            F.when(i % 2 == 1, (s["left"] + drawn(i, s["right"])) % lefts).otherwise(s["left"]).alias("left"),
            F.when(i % 2 == 0, (s["right"] + drawn(i, s["left"])) % rights).otherwise(s["right"]).alias("right"),
        ),
    )


def permute_characters(value: Column, key: str, kind: str, letters: int = 26) -> Column:
    """Permute texts of the same pattern of digits, small and capital letters; other characters stay.

    With ``letters`` = 6, letters from A to F only become such letters.
    """

    def shifted(half: Column, turn: Column, other: Column) -> Column:
        def shift(character: Column, i: Column) -> Column:
            block = F.floor(i / 16)
            drawn = F.conv(F.substr(_hash(key, kind, turn * 1000 + block, other), i % 16 * 4 + 1, F.lit(4)), 16, 10).cast("int")
            code = F.ascii(character)

            def turned(first: int, size: int) -> Column:
                return F.char((code - first + drawn) % size + first)

            return (
                F.when(character.between("0", "9"), turned(48, 10))
                .when(character.between("A", "Z"), turned(65, letters))
                .when(character.between("a", "z"), turned(97, letters))
                .otherwise(character)
            )

        return F.array_join(F.transform(F.split(half, ""), shift), "")

    middle = (F.length(value) / 2).cast("int")
    halves = F.struct(
        F.substr(value, F.lit(1), middle).alias("left"), F.substr(value, middle + 1, F.length(value)).alias("right")
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_ROUNDS)),
        halves,
        lambda s, i: F.struct(
            F.when(i % 2 == 1, shifted(s["left"], i, s["right"])).otherwise(s["left"]).alias("left"),
            F.when(i % 2 == 0, shifted(s["right"], i, s["left"])).otherwise(s["right"]).alias("right"),
        ),
        lambda s: F.concat(s["left"], s["right"]),
    )


def _check_sum(digits: Column) -> Column:
    """Sum of a card number's digits, every second one from the right doubled, less 9 if that exceeds 9."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.struct(d.cast("int").alias("d"), i.alias("i")))
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda total, x: total + F.when(x["i"] % 2 == 0, x["d"]).when(x["d"] > 4, 2 * x["d"] - 9).otherwise(2 * x["d"]),
    )


def _compact(value: Column) -> Column:
    """The digits and letters of a value."""
    return F.regexp_replace(value, "[^0-9A-Za-z]", "")


def _written_as(value: Column, changed: Column) -> Column:
    """The digits and letters ``changed`` in the places of those of ``value``, with its gaps."""

    def fill(new: Column) -> Column:
        def at(character: Column, i: Column) -> Column:
            place = F.length(_compact(F.substr(value, F.lit(1), i + 1)))
            return F.when(character.rlike("[0-9A-Za-z]"), F.substr(new, place, F.lit(1))).otherwise(character)

        return F.array_join(F.transform(F.split(value, ""), at), "")

    return F.element_at(F.transform(F.array(changed), fill), 1)


def _card(value: Column, key: str) -> Column:
    """A valid card number's pseudonym, also valid; null for other numbers."""
    number = _compact(value)
    body = permute_characters(F.substr(number, F.lit(1), F.length(number) - 1), key, "card")

    def closed(body: Column) -> Column:
        return F.concat(body, F.pmod(-_check_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string"))

    changed = F.element_at(F.transform(F.array(body), closed), 1)
    return F.when(_check_sum(number) % 10 == 0, _written_as(value, changed))


def _remainder(account: Column) -> Column:
    """An account number modulo 97, letters counting as 10 to 35."""
    return F.aggregate(
        F.split(account, ""),
        F.lit(0),
        lambda rest, c: F.when(c.between("0", "9"), rest * 10 + c.cast("int")).otherwise(rest * 100 + F.ascii(c) - 55) % 97,
    )


def _account(value: Column, key: str) -> Column:
    """An international bank account number of the same country, with right check digits; null for other texts."""
    number = _compact(value)
    country, own = F.substring(number, 1, 2), F.substr(number, F.lit(5), F.length(number))

    def closed(body: Column) -> Column:
        check = 98 - _remainder(F.concat(body, country, F.lit("00")))
        return F.concat(country, F.lpad(check.cast("string"), 2, "0"), body)

    changed = F.element_at(F.transform(F.array(permute_characters(own, key, "account")), closed), 1)
    return F.when(_remainder(F.concat(own, F.substring(number, 1, 4))) == 1, _written_as(value, changed))


def _phone(value: Column, key: str) -> Column:
    """Changes the last ten digits of a North American number, which may lack the country code, and all but two of others."""
    number = _compact(value)
    kept = F.when(_is(value, "phone"), F.length(number) - 10).otherwise(2)
    body = permute_characters(F.substr(number, kept + 1, F.length(number)), key, "phone")
    return _written_as(value, F.concat(F.substr(number, F.lit(1), kept), body))


def _octets(value: Column, key: str) -> Column:
    part = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    moved = permute_number(part[0] * 256 + part[1], part[2] * 256 + part[3], 65536, 65536, key, "ip")

    def written(m: Column) -> Column:
        octets = [F.floor(m["left"] / 256), m["left"] % 256, F.floor(m["right"] / 256), m["right"] % 256]
        return F.concat_ws(".", *(x.cast("string") for x in octets))

    return F.element_at(F.transform(F.array(moved), written), 1)


def _social_security(value: Column, key: str) -> Column:
    """Areas 001 to 899 without 666, groups 01 to 99 and serial numbers 0001 to 9999."""
    area = F.substring(value, 1, 3).cast("int")
    index = (area - 1 - (area > 666).cast("int")) * 99 + F.substring(value, 5, 2).cast("int") - 1
    moved = permute_number(index, F.substring(value, 8, 4).cast("int") - 1, 898 * 99, 9999, key, "ssn")

    def written(m: Column) -> Column:
        area = F.floor(m["left"] / 99) + 1
        area = area + (area >= 666).cast("int")
        return F.format_string("%03d-%02d-%04d", area, m["left"] % 99 + 1, m["right"] + 1)

    return F.element_at(F.transform(F.array(moved), written), 1)


def _date(value: Column, key: str) -> Column:
    """A date of the years 1800 to 2199 as another one; null if it isn't a date of theirs.

    These 400 years have 146,097 = 189 * 773 days. With slashes the day comes
    first, unless only the other order gives a date.
    """
    first = F.unix_date(F.lit("1800-01-01").cast("date"))

    def moved(layout: str) -> Column:
        day = F.unix_date(F.try_to_timestamp(value, F.lit(layout)).cast("date")) - first
        pair = permute_number(F.floor(day / 773), day % 773, 189, 773, key, "date")
        back = F.transform(
            F.array(pair),
            lambda m: F.date_format(F.date_from_unix_date((m["left"] * 773 + m["right"] + first).cast("int")), layout),
        )
        return F.when(day.between(0, 146_096), F.element_at(back, 1))

    slashes = F.coalesce(moved("dd/MM/yyyy"), moved("MM/dd/yyyy"))
    return F.when(value.contains("/"), slashes).when(value.contains("."), moved("dd.MM.yyyy")).otherwise(moved("yyyy-MM-dd"))


def _pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a recognised value; the value itself if it doesn't pass validation."""
    name = F.substring_index(value, "@", 1)
    changed = (
        F.when(value.contains("@"), F.concat(permute_characters(name, key, "email"), F.lit("@"), F.substring_index(value, "@", -1)))
        .when(_is(value, "secret"), permute_characters(value, key, "secret", letters=6))
        .when(_is(value, "ip"), _octets(value, key))
        .when(_is(value, "date"), _date(value, key))
        .when(_is(value, "ssn"), _social_security(value, key))
        .when(_is(value, "phone") | _is(value, "foreign phone"), _phone(value, key))
        .when(_is(value, "ipv6"), permute_characters(F.lower(value), key, "ipv6", letters=6))
        .when(_is(value, "account"), _account(value, key))
        .otherwise(_card(value, key))
    )
    return F.coalesce(changed, value)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; all other columns and texts stay.

    A null text stays null. Numbers that fail their kind's check, such as
    card numbers with a wrong check digit, aren't personal data and stay.
    """
    text = F.col("text")
    found = F.regexp_extract_all(text, F.lit(_ANY), F.lit(0))
    between = F.split(text, _ANY, -1)
    replaced = F.zip_with(
        between, F.transform(found, lambda x: _pseudonym(x, key)), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))
    )
    return docs.withColumn("text", F.when(text.rlike(_HINT), F.array_join(replaced, "")).otherwise(text))
