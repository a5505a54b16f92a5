"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same format.

A value is found by its format, validated, and then permuted among all valid values of
that format by a Feistel network: two parts of the value take turns in being shifted by
a keyed hash of the other. This can be reversed with the key, so different values
stay different, and equal values get the same pseudonym in every document.

Everything is built from SQL functions, which also do the work inside a text: the text is
split at the candidates, and the pieces are put together again around the pseudonyms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.tables import read_table

ROUNDS = 8
#: Days from 1900-01-01 to 2099-12-31. They are 17 times 4297, so a day is a pair of such digits.
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)

EMAIL = r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+"
ADDRESS = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}"
DATE = r"\d{4}-\d{2}-\d{2}"
SOCIAL = r"\d{3}-\d{2}-\d{4}"
#: Other numbers may stand behind a card number, but one in front of 13 to 19 digits, or of four groups of four, is not part of it.
CARD = r"(?!\d{1,12}[ -]\d{13,19}(?!\d)|(?:\d{1,3}|\d{5,12})[ -]\d{4}(?:[ -]\d{4}){3}(?!\d))\d(?:[ -]?\d){12,18}"
PHONE = r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4}"
#: A candidate starts where no letter or digit stands before it, and ends likewise; a time may follow a date.
CANDIDATE = rf"(?<![A-Za-z0-9])(?:{DATE}(?=T\d\d:)|(?:{PHONE}|{DATE}|{SOCIAL}|{ADDRESS}|{CARD})(?![A-Za-z0-9]))|(?<![A-Za-z0-9._%+-]){EMAIL}"


def _shift(key: str, *parts: Column) -> Column:
    """A keyed number below 16^14 that depends on all ``parts``."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), *parts), 256), 1, 14), 16, 10).cast("long")


def permuted(a: Column, b: Column, size_a: Column, size_b: Column, key: str, kind: Column) -> tuple[Column, Column]:
    """Permute the pairs of ``a`` below ``size_a`` and ``b`` below ``size_b``; also among sizes that differ."""
    state = F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        F.struct(a.cast("long").alias("a"), b.cast("long").alias("b")),
        lambda s, r: F.when(r % 2 == 1, F.struct(
            F.pmod(s.a + _shift(key, kind, r, s.b), size_a.cast("long")).alias("a"), s.b.alias("b"))
        ).otherwise(F.struct(
            s.a.alias("a"), F.pmod(s.b + _shift(key, kind, r, s.a), size_b.cast("long")).alias("b"))))
    return state.a, state.b


def permuted_digits(digits: Column, key: str, kind: Column) -> Column:
    """Another string of as many digits, from 2 to 36."""
    left = F.floor(F.length(digits) / 2).cast("int")
    right = F.length(digits) - left
    a, b = permuted(F.substring(digits, F.lit(1), left), F.substring(digits, left + 1, right),
                    F.pow(F.lit(10), left), F.pow(F.lit(10), right), key, F.concat(kind, F.length(digits)))
    return F.concat(F.lpad(a.cast("string"), left, "0"), F.lpad(b.cast("string"), right, "0"))


def check_digit(digits: Column) -> Column:
    """The digit that makes ``digits`` a valid card number (Luhn) when put behind it."""
    back = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
        i % 2 == 1, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)))
    return F.pmod(-F.aggregate(back, F.lit(0), lambda s, x: s + x), F.lit(10)).cast("string")


def social(digits: Column, key: str) -> Column:
    """Another valid social security number. Valid are the areas 001 to 899 but for 666, groups from 01 and serials from 0001."""
    part = lambda at, n: F.substring(digits, F.lit(at), F.lit(n)).cast("long")
    area = part(1, 3) - F.when(part(1, 3) > 666, 2).otherwise(1)
    a, b = permuted(area, (part(4, 2) - 1) * 9999 + part(6, 4) - 1, F.lit(898), F.lit(99 * 9999), key, F.lit("ssn"))
    padded = lambda value, n: F.lpad(value.cast("string"), n, "0")
    return F.concat_ws("-", padded(a + F.when(a > 664, 2).otherwise(1), 3), padded(F.floor(b / 9999) + 1, 2), padded(b % 9999 + 1, 4))


def in_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in turn by ``digits``, and everything else kept."""
    marks = F.split(value, "")
    filled = F.aggregate(marks, F.struct(F.lit("").alias("out"), F.lit(1).alias("next")), lambda s, c: F.when(
        c.rlike("^[0-9]$"), F.struct(F.concat(s.out, F.substring(digits, s.next, F.lit(1))).alias("out"), (s.next + 1).alias("next"))
    ).otherwise(F.struct(F.concat(s.out, c).alias("out"), s.next.alias("next"))))
    return filled.out


def _words(value: Column, key: str) -> Column:
    """Letters and digits of a name permuted within letters and digits, by shifting two halves in turn."""
    half = F.floor(F.length(value) / 2).cast("int")

    def moved(part: Column, other: Column, r: Column) -> Column:
        stream = F.sha2(F.concat_ws("|", F.lit(key), F.lit("name"), r, F.length(value), other), 512)

        def one(c: Column, i: Column) -> Column:
            step = F.conv(F.substring(stream, (i % 63 + 1).cast("int"), F.lit(2)), 16, 10).cast("int")
            return (F.when(c.rlike("^[a-z]$"), F.char(F.pmod(F.ascii(c) - 97 + step, F.lit(26)) + 97))
                    .when(c.rlike("^[A-Z]$"), F.char(F.pmod(F.ascii(c) - 65 + step, F.lit(26)) + 65))
                    .when(c.rlike("^[0-9]$"), F.char(F.pmod(F.ascii(c) - 48 + step, F.lit(10)) + 48)).otherwise(c))

        return F.array_join(F.transform(F.split(part, ""), one), "")

    halves = F.struct(F.substring(value, F.lit(1), half).alias("a"), F.substring(value, half + 1, F.length(value)).alias("b"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(4)), halves,
        lambda s, r: F.when(r % 2 == 1, F.struct(moved(s.a, s.b, r).alias("a"), s.b.alias("b")))
        .otherwise(F.struct(s.a.alias("a"), moved(s.b, s.a, r).alias("b"))),
        lambda s: F.concat(s.a, s.b))


def card_number(value: Column) -> Column:
    """The longest beginning of ``value`` that is a valid card number and ends with a group of digits, or null."""
    digits = lambda part: F.regexp_replace(part, "[^0-9]", "")

    def valid(end: Column) -> Column:
        part = digits(F.substring(value, F.lit(1), end))
        return (F.substring(value, end + 1, F.lit(1)).isin("", " ", "-") & F.substring(value, end, F.lit(1)).rlike("[0-9]") & (F.length(part) >= 13)
                & (F.right(part, F.lit(1)) == check_digit(F.substring(part, F.lit(1), F.length(part) - 1))))

    ends = F.filter(F.sequence(F.length(value), F.lit(13), F.lit(-1)), valid)
    return F.when(F.size(ends) > 0, F.substring(value, F.lit(1), ends[0]))


def kind_of(value: Column) -> Column:
    """email, ip, date, ssn, phone or card for a valid value, and null for any other candidate."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    octets = F.transform(F.split(value, r"\."), lambda x: F.try_to_number(x, F.lit("999")) <= 255)
    return (F.when(value.contains("@"), "email")
            .when(value.rlike(f"^{ADDRESS}$"), F.when(F.forall(octets, lambda x: x), "ip"))
            .when(value.rlike(f"^{DATE}$"), F.when(value.try_cast("date").between(
                F.lit(FIRST_DAY).cast("date"), F.lit("2099-12-31").cast("date")), "date"))
            .when(value.rlike(f"^{SOCIAL}$"), F.when(~value.rlike("^(000|666|9..)-|-00-|-0000$"), "ssn"))
            .when(value.rlike(f"^(?:{PHONE})$") & n.between(8, 15), "phone")
            .when(value.rlike(f"^{CARD}$"), F.when(card_number(value).isNotNull(), "card")))


def pseudonym(value: Column, kind: Column, key: str) -> Column:
    """The pseudonym of a valid value of ``kind``. Phone numbers keep their country code."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("long"), lambda s, x: s * 256 + x.cast("long"))
    high, low = permuted(F.floor(number / 65536), number % 65536, F.lit(65536), F.lit(65536), key, F.lit("ip"))
    address = F.concat_ws(".", F.floor(high / 256), high % 256, F.floor(low / 256), low % 256)
    day = F.datediff(value.try_cast("date"), F.lit(FIRST_DAY).cast("date"))
    a, b = permuted(day % DAYS[0], F.floor(day / DAYS[0]), F.lit(DAYS[0]), F.lit(DAYS[1]), key, F.lit("date"))
    moved = F.date_add(F.lit(FIRST_DAY).cast("date"), (b * DAYS[0] + a).cast("int")).cast("string")

    def card(number: Column) -> Column:
        bare = F.regexp_replace(number, "[^0-9]", "")
        made = F.transform(F.array(permuted_digits(F.substring(bare, F.lit(1), F.length(bare) - 1), key, F.lit("card"))), lambda d: F.concat(d, check_digit(d)))
        return F.concat(in_format(number, made[0]), F.substring(value, F.length(number) + 1, F.length(value)))

    code = F.length(F.regexp_extract(value, r"^\+(\d{1,3})(?=[ .(-])", 1))
    phone = F.concat(F.substring(digits, F.lit(1), code), permuted_digits(F.substring(digits, code + 1, n), key, F.lit("phone")))
    user, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    top = F.substring_index(host, ".", -1)
    site = F.substring(host, F.lit(1), F.length(host) - F.length(top) - 1)
    return (F.when(kind == "email", F.concat(_words(user, key), F.lit("@"), _words(site, key), F.lit("."), top))
            .when(kind == "ip", address).when(kind == "date", moved)
            .when(kind == "ssn", social(digits, key))
            .when(kind == "phone", in_format(value, phone))
            .when(kind == "card", F.transform(F.array(card_number(value)), card)[0]))


def with_pseudonyms(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal values in ``text`` replaced; all other columns stay as they are.

    Replaced are e-mail addresses, telephone numbers (with a country code, or ten digits with
    separators), IPv4 addresses, ISO dates from 1900 to 2099, also before a time, social security numbers
    and payment card numbers with a valid check digit, also before a security code or expiry date. Values that fail validation stay. Null stays
    null. Anyone with ``key`` can undo the replacement, so keep it as secret as the texts.
    """
    found = F.regexp_extract_all("text", F.lit(CANDIDATE), 0)
    names = F.transform(found, lambda v: F.coalesce(pseudonym(v, kind_of(v), key), v))
    between = F.split("text", CANDIDATE, -1)
    text = F.when(F.size(found) > 0, F.array_join(F.flatten(F.zip_with(
        between, names, lambda gap, name: F.array(gap, F.coalesce(name, F.lit(""))))), "")).otherwise(F.col("text"))
    return docs.select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns])


def pseudonymised_documents(spark: SparkSession, folder: str, key: str = "starmart") -> DataFrame:
    """All documents with personal values replaced. Give a secret ``key`` of your own in production."""
    return with_pseudonyms(read_table(spark, folder, "documents"), key)
