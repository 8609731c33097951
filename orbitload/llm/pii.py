"""Personal data in texts, with DataFrame functions only.

Patterns propose spans and checksums confirm them: Luhn for card numbers,
mod 97 for bank accounts (IBAN). What no checksum can confirm gets a score from
the words before it: a national id number counts when a word such as "ssn" or
"passport" stands near, a bank account is found either way.

Patterns start where a run of their characters starts, so a long run is read
once, and repeat no groups without a limit, so no text is too long for them.

A null or empty text has no spans; rows, repeated ones too, are judged one by
one; extra columns stay, but for those named ``pii``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitload.llm.spans import count, in_order, listed, spans

# A run goes on from ``\G``, the end of the match before.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]+@(?=[A-Za-z0-9-]+\.[A-Za-z0-9-])[A-Za-z0-9.-]+?"
         r"(?=\.\.|\.?(?![A-Za-z0-9.-]))")
IP = r"(?:(?<![0-9])|\G)[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Countries by the length of their account numbers, so that a match ends where the number does.
IBAN_LENGTHS = {15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
                22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
                26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
                30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
IBAN = (r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:"
        + "|".join(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, countries in IBAN_LENGTHS.items())
        + f"|(?!{'|'.join(IBAN_LENGTHS.values()).replace(' ', '|')})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{11,30}})(?![A-Za-z0-9])")
NATIONAL_ID = r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])"
CONTEXT = {r"(?i)\b(?:ssn|social security|passport|national id|tax id)\b": 0.6, r"(?i)\b(?:id|number|no|born|name)\b": 0.2,
           r"(?i)\b(?:order|invoice|version|part|serial|isbn)\b": -0.5}
NEAR = 40  # code points before a span that count as its context


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether the digits, every second from the right doubled, add up to a multiple of ten."""
    def weight(digit: Column, i: Column) -> Column:
        return F.when(i % 2 == 1, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    each = F.transform(F.split(F.reverse(digits(value)), ""), lambda c: F.coalesce(c.try_cast("int"), F.lit(0)))
    return F.aggregate(F.transform(each, weight), F.lit(0), lambda a, b: a + b) % 10 == 0


def mod97(value: Column) -> Column:
    """Whether an account number, its first four characters last and letters as 10 to 35, leaves 1 when divided by 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).when(
        c.rlike("[A-Z]"), (rest * 100 + F.ascii(c) - 55) % 97).otherwise(
        (rest * 10 + F.coalesce(c.try_cast("int"), F.lit(0))) % 97)) == 1


def octets(value: Column) -> Column:
    """Whether all parts of an address are at most 255."""
    return F.forall(F.split(value, r"\."), lambda part: F.ltrim(part, F.lit("0")).rlike("^(?:|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def near_context(text: Column, found: Column, base: float, least: float) -> Column:
    """The spans whose base score and that of the words before them reach ``least``."""
    def score(span: Column) -> Column:
        begin = F.greatest(span["start"] - NEAR, F.lit(0))
        before = F.substring(text, begin + 1, span["start"] - begin)
        return sum((F.when(before.rlike(p), weight).otherwise(0.0) for p, weight in CONTEXT.items()), F.lit(base))

    return F.filter(found, lambda span: score(span) >= least)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``pii``: spans of kind email, ip, card, phone, iban and national_id, in order."""
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn("pii", in_order(
        spans(body, EMAIL, 0, "email"),
        spans(body, IP, 1, "ip", octets),
        spans(body, CARD, 2, "card", luhn),
        spans(body, PHONE, 3, "phone", lambda v: F.length(digits(v)).between(10, 15)),
        spans(body, IBAN, 4, "iban", mod97),
        near_context(body, spans(body, NATIONAL_ID, 5, "national_id"), 0.3, 0.8)))


def summary(found: DataFrame) -> DataFrame:
    """Counts and places of the personal data in each document."""
    kinds = ("email", "ip", "card", "phone")
    base = F.filter("pii", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *(count(F.col("pii"), k).alias(f"n_{k}") for k in kinds),
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("pii")).alias("spans"))
