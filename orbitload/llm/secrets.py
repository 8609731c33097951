"""Secrets in texts, with DataFrame functions only.

Three patterns find secrets by their form: values assigned to names such as
``password``, access key ids, and long hexadecimal strings. Other keys have no
form but randomness. Every long token of letters and digits is put through a
battery of tests against its inferred encoding (hexadecimal, base 32, base 62
or base 64): chi-squared uniformity over the alphabet, runs above and below
its middle, and serial correlation. Their p-values are combined by Fisher's
method.

Random tokens have p-values spread evenly, ordinary ones near zero. For each
encoding and length class the upper half of the p-values therefore tells how
many tokens are random (each distinct one counted once, however often it occurs), and the lowest cut-off is taken at which the share of
ordinary tokens among those reported stays below a limit. Short tokens, on
which the tests have little power, so get a stricter cut-off than long ones.

A null or empty text has no secrets; rows, repeated ones too, are judged one by
one, and an empty table gives an empty result. Extra columns stay, but for
those named ``secrets``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitload.llm.batches import numbered
from orbitload.llm.spans import count, in_order, let, listed, redacted, spans

NAMED = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
VALUE = "[A-Za-z0-9+/_.=-]+"
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "(?<![0-9a-f])[0-9a-f]{32,}"
TOKEN = "(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}"
UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
# Encodings from the narrowest to the widest, with their alphabets in order.
ALPHABETS = {"hex": DIGITS + "abcdef", "base32": UPPER + "234567", "base62": UPPER + LOWER + DIGITS,
             "base64": UPPER + LOWER + DIGITS + "+/"}
STEPS = 20  # p-values are counted in so many steps
LEAST_P = 1e-12


def known_forms(body: Column) -> list[Column]:
    """Spans of secrets that have a known form."""
    return [
        spans(body, NAMED + VALUE, 0, "assign", lambda m: F.length(F.regexp_extract(m, f"^{NAMED}({VALUE})$", 1)) >= 8),
        spans(body, ACCESS, 1, "access"),
        spans(body, HEX, 2, "hex"),
    ]


def tail(z: Column) -> Column:
    """Chance of a standard normal value at least as far from zero as ``z`` (rational approximation of erfc)."""
    series = lambda t: t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    return let(F.abs(z) / math.sqrt(2), lambda x: F.greatest(let(1 / (1 + 0.3275911 * x), series) * F.exp(-x * x), F.lit(LEAST_P)))


def uniformity(value: Column, alphabet: Column) -> Column:
    """Chi-squared statistic of the counts of the alphabet's characters, as a standard normal value."""
    n, k = F.length(value), F.length(alphabet)
    squares = F.aggregate(F.transform(F.filter(F.split(alphabet, ""), lambda c: c != ""),
                                      lambda c: n - F.length(F.replace(value, c, F.lit("")))),
                          F.lit(0.0), lambda total, seen: total + seen * seen)
    return (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)


def runs(codes: Column, k: Column) -> Column:
    """Number of runs in the upper and lower half of the alphabet, as a standard normal value."""
    n = F.size(codes)
    changes = F.size(F.filter(F.arrays_zip(F.slice(codes, 1, n - 1).alias("a"), F.slice(codes, 2, n - 1).alias("b")),
                              lambda x: (2 * x["a"] >= k) != (2 * x["b"] >= k)))
    high = F.size(F.filter(codes, lambda c: 2 * c >= k)).cast("double")
    return let(let(high, lambda h: 2 * h * (n - h) / n + 1), lambda mean: (changes + 1 - mean) / F.sqrt(
        F.greatest((mean - 1) * (mean - 2) / (n - 1), F.lit(1e-3))))


def serial_correlation(codes: Column, k: Column) -> Column:
    """Correlation of neighbouring characters' places in the alphabet, as a standard normal value."""
    n, middle = F.size(codes), (k - 1) / 2
    products = F.zip_with(F.slice(codes, 1, n - 1), F.slice(codes, 2, n - 1), lambda a, b: (a - middle) * (b - middle))
    return F.aggregate(products, F.lit(0.0), lambda a, b: a + b) / ((k * k - 1) / 12 * F.sqrt(n - 1))


def tested_tokens(body: Column) -> Column:
    """Spans of kind ``random`` of all long tokens, each with its hash, its class and the battery's p-value."""
    def read(span: Column) -> Column:
        value = F.translate(span["value"], "-_", "+/")
        encoding = F.when(value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), "hex").when(value.rlike("^[A-Z2-7]+$"), "base32") \
            .when(value.rlike("^[A-Za-z0-9]+$"), "base62").otherwise("base64")
        plain = F.struct(*(span[c].alias(c) for c in ("start", "rank", "end", "kind")))
        return F.struct(plain.alias("span"), encoding.alias("encoding"),
                        F.when(encoding == "hex", F.lower(value)).otherwise(value).alias("value"))

    def number(x: Column) -> Column:
        alphabet = F.create_map(*(F.lit(v) for pair in ALPHABETS.items() for v in pair))[x["encoding"]]
        codes = F.transform(F.filter(F.split(x["value"], ""), lambda c: c != ""), lambda c: F.position(c, alphabet) - 1)
        return F.struct(x["span"].alias("span"), x["encoding"].alias("encoding"), x["value"].alias("value"),
                        alphabet.alias("alphabet"), codes.alias("codes"))

    def test(x: Column) -> Column:
        k = F.length(x["alphabet"])
        uneven = let(uniformity(x["value"], x["alphabet"]), lambda z: let(tail(z) / 2, lambda p: F.when(z > 0, p).otherwise(1 - p)))
        logs = -F.log(uneven) - F.log(tail(runs(x["codes"], k))) - F.log(tail(serial_correlation(x["codes"], k)))
        return F.struct(x["span"].alias("span"), logs.alias("logs"), F.xxhash64(x["value"]).alias("hash"),
                        F.concat_ws(" ", x["encoding"], F.floor(2 * F.log2(F.length(x["value"])))).alias("class"))

    def combine(x: Column) -> Column:
        p = F.exp(-x["logs"]) * (1 + x["logs"] + x["logs"] * x["logs"] / 2)
        return F.struct(x["span"].alias("span"), x["hash"].alias("hash"), x["class"].alias("class"), p.alias("p"))

    tokens = spans(body, TOKEN, 3, "random", value=True)
    for step in (read, number, test, combine):
        tokens = F.transform(tokens, step)
    return tokens


def cut_offs(tokens: DataFrame, false_share: float) -> dict[str, float]:
    """For each class of tokens the lowest p-value to report.

    The driver reads counts only: some dozen classes with :data:`STEPS` steps each.
    """
    step = F.least(F.floor(F.col("token.p") * STEPS), F.lit(STEPS - 1))
    counts: dict[str, list[int]] = {}
    distinct = tokens.select("token.hash", "token.class", step.alias("step")).distinct()
    for row in distinct.groupBy("class", "step").count().collect():
        counts.setdefault(row["class"], [0] * STEPS)[row["step"]] = row["count"]
    found = {}
    for name, seen in counts.items():
        random = sum(seen[STEPS // 2:]) * 2
        for i in reversed(range(STEPS)):
            reported = sum(seen[i:])
            if reported and 1 - random * (STEPS - i) / STEPS / reported <= false_share:
                found[name] = i / STEPS
    return found


def find_secrets(docs: DataFrame, text: str = "text", false_share: float = 0.1) -> DataFrame:
    """``docs`` with ``secrets``: spans of kind assign, access, hex and random, in order."""
    body = F.coalesce(F.col(text), F.lit(""))
    limits = cut_offs(docs.select(F.explode(tested_tokens(body)).alias("token")), false_share)
    found = docs.withColumn("secrets", in_order(*known_forms(body)))
    if not limits:
        return found
    least = F.create_map(*(F.lit(v) for pair in limits.items() for v in pair))
    random = F.transform(F.filter(tested_tokens(body), lambda t: t["p"] >= F.coalesce(least[t["class"]], F.lit(2.0))), lambda t: t["span"])
    # What a known form covers is not reported again.
    new = F.filter(random, lambda r: ~F.exists("secrets", lambda s: (s["start"] < r["end"]) & (r["start"] < s["end"])))
    return found.withColumn("secrets", in_order(F.col("secrets"), new))


def summary(found: DataFrame) -> DataFrame:
    """Counts and places of the secrets in each document."""
    kinds = ("assign", "access", "hex")
    base = F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *(count(F.col("secrets"), k).alias(f"n_{k}") for k in kinds),
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def without_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each secret replaced by a mark such as ``[hex]``; all documents stay."""
    plain, text = numbered(docs, text)
    clean = redacted(F.col(text), F.col("secrets"), lambda kind: F.concat(F.lit("["), kind, F.lit("]")))
    return find_secrets(plain, text).withColumn(text, clean).drop("secrets").toDF(*docs.columns)
