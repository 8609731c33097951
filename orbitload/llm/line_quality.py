"""Quality rules for documents, led by how often their lines occur across documents.

Lines are normalised (lower case, digits as 0, single spaces) and hashed. A line
that stands in a large share of one host's distinct documents is boilerplate: it is
removed, and a document of which too little is left is rejected. Documents of
few words, or mostly of repeated passages, are rejected by themselves.

What counts is *distinct* documents. Lines in many documents are candidates; a
document with next to nothing but candidates may be a copy and does not count,
and a candidate is boilerplate if enough other documents hold it. So the lines
of an article with a thousand copies stay, a licence line under a thousand
articles goes, and so do documents that are little but such lines.

A null text has no words and fails the rules. Documents of a null host share
one. Repeated rows are judged alike, and an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitload.llm.batches import map_texts, raw, stored

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
# Odd multipliers that make a window's hash depend on the order of its words.
WEIGHTS = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(WINDOW)], np.uint64).view(np.int64)
LEAST_WORDS = 20


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of :data:`WINDOW` words that occur twice or more."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    windows = sum(hashes[i:n + i] * w for i, w in enumerate(WEIGHTS))
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    if len(times) == n:
        return 0
    starts = np.flatnonzero(times[which] > 1)
    change = np.zeros(len(words) + 1, np.int64)
    change[starts] += 1
    change[starts + WINDOW] -= 1
    return int((np.cumsum(change) > 0).sum())


def text_features(text: bytes) -> tuple[int, int, int, int, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(b"".join(words).decode()), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def line_hash(line: Column) -> Column:
    plain = F.regexp_replace(F.regexp_replace(F.lower(line), "[0-9]", "0"), r"[\x20\x09-\x0D]+", " ")
    return F.xxhash64(F.trim(plain))


def document_lines(text: Column) -> Column:
    """``hash, words`` of each line that has a word."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.transform(lines, lambda line: F.struct(
        line_hash(line).alias("hash"),
        (F.size(F.split(F.trim(F.regexp_replace(line, r"[\x20\x09-\x0D]+", " ")), " "))).alias("words")))


def boilerplate(features: DataFrame, most_documents: int, most_share: float, least_left: float) -> DataFrame:
    """``row, hash, words`` of lines that too many distinct documents of their host hold, repeats included.

    These are over ``most_share`` of the host's distinct documents, and over ``most_documents``.
    Documents of which candidates leave less than ``least_left`` do not count.
    ``features`` has columns ``row, host, lines, n_words``.
    """
    body = F.xxhash64("lines.hash").alias("body")
    limits = features.select("host", body).distinct().groupBy("host").agg(
        F.greatest(F.lit(most_documents), most_share * F.count("*")).alias("most"))
    limits = stored(limits, "host-limits")

    def frequent(lines: DataFrame) -> DataFrame:
        counts = lines.groupBy("host", "hash").count().where(F.col("count") > most_documents)
        # Stored, so that the joins with it read nothing but exchanges, which Spark can split where a line is hot.
        return stored(counts.join(limits, "host").where(F.col("count") > F.col("most")).select("host", "hash"), "frequent-hashes")

    often = frequent(features.select("host", F.explode(F.array_distinct("lines.hash")).alias("hash")))
    found = features.select("row", "host", "n_words", body, F.inline("lines")).join(often, ["host", "hash"])
    own = F.col("n_words") - F.sum("words").over(Window.partitionBy("row")) >= least_left * F.col("n_words")
    found = stored(found.withColumn("own", own), "frequent-lines")
    spread = frequent(found.where("own").select("host", "hash", "body").distinct())
    return found.join(spread, ["host", "hash"]).select("row", "hash", "words")


def judge(docs: DataFrame, most_documents: int = 5, most_share: float = 0.05, least_left: float = 0.2) -> DataFrame:
    """Features and verdict of every document, from columns ``doc_id, source, text``.

    ``removed`` lists the hashes of its boilerplate lines; ``kept`` is false if
    the rules on the text alone fail or under ``least_left`` of the words are left.
    ``content`` is equal for rows that are equal in the three columns.
    """
    body = F.coalesce(F.col("text"), F.lit(""))
    lines = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("host"), "text",
                        content_key().alias("content"), document_lines(body).alias("lines"))
    features = map_texts(lines, lambda: lambda texts: list(zip(*map(text_features, raw(texts)))) or [[]] * 5,
                         "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long",
                         keep=["doc_id", "host", "content", "lines"])
    features = stored(features.withColumn("row", F.monotonically_increasing_id()), "line-features")
    removed = boilerplate(features, most_documents, most_share, least_left).groupBy("row").agg(
        F.collect_set("hash").alias("removed"), F.sum("words").alias("gone"))
    failed = F.expr(f"n_words < {LEAST_WORDS} OR 100 * n_repeat_words > 30 * n_words")
    left = F.col("n_words") - F.coalesce("gone", F.lit(0))
    return features.join(removed, "row", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (left >= least_left * F.col("n_words"))).alias("kept"), "removed", "content")


def content_key() -> Column:
    return F.xxhash64("doc_id", "source", "text")


def good_documents(docs: DataFrame, **limits: float) -> DataFrame:
    """The documents that are kept, without their boilerplate lines, in the columns of ``docs``."""
    verdicts = judge(docs, **limits).where("kept").select("content", "removed").dropDuplicates(["content"])
    lines = F.filter(F.split("row.text", "\n"), lambda line: ~F.array_contains("removed", line_hash(line)))
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(F.array_join(lines, "\n"))
    rows = docs.select(content_key().alias("content"), F.struct("*").alias("row")).join(verdicts, "content")
    return rows.select(*((text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns))
