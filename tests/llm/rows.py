"""Documents made up for the tests: ordinary ones and odd ones."""

import random

TABLE = "doc_id long, text string, lang string, source string, n_chars int"
WORDS = "stone river cloud engine paper garden window bridge silver market winter letter harbour candle forest mirror".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "", ",", "."]) for _ in range(words))


ODD_TEXTS = [None, "", " \n\t ", "a", "A a\x0bA", "é漢😀  x", "x" * 30_000, "a " * 20_000, "line\n" * 50, "<|endoftext|> b"]


def documents(spark, texts, first=0):
    rows = [(first + i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 2}", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, TABLE)


def odd_documents(spark):
    """Nulls, empty and long texts, a repeated row, and a column whose name clashes with results."""
    from pyspark.sql import functions as F
    docs = documents(spark, ODD_TEXTS)
    return docs.union(docs.where("doc_id = 3")).withColumn("SCORE", F.lit("x")).withColumn("n_tokens", F.lit("y"))
