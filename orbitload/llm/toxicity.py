"""Toxicity scores by gradient-boosted trees over dense features.

The lexicon is learned: beginnings of words (and whole words) that stand in
many toxic texts and hardly any other. Features of a text are how often lexicon
words occur, how many different ones, how close they stand to words of the
second person, and the rates of capitals, exclamation marks and disguised words
(letters mixed with digits or signs). The trees' margin is mapped to a
probability by isotonic regression on labelled texts that the trees have not
seen.

Learning takes at most ``sample`` labelled documents of either class, chosen by
hash; this is the only bound, and every document is scored. Without labelled
documents of both classes every score is 0. A null or empty text has all
features zero. Repeated rows are scored alike.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orbitload.llm.batches import map_texts, raw, stored

SECOND_PERSON = set("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos ti tú tus usted ustedes".split())
DISGUISES = str.maketrans("01345$@!", "oleassai")
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
BEGINNINGS = range(4, 9)  # letters of a word's beginning that a lexicon entry may have
NEAR = 5  # words
CACHED_WORDS = 500_000
FEATURES = ("hits", "hit_rate", "kinds", "near_you", "capitals", "exclaims", "disguised")


def plain(word: bytes) -> str:
    """A word in lower case without signs around it, disguised letters restored."""
    word = EDGES.sub("", word.decode().lower())
    return word.translate(DISGUISES) if not word.isalpha() and any(c.isalpha() for c in word) else word


def beginnings(word: str) -> set[str]:
    """What the lexicon may hold of a word: its beginnings, and the whole word with a mark at its end."""
    return {word[:n] for n in BEGINNINGS if len(word) >= n} | {word + "$"} if word else set()


class Marks(dict):
    """What each word is: number of its lexicon entry plus 1 (or 0), times 4, plus 2 if second person, plus 1 if disguised."""

    def __init__(self, lexicon: list[str]):
        super().__init__()
        self.numbers = {entry: i + 1 for i, entry in enumerate(lexicon)}

    def __missing__(self, word: bytes) -> int:
        p = plain(word)
        entry = max((self.numbers.get(b, 0) for b in beginnings(p)), default=0)
        inner = EDGES.sub("", word.decode())
        disguised = not inner.isalnum() and bool(re.search(r"[^\W\d_][*@$!#]+[^\W\d_]", inner)) or bool(re.search(r"[^\W\d_][0-9]+[^\W\d_]", inner))
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = mark = entry * 4 + (p in SECOND_PERSON) * 2 + disguised
        return mark


def features(text: bytes, marks: Marks) -> tuple[float, ...]:
    words = text.split()
    if not words:
        return (0.0,) * len(FEATURES)
    found = np.fromiter(map(marks.__getitem__, words), np.int64, len(words))
    hits, you = np.flatnonzero(found >= 4), np.flatnonzero(found & 2)
    near = 0
    if len(hits) and len(you):
        after = np.searchsorted(you, hits)
        near = int(((np.abs(you[np.minimum(after, len(you) - 1)] - hits) <= NEAR) | (np.abs(you[np.maximum(after - 1, 0)] - hits) <= NEAR)).sum())
    lower = text.lower()
    capitals = np.count_nonzero(np.frombuffer(text, np.uint8) != np.frombuffer(lower, np.uint8))
    return (float(len(hits)), len(hits) / len(words), float(len(np.unique(found[hits] >> 2))), near / len(words),
            capitals / len(text), text.count(b"!") / len(words), float((found & 1).sum()) / len(words))


def learn_lexicon(labelled: DataFrame, least_share: float = 0.01, least_purity: float = 0.97) -> list[str]:
    """Beginnings in ``least_share`` of the toxic texts or more, of whose texts ``least_purity`` or more are toxic.

    Texts that share their smallest hash of five words are copies and count once.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, other = Counter(), Counter()
        for batch in batches:
            for text, label in zip(raw(batch.column("text")), batch.column("label").to_pylist()):
                (toxic if label else other).update(set().union(*map(beginnings, map(plain, set(text.split())))))
        yield pa.RecordBatch.from_arrays([pa.array(toxic, pa.string()), pa.array(toxic.values(), pa.int64()),
                                          pa.array(map(other.__getitem__, toxic), pa.int64())], ["entry", "toxic", "other"])
        rest = [e for e in other if e not in toxic]
        yield pa.RecordBatch.from_arrays([pa.array(rest, pa.string()), pa.array([0] * len(rest), pa.int64()),
                                          pa.array(map(other.__getitem__, rest), pa.int64())], ["entry", "toxic", "other"])

    single = labelled.dropDuplicates(["label", "copies"])
    texts = single.where("label = 1").count()
    counts = single.select("text", "label").mapInArrow(count, "entry string, toxic long, other long").groupBy("entry").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    fit = counts.where((F.col("toxic") >= max(3, least_share * texts)) & (F.col("toxic") >= least_purity * (F.col("toxic") + F.col("other"))))
    entries = {row["entry"] for row in fit.select("entry").collect()}
    # An entry says no more than a shorter one that it begins with.
    return sorted(e for e in entries if not any(e[:n] in entries for n in BEGINNINGS if n < len(e)))


def copy_group(text: bytes) -> int:
    """The smallest hash of five words of a text, which its copies mostly share."""
    words = text.lower().split()
    passages = map(b" ".join, zip(*(words[i:] for i in range(5))))
    return min(map(xxh64_intdigest, passages), default=0) >> 1


def labelled_sample(docs: DataFrame, labels: DataFrame, learn: str, sample: int) -> DataFrame:
    """``text, label`` of at most ``sample`` labelled documents of each class, chosen by hash."""
    known = labels.where(learn).where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("double").alias("label"))
    chosen = [known.where(f"label = {c}").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for c in (0, 1)]
    # At most twice ``sample`` ids are sent to the tasks that read the texts.
    return docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", "label")


def with_features(docs: DataFrame, lexicon: list[str], keep: list[str]) -> DataFrame:
    def start():
        marks = Marks(lexicon)
        return lambda texts: list(zip(*(features(t, marks) for t in raw(texts)))) or [[]] * len(FEATURES)

    found = map_texts(docs, start, ", ".join(f"{name} double" for name in FEATURES), keep=keep)
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(found)


def score_documents(docs: DataFrame, labels: DataFrame, learn: str, threshold: float = 0.7, sample: int = 10_000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document, learned from labels for which ``learn`` holds.

    A few labelled documents serve for the lexicon, the trees and the calibration at once; with only one label all scores are 0.
    """
    found = docs.select("doc_id", "text", F.expr(f"NOT ({learn})").alias("held_out"))
    labelled = labelled_sample(docs, labels, learn, sample)
    labelled = stored(map_texts(labelled, lambda: lambda texts: [list(map(copy_group, raw(texts)))], "copies long"), "labelled")
    if labelled.select("label").distinct().count() < 2:
        return found.select("doc_id", "held_out", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    # Copies stay together, in one of three parts: for the lexicon, the trees, and the calibration.
    part = F.pmod("copies", F.lit(4))
    if labelled.select("label", part).distinct().count() < 8:
        part = F.lit(None)  # a quarter without one of the labels: too few to part
    within = lambda condition: F.coalesce(condition, F.lit(True))
    lexicon = learn_lexicon(labelled.where(within(part < 2)))
    trained = stored(with_features(labelled.where(within(part >= 1)), lexicon, ["label", "copies"]), "toxicity-features")
    trees = GBTClassifier(maxIter=15, maxDepth=4, seed=7).fit(trained.where(within(part < 3)))
    margin = vector_to_array("rawPrediction")[1]
    checked = trees.transform(trained.where(within(part == 3))).select("label", margin.alias("margin"))
    isotonic = IsotonicRegression(featuresCol="margin", predictionCol="score").fit(checked)
    scored = trees.transform(with_features(found, lexicon, ["doc_id", "held_out"])).select("doc_id", "held_out", margin.alias("margin"))
    return isotonic.transform(scored).select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
