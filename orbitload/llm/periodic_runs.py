"""Passages that repeat periodically, such as loops that a text generator or a scraper fell into.

A run is a stretch of words with smallest period ``q``: words ``q`` apart are
the same, it is at least four periods and six words long, and no neighbouring
word carries it on. Periods are searched octave by octave, ``P <= q < 2 P``.
Where words from ``P`` before to ``P`` after a multiple of ``P`` are those ``q``
words further on, that multiple is a centre; every run has one. Each document
is exploded into tiles for each octave, which overlap by what centres look at,
and tiles without a possible centre are left out. Tiles are dealt over all
tasks and solved each for itself: Z-functions on both sides of a centre tell for
all periods at once how far words agree. That gives fragments of runs, at most
``2 P`` long on each side, which are shuffled by document and period and joined
where they overlap.

So no task holds more than a tile, once a text has been cut, however long the
text and its runs are. A null or empty text has no runs. Repeated rows and
copies are all reported. An empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitload.llm.batches import raw

LEAST_WORDS = 6
LEAST_PERIODS = 4  # centres rely on no less
TILE = 1024  # words; more for octaves of which a tile would hold fewer than eight periods
KNOWN_WORDS = 1_000_000
KEY = ["key_a", "key_b"]
RUNS = "array<struct<start: long, length: long, period: long>>"


class Numbers(dict):
    """Numbers words in the order they are met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def of(self, text: bytes) -> np.ndarray:
        if len(self) > KNOWN_WORDS:
            self.clear()
        words = text.split()
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def possible_centres(words: np.ndarray, low: int) -> np.ndarray:
    """Multiples of ``low`` at which some period of its octave agrees with a few words on both sides."""
    n = len(words) // low - 2
    if n < 1:
        return np.empty(0, np.int64)
    padded, centres = np.concatenate([words, np.full(2 * low, -1, words.dtype)]), np.arange(1, n + 1) * low
    alive = None
    for at in dict.fromkeys((-low, low - 1, 0, -(low // 2), low // 2)):
        here = padded[centres + at][:, None]
        ahead = padded[low + centres[0] + at:][:n * low].reshape(n, low) if alive is None else \
            padded[(centres + at + low)[:, None] + np.arange(low)]
        alive = (here == ahead) if alive is None else alive & (here == ahead)
        some = alive.any(axis=1)
        centres, alive = centres[some], alive[some]
        if not len(centres):
            break
    return centres


def tiles(words: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """``low, first, words``: a stretch of the document from word ``first`` on, for the octave from period ``low`` on."""
    low = 1
    while LEAST_PERIODS * low <= len(words):
        centres = possible_centres(words, low)
        if len(centres):
            numbers = centres // max(TILE, 8 * low)
            for group in np.split(centres, np.flatnonzero(np.diff(numbers)) + 1):
                first = max(int(group[0]) - 2 * low, 0)
                yield low, first, words[first:int(group[-1]) + 4 * low]
        low *= 2


def z_function(words: list[int]) -> list[int]:
    """For each place, how many words from there on are those from the start on."""
    n = len(words)
    z, left, right = [0] * n, 0, 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        if i + k >= right:
            while i + k < n and words[k] == words[i + k]:
                k += 1
            left, right = i, i + k
        z[i] = k
    return z


@lru_cache(100_000)
def divided_by_primes(number: int) -> tuple[int, ...]:
    """``number`` divided by each of its prime factors."""
    found, rest, factor = [], number, 2
    while factor * factor <= rest:
        if rest % factor == 0:
            found.append(number // factor)
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return (*found, number // rest) if rest > 1 else tuple(found)


def fragments(words: np.ndarray, low: int) -> list[tuple[int, int, int]]:
    """``period, start, end`` of stretches in a tile whose words are those a period further on."""
    found: dict[int, list[list[int]]] = {}
    for centre in possible_centres(words, low).tolist():
        first = max(centre - 2 * low, 0)
        around = words[first:centre + 4 * low].tolist()
        before, after = around[:centre - first][::-1], around[centre - first:]
        ahead = z_function(after)
        periods = [q for q in range(low, min(2 * low, len(after))) if ahead[q] >= low
                   and not any(ahead[p] >= q - p for p in divided_by_primes(q))]  # else a shorter period explains it
        if not periods:
            continue
        behind = z_function([*before, -1, *after[:2 * low][::-1], *before])
        nearest = len(before) + 1 + min(2 * low, len(after))
        for q in periods:
            back = behind[nearest - q]
            if back >= low:
                start, end = centre - back, centre + min(ahead[q], 2 * low)
                spans = found.setdefault(q, [])
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(end, spans[-1][1])
                else:
                    spans.append([start, end])
    return [(q, start, end) for q, spans in found.items() for start, end in spans]


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numbers = Numbers()
    for batch in batches:
        rows = [(i, low, first, part.tobytes()) for i, text in enumerate(raw(batch.column("text")))
                for low, first, part in tiles(numbers.of(text))]
        at, low, first, words = zip(*rows) if rows else ((),) * 4
        keys = batch.select(KEY).take(pa.array(at, pa.int64()))
        yield pa.RecordBatch.from_arrays([*keys.columns, pa.array(low, pa.int64()), pa.array(first, pa.int64()), pa.array(words, pa.binary())],
                                         [*KEY, "low", "first", "words"])


def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(i, q, first + start, first + end)
                for i, (low, first, words) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("low", "first", "words"))))
                for q, start, end in fragments(np.frombuffer(words, np.int32), low)]
        at, *spans = zip(*rows) if rows else ((),) * 4
        keys = batch.select(KEY).take(pa.array(at, pa.int64()))
        yield pa.RecordBatch.from_arrays([*keys.columns, *(pa.array(s, pa.int64()) for s in spans)], [*KEY, "period", "start", "end"])


def stitched(found: DataFrame) -> DataFrame:
    """Runs from fragments: those of one document and period that touch or overlap are one."""
    earlier = Window.partitionBy(*KEY, "period").orderBy("start", "end")
    reached = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    parted = found.distinct().withColumn("begins", F.when(F.col("start") <= reached, 0).otherwise(1))
    length = F.max("end") - F.min("start") + F.col("period")
    return parted.withColumn("run", F.sum("begins").over(earlier)).groupBy(*KEY, "period", "run").agg(
        F.min("start").alias("start"), length.alias("length")).where(
        F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period")))


def collapse(batches: Iterator[pa.RecordBatch], kept: Sequence[str], names: Sequence[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, runs in zip(raw(batch.column("text")), batch.column("runs").to_pylist()):
            words = text.split()
            if runs:
                # Each run's words after the first period are copies of those before.
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, [r["start"] + r["period"] for r in runs], 1)
                np.add.at(change, [r["start"] + r["length"] for r in runs], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            texts.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays([*map(batch.column, kept), batch.column("runs"), pa.array(texts, pa.string())], names)


def find_runs(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every document with its ``runs``, by start and period, and its text ``collapsed``.

    The collapsed text has one space between words and leaves out what follows
    the first period of a run.
    """
    keyed = docs.select(F.xxhash64(*keep, "text").alias(KEY[0]), F.xxhash64(F.lit(1), *keep, "text").alias(KEY[1]), *keep, "text")
    pieces = keyed.select(*KEY, "text").mapInArrow(cut, "key_a long, key_b long, low long, first long, words binary")
    # Tiles are small but take long, so they are dealt over as many tasks as there are, not by their size.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = pieces.repartition(tasks, *KEY, "low", "first").mapInArrow(solve, "key_a long, key_b long, period long, start long, end long")
    runs = stitched(found).groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs")).select(
        *KEY, F.transform("runs", lambda r: F.struct(r["start"], r["length"], r["period"])).cast(RUNS).alias("runs"))
    schema = T.StructType([*(docs.schema[c] for c in keep), *T.StructType.fromDDL(f"runs {RUNS}, collapsed string")])
    # Runs grow with the documents, so they are not broadcast even where they happen to be few.
    return keyed.join(runs.hint("merge"), KEY, "left").select(*keep, "text", "runs").mapInArrow(
        lambda batches: collapse(batches, keep, schema.names), schema)


def summary(found: DataFrame) -> DataFrame:
    """For each document of :func:`find_runs`: its longest run (the first of equally long ones) and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("finer"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length, period = F.col("longest.length"), -F.col("longest.finer")
    return found.withColumn("longest", longest).select(
        "doc_id", F.coalesce(F.size("runs"), F.lit(0)).cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.coalesce(F.concat_ws("", lines), F.lit("")), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
