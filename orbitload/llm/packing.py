"""Packing of tokenised documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared piece lengths). Pieces are dealt from the longest to the shortest;
each goes to the sequence whose weighted norm of what it leaves free is the
smallest among those with room under every capacity, or to a new sequence.

What a piece asks for depends on its length alone, so the driver packs counts
of lengths, at most one for each length up to the capacity, and sequences
filled alike are one entry with a count. Tasks then look up each piece's place
by its length and its number among the pieces of that length. Neither the
counts nor the places grow with the number of documents.

Documents longer than a sequence are cut into full pieces, after a first one
that takes the rest. A null or empty text is a document of only the end id.
Repeated rows are packed as often as they occur; an empty table gives an empty
one. Other columns are left out, except those named in ``keep``.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitload.llm.batches import stored
from orbitload.llm.bpe import read_text
from orbitload.llm.token_files import library_encoder

PIECE = "piece int, start long, length long, ids_crc32 long, part int, nth long"
LENGTH_SHIFT = 44  # a length and a piece's number among those of that length share one 64-bit key


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds. ``weights`` say how much free tokens, documents and attention cost count in a fit."""

    tokens: int
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0)

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens ** 2], np.int64)


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, tokens: int, keep: Sequence[str] = ("doc_id",),
                  with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``tokens`` ids of every document, ``end_id`` included.

    ``start`` counts the document's ids before a piece. ``part`` and ``nth``
    number the pieces of one length within the task that made them, so the
    result is stored. ``with_ids`` adds the ids themselves as ``tokens``.
    """
    spark = docs.sparkSession
    spec = spark.sparkContext.broadcast(read_text(spark, tokenizer_path))
    end = array("I", [end_id]).tobytes()
    schema = T.StructType([*(docs.schema[c] for c in keep), *T.StructType.fromDDL(PIECE + ", tokens array<int>" * with_ids)])
    size = 4 * tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = library_encoder(spec.value), TaskContext.get().partitionId(), np.zeros(tokens + 1, np.int64)
        for batch in batches:
            rows, pieces, starts, lengths, sums, numbers, ids = [], [], [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                data = encode(text or "") + end
                cuts = [0, *range(len(data) % size or size, len(data) + 1, size)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    length = (b - a) // 4
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(a // 4)
                    lengths.append(length)
                    sums.append(zlib.crc32(data[a:b]))
                    numbers.append(seen[length])
                    seen[length] += 1
                    if with_ids:
                        ids.append(np.frombuffer(data[a:b], np.int32))
            kept = batch.select(list(keep)).take(pa.array(rows, pa.int64()))
            columns = [pa.array(pieces, pa.int32()), *(pa.array(c, pa.int64()) for c in (starts, lengths, sums)),
                       pa.array([part] * len(rows), pa.int32()), pa.array(numbers, pa.int64())]
            if with_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays([*kept.columns, *columns], schema.names)

    return stored(docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, schema), "pieces")


class Places:
    """Where pieces go: for each length, runs of pieces that fill a run of sequences alike.

    Piece ``i`` of a run goes to sequence ``sequence + i // copies``, as the
    ``i % copies``-th piece from ``offset`` on.
    """

    def __init__(self, runs: list[tuple[int, int, int, int, int]]):
        length, first, self.copies, self.sequence, self.offset = np.array(sorted(runs), np.int64).reshape(-1, 5).T
        self.keys, self.first = (length << LENGTH_SHIFT) + first, first

    def of(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.keys, (length << LENGTH_SHIFT) + number, side="right") - 1
        row, copy = np.divmod(number - self.first[at], self.copies[at])
        return self.sequence[at] + row, self.offset[at] + copy * length


def best_fit(counts: dict[int, int], capacity: Capacity) -> Places:
    """Pack ``counts[length]`` pieces of each length."""
    limits, weights = capacity.limits(), np.array(capacity.weights)
    # Sequences filled alike: what they leave free, how many they are, and (length, copies) of their pieces.
    free, number, filled = np.empty((0, 3), np.int64), np.empty(0, np.int64), []

    def add(room, sequences: int, pieces) -> None:
        nonlocal free, number
        if sequences:
            free, number = np.vstack([free, room]), np.append(number, sequences)
            filled.append(pieces)

    for length in sorted(counts, reverse=True):
        left, need = counts[length], np.array([length, 1, length * length])
        if (need > limits).any():
            raise ValueError(f"a piece of {length} tokens does not fit into a sequence")
        while left:
            fits = np.flatnonzero((free >= need).all(axis=1) & (number > 0))
            if len(fits):
                rest = (free[fits] - need) / limits
                chosen = fits[np.argmin(rest * rest @ weights)]
                room, present, pieces = free[chosen], int(number[chosen]), filled[chosen]
            else:
                room, present, pieces = limits, left, ()
            copies = int((room // need).min())
            full = min(present, left // copies)
            last = left - full * copies if full < present else 0  # fewer copies in one more sequence
            add(room - copies * need, full, (*pieces, (length, copies)))
            if last:
                add(room - last * need, 1, (*pieces, (length, last)))
            left -= full * copies + last
            if len(fits):
                number[chosen] -= full + (last > 0)
        used = number > 0
        if not used.all():
            free, number, filled = free[used], number[used], [f for f, u in zip(filled, used) if u]

    runs, first, sequence = [], dict.fromkeys(counts, 0), 0
    for sequences, pieces in zip(number.tolist(), filled):
        offset = 0
        for length, copies in pieces:
            runs.append((length, first[length], copies, sequence, offset))
            first[length] += sequences * copies
            offset += length * copies
        sequence += sequences
    return Places(runs)


def pack(pieces: DataFrame, capacity: Capacity) -> DataFrame:
    """``pieces`` of :func:`cut_documents` with ``sequence_id`` and their ``offset`` in that sequence."""
    counts = stored(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "piece-counts")
    totals = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # one row for each length
    places = pieces.sparkSession.sparkContext.broadcast(best_fit(totals, capacity))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["part", "length"]).withColumn("nth", F.col("nth") + F.col("before")).select(*pieces.columns)
    kept = [c for c in pieces.columns if c not in ("part", "nth")]
    schema = T.StructType([*(pieces.schema[c] for c in kept), *T.StructType.fromDDL("sequence_id long, offset long")])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = places.value.of(batch.column("length").to_numpy(), batch.column("nth").to_numpy())
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *map(pa.array, found)], schema.names)

    return ranked.mapInArrow(place, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """One row for each sequence: its ids, and where each of its pieces ends. Needs pieces cut ``with_ids``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "tokens")))
    return packed.groupBy("sequence_id").agg(pieces.alias("pieces")).select(
        "sequence_id", F.flatten("pieces.tokens").alias("tokens"),
        F.transform("pieces", lambda p: p["offset"] + p["length"]).alias("ends"))
