"""Benchmark passages in documents, by one Aho-Corasick automaton.

Documents and benchmark items are read as words: runs of letters, digits and
characters beyond ASCII, in lower case. Every 13 consecutive words of an item,
or the whole of a shorter one, form a window. One automaton holds all windows;
each document's normalised text runs through it once, and what it finds is
mapped back to the original text.

Workers get the items through a broadcast of at most ``block_chars``
characters; a larger benchmark is cut into several such blocks. Each block has
an automaton of its own and is a pass over the documents, whose hits so far are
stored between passes, so a worker holds one automaton at a time.

A null text has no words and is not contaminated. Null or wordless items match
nothing. Repeated rows are judged alike, and an empty table, of documents or
items, gives no hits.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitload.llm.batches import map_texts, numbered, raw, stored

WINDOW = 13
# Bytes of words as they are or in lower case, all others as spaces. Characters beyond ASCII have bytes from 128.
NORMAL = bytes(ord(c.lower()) if (c := chr(b)).isascii() and c.isalnum() else b if b > 127 else 32 for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: bytes) -> list[bytes]:
    return text.translate(NORMAL).split()


def joined(parts: list[bytes]) -> str:
    """Words between single spaces, one character for each byte."""
    return f" {b' '.join(parts).decode('latin-1')} "


def item_blocks(items: DataFrame, block_chars: int) -> Iterator[list[tuple[str, bytes]]]:
    """Items in blocks of at most ``block_chars`` characters (or one item)."""
    block, size = [], 0
    rows = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("string"), "text")
    for item_id, text in rows.toLocalIterator():
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((item_id, text.encode()))
        size += len(text)
    if block:
        yield block


class Passages:
    """The windows of a block of items, and the automaton that finds them.

    Every window of a longer item holds one of the pieces, half a window long,
    into which the item is cut from its start. The automaton finds the pieces,
    and the few windows around each are looked up. It is a dozen times smaller
    than one of all windows, which overlap.
    """

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.window, self.piece = window, (window + 1) // 2
        self.windows: dict[str, set[str]] = {}
        found: dict[str, list] = {}  # words of a pattern, the short items that it is, whether it is a piece
        for item_id, text in items:
            parts = words(text)
            if 0 < len(parts) < window:
                found.setdefault(joined(parts), [len(parts), set(), False])[1].add(item_id)
            for i in range(len(parts) - window + 1):
                self.windows.setdefault(joined(parts[i:i + window]), set()).add(item_id)
            for i in range(0, len(parts) - self.piece + 1 if len(parts) >= window else 0, self.piece):
                found.setdefault(joined(parts[i:i + self.piece]), [self.piece, set(), False])[2] = True
        self.automaton = ahocorasick.Automaton() if found else None
        if found:
            for key, value in found.items():
                self.automaton.add_word(key, value)
            self.automaton.make_automaton()

    def hits(self, parts: list[bytes]) -> tuple[set[int], set[str]]:
        """Places of the words inside any window, and the items whose windows occur."""
        places, items = set(), set()
        if self.automaton is None or not parts:
            return places, items
        text, spaces, unchecked = joined(parts), None, 0
        for end, (size, owners, is_piece) in self.automaton.iter(text):
            if spaces is None:
                spaces = np.flatnonzero(np.frombuffer(text.encode("latin-1"), np.uint8) == 32)
            first = int(np.searchsorted(spaces, end)) - size
            if owners:
                places.update(range(first, first + size))
                items |= owners
            if is_piece:
                for i in range(max(unchecked, first + self.piece - self.window), min(first, len(parts) - self.window) + 1):
                    owners = self.windows.get(joined(parts[i:i + self.window]))
                    if owners:
                        places.update(range(i, i + self.window))
                        items |= owners
                unchecked = first + 1
        return places, items


_last: dict[tuple[str, int], Passages] = {}


def passages_of(name: str, block: Broadcast, window: int) -> Passages:
    """The passages of a block; a Python worker keeps the last ones it built, also between tasks."""
    if (name, window) not in _last:
        _last.clear()
        _last[name, window] = Passages(block.value, window)
    return _last[name, window]


def original_spans(text: str, places: set[int]) -> list[dict[str, int]]:
    """Runs of hit words as code points of the original text, end exclusive."""
    found: list[dict[str, int]] = []
    previous = -2
    for i, word in enumerate(WORD.finditer(text)) if places else ():
        if i in places:
            if previous == i - 1:
                found[-1]["end"] = word.end()
            else:
                found.append({"start": word.start(), "end": word.end()})
            previous = i
    return found


def scan(rows: pa.StructArray, passages: Passages) -> tuple[pa.Array, list, list[set[int]], list[set[str]]]:
    """Texts, their words, places of hit words and items found; ``rows`` hold texts and the hits of earlier passes, if any."""
    texts, *earlier = rows.flatten()
    parts = [words(t) for t in raw(texts)]
    hits = [passages.hits(p) for p in parts]
    for column, kind in zip(earlier, (0, 1)):
        for hit, before in zip(hits, column.to_pylist()):
            hit[kind].update(before)
    return texts, parts, [places for places, _ in hits], [found for _, found in hits]


def find_benchmark_text(docs: DataFrame, items: DataFrame, text: str = "text", keep=None,
                        window: int = WINDOW, block_chars: int = 4 << 20) -> DataFrame:
    """``docs`` with the number of words, of hit words, the ids of the items found and the hit spans.

    ``contaminated`` marks documents of whose words a twentieth or more is hit.
    """
    keep = list(docs.columns if keep is None else keep)
    context, call = docs.sparkSession.sparkContext, uuid.uuid4().hex
    *before, last = [context.broadcast(block) for block in item_blocks(items, block_chars)] or [context.broadcast([])]
    rows, earlier = f"rows_{call}", []

    def one_pass(block: Broadcast, result: Callable, columns: str, kept: list[str]) -> DataFrame:
        name = uuid.uuid4().hex
        return map_texts(docs.withColumn(rows, F.struct(text, *earlier)),
                         lambda: lambda batch: result(*scan(batch, passages_of(name, block, window))), columns, rows, kept)

    def hits_so_far(texts, parts, places, found):
        return list(map(sorted, places)), list(map(sorted, found))

    def report(texts, parts, places, found):
        return (list(map(len, parts)), list(map(len, places)), list(map(sorted, found)),
                [original_spans(texts[i].as_py(), p) if p else [] for i, p in enumerate(places)])

    for i, block in enumerate(before):
        names = [f"places_{call}_{i}", f"items_{call}_{i}"]
        docs = stored(one_pass(block, hits_so_far, f"{names[0]} array<int>, {names[1]} array<string>",
                               list(dict.fromkeys([*keep, text]))), "benchmark-pass")
        earlier = names
    columns = "n_words long, n_hit long, items array<string>, hit_spans array<struct<start:int,end:int>>"
    return one_pass(last, report, columns, keep).withColumn("contaminated", F.expr("n_hit > 0 AND 20 * n_hit >= n_words"))


def summary(found: DataFrame) -> DataFrame:
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def without_benchmark_text(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their columns as they were."""
    plain, text = numbered(docs)
    return find_benchmark_text(plain, items, text).where("NOT contaminated").select(*plain.columns).toDF(*docs.columns)
