"""SimHash near-duplicate documents by anchor-point covering.

Fingerprints are 64-bit. Their upper 63 bits are covered by the perfect binary
Hamming code of that length: every word lies within one bit of exactly one code
word, an *anchor*. Two fingerprints that differ in two bits or fewer have a
word within one bit of both, whose anchor is then within two bits of both:
covering radius one plus each side's half of the threshold. So each
fingerprint is replicated to its anchors within two bits, 32 at most, and
fingerprints are compared per anchor. Within two bits of an anchor lie
fewer than 4,100 fingerprints, so no group grows with the data.

Only distinct fingerprints are compared, and an anchor yields links that join
its neighbours without listing all pairs; copies cost nothing more. Documents
that reach each other over links form a group named by its smallest doc_id.

A null text, or one without words, has fingerprint zero and is linked like any
other. An empty table gives an empty result; repeated rows share a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orbitload.llm.batches import map_texts, raw, stored
from orbitload.llm.components import components

SEED = 42
AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority vote of the bits of XXH64 over word shingles, ASCII letters in lower case."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", n)
    counts = np.zeros(64, np.int64)
    for i in range(0, n, AT_ONCE):
        bits = np.unpackbits(hashes[i:i + AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text", keep=None) -> DataFrame:
    """``docs`` with ``fingerprint``, a signed long of 64 bits."""
    return map_texts(docs, lambda: lambda texts: [[fingerprint(t, shingle) for t in raw(texts)]],
                     "fingerprint long", text, keep)


def _spanning_links(group: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each connected part of an anchor's fingerprints, as one of them and the others."""
    while len(group):
        first, group = group[0], group[1:]
        reached, todo = [], [first]
        while todo and len(group):
            near = np.bitwise_count((group ^ todo.pop()).view(np.uint64)) <= distance
            found, group = group[near], group[~near]
            reached.append(found)
            todo.extend(found)
        if reached:
            yield first, np.concatenate(reached)


def _bits_with(k: int) -> int:
    """As a signed long, the bits of a 64-bit word whose index has bit ``k`` set."""
    return int(np.array([sum(1 << i for i in range(64) if i >> k & 1)], np.uint64).view(np.int64)[0])


def near_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``a, b`` that connect distinct fingerprints at most ``distance`` (up to 2) bits apart."""
    if not 0 <= distance <= 2:
        raise ValueError("anchors cover distances up to 2 bits")
    # The indexes of a word's set bits, combined by XOR, give zero for anchors. Otherwise an anchor is
    # reached by flipping two bits whose indexes give the same; bit 0 stands outside the code.
    syndrome = " ^ ".join(f"shiftleft(bit_count(fingerprint & {_bits_with(k)}L) & 1, {k})" for k in range(6))
    anchored = prints.select("fingerprint", F.expr(syndrome).alias("syndrome")).selectExpr("fingerprint", """
        explode(transform(filter(sequence(0, 63), i -> i < (i ^ syndrome) OR (syndrome = 0 AND i = 0)),
            i -> (fingerprint ^ shiftleft(1L, i) ^ shiftleft(1L, i ^ syndrome)) & -2L)) AS anchor""")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((2, 0), np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                rest = np.concatenate([rest, [batch.column("anchor").to_numpy(), batch.column("fingerprint").to_numpy()]], axis=1)
            anchors, prints = rest
            # The last anchor may go on in the next batch.
            cut = len(anchors) if batch is None else int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
            starts = np.flatnonzero(np.diff(anchors[:cut], prepend=anchors[0] - 1)) if cut else np.empty(0, int)
            ends = np.append(starts[1:], cut) if cut else starts
            links = [(a, b) for i in np.flatnonzero(ends - starts > 1)
                     for a, b in _spanning_links(prints[starts[i]:ends[i]], distance)]
            rest = rest[:, cut:]
            if links:
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat([a for a, _ in links], [len(b) for _, b in links])),
                    pa.array(np.concatenate([b for _, b in links]))], ["a", "b"])

    return anchored.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a long, b long").distinct()


def smallest_names(prints: DataFrame, distance: int) -> DataFrame:
    """``fingerprint, group_name``: the smallest ``name`` that links reach, from rows ``name, fingerprint``."""
    firsts = stored(prints.groupBy("fingerprint").agg(F.min("name").alias("first")), "first-names")
    linked = components(near_links(firsts.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    linked = linked.join(firsts, "fingerprint")
    groups = linked.groupBy("root").agg(F.min("first").alias("group_name"))
    groups = linked.join(groups, "root").select("fingerprint", "group_name")
    return firsts.join(groups, "fingerprint", "left").select("fingerprint", F.coalesce("group_name", "first").alias("group_name"))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the smallest doc_id that links reach."""
    prints = stored(fingerprints(docs, shingle, keep=["doc_id"]), "fingerprints")
    names = smallest_names(prints.withColumnRenamed("doc_id", "name"), distance)
    return prints.join(names, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("group_name").alias("component_id"))


def one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """The document with the smallest doc_id of each group; of repeated rows, one.

    A document without doc_id stays only where its group has no other. Different
    texts under one doc_id are different documents.
    """
    content = F.xxhash64("doc_id", "text").alias("content")
    prints = fingerprints(docs.select("doc_id", "text", content), shingle, keep=["doc_id", "content"])
    prints = prints.select("fingerprint", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "content").alias("name"))
    chosen = smallest_names(stored(prints, "fingerprints"), distance).select("group_name.content").distinct()
    rows = docs.select(content, F.struct("*").alias("row"))
    return rows.join(chosen, "content", "left_semi").dropDuplicates(["content"]).select("row.*")
