"""Byte-pair encoding and decoding of documents.

A text is cut into words by the tokenizer's split pattern. Each word keeps its
parts and the merge ranks of neighbouring parts in two contiguous lists: the
lowest rank is found by a scan, its boundary is deleted, and the ranks beside
it are refreshed. Words repeat, so every Python worker keeps the ids of words
it has met in a bounded table. The vocabulary is read once on the driver and
broadcast; its size is fixed by the tokenizer file, not by the data.

A null or empty text has no ids and decodes to an empty text.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitload.llm.batches import map_texts

SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
NO_MERGE = 1 << 60
LONG_WORD = 400  # bytes; beyond it a heap finds the lowest rank
CACHED = 700_000  # chunks
ENDINGS = frozenset(".,;:!?")


class Chunks(dict):
    """Ids (little-endian uint32 bytes) of chunks between single spaces, filled on demand.

    A chunk that starts or ends with white space maps to None: its ids depend
    on what stands beside it.
    """

    def __init__(self, encode_word: Callable[[str], bytes]):
        super().__init__()
        self.encode_word, self.encode_signs = encode_word, lru_cache(50_000)(encode_word)

    def __missing__(self, chunk: str) -> bytes | None:
        if chunk[-1:] in ENDINGS and chunk[:-1].isalpha():
            return self[chunk[:-1]] + self.encode_signs(chunk[-1])
        if chunk.isalpha():
            ids = self.encode_word(" " + chunk)
        else:
            ids = self.encode_words(" " + chunk) if chunk and chunk == chunk.strip() else None
        if len(chunk) <= LONG_WORD:
            if len(self) >= CACHED:
                self.clear()
            self[chunk] = ids
        return ids

    def encode_words(self, text: str) -> bytes:
        return b"".join(self[word[1:]] if word[0] == " " and word[1:].isalpha() else self.encode_signs(word)
                        for word in SPLIT.findall(text))

    def encode(self, text: str) -> bytes:
        """Ids of a text. No word spans a single space between two other characters, so chunks are encoded apart."""
        first, *rest = text.split(" ")
        ids = list(map(self.__getitem__, rest))
        if None in ids or first != first.rstrip():
            return self.encode_words(text)
        return self.encode_words(first) + b"".join(ids)


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """A byte-level BPE vocabulary: text to ids and back."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        alphabet, vocab = byte_alphabet(), spec["model"]["vocab"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [vocab[a + b] for a, b in merges]
        self.byte_ids = [i for _, i in sorted((alphabet[c], vocab[c]) for c in alphabet)]
        self.tokens = {i: bytes(alphabet[c] for c in t) for t, i in vocab.items() if t not in added}
        self.tokens |= {i: t.encode() for t, i in added.items()}
        self.added = added
        self.added_pattern = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        self.chunks = Chunks(lambda word: array("I", self.merge(word.encode())).tobytes())

    def encode(self, text: str) -> bytes:
        """Ids as little-endian uint32 bytes; strings of added tokens become their ids."""
        if not any(t in text for t in self.added):
            return self.chunks.encode(text)
        return b"".join(
            array("I", [self.added[part]]).tobytes() if part in self.added else self.chunks.encode(part)
            for part in self.added_pattern.split(text) if part
        )

    def merge(self, word: bytes) -> list[int]:
        parts = [self.byte_ids[b] for b in word]
        if len(parts) > LONG_WORD:
            return self.merge_long(parts)
        rank = self.ranks.get
        ranks = [rank(pair, NO_MERGE) for pair in pairwise(parts)]
        while ranks and (lowest := min(ranks)) != NO_MERGE:
            i = ranks.index(lowest)
            parts[i] = self.merged[lowest]
            del parts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), NO_MERGE)
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), NO_MERGE)
        return parts

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same merges, in n log n steps for words of any length."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap = [(r, i) for i, pair in enumerate(pairwise(parts)) if (r := self.ranks.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            r, i = heapq.heappop(heap)
            j = after[i]
            if parts[i] is None or j >= len(parts) or self.ranks.get((parts[i], parts[j])) != r:
                continue
            parts[i], parts[j], after[i] = self.merged[r], None, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < len(parts):
                    new = self.ranks.get((parts[left], parts[after[left]]))
                    if new is not None:
                        heapq.heappush(heap, (new, left))
        return [p for p in parts if p is not None]

    def decode(self, ids: bytes) -> str:
        tokens = map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())
        return b"".join(tokens).decode("utf-8", errors="replace")


@lru_cache(maxsize=1)
def codec(spec: str) -> BytePairCodec:
    """One codec for each Python worker, kept between tasks."""
    return BytePairCodec(spec)


def read_text(spark, path: str) -> str:
    """A whole small text file, from any store that Spark reads."""
    return spark.read.text(path, wholetext=True).first()[0]


def encode_documents(docs: DataFrame, tokenizer_path: str, text: str = "text", keep=None) -> DataFrame:
    """``docs`` with ``token_ids`` (little-endian uint32), ``n_tokens`` and ``decoded``, the text decoded from the ids."""
    spec = docs.sparkSession.sparkContext.broadcast(read_text(docs.sparkSession, tokenizer_path))

    def start():
        coder = codec(spec.value)

        def work(texts: pa.Array):
            ids = [coder.encode(t or "") for t in texts.to_pylist()]
            return pa.array(ids, pa.binary()), [len(i) // 4 for i in ids], pa.array(map(coder.decode, ids), pa.string())

        return work

    return map_texts(docs, start, "token_ids binary, n_tokens long, decoded string", text, keep)


def digests(encoded: DataFrame, *more: str) -> DataFrame:
    """Length and SHA-256 of each document's ids and decoded text."""
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"), *more)
