"""An n-gram language model as a weighted backoff automaton, learned from and applied to whole corpora.

Tokens are words in lower case and one end token for each text. States of the
automaton are words, as the last one read. Arcs lead from a state along all
word pairs seen; for any other word the failure arc is taken: its weight, then
the probability of the word by itself. A text is read from left to right: each
token moves the state on and adds the weight of its arc. As that state is the
token itself, the moves of all texts of a block are looked up at once.

Words by themselves have one added to each count. A pair's probability is its
count, with as much added as ``PRIOR`` tokens drawn from single words would
give, so that the words after each state sum up to one.

The automaton of a large corpus fits nowhere, but a block of documents can
reach only the states and arcs that occur in it. So documents are dealt into
blocks of like size. Each block asks for the counts of its words and pairs,
packed by ranges of their hashes; counts of a range are summed up over all
blocks and go back to those that asked; then each block builds its part of the
automaton and reads its documents. No word or pair is left out, and a frequent
one costs a number for each block, not for each occurrence.

Words and pairs are told apart by 64-bit hashes. A null or empty text is one
end token. Without texts to learn from everything is unseen, with probability
one. Repeated rows are scored alike; they count as often as they occur.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orbitload.llm.batches import raw

END = b"\n"  # no word, as words hold no white space
PRIOR = 1000
BLOCK = 16 << 20  # bytes of text
COUNTED_WORDS = 2_000_000  # a task hands its counts on when it has met so many different words
ODD = np.uint64(11400714819323198485)  # makes a pair's hash depend on the order of its words
ASKED = "block long, span long, n long, keys binary, counts binary"
TOLD = "block long, span long, n long, counts binary"


def tokens(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (a hash) and ``n`` of all tokens, over all rows of the single column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            words = np.fromiter(map(xxh64_intdigest, found), np.uint64, len(found)).view(np.int64)
            counts = pa.array(found.values(), pa.int64())
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(words), counts], ["word", "n"])

        for batch in batches:
            for text in raw(batch.column(0)):
                found.update(tokens(text))
            if len(found) > COUNTED_WORDS:
                yield flush()
        yield flush()

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes, those of like weight side by side."""
    return pa.compress(np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T), codec="zstd", asbytes=True)


def unpack(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<u8").ravel()


class Numbers(dict):
    """Numbers words in the order they are met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Grams:
    """Words and word pairs of a block of texts, each with a number of its own: words first, then pairs.

    ``keys`` are their hashes in ascending order, ``order`` their numbers in that order.
    """

    def __init__(self, texts: list[bytes]):
        numbers = Numbers({END: 0})
        read = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in map(tokens, texts)]
        self.lengths, self.text = np.array(list(map(len, read))), np.concatenate(read)
        self.words = len(numbers)
        # The state before each token; before the first word of a text it is the end token, which ends the text before.
        states = np.concatenate([[0], self.text[:-1]])
        pairs, self.steps = np.unique(states * self.words + self.text, return_inverse=True)
        self.before, self.word = np.divmod(pairs, self.words)
        hashes = np.fromiter(map(xxh64_intdigest, numbers), np.uint64, len(numbers))
        keys = np.concatenate([hashes, hashes[self.before] * ODD + hashes[self.word]])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """How often each occurs in the chosen texts, in the order of ``keys``."""
        counted = np.repeat(chosen, self.lengths)
        return np.concatenate([np.bincount(self.text[counted], minlength=self.words),
                               np.bincount(self.steps[counted], minlength=len(self.word))])[self.order]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum over each text of the values of its tokens."""
        return np.add.reduceat(values, np.cumsum(self.lengths) - self.lengths)


class Automaton:
    """The states and arcs that a block of texts can reach, with log10 weights."""

    def __init__(self, grams: Grams, counts: np.ndarray, total: int, distinct: int):
        times = np.empty(len(counts), np.int64)
        times[grams.order] = counts
        words, pairs = np.split(times, [grams.words])
        alone = (words + 1) / (total + distinct + 1)
        self.known, self.alone, self.failure = words > 0, np.log10(alone), np.log10(PRIOR / (words + PRIOR))
        arcs = np.log10((pairs + PRIOR * alone[grams.word]) / (words[grams.before] + PRIOR))
        self.moves = np.where(pairs > 0, arcs, self.failure[grams.before] + self.alone[grams.word])

    def read(self, grams: Grams) -> np.ndarray:
        """Log probability of each text: its tokens move the state on, and the weights of the moves add up."""
        return grams.sums(self.moves[grams.steps])


def score_documents(docs: DataFrame, learn: str) -> DataFrame:
    """Scores of every document by a model of those for which the SQL condition ``learn`` holds.

    ``base_score`` is that of single words.
    """
    total, distinct = word_counts(docs.where(learn).select("text")).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK + 1
    bits = (blocks - 1).bit_length()  # of a hash; they name its range
    dealt = docs.select("doc_id", "text", F.expr(f"coalesce({learn}, false)").alias("learned"),
                        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block")).repartition(blocks, "block")

    def ask(block: pa.Table) -> pa.Table:
        grams = Grams(raw(block.column("text").combine_chunks()))
        counts = grams.counts(block.column("learned").to_numpy())
        cuts = [*(np.searchsorted(grams.keys, np.uint64(i << 64 - bits)) for i in range(1 << bits)), len(grams.keys)] if bits else [0, len(grams.keys)]
        rows = [(span, b - a, pack(np.diff(grams.keys[a:b], prepend=np.uint64(0))), pack(counts[a:b]))
                for span, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        span, n, keys, counts = zip(*rows)
        return pa.table({"block": [block.column("block")[0].as_py()] * len(rows), "span": span, "n": n, "keys": keys, "counts": counts})

    def add_up(span: pa.Table) -> pa.Table:
        sizes = span.column("n").to_pylist()
        keys = np.concatenate([np.cumsum(unpack(k, n), dtype=np.uint64) for k, n in zip(span.column("keys").to_pylist(), sizes)])
        counts = np.concatenate([unpack(c, n) for c, n in zip(span.column("counts").to_pylist(), sizes)])
        _, which = np.unique(keys, return_inverse=True)
        sums = np.bincount(which, counts).astype(np.int64)[which]
        return span.select(["block", "span", "n"]).append_column("counts", [[pack(part) for part in np.split(sums, np.cumsum(sizes)[:-1])]])

    def score(block: pa.Table, told: pa.Table) -> pa.Table:
        grams, told = Grams(raw(block.column("text").combine_chunks())), told.sort_by("span")
        counts = np.concatenate([unpack(c, n) for c, n in zip(told.column("counts").to_pylist(), told.column("n").to_pylist())])
        automaton = Automaton(grams, counts.astype(np.int64), total, distinct)
        return pa.table({
            "doc_id": block.column("doc_id"), "held_out": pc.invert(block.column("learned")), "n_tokens": grams.lengths,
            "n_known": grams.sums(automaton.known[grams.text].astype(np.int64)), "train_tokens": np.full(len(block), total),
            "base_score": grams.sums(automaton.alone[grams.text]), "score": automaton.read(grams)})

    told = dealt.groupBy("block").applyInArrow(ask, ASKED).groupBy("span").applyInArrow(add_up, TOLD)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
