"""Token ids of documents as Parquet files for training jobs.

Each file holds a run of documents in ascending ``doc_id`` order, one row per
document with its ids as a list column. Ids are dictionary-encoded (a
vocabulary fits one dictionary page), the numbers beside them delta-encoded;
row groups and pages are small, and their column indexes let a reader fetch
the tokens of some documents, or only the metadata, without reading the rest.

``part`` numbers the files in document order and ``part_start`` counts the ids
before a document in its file, so :func:`read_token_files` finds each
document's place in the whole stream from one total per file.

A null or empty text is a document of only the end id. Repeated rows are
written as often as they occur. An empty table gives files without rows.
"""

from __future__ import annotations

import json
import zlib
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orbitload.llm.batches import map_texts
from orbitload.llm.bpe import Chunks, byte_alphabet, read_text

FILE_FORMAT = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.dictionary.page.size": str(2 << 20),
    "parquet.enable.dictionary": "true",
    **{f"parquet.enable.dictionary#{c}": "false" for c in ("doc_id", "part_start", "n_tokens")},
}


def check_tokenizer(spec: str) -> None:
    """Refuse a tokenizer that does not cut and merge words as :func:`library_encoder` does."""
    settings = json.loads(spec)
    model, cut = settings["model"], settings.get("pre_tokenizer") or {}
    fits = {
        "normalizer": not settings.get("normalizer"),
        "pre_tokenizer": cut.get("type") == "ByteLevel" and not cut.get("add_prefix_space") and cut.get("use_regex", True),
        "model": model.get("type", "BPE") == "BPE" and not any(
            model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")),
    }
    other = [name for name, same in fits.items() if not same]
    if other:
        raise ValueError(f"not a plain byte-level BPE tokenizer: {', '.join(other)}")


@lru_cache(maxsize=1)
def library_encoder(spec: str) -> Callable[[str], bytes]:
    """The tokenizers library behind a table of the words it has encoded; one for each Python worker.

    For byte-level vocabularies. Texts that hold an added token are encoded as they are.
    """
    tokenizer = Tokenizer.from_str(spec)
    model, letters = tokenizer.model, {byte: letter for letter, byte in byte_alphabet().items()}
    added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def encode_word(word: str) -> bytes:
        found = model.tokenize(word.encode().decode("latin-1").translate(letters))
        return array("I", [t.id for t in found]).tobytes()

    def encode(text: str) -> bytes:
        if any(t in text for t in added):
            return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return chunks.encode(text)

    chunks = Chunks(encode_word)
    return encode


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every text, append ``end_id`` to each, and write the files in ``doc_id`` order."""
    tokenizer = read_text(docs.sparkSession, tokenizer_path)
    check_tokenizer(tokenizer)
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = array("I", [end_id]).tobytes()

    def start():
        coder, part, total = library_encoder(spec.value), TaskContext.get().partitionId(), 0

        def work(texts: pa.Array):
            nonlocal total
            ids = [coder(t or "") + end for t in texts.to_pylist()]
            sizes = np.array([len(i) // 4 for i in ids], np.int64)
            ends = np.cumsum(sizes)
            starts = total + ends - sizes
            total += int(sizes.sum())
            lists = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32),
                                             np.frombuffer(b"".join(ids), np.int32))
            return np.full(len(ids), part, np.int32), starts, sizes, lists

        return work

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_texts(ordered, start, "part int, part_start long, n_tokens long, tokens array<int>", keep=["doc_id"]) \
        .write.options(**FILE_FORMAT).parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the files with ``start``, the number of ids in all documents before each."""
    files = spark.read.parquet(folder)
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
    # One row per file, whatever the number of documents.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("part_begin"))
    return files.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("part_begin") + F.col("part_start")).alias("start"), "n_tokens", "tokens")


def checksums(documents: DataFrame) -> DataFrame:
    """CRC-32 of each document's ids as little-endian unsigned 32-bit integers."""

    def start():
        def work(lists: pa.Array):
            values, at = lists.values.to_numpy(), lists.offsets.to_numpy()
            return [[zlib.crc32(values[a:b]) for a, b in zip(at, at[1:])]]

        return work

    return map_texts(documents, start, "ids_crc32 long", text="tokens", keep=["doc_id", "start", "n_tokens"])
