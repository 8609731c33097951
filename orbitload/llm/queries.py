"""Jobs over a folder of tables: each reads whole tables and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orbitload.llm import (bpe, decontaminate, html_extract, line_quality, ngram_lm, packing, pii, secrets,
                           simhash, token_files, toxicity)
from orbitload.llm.batches import new_folder

END_ID = 2
SEPARATOR_ID = 0
SEQUENCE_TOKENS = 2048


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def byte_tokenizer() -> str:
    """The vocabulary file of the byte-level tokenizer, in the folder that TOKENIZER_DIR names."""
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/byte_bpe_50k.json"


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word shingles differ in two bits or fewer."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, distance=2)


def token_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Token files written in document order and read back: place, length and checksum of each document's ids."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), path, byte_tokenizer(), END_ID)
    return token_files.checksums(token_files.read_token_files(spark, path))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document, by form and by randomness."""
    return secrets.summary(secrets.find_secrets(table(spark, folder, "documents").select("doc_id", "text")))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document and the text decoded from them, as digests."""
    return bpe.digests(bpe.encode_documents(table(spark, folder, "documents"), byte_tokenizer(), keep=["doc_id"]))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document."""
    return pii.summary(pii.find_personal_data(table(spark, folder, "documents").select("doc_id", "text")))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a model of six sevenths of them."""
    return ngram_lm.score_documents(table(spark, folder, "documents"), "crc32(CAST(doc_id AS STRING)) % 7 != 2")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Features of each document's lines and words, and whether it is kept."""
    return line_quality.judge(table(spark, folder, "documents")).drop("removed", "content")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    return html_extract.extract(table(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from the labels of two thirds of them."""
    return toxicity.score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"),
                                    "crc32(CAST(doc_id AS STRING)) % 3 != 1")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in each document."""
    return decontaminate.summary(decontaminate.find_benchmark_text(
        table(spark, folder, "documents"), table(spark, folder, "benchmark"), keep=["doc_id"]))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    pieces = packing.cut_documents(table(spark, folder, "documents"), byte_tokenizer(), SEPARATOR_ID, SEQUENCE_TOKENS)
    return packing.pack(pieces, packing.Capacity(SEQUENCE_TOKENS))
