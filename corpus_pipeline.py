"""From raw documents to token ids: filter, remove copies and benchmark text, blank out secrets, encode.

Each stage takes ``(spark, docs, folder)`` and gives the next one its documents,
with the columns they came with; the last gives token ids. :func:`run` writes
every stage's result to the shared checkpoint folder, so a lost executor costs
at most the stage at work. Null texts fail the quality rules; an empty table
passes through as an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitload.llm import bpe, decontaminate, line_quality, secrets, simhash
from orbitload.llm.batches import stored
from orbitload.llm.queries import byte_tokenizer, table


def resized(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if there, as long as the text is now."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops rejected documents, and boilerplate lines from the others."""
    return resized(line_quality.good_documents(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.one_of_each(docs, shingle=3, distance=2)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold benchmark text."""
    return decontaminate.without_benchmark_text(docs, table(spark, folder, "benchmark"))


def secret_redaction(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets by marks of their kind."""
    return resized(secrets.without_secrets(docs))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with digests of them and of the text they decode to."""
    return bpe.digests(bpe.encode_documents(docs, byte_tokenizer(), keep=["doc_id"]), "token_ids")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret redaction", secret_redaction),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
