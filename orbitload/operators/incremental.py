"""Key-based operators that make loads idempotent.

Staged rows are never updated: a batch only adds rows whose key is not yet
staged. Keys compare as exact text, and by default a NULL key equals a NULL
key (``<=>``), so a NULL-id record is not re-inserted on every replay.

Scale notes. Anti-joins and the "first answer wins" choice are equi-joins and
grouped aggregates on the record key. Spark shuffles both sides by key; a hot
key is reduced map-side by the partial aggregate, and AQE splits a skewed join
partition. No side is broadcast: the staged key set grows with history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitload.functions.time import ntz
from orbitload.schemas import LINEAGE_COLUMNS


def _keys(frame: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    return frame.select(*[F.col(k).alias(prefix + k) for k in keys])


def _key_condition(left: DataFrame, right: DataFrame, keys: Sequence[str], prefix: str, null_safe: bool):
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[prefix + k]) if null_safe else left[k] == right[prefix + k]
        cond = term if cond is None else cond & term
    return cond


def anti_join(batch: DataFrame, staged: DataFrame, keys: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Rows of ``batch`` whose ``keys`` occur in no row of ``staged``.

    Only the keys are compared; repeats within ``batch`` are all kept. Only the
    staged keys are read, so the scan of ``staged`` is pruned to those columns.
    No ``distinct`` is added on the staged side: it cannot change the result
    and the join's own shuffle already groups equal keys.
    """
    prefix = "_staged_"
    right = _keys(staged, keys, prefix)
    return batch.join(right, _key_condition(batch, right, keys, prefix, null_safe), "left_anti")


def anti_join_composite(records: DataFrame, staged: DataFrame, null_safe: bool = True) -> DataFrame:
    """Feed records whose ``(id, date)`` is not yet in daily staging."""
    return anti_join(records, staged, ["id", "date"], null_safe)


def anti_join_single(records: DataFrame, staged: DataFrame, null_safe: bool = True) -> DataFrame:
    """Catalogue records whose ``id`` is not yet in catalogue staging."""
    return anti_join(records, staged, ["id"], null_safe)


def staged_indicator(batch: DataFrame, staged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each ``batch`` row once, with ``staged`` = 'both' or 'left_only'.

    The outer-join-with-indicator form of the anti-join. The staged side is
    reduced to distinct keys first (a partial aggregate per partition), so a
    key staged many times still yields one match and no row is multiplied.
    """
    prefix = "_staged_"
    right = _keys(staged, keys, prefix).distinct().withColumn("_matched", F.lit(True))
    joined = batch.join(right, _key_condition(batch, right, keys, prefix, True), "left")
    return joined.select(
        *batch.columns,
        F.when(F.col("_matched"), F.lit("both")).otherwise(F.lit("left_only")).alias("staged"),
    )


def first_landed_wins(records: DataFrame, keys: Sequence[str], order: Sequence[str] = ("landed_at", "response_id")) -> DataFrame:
    """Keep, for each key, only the records of the answer that landed first.

    "First" is the smallest ``(landed_at, response_id)`` among answers holding
    the key; all repeats of the key inside that answer are kept. Computed as a
    grouped ``min`` (partially aggregated before the shuffle, so a hot key costs
    one row per partition) joined back on the key.
    """
    firsts = records.groupBy(*[F.col(k).alias("_first_" + k) for k in keys]).agg(
        F.min(F.struct(*order)).alias("_first")
    )
    cond = _key_condition(records, firsts, keys, "_first_", True)
    cond = cond & (F.struct(*[records[c] for c in order]) == F.col("_first"))
    return records.join(firsts, cond, "left_semi")


def first_page_wins(records: DataFrame, key: str = "id") -> DataFrame:
    """Catalogue rule: keep each id's rows from its lowest page only; among
    answers for that page, only the answer that landed first."""
    firsts = records.groupBy(F.col(key).alias("_first_" + key)).agg(
        F.min(F.struct("page", "landed_at", "response_id")).alias("_first")
    )
    cond = records[key].eqNullSafe(firsts["_first_" + key]) & (
        F.struct(records["page"], records["landed_at"], records["response_id"]) == F.col("_first")
    )
    return records.join(firsts, cond, "left_semi")


def stamp_lineage(batch: DataFrame, run_id: str, run_name: str, run_created) -> DataFrame:
    """Add the run's lineage constants as the last three columns."""
    business = [c for c in batch.columns if c not in LINEAGE_COLUMNS]
    return batch.select(
        *business,
        F.lit(run_id).cast("string").alias("run_id"),
        F.lit(run_name).cast("string").alias("run_name"),
        ntz(run_created).alias("run_created_d"),
    )


__all__ = [
    "anti_join",
    "anti_join_composite",
    "anti_join_single",
    "first_landed_wins",
    "first_page_wins",
    "staged_indicator",
    "stamp_lineage",
]
