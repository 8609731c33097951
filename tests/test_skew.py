"""A key holding a third of all rows, with AQE's skewed-join splitting forced on."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orbitload.operators import audit, incremental
from orbitload.schemas import STG_NEO_DAILY

D = dt.date(2024, 1, 1)
T0 = dt.datetime(2024, 1, 1)


@pytest.fixture()
def skew_conf(spark):
    keys = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def records(spark, n=30000):
    # Every third record carries the hot key "hot"; answers land one per 100 rows.
    return spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("id"),
        F.lit(D).alias("date"),
        (F.col("id") / 100).cast("bigint").alias("response_id"),
        (F.lit(T0) + F.make_dt_interval(secs=(F.col("id") / 100).cast("int"))).cast("timestamp_ntz").alias("landed_at"),
    )


def test_first_answer_and_anti_join_with_a_hot_key(spark, skew_conf):
    frame = records(spark)
    kept = Counter((r.id, r.response_id) for r in incremental.first_landed_wins(frame, ["id", "date"]).collect())
    # The hot key keeps only the rows of answer 0 (ids 0, 3, ..., 99: 34 rows).
    assert kept[("hot", 0)] == 34 and sum(v for (i, _), v in kept.items() if i == "hot") == 34
    assert sum(kept.values()) == 34 + 20000
    staged = frame.where(F.col("id") == "hot").limit(1).select("id", "date")
    left = incremental.anti_join(frame, staged.unionByName(staged), ["id", "date"]).count()
    assert left == 20000


def test_compaction_with_a_hot_key(spark, skew_conf):
    base = records(spark, 9000)
    rows = base.select(
        "id", "date", F.col("response_id").cast("string").alias("name"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in STG_NEO_DAILY.fields[3:10]],
        F.format_string("run-%05d", "response_id").alias("run_id"), F.lit("L").alias("run_name"),
        F.col("landed_at").alias("run_created_d"),
    )
    compacted = {r.id: r for r in audit.compact_stg_daily(rows).collect()}
    assert len(compacted) == 6001 and compacted["hot"].run_id == "run-00000"
    dup = {r.id: r for r in audit.duplicate_staged_keys(rows).collect()}
    assert list(dup) == ["hot"] and dup["hot"].n_rows == 3000 and dup["hot"].identical is False
