"""Which fields the services' answers hold, of what type, and since when.

Loads read fixed field paths. A field that is renamed, dropped or retyped by a
service shows here as a path that ends, and another that begins, at some
landing time.
"""

from __future__ import annotations

import json
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitload.operators.parse import browse_documents, feed_day_arrays, feed_documents

JSON_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def count_fields(text: str | None) -> list[tuple[str, str, int]]:
    """Path, type and number of the values inside the objects of a JSON array."""
    counts: Counter = Counter()
    inside = [("", item) for item in json.loads(text or "[]") if isinstance(item, dict)]
    while inside:
        path, value = inside.pop()
        if isinstance(value, dict):
            found = [(f"{path}.{name}" if path else name, v) for name, v in value.items()]
        else:
            found = [(f"{path}[]", v) for v in value]
        counts.update((p, JSON_TYPES[type(v)]) for p, v in found)
        inside += [(p, v) for p, v in found if isinstance(v, (dict, list))]
    return [(path, kind, n) for (path, kind), n in counts.items()]


def fields_of(objects: pd.Series) -> pd.Series:
    return objects.map(count_fields)


def landed_field_drift(feed_responses: DataFrame, browse_responses: DataFrame) -> DataFrame:
    """Every field path and JSON type in the objects of usable answers of each service.

    A path joins field names by ``.``; ``[]`` after a name stands for an
    element of that array. ``n_values`` counts values, ``n_responses`` the
    answers that hold one; the landing times are those of the first and the
    last such answer. Copies of an answer count once. Each answer's fields are
    counted where it is parsed, so only counts are shuffled.
    """
    count = F.pandas_udf(fields_of, "array<struct<path:string,type:string,n:bigint>>")
    feed = feed_day_arrays(feed_documents(feed_responses)).select(F.lit("feed").alias("service"), "response_id", "landed_at", "day", "objects")
    browse = browse_documents(browse_responses).where(F.col("response_reason").isNull()).select(
        F.lit("browse").alias("service"), "response_id", "landed_at", F.lit(None).cast("string").alias("day"), "objects")
    counted = feed.unionByName(browse).select(
        "service", "response_id", "landed_at", "day", F.inline(count(F.to_json("objects")))).distinct()
    answers = counted.groupBy("service", "path", "type", "response_id").agg(F.sum("n").alias("n"), F.min("landed_at").alias("landed_at"))
    return answers.groupBy("service", "path", "type").agg(
        F.sum("n").alias("n_values"), F.count("*").alias("n_responses"),
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"))
