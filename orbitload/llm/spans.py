"""Finding text spans with DataFrame functions only.

Positions are code points from the start of the text, end exclusive. Spark
returns the matches of a pattern and, by splitting, the text between them, but
not their places; adding up the lengths gives those.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256
SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def walk(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """``at, out`` after all items: each step moves ``at`` on from ``start`` and adds an array of type ``kind`` to ``out``.

    An array is copied whole when it grows, so results are gathered block by block.
    """
    none = F.array().cast(kind)

    def one(state: Column, item: Column) -> Column:
        at, new = step(state["at"], item)
        return F.struct(at.alias("at"), F.when(F.size(new) > 0, F.concat(state["out"], new)).otherwise(state["out"]).alias("out"))

    def some(state: Column, block: Column) -> Column:
        return let(F.aggregate(block, F.struct(state["at"].alias("at"), none.alias("out")), one),
                   lambda x: F.struct(x["at"].alias("at"), F.concat(state["out"], F.array(x["out"])).alias("out")))

    blocks = let(items, lambda all_items: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(all_items), F.lit(1)), F.lit(BLOCK)), lambda i: F.slice(all_items, i, F.lit(BLOCK))))
    return F.aggregate(blocks, F.struct(start.alias("at"), F.array().cast(f"array<{kind}>").alias("out")), some,
                       lambda s: F.struct(s["at"].alias("at"), F.flatten(s["out"]).alias("out")))


def spans(text: Column, pattern: str, rank: int, kind: str, accept: Callable[[Column], Column] | None = None,
          value: bool = False) -> Column:
    """Spans of the leftmost matches of ``pattern`` that ``accept`` takes, in order; none for a null text.

    ``rank`` orders spans that start at the same place. With ``value`` each has its text, too.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"))
    span_type = SPAN.replace("kind:string", "kind:string,value:string") if value else SPAN
    none = F.array().cast(span_type)

    def step(at: Column, part: Column) -> tuple[Column, Column]:
        start = at + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        *([part["match"].alias("value")] if value else []))
        taken = part["match"].isNotNull() if accept is None else F.coalesce(accept(part["match"]), F.lit(False))
        return end, F.when(taken, F.array(span)).otherwise(none)

    # Most texts have no match; they are neither split nor walked.
    return F.when(text.rlike(pattern), walk(parts, F.lit(0), step, span_type)["out"]).otherwise(none)


def in_order(*groups: Column) -> Column:
    """All spans by start, then rank."""
    return F.array_sort(F.concat(*groups))


def listed(found: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")


def redacted(text: Column, found: Column, mark: Callable[[Column], Column]) -> Column:
    """``text`` with every span replaced by its mark; a span that begins inside another is part of that one."""

    def step(at: Column, span: Column) -> tuple[Column, Column]:
        new = F.array(F.substring(text, at + 1, span["start"] - at), mark(span["kind"]))
        return F.greatest(at, span["end"]), F.when(span["start"] >= at, new).otherwise(F.array().cast("array<string>"))

    return F.when(F.size(found) == 0, text).otherwise(let(
        walk(found, F.lit(0), step, "array<string>"),
        lambda s: F.concat(F.array_join(s["out"], ""), F.substring(text, s["at"] + 1, F.length(text)))))
