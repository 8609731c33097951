"""Request windows as columns: tiling a day range into fixed-length windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tile_windows(start: Column, end: Column, days: int = 7) -> Column:
    """Array of ``struct(window_start, window_end)`` tiling ``[start, end]``.

    Windows are ``days`` long, aligned to ``start``; the last is clipped at
    ``end``. An empty array when ``start`` is after ``end`` (``sequence``
    would otherwise fail or count backwards).
    """
    starts = F.sequence(start, end, F.expr(f"INTERVAL {int(days)} DAYS"))
    tiles = F.transform(
        starts,
        lambda s: F.struct(
            s.alias("window_start"),
            F.least(F.date_add(s, int(days) - 1), end).alias("window_end"),
        ),
    )
    return F.when(start <= end, tiles).otherwise(
        F.array().cast("array<struct<window_start:date,window_end:date>>")
    )


def day_windows(start: Column, end: Column) -> Column:
    """One-day windows from ``start`` to ``end``; empty when ``start > end``."""
    return tile_windows(start, end, 1)
