"""Joining task rows to small per-key tables.

Task rows are large and skewed (one project or owner may hold a third of
them); the other side of these joins (projects of a day, per-owner figures)
is small but not bounded by construction.  `small_side` measures it (a
count capped at `max_rows + 1`, so the check itself stays cheap) and hints a
broadcast only when it is within the bound; beyond it the join is left to a
shuffle, where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast to every executor.
MAX_BROADCAST_ROWS = 2_000_000


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, bound: DataFrame | None = None) -> DataFrame:
    """`df` with a broadcast hint if it has at most `max_rows` rows.

    `bound`, when given, is a cheaper DataFrame known to have at least as many
    rows as `df` (say, the distinct keys `df` has one row per); counting it
    proves the limit without computing `df` an extra time.
    """
    probe = df if bound is None else bound
    if probe.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
