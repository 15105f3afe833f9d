"""Broadcast only what is proven small.

The survey metadata (waves, headers, aliases) grows with the number of surveys,
not with the number of submissions, but it still grows.  A side is broadcast
only when a count of the table it derives from proves it is below a bound;
beyond the bound the join stays a shuffle join and adaptive execution handles
skew (one wave can hold a large share of all submissions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side of a few numbers and short labels a row may have.
MAX_BROADCAST_ROWS = 200_000
# Bytes, written out as JSON, that a broadcast side with lists in its rows may have.
MAX_BROADCAST_BYTES = 32 << 20


def broadcast_bounded(df: DataFrame, row_bound: int, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when ``row_bound`` (a proven upper bound on ``df``'s rows) is small enough."""
    return F.broadcast(df) if row_bound <= max_rows else df


def broadcast_measured(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast when ``df``, whose rows may be of any length, measures at most ``max_bytes``."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
