"""Joins against lookup tables with an explicit broadcast size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup side is broadcast only when it is at most this many rows and bytes.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def fits_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                   max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Measure the lookup side: row count and serialized size must both be small.

    Counting stops after ``max_rows + 1`` rows, so a large side is rejected
    without a full scan; only a side within the row limit has its size
    measured, by the rows' JSON length (an over-estimate of the in-memory size).
    """
    if dim.limit(max_rows + 1).count() > max_rows:
        return False
    size = dim.agg(F.sum(F.length(F.to_json(F.struct(*dim.columns))))).first()[0]
    return (size or 0) <= max_bytes


def lookup_join(fact: DataFrame, dim: DataFrame, on, how: str = "left",
                broadcast_ok: bool | None = None) -> DataFrame:
    """Join a fact table to a lookup table.

    The lookup side is broadcast when its measured size allows; otherwise the
    join is a shuffle join, where adaptive execution splits skewed fact keys.
    """
    if broadcast_ok is None:
        broadcast_ok = fits_broadcast(dim)
    return fact.join(F.broadcast(dim) if broadcast_ok else dim, on=on, how=how)
