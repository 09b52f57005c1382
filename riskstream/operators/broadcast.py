"""Broadcast only what is proven small.

A broadcast side is copied to every executor, so it must stay small however
large the data grows.  ``broadcast_if_small`` counts the rows of a candidate side
and their bytes (rows may hold long texts or arrays that grow) and adds the hint only
under both limits; above them the plan stays a shuffle join that AQE may still
convert at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this many rows, and bytes when spelled as JSON, are broadcast.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
DEFAULT_MAX_BROADCAST_BYTES = 256 << 20


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows of ``max_bytes`` in all, else ``df`` unchanged."""
    if df.isStreaming:
        return df
    spelled = F.octet_length(F.to_json(F.struct(*(F.col(f"`{x}`") for x in df.columns))))
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(spelled.cast("long"))).first()
    return F.broadcast(df) if rows <= max_rows and (size or 0) <= max_bytes else df
