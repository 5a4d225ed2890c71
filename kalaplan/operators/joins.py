"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size (bytes) of a side shipped to every executor as a
# broadcast hash table when hinted explicitly.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of ``df``'s optimized plan (no job is run)."""
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        return int(str(stats.sizeInBytes()))
    except Exception:
        return None


def checked_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Hint ``df`` for broadcast only when the optimizer's size estimate is small.

    The estimate is file sizes scaled by projections and filters; no job is run.
    Otherwise the frame is returned unhinted: the planner picks a shuffled join, and
    adaptive execution can still switch to a broadcast once the real size is known.
    """
    size = estimated_bytes(df)
    if size is not None and size <= max_bytes:
        return F.broadcast(df)
    return df
