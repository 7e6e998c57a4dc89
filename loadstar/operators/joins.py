"""Joins with a dimension table whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side this small (rows) is broadcast; anything larger takes a shuffle join.
BROADCAST_ROW_LIMIT = 100_000


def small_side(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``small`` marked for broadcast when it holds at most ``limit`` rows
    (checked by reading at most ``limit + 1`` of them), else unchanged.
    Decide once and reuse it when the same side joins many batches."""
    return F.broadcast(small) if small.limit(limit + 1).count() <= limit else small


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left", limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it is
    proven to hold at most ``limit`` rows.

    The check reads at most ``limit + 1`` rows of ``small``; beyond the limit
    the join falls back to a shuffle join that Catalyst and AQE plan.
    """
    return big.join(small_side(small, limit), on, how)
