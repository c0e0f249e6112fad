"""Joins against a side that is usually small, with its size checked first."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 200_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``big.join(small)``, broadcasting ``small`` only when it has at most ``max_rows`` rows.

    The small side is persisted and counted, so it is computed once for both
    the check and the join.  A side above the bound is joined by an ordinary
    shuffle join, which adaptive execution re-plans with the real sizes.
    """
    small = small.persist(StorageLevel.MEMORY_AND_DISK)
    side = F.broadcast(small) if small.count() <= max_rows else small
    return big.join(side, on, how)
