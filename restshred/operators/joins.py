"""Joins against lookup tables whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a lookup side that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 200_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` with a lookup table, broadcasting it only when it is proven small.

    The lookup side is counted first; above ``limit`` rows the join is left to the
    planner (sort-merge with AQE skew handling) instead of being broadcast.
    """
    if small.count() <= limit:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
