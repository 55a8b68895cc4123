"""Size-checked broadcast of small relations.

A relation is broadcast only after counting it: registries and watchlists are
small by nature, but nothing forces them to be, so a relation above the bound
falls back to an ordinary shuffle join chosen by the planner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows of a relation that may be shipped to every executor.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df``."""
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
