"""pegwatch: peg monitoring for fixed-value tokens on Apache Spark.

Oracle readings are resolved against a feed registry, scaled, validated and
appended to a tick store. Every tick is graded by its distance from the peg,
scored against the trailing 24 hours of its own token, and summarised into
report tables. Everything is expressed with DataFrame operations so Catalyst
plans it and the work spreads over the cluster.
"""

from pegwatch.schemas import (
    FEEDS_SCHEMA,
    RAW_ROUNDS_SCHEMA,
    ROUNDS_SCHEMA,
    SNAPSHOTS_SCHEMA,
    TICKS_SCHEMA,
    WATCHLIST_SCHEMA,
)

__all__ = [
    "FEEDS_SCHEMA",
    "RAW_ROUNDS_SCHEMA",
    "ROUNDS_SCHEMA",
    "SNAPSHOTS_SCHEMA",
    "TICKS_SCHEMA",
    "WATCHLIST_SCHEMA",
]
