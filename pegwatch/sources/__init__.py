"""Sources and sinks: landed readings, the tick store and CSV snapshots."""

from pegwatch.sources.readers import (
    read_feeds,
    read_raw_rounds,
    read_rounds,
    read_snapshots,
    read_table,
    read_ticks,
    read_watchlist,
    table_path,
)

__all__ = [
    "read_feeds",
    "read_raw_rounds",
    "read_rounds",
    "read_snapshots",
    "read_table",
    "read_ticks",
    "read_watchlist",
    "table_path",
]
