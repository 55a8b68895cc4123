"""Declared schemas of every relation the library reads or writes.

Sources are always read with these schemas, never with inferred ones, so a
file that happens to look different cannot change a column type.
"""

from pyspark.sql import types as T

# Feed registry: one oracle contract per token symbol.
FEEDS_SCHEMA = T.StructType(
    [
        T.StructField("token_symbol", T.StringType()),
        T.StructField("feed_address", T.StringType()),
    ]
)

# Symbols the fetcher is asked to price.
WATCHLIST_SCHEMA = T.StructType([T.StructField("token_symbol", T.StringType())])

# Decoded oracle readings, one per poll of a feed.
ROUNDS_SCHEMA = T.StructType(
    [
        T.StructField("feed_address", T.StringType()),
        T.StructField("polled_at", T.TimestampNTZType()),
        T.StructField("answer", T.DecimalType(38, 0)),
        T.StructField("decimals", T.IntegerType()),
        T.StructField("round_id", T.DecimalType(25, 0)),
        T.StructField("updated_at", T.LongType()),
    ]
)

# Raw oracle responses before decoding.
RAW_ROUNDS_SCHEMA = T.StructType(
    [
        T.StructField("feed_address", T.StringType()),
        T.StructField("polled_at", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
        T.StructField("decimals", T.IntegerType()),
    ]
)

# Decoded round columns produced from a raw payload.
DECODED_ROUNDS_SCHEMA = T.StructType(
    [
        T.StructField("feed_address", T.StringType()),
        T.StructField("polled_at", T.TimestampNTZType()),
        T.StructField("decimals", T.IntegerType()),
        T.StructField("round_id", T.DecimalType(25, 0)),
        T.StructField("answer", T.DecimalType(38, 0)),
        T.StructField("started_at", T.LongType()),
        T.StructField("updated_at", T.LongType()),
        T.StructField("answered_in_round", T.DecimalType(25, 0)),
    ]
)

# The price history: append-only, no key, no constraint.
TICKS_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.LongType()),
        T.StructField("token", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("deviation_from_1", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

TICK_COLUMNS = [f.name for f in TICKS_SCHEMA.fields]

# One fetcher poll as landed (also the CSV layout of a snapshot).
SNAPSHOTS_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.LongType()),
        T.StructField("token_symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("deviation_from_peg", T.DoubleType()),
    ]
)

SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOTS_SCHEMA.fields]

# Per-tick health grading.
HEALTH_COLUMNS = [
    "timestamp",
    "token",
    "price",
    "deviation_from_peg",
    "abs_deviation_from_peg",
    "deviation_from_peg_pct",
    "peg_status",
    "loaded_at",
]

# Population z-score model (rows with a frame of at least two ticks).
ZSCORE_POPULATION_COLUMNS = [
    "token",
    "timestamp",
    "price",
    "deviation_from_peg",
    "rolling_mean_24h",
    "rolling_stddev_24h",
    "observations_24h",
    "zscore",
    "zscore_status",
]

# Sample z-score model written by the loaders (every tick kept).
ZSCORE_SAMPLE_COLUMNS = [
    "timestamp",
    "token",
    "price",
    "deviation_from_peg",
    "rolling_mean_24h",
    "rolling_stddev_24h",
    "zscore",
    "zscore_status",
]

ZSCORE_POPULATION_SCHEMA = T.StructType(
    [
        T.StructField("token", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("deviation_from_peg", T.DoubleType()),
        T.StructField("rolling_mean_24h", T.DoubleType()),
        T.StructField("rolling_stddev_24h", T.DoubleType()),
        T.StructField("observations_24h", T.LongType()),
        T.StructField("zscore", T.DoubleType()),
        T.StructField("zscore_status", T.StringType()),
    ]
)

ZSCORE_SAMPLE_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.LongType()),
        T.StructField("token", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("deviation_from_peg", T.DoubleType()),
        T.StructField("rolling_mean_24h", T.DoubleType()),
        T.StructField("rolling_stddev_24h", T.DoubleType()),
        T.StructField("zscore", T.DoubleType()),
        T.StructField("zscore_status", T.StringType()),
    ]
)
