"""Scans of landed data and of the tick store, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pegwatch.schemas import (
    FEEDS_SCHEMA,
    RAW_ROUNDS_SCHEMA,
    ROUNDS_SCHEMA,
    SNAPSHOTS_SCHEMA,
    TICK_COLUMNS,
    TICKS_SCHEMA,
    WATCHLIST_SCHEMA,
)


def table_path(base_dir: str, name: str) -> str:
    """Location of a landed table kept as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read any supported format with the given schema; nothing is inferred."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path).select(*[f.name for f in schema.fields])


def read_rounds(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed oracle readings for any number of feeds, every row as landed."""
    return read_table(spark, path, ROUNDS_SCHEMA, fmt)


def read_raw_rounds(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw oracle responses, before decoding."""
    return read_table(spark, path, RAW_ROUNDS_SCHEMA, fmt)


def read_feeds(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The feed registry: token symbol to oracle contract address."""
    return read_table(spark, path, FEEDS_SCHEMA, fmt)


def read_watchlist(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Symbols the fetcher is asked to price."""
    return read_table(spark, path, WATCHLIST_SCHEMA, fmt)


def read_snapshots(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed fetcher output in the snapshot layout."""
    return read_table(spark, path, SNAPSHOTS_SCHEMA, fmt)


def read_ticks(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A tick table in the fixed five-column layout.

    Works for a plain landed file and for a store folder; partition columns of
    a store are dropped so every reader sees the same schema.
    """
    return read_table(spark, path, TICKS_SCHEMA, fmt).select(*TICK_COLUMNS)
