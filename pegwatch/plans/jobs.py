"""Composite jobs: ingest runs, model builds and store setup.

Each job reads its inputs with declared schemas, does its work as Spark
DataFrame operations, writes through the store functions and returns what a
caller needs to check the run. Paths are always arguments.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pegwatch.functions.decode import decode_rounds
from pegwatch.operators.health import peg_health
from pegwatch.operators.history import clean_ticks, missing_ticks, usable_price
from pegwatch.operators.ingest import (
    NoValidReadings,
    conform_ticks,
    price_snapshot,
    readings_to_ticks,
    sort_snapshot,
)
from pegwatch.operators.rolling import SPAN_SECONDS, zscore_population, zscore_sample
from pegwatch.operators.summary import snapshot_summary
from pegwatch.schemas import (
    SNAPSHOTS_SCHEMA,
    TICKS_SCHEMA,
    ZSCORE_POPULATION_COLUMNS,
    ZSCORE_POPULATION_SCHEMA,
    ZSCORE_SAMPLE_COLUMNS,
    ZSCORE_SAMPLE_SCHEMA,
)
from pegwatch.sources import loads
from pegwatch.sources.store import (
    append_ticks,
    holds_ticks,
    init_store,
    new_load_id,
    publish_health_view,
    read_csv_run,
    read_store,
    read_table_version,
    seed_store,
    utc_now,
    write_csv_run,
    write_table_version,
)

@dataclass
class LoadResult:
    """Outcome of one load into the tick store."""

    load_id: str
    rows_loaded: int
    status: str
    loaded_at: _dt.datetime


def load_ticks(
    ticks: DataFrame, store: str, loaded_at: _dt.datetime | None = None, prefix: str = "load"
) -> LoadResult:
    """Append tick rows to the store and count them while writing.

    The count comes from what the store notes about the finished load, so the
    rows are read once.
    """
    when = loaded_at or utc_now()
    lid = append_ticks(ticks, store, loaded_at=when, load_id=new_load_id(prefix))
    rows = loads.rows_loaded(ticks.sparkSession, store.rstrip("/"), lid) or 0
    return LoadResult(lid, rows, "success" if rows > 0 else "empty", when)


def daily_price_ingest(
    rounds: DataFrame,
    feeds: DataFrame,
    watchlist: DataFrame,
    store: str,
    loaded_at: _dt.datetime | None = None,
) -> LoadResult:
    """One scheduled ingest run: resolve, validate and append every landed
    reading of a watched token. Fails without writing when no reading is
    valid: an empty load adds no row, and the count of what it stored decides
    the failure, so the readings are read once."""
    init_store(rounds.sparkSession, store)
    return _load_or_fail(readings_to_ticks(rounds, feeds, watchlist), store, loaded_at, "daily")


def _load_or_fail(ticks: DataFrame, store: str, loaded_at, prefix: str) -> LoadResult:
    result = load_ticks(ticks, store, loaded_at, prefix=prefix)
    if result.rows_loaded == 0:
        raise NoValidReadings("no valid reading: every token failed, nothing was stored")
    return result


def raw_round_ingest(
    raw_rounds: DataFrame,
    feeds: DataFrame,
    watchlist: DataFrame,
    store: str,
    loaded_at: _dt.datetime | None = None,
) -> LoadResult:
    """Decode raw responses, then ingest them like landed readings.

    Undecodable payloads become NULL answers and drop out as invalid."""
    decoded = decode_rounds(raw_rounds).select("feed_address", "polled_at", "answer", "decimals")
    init_store(raw_rounds.sparkSession, store)
    return _load_or_fail(readings_to_ticks(decoded, feeds, watchlist), store, loaded_at, "raw")


def backfill_readings(
    rounds: DataFrame,
    feeds: DataFrame,
    watchlist: DataFrame,
    store: str,
    loaded_at: _dt.datetime | None = None,
) -> LoadResult:
    """Recovery after an outage: append every valid reading that the store
    lacks, once. Finding nothing to append is a success, not a failure."""
    spark = rounds.sparkSession
    init_store(spark, store)
    missing = missing_ticks(readings_to_ticks(rounds, feeds, watchlist), read_store(spark, store))
    return load_ticks(missing, store, loaded_at, prefix="backfill")


@dataclass
class CleanResult:
    """Outcome of a rebuild of the price history."""

    rows_read: int
    rows_kept: int
    rows_merged: int
    rows_quarantined: int


def clean_tick_history(ticks: DataFrame, store: str, quarantine: str) -> CleanResult:
    """Write the cleaned history as a new store, and the ticks without a
    usable price, as they are, to ``quarantine``.

    The store read from stays as it is; readers switch to the new one once
    this returns. Counts are read from the written tables."""
    spark = ticks.sparkSession
    if holds_ticks(spark, store):
        raise ValueError(f"{store} already holds a table; name a new folder for the cleaned history")
    init_store(spark, store)
    seed_store(clean_ticks(ticks), store, load_id="clean")
    version = write_table_version(ticks.where(~usable_price()), quarantine)
    read, kept = ticks.count(), read_store(spark, store).count()
    unusable = read_table_version(spark, quarantine, TICKS_SCHEMA, version).count()
    return CleanResult(read, kept, read - kept - unusable, unusable)


def materialize_zscore(zscores: DataFrame, location: str) -> str:
    """Write a z-score table as a whole new version; returns the version.

    Readers of the newest version see it only once it is complete, and later
    appends to the tick store do not change it."""
    return write_table_version(zscores, location)


def read_zscore_table(
    spark: SparkSession, location: str, variant: str = "sample", version: str | None = None
) -> DataFrame:
    """The newest (or the given) version of a z-score table."""
    schema = ZSCORE_SAMPLE_SCHEMA if variant == "sample" else ZSCORE_POPULATION_SCHEMA
    return read_table_version(spark, location, schema, version)


@dataclass
class RefreshResult:
    load: LoadResult
    zscore_version: str
    total_rows: int
    token_count: int


def snapshot_load_and_refresh(
    snapshots: DataFrame,
    store: str,
    zscore_location: str,
    view_name: str = "peg_health",
    loaded_at: _dt.datetime | None = None,
    span: int = SPAN_SECONDS,
) -> RefreshResult:
    """Append landed snapshots, refresh the health view, rebuild the sample
    z-score table over the whole store and report the store's counts."""
    spark = snapshots.sparkSession
    init_store(spark, store)
    load = load_ticks(conform_ticks(snapshots), store, loaded_at, prefix="snapshot")
    publish_health_view(spark, store, view_name)
    stored = read_store(spark, store)
    version = materialize_zscore(zscore_sample(peg_health(stored), span=span), zscore_location)
    return RefreshResult(load, version, *loads.load_counts(spark, store.rstrip("/")))


def peg_models_build(
    spark: SparkSession,
    store: str,
    zscore_location: str,
    view_name: str = "peg_health",
    span: int = SPAN_SECONDS,
) -> str:
    """Publish the health view and rebuild the population z-score table."""
    publish_health_view(spark, store, view_name)
    stored = read_store(spark, store)
    table = zscore_population(peg_health(stored), span=span).select(*ZSCORE_POPULATION_COLUMNS)
    return materialize_zscore(table, zscore_location)


def store_setup(
    spark: SparkSession,
    store: str,
    zscore_location: str,
    view_name: str = "peg_health",
    span: int = SPAN_SECONDS,
) -> str:
    """Create the store if missing, create the health view and build the
    sample z-score table over the existing ticks."""
    init_store(spark, store)
    publish_health_view(spark, store, view_name)
    stored = read_store(spark, store)
    table = zscore_sample(peg_health(stored), span=span).select(*ZSCORE_SAMPLE_COLUMNS)
    return materialize_zscore(table, zscore_location)


@dataclass
class CsvFetchResult:
    run: str
    summary: dict


def fetch_snapshot_to_csv(
    rounds: DataFrame, feeds: DataFrame, watchlist: DataFrame, folder: str, echo: bool = True
) -> CsvFetchResult:
    """Build the price snapshot, sort it by symbol, write it as a CSV run of
    ``folder`` and print its summary statistics. Fails when no reading is
    valid."""
    snap = price_snapshot(rounds, feeds, watchlist, require=True)
    run = write_csv_run(sort_snapshot(snap), folder)
    written = read_csv_run(rounds.sparkSession, folder, SNAPSHOTS_SCHEMA, run)
    summary = snapshot_summary(written).first().asDict()
    if echo:
        print(
            "snapshot: {row_count} rows, mean price {mean_price}, mean deviation "
            "{mean_deviation_pct}%, max abs deviation {max_abs_deviation_pct}%".format(**summary)
        )
    return CsvFetchResult(run, summary)
