"""Named queries over a folder of landed tables.

Every function takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` (``<base_dir>/<table>.parquet``) with declared schemas and returns
a DataFrame. Queries that exercise a sink or a stream write under a fresh
folder inside the session's shared checkpoint folder and return what they
read back. These are the entry points a scheduler or a notebook calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pegwatch.functions.scalar import to_datetime
from pegwatch.operators import backtest as B
from pegwatch.operators import health as H
from pegwatch.operators import history as HI
from pegwatch.operators import ingest as I
from pegwatch.operators import reports as RP
from pegwatch.operators import rolling as RL
from pegwatch.operators import summary as S
from pegwatch.plans import jobs as J
from pegwatch.plans import scores as SC
from pegwatch.schemas import SNAPSHOTS_SCHEMA, TICKS_SCHEMA
from pegwatch.session import ensure_checkpoint_dir, new_work_dir
from pegwatch.sources import loads as LD
from pegwatch.sources import readers as RD
from pegwatch.sources import store as ST
from pegwatch.streaming import jobs as SJ

# Period scored by ``zscore_for_period``: 2024-04-01 00:00:00 to
# 2024-04-07 23:59:59 UTC, both inclusive.
PERIOD_START = 1711929600
PERIOD_END = 1712534399


def _ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return RD.read_ticks(spark, RD.table_path(base_dir, "ticks"))


def _health(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.peg_health(_ticks(spark, base_dir))


def _zscores(spark: SparkSession, base_dir: str) -> DataFrame:
    return RL.zscore_population(_health(spark, base_dir))


def _registry(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    feeds = RD.read_feeds(spark, RD.table_path(base_dir, "feeds"))
    watchlist = RD.read_watchlist(spark, RD.table_path(base_dir, "watchlist"))
    return feeds, watchlist


def _rounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return RD.read_rounds(spark, RD.table_path(base_dir, "rounds"))


def _snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return RD.read_snapshots(spark, RD.table_path(base_dir, "snapshots"))


# ---------------------------------------------------------------- models


def peg_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored tick graded healthy / warning / critical."""
    return _health(spark, base_dir)


def rolling_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing 24-hour mean deviation at every tick."""
    return RL.rolling_mean(_health(spark, base_dir))


def rolling_stddev_pop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing 24-hour population standard deviation at every tick."""
    return RL.rolling_stddev(_health(spark, base_dir), ddof=0)


def rolling_stddev_samp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing 24-hour sample standard deviation at every tick."""
    return RL.rolling_stddev(_health(spark, base_dir), ddof=1)


def rolling_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticks of the same token in the trailing 24 hours, at every tick."""
    return RL.rolling_count(_health(spark, base_dir))


def peg_zscore_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population z-score model over all stored ticks."""
    return _zscores(spark, base_dir)


def peg_zscore_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample z-score model over all stored ticks."""
    return RL.zscore_sample(_health(spark, base_dir))


def zscore_for_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population z-scores of one week, each against its full 24 hours."""
    return RL.zscore_for_period(_health(spark, base_dir), PERIOD_START, PERIOD_END)


def model_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Health rows numbered by token, newest first within a token."""
    return RP.model_order(_health(spark, base_dir))


# ---------------------------------------------------------------- ingest


def read_rounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed readings exactly as stored, with the declared types."""
    return _rounds(spark, base_dir)


def resolve_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings of watched feeds labelled with their token symbol."""
    feeds, watchlist = _registry(spark, base_dir)
    return I.resolve_feeds(_rounds(spark, base_dir), feeds, watchlist)


def unresolved_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watched symbols that produced no price, with the reason."""
    feeds, watchlist = _registry(spark, base_dir)
    return I.unresolved_tokens(_rounds(spark, base_dir), feeds, watchlist)


def rejected_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings the ingest drops, with the reason."""
    feeds, watchlist = _registry(spark, base_dir)
    return I.rejected_readings(_rounds(spark, base_dir), feeds, watchlist)


def price_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated snapshot rows built from the landed readings."""
    feeds, watchlist = _registry(spark, base_dir)
    return I.price_snapshot(_rounds(spark, base_dir), feeds, watchlist)


def conform_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed snapshots in the tick-store layout."""
    return I.conform_ticks(_snapshots(spark, base_dir))


def snapshot_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of the landed snapshots."""
    return S.snapshot_summary(_snapshots(spark, base_dir))


def load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run report of loading the landed snapshots."""
    return S.load_report(_snapshots(spark, base_dir))


def records_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-second JSON records of the landed snapshots."""
    return S.records_json(_snapshots(spark, base_dir))


def store_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total tick rows and distinct tokens."""
    return S.store_counts(_ticks(spark, base_dir))


def read_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tick table exactly as stored, with the declared types."""
    return _ticks(spark, base_dir)


# ---------------------------------------------------------------- store and jobs


def _store_with_ticks(spark: SparkSession, base_dir: str, label: str) -> tuple[str, str]:
    work = new_work_dir(spark, label)
    store = f"{work}/ticks"
    ST.init_store(spark, store)
    ST.seed_store(_ticks(spark, base_dir), store)
    return work, store


def init_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create-if-missing over a store that already holds the ticks: twice,
    and the rows come back unchanged."""
    _, store = _store_with_ticks(spark, base_dir, "init-store")
    ST.init_store(spark, store)
    return ST.read_store(spark, store)


def append_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store after appending the landed snapshots to the ticks."""
    _, store = _store_with_ticks(spark, base_dir, "append-ticks")
    ST.append_ticks(I.conform_ticks(_snapshots(spark, base_dir)), store)
    return ST.read_store(spark, store)


def publish_health_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The health view, created before the snapshots were appended, read
    after the append."""
    _, store = _store_with_ticks(spark, base_dir, "health-view")
    name = "peg_health_current"
    ST.publish_health_view(spark, store, name)
    ST.append_ticks(I.conform_ticks(_snapshots(spark, base_dir)), store)
    return spark.table(name)


def materialize_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sample z-score table written over the ticks, read after the
    snapshots were appended to the store: it still scores the ticks alone."""
    work, store = _store_with_ticks(spark, base_dir, "materialize")
    table = f"{work}/zscores"
    version = J.materialize_zscore(RL.zscore_sample(H.peg_health(ST.read_store(spark, store))), table)
    ST.append_ticks(I.conform_ticks(_snapshots(spark, base_dir)), store)
    return J.read_zscore_table(spark, table, "sample", version)


def write_snapshot_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed snapshots written as CSV and read back."""
    folder = f"{new_work_dir(spark, 'snapshot-csv')}/csv"
    run = ST.write_csv_run(_snapshots(spark, base_dir), folder)
    return ST.read_csv_run(spark, folder, SNAPSHOTS_SCHEMA, run)


def daily_price_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows one scheduled ingest run appends."""
    feeds, watchlist = _registry(spark, base_dir)
    store = f"{new_work_dir(spark, 'daily-ingest')}/ticks"
    result = J.daily_price_ingest(_rounds(spark, base_dir), feeds, watchlist, store)
    return ST.read_load(spark, store, result.load_id)


def raw_round_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows one raw-response ingest run appends."""
    feeds, watchlist = _registry(spark, base_dir)
    raw = RD.read_raw_rounds(spark, RD.table_path(base_dir, "raw_rounds"))
    store = f"{new_work_dir(spark, 'raw-ingest')}/ticks"
    result = J.raw_round_ingest(raw, feeds, watchlist, store)
    return ST.read_load(spark, store, result.load_id)


def snapshot_load_and_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sample z-score table rebuilt after appending the snapshots."""
    work, store = _store_with_ticks(spark, base_dir, "load-refresh")
    table = f"{work}/zscores"
    result = J.snapshot_load_and_refresh(_snapshots(spark, base_dir), store, table)
    return J.read_zscore_table(spark, table, "sample", result.zscore_version)


def fetch_snapshot_to_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The CSV snapshot of the landed readings, read back."""
    feeds, watchlist = _registry(spark, base_dir)
    folder = f"{new_work_dir(spark, 'fetch-csv')}/data"
    result = J.fetch_snapshot_to_csv(_rounds(spark, base_dir), feeds, watchlist, folder)
    # Files come back by size, so the order is restored.
    return I.sort_snapshot(ST.read_csv_run(spark, folder, SNAPSHOTS_SCHEMA, result.run))


def peg_models_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The population z-score table rebuilt from the ticks."""
    work, store = _store_with_ticks(spark, base_dir, "models-build")
    table = f"{work}/zscores"
    version = J.peg_models_build(spark, store, table, view_name="peg_health_models")
    return J.read_zscore_table(spark, table, "population", version)


def store_setup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sample z-score table built by the one-time setup."""
    work, store = _store_with_ticks(spark, base_dir, "store-setup")
    table = f"{work}/zscores"
    version = J.store_setup(spark, store, table, view_name="peg_health_setup")
    return J.read_zscore_table(spark, table, "sample", version)


def backfill_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows a recovery load appends to the stored ticks."""
    feeds, watchlist = _registry(spark, base_dir)
    _, store = _store_with_ticks(spark, base_dir, "backfill")
    result = J.backfill_readings(_rounds(spark, base_dir), feeds, watchlist, store)
    return ST.read_load(spark, store, result.load_id)


def clean_tick_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored ticks rebuilt so that each reading counts once."""
    work = new_work_dir(spark, "clean-history")
    J.clean_tick_history(_ticks(spark, base_dir), f"{work}/ticks", f"{work}/quarantine")
    return ST.read_store(spark, f"{work}/ticks")


def _by_month_loaded(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The stored ticks as the loads of each month, by the time they were stored (their own where it is missing)."""
    ticks = _ticks(spark, base_dir)
    month = F.date_format(F.coalesce("loaded_at", to_datetime("timestamp")), "yyyy-MM")
    months = sorted(r[0] for r in ticks.select(month).distinct().collect())
    return {f"load-{m}": ticks.where(month == F.lit(m)) for m in months}


def compact_tick_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored ticks with their days, after the files of closed days were merged, before and after a late load."""
    store = f"{new_work_dir(spark, 'compaction')}/ticks"
    *earlier, (late, rows) = _by_month_loaded(spark, base_dir).items()
    for load_id, ticks in earlier:
        ST.seed_store(ticks, store, load_id)
    ST.init_store(spark, store)
    ST.compact_store(spark, store)
    ST.seed_store(rows, store, late)
    ST.compact_store(spark, store)
    return LD.read_loads(spark, store, TICKS_SCHEMA).drop(LD.LOAD)


def daily_score_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Z-scores counted by token, day, status and bin, kept up to date while the ticks arrive in several loads."""
    work = new_work_dir(spark, "score-rollup")
    for load_id, ticks in _by_month_loaded(spark, base_dir).items():
        ST.seed_store(ticks, f"{work}/ticks", load_id)
        days = SC.refresh_scores(spark, f"{work}/ticks", f"{work}/zscores", load_id, variant="population")
        SC.refresh_rollup(spark, f"{work}/zscores", f"{work}/rollup", load_id, days)
    return SC.read_rollup(spark, f"{work}/rollup")


# ---------------------------------------------------------------- streams


def continuous_price_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tick store after the landed readings have streamed in."""
    feeds, watchlist = _registry(spark, base_dir)
    work = new_work_dir(spark, "continuous-ingest")
    store = f"{work}/ticks"
    stream = SJ.rounds_stream(spark, f"{base_dir}/round[s].parquet")
    query = SJ.continuous_price_ingest(
        stream, feeds, watchlist, store, f"{work}/checkpoint", trigger="availableNow"
    )
    query.awaitTermination()
    return ST.read_store(spark, store)


def stream_health_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live health of the ticks after the whole table has streamed."""
    work = new_work_dir(spark, "stream-health")
    query = SJ.stream_health_view(
        SJ.ticks_stream(spark, f"{base_dir}/tick[s].parquet"),
        f"{work}/health",
        f"{work}/checkpoint",
        trigger="availableNow",
    )
    query.awaitTermination()
    return SJ.read_health_sink(spark, f"{work}/health")


def stream_zscore_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sample z-score table after the ticks have streamed into the store."""
    work = new_work_dir(spark, "stream-zscore")
    query = SJ.stream_zscore_refresh(
        SJ.ticks_stream(spark, f"{base_dir}/tick[s].parquet"),
        f"{work}/ticks",
        f"{work}/zscores",
        f"{work}/checkpoint",
        trigger="availableNow",
    )
    query.awaitTermination()
    return SJ.read_zscore_days(spark, f"{work}/zscores")


def continuous_peg_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """The z-scores of the stored ticks and of all readings that have streamed in after them."""
    feeds, watchlist = _registry(spark, base_dir)
    work, store = _store_with_ticks(spark, base_dir, "peg-monitor")
    query = SJ.continuous_peg_monitor(
        SJ.rounds_stream(spark, f"{base_dir}/round[s].parquet"),
        feeds,
        watchlist,
        store,
        f"{work}/zscores",
        f"{work}/checkpoint",
        view_name="peg_health_monitor",
        trigger="availableNow",
    )
    query.awaitTermination()
    return SJ.read_zscore_days(spark, f"{work}/zscores")


# ---------------------------------------------------------------- reports


def pivot_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean price per (second, token) cell, in long form."""
    return RP.pivot_prices(_health(spark, base_dir))


def pivot_deviations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean peg deviation per (second, token) cell, in long form."""
    return RP.pivot_deviations(_health(spark, base_dir))


def cross_token_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean price and deviation over the tokens present at each second (DAI excluded)."""
    return RP.cross_token_mean(_health(spark, base_dir))


def latest_per_token(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest health values per token, column by column (DAI excluded)."""
    return RP.latest_per_token(_health(spark, base_dir))


def zscore_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean defined z-score per (token, second); undefined cells dropped (DAI excluded)."""
    return RP.zscore_heatmap(_zscores(spark, base_dir))


def zscore_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean z-score per (second, token) cell, undefined cells kept (DAI excluded)."""
    return RP.zscore_pivot(_zscores(spark, base_dir))


def zscore_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Defined z-scores in 30 equal bins from the smallest to the largest (DAI excluded)."""
    health = H.exclude_tokens(_health(spark, base_dir), RP.DEFAULT_EXCLUDED)
    # The per-second statistics are bounded by tokens x seconds of history;
    # they are checkpointed once and serve both the range and the binning.
    ensure_checkpoint_dir(spark)
    stats = RL.second_stats(health).checkpoint(eager=True)
    value_range = RL.zscore_range(health, stats=stats)
    return RP.zscore_histogram(RL.zscore_population(health, stats=stats), value_range=value_range)


def status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored ticks per z-score status, ranked by count (DAI excluded)."""
    return RP.status_counts(_zscores(spark, base_dir))


def distinct_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens in order of first appearance."""
    return RP.distinct_tokens(_ticks(spark, base_dir))


def token_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long-form price and deviation series per token (DAI excluded)."""
    return RP.token_series(_health(spark, base_dir))


def health_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest 1,000 health rows across all tokens."""
    return RP.health_slice(_health(spark, base_dir))


def zscore_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest 5,000 population z-score rows across all tokens."""
    head = RP.newest_zscore_rows(_health(spark, base_dir), RP.ZSCORE_SLICE_ROWS)
    return RP.zscore_slice(head)


def chronological_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest 1,000 health rows, numbered oldest first."""
    return RP.chronological_health(_health(spark, base_dir))


def current_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest health row of the busiest token."""
    ticks = _ticks(spark, base_dir)
    return RP.current_health(H.peg_health(ticks), RP.busiest_token(ticks))


def current_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest scored row of the busiest token."""
    ticks = _ticks(spark, base_dir)
    token = RP.busiest_token(ticks)
    return RP.current_zscore(RP.newest_zscore_rows(H.peg_health(ticks), 1, token), token)


def current_zscore_as_coded(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's pick: oldest of the busiest token's newest 5,000 scored rows."""
    ticks = _ticks(spark, base_dir)
    token = RP.busiest_token(ticks)
    head = RP.newest_zscore_rows(H.peg_health(ticks), RP.ZSCORE_SLICE_ROWS, token)
    return RP.current_zscore(head, token, as_coded=True)


def recent_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """50 newest health rows left after removing DAI from the newest 1,000."""
    return RP.recent_prices(_health(spark, base_dir))


def recent_prices_as_coded(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's pick: 50 oldest of those rows, oldest first."""
    return RP.recent_prices(_health(spark, base_dir), as_coded=True)


def recent_zscores(spark: SparkSession, base_dir: str) -> DataFrame:
    """100 newest scored rows left after removing DAI from the newest 5,000."""
    head = RP.newest_zscore_rows(_health(spark, base_dir), RP.ZSCORE_SLICE_ROWS)
    return RP.recent_zscores(head)


def recent_price_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The recent prices under the headings that readers of the deviation page see."""
    return RP.display_columns(recent_prices(spark, base_dir), RP.PRICE_HEADINGS)


def recent_zscore_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The recent z-scores under the headings that readers of the z-score page see."""
    return RP.display_columns(recent_zscores(spark, base_dir), RP.ZSCORE_HEADINGS)


def health_for_token(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest 1,000 health rows of the busiest token."""
    ticks = _ticks(spark, base_dir)
    return RP.health_for_token(H.peg_health(ticks), RP.busiest_token(ticks))


def exclude_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Health rows without DAI (exact match)."""
    rows = H.exclude_tokens(_health(spark, base_dir), ["DAI"])
    return rows.select("timestamp", "token", "price", "deviation_from_peg", "peg_status")


def epoch_to_datetime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored second with its naive UTC date-time."""
    return RP.epoch_to_datetime(_ticks(spark, base_dir))


def format_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored second as display text."""
    return RP.format_times(_ticks(spark, base_dir))


def format_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display strings of each token's current metrics."""
    return RP.format_metrics(_health(spark, base_dir))


def status_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title-cased current peg and z-score status per token."""
    return RP.status_labels(_health(spark, base_dir))


def daily_peg_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per token and UTC day: band counts, healthy share and deviation range."""
    return RP.daily_peg_summary(_health(spark, base_dir))


def feed_staleness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per watched feed: readings, failed reads and the longest valid gap."""
    feeds, watchlist = _registry(spark, base_dir)
    return I.feed_staleness(_rounds(spark, base_dir), feeds, watchlist)


def depeg_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maximal runs of consecutive critical polled seconds per token."""
    return RP.depeg_episodes(_health(spark, base_dir))


def hourly_price_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly open, high, low, close and time-weighted price of each token."""
    return RP.hourly_price_bars(_ticks(spark, base_dir))


def deviation_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current status, series and recent updates of the deviation page."""
    return RP.deviation_page(_health(spark, base_dir))


def zscore_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score cells, histogram, status counts and recent scores of the z-score page."""
    return RP.zscore_page(_health(spark, base_dir))


def round_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every published round of the watched oracles, with price moves and missed rounds."""
    feeds, watchlist = _registry(spark, base_dir)
    return HI.round_history(_rounds(spark, base_dir), feeds, watchlist)


def outlier_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per token: depegs that the z-score alarm announced, and alarms that came to nothing."""
    return B.outlier_backtest(_health(spark, base_dir))
