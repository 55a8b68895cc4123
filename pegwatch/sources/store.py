"""The tick store and the tables derived from it.

The tick store is a table of loads (``sources.loads``): every load (a scheduled run,
one micro-batch of a stream) has its own folder, parted by UTC day. Rows are never
deduplicated or changed. A load that has finished is never written again, so a
replayed micro-batch adds no copies. ``compact_store`` merges the files of closed days.

Tables that are replaced as a whole (the z-score table) are written as a new
``version=...`` folder and then named in ``finished``; readers take the newest version
named there, so they never see a half-written table. A CSV snapshot is written aside
as ``runs/run=...`` first and then copied over ``latest``, the one folder that plain
CSV readers need.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pegwatch.functions.scalar import ntz_literal
from pegwatch.operators.health import HEALTHY_BAND, PEG, WARNING_BAND
from pegwatch.schemas import TICK_COLUMNS, TICKS_SCHEMA
from pegwatch.sources import loads
from pegwatch.sources.readers import read_table

# Longest token symbol the store accepts.
TOKEN_MAX_CHARS = 10


def new_load_id(prefix: str = "load") -> str:
    """A unique, time-ordered load id."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{prefix}-{now}-{uuid.uuid4().hex[:8]}"


def utc_now() -> _dt.datetime:
    """Current time as a naive UTC datetime (the store's load-time format)."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def _is_store(spark: SparkSession, location: str) -> bool:
    # The first load tells, so the others need not be listed.
    return loads.stored_columns(spark, f"{location}/loads/{loads.LOAD}=init") is not None


def holds_ticks(spark: SparkSession, location: str) -> bool:
    """Whether a location holds a store or a plain table."""
    return _is_store(spark, location) or loads.stored_columns(spark, location) is not None


def init_store(spark: SparkSession, location: str) -> None:
    """Create the tick store at ``location`` only if it is missing.

    A location that already holds ticks, in loads or as a plain table, is left
    exactly as it is; running this twice changes nothing.
    """
    location = location.rstrip("/")
    if holds_ticks(spark, location):
        return
    # A file without rows, so that views over the store know its columns.
    empty = spark.createDataFrame([], TICKS_SCHEMA).coalesce(1)
    empty.write.mode("ignore").parquet(f"{location}/data/{loads.LOAD}=init/{loads.DAY}=1970-01-01")
    spark.createDataFrame([], loads.ABOUT_SCHEMA).coalesce(1).write.mode("ignore").parquet(f"{location}/loads/{loads.LOAD}=init")


def read_store(spark: SparkSession, location: str, start: int | None = None, end: int | None = None) -> DataFrame:
    """Stored ticks in the fixed five-column layout, all or those from second ``start`` to second ``end``.

    With both bounds, only the files of these days are listed and read.
    """
    location, t = location.rstrip("/"), F.col("timestamp")
    if not _is_store(spark, location):
        rows = read_table(spark, location, TICKS_SCHEMA)
    else:
        days = None
        if start is not None and end is not None:
            first = loads.day_at(start)
            days = [first + _dt.timedelta(days=n) for n in range((loads.day_at(end) - first).days + 1)]
        rows = loads.read_loads(spark, location, TICKS_SCHEMA, days)
    bounds = [t >= F.lit(start)] * (start is not None) + [t <= F.lit(end)] * (end is not None)
    for bound in bounds:
        rows = rows.where(bound)
    return rows.select(*TICK_COLUMNS)


def read_load(spark: SparkSession, location: str, load_id: str) -> DataFrame:
    """The rows stored by one load."""
    return loads.read_loads(spark, location.rstrip("/"), TICKS_SCHEMA, load_id=load_id).select(*TICK_COLUMNS)


def compact_store(spark: SparkSession, location: str) -> DataFrame:
    """Merge the files that loads left in every closed day; ticks stay as they are.

    Returns the merged days with their ticks and files before and after. Later loads may still add to any day.
    """
    return loads.merge_days(spark, location.rstrip("/"), TICKS_SCHEMA, new_load_id("merge"), ["token", "timestamp"])


def check_token_width(df: DataFrame, column: str = "token") -> DataFrame:
    """Fail the write when a token is longer than the store allows."""
    c = F.col(column)
    return df.withColumn(
        column,
        F.when(
            F.length(c) > F.lit(TOKEN_MAX_CHARS),
            F.raise_error(F.concat(F.lit("token longer than 10 characters: "), c)),
        ).otherwise(c),
    )


def write_load(df: DataFrame, location: str, load_id: str) -> int:
    """Write one load's rows and return their number; a load that has finished stays as it is.

    Fails when the location holds a plain table, whose rows loads beside them
    would hide.
    """
    spark, location = df.sparkSession, location.rstrip("/")
    if not _is_store(spark, location):
        if loads.stored_columns(spark, location) is not None:
            raise ValueError(f"{location} holds a table without loads; seed a new store from it first")
        init_store(spark, location)
    rows = check_token_width(df.select(*TICK_COLUMNS)).withColumn(loads.DAY, loads.day_of())
    # Writing by day sorts each task's rows. Those of a large landed file would not fit in memory, those of a day do.
    return loads.write_load(rows.hint("rebalance", loads.DAY), location, load_id)


def stamp_load(df: DataFrame, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Set ``loaded_at`` on every row to one explicit load time."""
    when = loaded_at or utc_now()
    return df.withColumn("loaded_at", ntz_literal(when)).select(*TICK_COLUMNS)


def append_ticks(
    df: DataFrame,
    location: str,
    loaded_at: _dt.datetime | None = None,
    load_id: str | None = None,
) -> str:
    """Append conformed tick rows to the store, stamping one load time.

    Rows are appended as they are: nothing already stored is rewritten and
    identical rows are not deduplicated. Returns the load id.
    """
    lid = load_id or new_load_id()
    write_load(stamp_load(df, loaded_at), location, lid)
    return lid


def seed_store(df: DataFrame, location: str, load_id: str = "seed") -> str:
    """Load existing tick rows (``loaded_at`` as given) into a store."""
    write_load(df, location, load_id)
    return load_id


def publish_health_view(spark: SparkSession, location: str, name: str = "peg_health", shared: bool = False) -> None:
    """Create or replace the named health view over the tick store.

    A ``shared`` view is kept in the session catalog, where other sessions find
    it (other applications too, if they share the metastore).

    The view is SQL text over the store's folders, so each query lists them
    again and sees loads that finished after the view was created. Columns are
    cast to the declared types.
    """
    root = location.rstrip("/").replace("`", "``")
    source = f"parquet.`{root}`"
    if _is_store(spark, location.rstrip("/")):
        about = f"parquet.`{root}/loads`"
        source = f"""parquet.`{root}/data` AS t
            LEFT SEMI JOIN {about} AS finished ON t.load_id = finished.load_id AND t.day <=> finished.day
            LEFT ANTI JOIN (SELECT day, explode(replaces) AS load_id FROM {about}) AS merged
            ON t.load_id = merged.load_id AND t.day <=> merged.day"""
    apart = f"(CAST(price AS DOUBLE) - {PEG!r}D)"
    spark.sql(
        f"""
        CREATE OR REPLACE {"" if shared else "TEMPORARY"} VIEW `{name}` AS
        SELECT CAST(timestamp AS BIGINT) AS timestamp,
               CAST(token AS STRING) AS token,
               CAST(price AS DOUBLE) AS price,
               {apart} AS deviation_from_peg,
               abs({apart}) AS abs_deviation_from_peg,
               {apart} * 100.0D AS deviation_from_peg_pct,
               CASE WHEN abs({apart}) <= {HEALTHY_BAND!r}D THEN 'healthy'
                    WHEN abs({apart}) <= {WARNING_BAND!r}D THEN 'warning'
                    ELSE 'critical' END AS peg_status,
               CAST(loaded_at AS TIMESTAMP_NTZ) AS loaded_at
        FROM {source}
        """
    )


def new_version() -> str:
    """A time-ordered version name for a table written as a whole."""
    return new_load_id("v")


def write_table_version(df: DataFrame, location: str) -> str:
    """Write ``df`` as a new version of the table at ``location``; readers see it once it is complete."""
    version, root = new_version(), location.rstrip("/")
    df.write.mode("errorifexists").parquet(f"{root}/version={version}")
    named = df.sparkSession.createDataFrame([(version,)], "version STRING")
    named.coalesce(1).write.mode("append").parquet(f"{root}/finished")
    return version


def read_table_version(spark: SparkSession, location: str, schema: T.StructType, version: str | None = None) -> DataFrame:
    """Read one version of a table (the newest finished one by default)."""
    root = location.rstrip("/")
    chosen = version or spark.read.schema("version STRING").parquet(f"{root}/finished").agg(F.max("version")).first()[0]
    return spark.read.schema(schema).parquet(f"{root}/version={chosen}")


def write_csv_run(df: DataFrame, folder: str) -> str:
    """Write ``df`` as CSV with a header and no index column.

    It is written aside as a run of its own, and then takes the place of what ``latest`` held. If copying it there
    fails, the run is still whole.
    """
    run, root = new_version(), folder.rstrip("/")
    df.write.mode("errorifexists").option("header", "true").csv(f"{root}/runs/run={run}")
    read_csv_run(df.sparkSession, root, df.schema, run).write.mode("overwrite").option("header", "true").csv(f"{root}/latest")
    return run


def read_csv_run(spark: SparkSession, folder: str, schema: T.StructType, run: str | None = None) -> DataFrame:
    """Read the latest snapshot of a CSV folder, or the given run, with its header."""
    path = f"{folder.rstrip('/')}/" + (f"runs/run={run}" if run else "latest")
    return spark.read.schema(schema).option("header", "true").csv(path)
