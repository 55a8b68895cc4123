"""Tables kept as loads, each in its own folder and parted by UTC day.

``data/load_id=<id>/day=<day>`` holds the rows of a load, and ``loads/load_id=<id>``
one small file about it: rows, files and tokens per day, and the earlier loads whose
rows it replaces on a day. That file is written last and appears at once, so a load is
seen whole or not at all, and a load that replaces others takes their place in the
same moment. Counts come from these files alone, and writing a load lists none of the
earlier ones. Files of replaced loads stay until someone clears them; nothing reads
them any more.
"""

from __future__ import annotations

import datetime as _dt
from collections import Counter
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD, DAY = "load_id", "day"
DAY_SECONDS = 86400
_LAST_DAY = 2932896  # 9999-12-31, counted from 1970-01-01
NO_DAY = "__HIVE_DEFAULT_PARTITION__"
ABOUT_SCHEMA = "day DATE, ticks BIGINT, files INT, tokens ARRAY<STRING>, replaces ARRAY<STRING>"


def day_of(timestamp: str | Column = "timestamp") -> Column:
    """UTC day of an epoch second; NULL beyond the years that a date can name."""
    t = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    days = F.floor(t / F.lit(DAY_SECONDS))
    return F.when(days.between(-719162, _LAST_DAY), F.date_from_unix_date(F.when(days.between(-719162, _LAST_DAY), days).cast("int")))


def day_at(second: int) -> _dt.date:
    """UTC day of one epoch second."""
    return _dt.date(1970, 1, 1) + _dt.timedelta(days=second // DAY_SECONDS)


def stored_columns(spark: SparkSession, location: str) -> list[str] | None:
    """Columns of the Parquet data at a location, or None when there is none."""
    try:
        return spark.read.parquet(location).columns
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def holds_loads(spark: SparkSession, location: str) -> bool:
    """Whether a location is a table of loads."""
    return stored_columns(spark, f"{location}/loads") is not None


def about(spark: SparkSession, location: str, load_id: str | None = None) -> DataFrame:
    """One row per load and day, replaced ones too."""
    path = f"{location}/loads" + (f"/{LOAD}={load_id}" if load_id else "")
    return spark.read.schema(f"{ABOUT_SCHEMA}, {LOAD} STRING").option("basePath", f"{location}/loads").parquet(path)


def _current(found: list[Row]) -> list[Row]:
    replaced = {(r[DAY], load) for r in found for load in r["replaces"]}
    return [r for r in found if (r[DAY], r[LOAD]) not in replaced]


def current_loads(spark: SparkSession, location: str) -> list[Row]:
    """What is known about each load and day that no later load replaced."""
    return _current(about(spark, location).collect())


def load_counts(spark: SparkSession, location: str) -> tuple[int, int]:
    """Stored rows and distinct tokens, without reading any row."""
    current = current_loads(spark, location)
    return sum(r["ticks"] for r in current), len({t for r in current for t in r["tokens"]})


def rows_loaded(spark: SparkSession, location: str, load_id: str) -> int | None:
    """Rows of a finished load, None if it has not finished."""
    if stored_columns(spark, f"{location}/loads/{LOAD}={load_id}") is None:
        return None
    return about(spark, location, load_id).agg(F.coalesce(F.sum("ticks"), F.lit(0))).first()[0]


def _scan(spark: SparkSession, location: str, schema: T.StructType, folders: list[str]) -> DataFrame:
    full = T.StructType([*schema.fields, T.StructField(LOAD, T.StringType()), T.StructField(DAY, T.DateType())])
    if not folders:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", f"{location}/data").parquet(*folders)


def read_loads(
    spark: SparkSession, location: str, schema: T.StructType, days: Iterable[_dt.date] | None = None, load_id: str | None = None
) -> DataFrame:
    """The current rows with their ``load_id`` and ``day``, of all days or some, of all loads or one.

    Only the folders of these days are listed and read.
    """
    if load_id:
        return _scan(spark, location, schema, [f"{location}/data/{LOAD}={load_id}"] if rows_loaded(spark, location, load_id) else [])
    found = [r for r in about(spark, location).collect() if r["ticks"] or r["replaces"]]
    wanted = None if days is None else set(days)
    current = [r for r in _current(found) if r["ticks"] and (wanted is None or r[DAY] in wanted)]
    own, used = (Counter(r[LOAD] for r in rows if r["ticks"]) for rows in (found, current))
    # A load that is wanted whole is one folder to list.
    folders = {f"{location}/data/{LOAD}={r[LOAD]}" + ("" if own[r[LOAD]] == used[r[LOAD]] else f"/{DAY}={r[DAY] or NO_DAY}") for r in current}
    return _scan(spark, location, schema, sorted(folders))


def write_load(rows: DataFrame, location: str, load_id: str, replaces: dict[_dt.date, list[str]] | None = None) -> int:
    """Write rows, which have a ``day``, as one load; returns how many there are.

    ``replaces`` names, by day, the loads whose rows these take the place of. A load that has finished stays as it is,
    so a repeated attempt adds and changes nothing; what an unfinished attempt left is written again.
    """
    spark = rows.sparkSession
    if (known := rows_loaded(spark, location, load_id)) is not None:
        return known
    rows.write.mode("overwrite").partitionBy(DAY).parquet(f"{location}/data/{LOAD}={load_id}")
    _publish(spark, location, load_id, replaces or {})
    return rows_loaded(spark, location, load_id)


def _publish(spark: SparkSession, location: str, load_id: str, replaces: dict[_dt.date, list[str]]) -> None:
    """Let readers see a load that is written, in the place of those it replaces."""
    written = spark.read.schema(f"token STRING, {DAY} DATE").parquet(f"{location}/data/{LOAD}={load_id}")
    known = written.groupBy(DAY).agg(
        F.count("*").alias("ticks"), F.size(F.collect_set("_metadata.file_path")).alias("files"), F.collect_set("token").alias("tokens")
    )
    old = spark.createDataFrame(list(replaces.items()), f"{DAY} DATE, replaces ARRAY<STRING>")
    known = known.join(F.broadcast(old), DAY, "full").select(
        DAY, *[F.coalesce(F.col(c), F.lit(0).cast(t)).alias(c) for c, t in (("ticks", "bigint"), ("files", "int"))],
        *[F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in ("tokens", "replaces")],
    )
    known.coalesce(1).write.mode("overwrite").parquet(f"{location}/loads/{LOAD}={load_id}")


def replace_days(rows: DataFrame, location: str, load_id: str, days: Iterable[_dt.date]) -> int:
    """Write rows as all that the table holds of these days."""
    days = set(days)
    old: dict[_dt.date, list[str]] = {day: [] for day in days}
    if holds_loads(rows.sparkSession, location):
        for r in current_loads(rows.sparkSession, location):
            if r[DAY] in days and r[LOAD] != load_id:
                old[r[DAY]].append(r[LOAD])
    return write_load(rows, location, load_id, old)


def _contents(rows: DataFrame, columns: list[str]) -> dict[_dt.date, tuple]:
    """Per day: rows, and the sum of their hashes, which any lost, added or changed row alters."""
    total = F.sum(F.xxhash64(*columns).cast("decimal(20,0)"))
    return {r[0]: tuple(r[1:]) for r in rows.groupBy(DAY).agg(F.count("*"), total).collect()}


def merge_days(spark: SparkSession, location: str, schema: T.StructType, load_id: str, order: list[str]) -> DataFrame:
    """Merge the files of every closed day, one before the newest; run one merge at a time.

    Returns ``day``, ``ticks``, ``files_before`` and ``files_after`` of each day that was merged. Days that are one
    merged load already are left alone. The new files take the place of the old ones only after their rows were found
    to be the same.
    """
    current = [r for r in current_loads(spark, location) if r["ticks"] and r[DAY]]
    loads: dict[_dt.date, list[Row]] = {}
    for r in current:
        loads.setdefault(r[DAY], []).append(r)
    newest = max(loads, default=None)
    small = {d: rs for d, rs in loads.items() if d < newest and (len(rs) > 1 or rs[0]["files"] > 1 and not rs[0]["replaces"])}
    report = "day DATE, ticks BIGINT, files_before INT, files_after INT"
    if not small:
        return spark.createDataFrame([], report)
    columns = [f.name for f in schema.fields]
    before = read_loads(spark, location, schema, small)
    merged = before.select(*columns, DAY).hint("rebalance", DAY).sortWithinPartitions(DAY, *order)
    folder = f"{location}/data/{LOAD}={load_id}"
    merged.write.mode("errorifexists").partitionBy(DAY).parquet(folder)
    if _contents(before, columns) != _contents(_scan(spark, location, schema, [folder]), columns):
        raise RuntimeError(f"{folder} does not hold the rows it was merged from; the table stayed as it was")
    _publish(spark, location, load_id, {d: [r[LOAD] for r in rs] for d, rs in small.items()})
    after = {r[DAY]: r["files"] for r in about(spark, location, load_id).collect()}
    rows = [(d, sum(r["ticks"] for r in rs), sum(r["files"] for r in rs), after[d]) for d, rs in sorted(small.items())]
    return spark.createDataFrame(rows, report)
