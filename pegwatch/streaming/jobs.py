"""Structured Streaming jobs: continuous ingest, live health, z-score refresh.

Sources are file streams over a landing folder read with a declared schema. A
path pattern such as ``landed/tick[s].parquet`` reads a table that is one file
as well as one that is a folder of part files.

Exactly-once without deleting anything that is not the job's own output:

* Ingest and refresh run in ``foreachBatch``. A micro-batch is written to
  the tick store as its own load, keyed by the query and batch id, so a replayed
  batch finds its load finished and streams that share a store keep apart.
  Writing a load lists none of the others.
* The live health stream uses the file sink, whose commit log makes readers
  see each batch once.
* Rolling windows are not allowed on a stream, and a late tick changes the
  scores of the next 24 hours. The refresh therefore scores, after every batch,
  the seconds whose frames the batch changed (``plans.scores``). The table then equals a full rebuild over all stored
  ticks. No watermark is used: late rows are never dropped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pegwatch.functions.scalar import batch_time_ntz, ntz_literal
from pegwatch.operators.health import peg_health
from pegwatch.operators.ingest import readings_to_ticks
from pegwatch.operators.rolling import SPAN_SECONDS
from pegwatch.plans.scores import read_scores, refresh_scores, unscored_loads
from pegwatch.schemas import (
    ROUNDS_SCHEMA,
    TICK_COLUMNS,
    TICKS_SCHEMA,
)
from pegwatch.sources import loads
from pegwatch.sources.store import init_store, publish_health_view, read_store, write_load


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A file stream over ``folder`` with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def _trigger(writer, trigger: str | None):
    if trigger is None or trigger == "availableNow":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


@dataclass
class BatchReport:
    batch_id: int
    rows_loaded: int
    status: str
    total_rows: int | None = None
    token_count: int | None = None


@dataclass
class IngestLog:
    """Per-batch reports of a running ingest stream."""

    batches: list[BatchReport] = field(default_factory=list)


def continuous_price_ingest(
    rounds_stream: DataFrame,
    feeds: DataFrame,
    watchlist: DataFrame,
    store: str,
    checkpoint: str,
    trigger: str | None = "60 seconds",
    log: IngestLog | None = None,
) -> StreamingQuery:
    """Validate each micro-batch of landed readings and append it to the
    tick store, stamped with the micro-batch time.

    An empty or all-invalid micro-batch stores nothing and is reported as
    'empty'; the stream keeps running. ``trigger="availableNow"`` gives the
    scheduled run: ingest what has landed, then stop.
    """
    init_store(rounds_stream.sparkSession, store)
    reports = log if log is not None else IngestLog()

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        _, rows = _load_readings(batch, batch_id, feeds, watchlist, store)
        reports.batches.append(BatchReport(batch_id, rows, "success" if rows else "empty"))

    stamped = rounds_stream.withColumn("_batch_time", batch_time_ntz())
    writer = stamped.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def _load_readings(batch: DataFrame, batch_id: int, feeds: DataFrame, watchlist: DataFrame, store: str) -> tuple[str, int]:
    """Append the valid readings of a micro-batch to the store; returns the load id and the rows stored."""
    load_id = _stream_load(batch.sparkSession, batch_id)
    readings = batch.select(*[f.name for f in ROUNDS_SCHEMA.fields], "_batch_time")
    # The batch time is one value per micro-batch (kept on replay), so it
    # is read once and attached as a literal.
    first = readings.select("_batch_time").limit(1).collect()
    if not first:
        return load_id, 0
    ticks = readings_to_ticks(readings, feeds, watchlist)
    loaded = ticks.withColumn("loaded_at", ntz_literal(first[0]["_batch_time"]))
    return load_id, write_load(loaded, store, load_id)


def stream_health_view(
    ticks_stream: DataFrame, sink: str, checkpoint: str, trigger: str | None = "60 seconds"
) -> StreamingQuery:
    """Grade every streamed tick into a Parquet sink; stateless, append-only,
    nothing is held back however late it is."""
    graded = peg_health(ticks_stream)
    writer = graded.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start(sink)


def read_health_sink(spark: SparkSession, sink: str) -> DataFrame:
    """The live health table written by ``stream_health_view``."""
    from pegwatch.schemas import HEALTH_COLUMNS

    schema = T.StructType(
        [
            T.StructField("timestamp", T.LongType()),
            T.StructField("token", T.StringType()),
            T.StructField("price", T.DoubleType()),
            T.StructField("deviation_from_peg", T.DoubleType()),
            T.StructField("abs_deviation_from_peg", T.DoubleType()),
            T.StructField("deviation_from_peg_pct", T.DoubleType()),
            T.StructField("peg_status", T.StringType()),
            T.StructField("loaded_at", T.TimestampNTZType()),
        ]
    )
    return spark.read.schema(schema).parquet(sink).select(*HEALTH_COLUMNS)


def _stream_load(spark: SparkSession, batch_id: int) -> str:
    """Load id of a micro-batch; the query id stays the same when a stream restarts from its checkpoint."""
    return f"stream-{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id:012d}"


def stream_zscore_refresh(
    ticks_stream: DataFrame,
    store: str,
    zscores: str,
    checkpoint: str,
    trigger: str | None = "60 seconds",
    span: int = SPAN_SECONDS,
    variant: str = "sample",
) -> StreamingQuery:
    """Append each micro-batch of ticks to the store, then score the seconds
    whose 24-hour frames it changed, with the sample (default) or the
    population model. Ticks that were stored before the first start are
    scored then."""
    spark = ticks_stream.sparkSession
    init_store(spark, store)
    _score_stored(spark, store, zscores, span, variant)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        load_id = _stream_load(batch.sparkSession, batch_id)
        write_load(batch.select(*TICK_COLUMNS), store, load_id)
        refresh_scores(spark, store, zscores, load_id, span, variant)

    writer = ticks_stream.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def _score_stored(spark: SparkSession, store: str, zscores: str, span: int, variant: str) -> None:
    """Score the loads that the z-score table lacks."""
    for load_id in unscored_loads(spark, store, zscores):
        refresh_scores(spark, store, zscores, load_id, span, variant)


def continuous_peg_monitor(
    rounds_stream: DataFrame,
    feeds: DataFrame,
    watchlist: DataFrame,
    store: str,
    zscores: str,
    checkpoint: str,
    view_name: str = "peg_health",
    trigger: str | None = "60 seconds",
    span: int = SPAN_SECONDS,
    log: IngestLog | None = None,
) -> StreamingQuery:
    """From landed readings to fresh health and z-scores, after every micro-batch.

    Valid readings are appended to the store, which a shared health view
    always reflects, and the sample z-scores of the days they touch are
    rebuilt. Stored ticks without scores (a first start, a table left behind
    by another load) are scored before the stream starts. Each report in
    ``log`` also has the rows and distinct tokens then stored.
    """
    spark = rounds_stream.sparkSession
    init_store(spark, store)
    publish_health_view(spark, store, view_name, shared=True)
    _score_stored(spark, store, zscores, span, "sample")
    reports = log if log is not None else IngestLog()

    def monitor(batch: DataFrame, batch_id: int) -> None:
        load_id, rows = _load_readings(batch, batch_id, feeds, watchlist, store)
        if rows:
            refresh_scores(spark, store, zscores, load_id, span)
        counts = loads.load_counts(spark, store.rstrip("/"))
        reports.batches.append(BatchReport(batch_id, rows, "success" if rows else "empty", *counts))

    stamped = rounds_stream.withColumn("_batch_time", batch_time_ntz())
    writer = stamped.writeStream.foreachBatch(monitor).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def read_zscore_days(spark: SparkSession, zscores: str, variant: str = "sample") -> DataFrame:
    """The z-score table kept by ``stream_zscore_refresh``."""
    return read_scores(spark, zscores, variant)


def ticks_stream(spark: SparkSession, folder: str, file_glob: str | None = None, **kw) -> DataFrame:
    """Stream of tick rows from a landing folder."""
    return read_stream(spark, folder, TICKS_SCHEMA, file_glob, **kw)


def rounds_stream(spark: SparkSession, folder: str, file_glob: str | None = None, **kw) -> DataFrame:
    """Stream of landed oracle readings from a landing folder."""
    return read_stream(spark, folder, ROUNDS_SCHEMA, file_glob, **kw)
