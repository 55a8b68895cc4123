"""Stored z-scores that follow the tick store load by load, and their daily rollup.

A load changes the frames of its own ticks and of those up to 24 hours after them, and
no others. ``refresh_scores`` scores just these again, from the stored ticks of their
days and of the span before, which are moved once. Scores of new seconds are added as a load of their own; only days on which
earlier scores changed are written anew.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pegwatch.operators.rolling import SPAN_SECONDS, tick_frames, zscore_population, zscore_sample
from pegwatch.operators.sizing import broadcast_if_small
from pegwatch.schemas import TICKS_SCHEMA, ZSCORE_POPULATION_SCHEMA, ZSCORE_SAMPLE_SCHEMA
from pegwatch.session import ensure_checkpoint_dir
from pegwatch.sources import loads
from pegwatch.sources.store import read_load

MODELS = {"sample": (zscore_sample, ZSCORE_SAMPLE_SCHEMA), "population": (zscore_population, ZSCORE_POPULATION_SCHEMA)}
ROLLUP_SCHEMA = (
    T.StructType()
    .add("token", "string")
    .add("zscore_status", "string")
    .add("score_bin", "integer")
    .add("ticks", "long")
    .add("mean_zscore", "double")
)
BINS_PER_SCORE = 4
TASK_TICKS = 250_000  # that one task scores, on average
LEAST_TICKS = 25_000  # for which another task is worth its start


def _changed_spans(ticks: DataFrame, span: int) -> DataFrame:
    """Per token, the seconds ``since`` to ``until`` whose frames hold any of the ticks; spans that overlap are one.

    Within one day, they reach from a token's first tick to one span after its last.
    """
    daily = ticks.groupBy("token", F.floor(F.col("timestamp") / loads.DAY_SECONDS)).agg(
        F.min("timestamp").alias("since"), (F.max("timestamp") + F.lit(span)).alias("until")
    )
    order = Window.partitionBy("token").orderBy("since")
    reached = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = daily.withColumn("_apart", F.coalesce(F.col("since") > reached, F.lit(True)).cast("int"))
    joined = apart.withColumn("_span", F.sum("_apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return joined.groupBy("token", "_span").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("_span")


def _days(spans: DataFrame, before: int = 0) -> set[_dt.date]:
    """Days that hold a second of any of the spans, or one up to ``before`` seconds earlier."""
    first, last = (F.floor(t / loads.DAY_SECONDS) for t in (F.col("since") - F.lit(before), F.col("until")))
    days = spans.select(F.explode(F.sequence(first, last)).alias(loads.DAY)).distinct()
    return {loads.day_at(r[0] * loads.DAY_SECONDS) for r in days.collect()}


def _within(rows: DataFrame, spans: DataFrame, how: str, before: int = 0) -> DataFrame:
    """Rows of a token within its spans (``left_semi``) or outside them (``left_anti``)."""
    spans = spans.select(F.col("token").alias("_token"), (F.col("since") - F.lit(before)).alias("_since"), F.col("until").alias("_until"))
    inside = F.col("token").eqNullSafe(F.col("_token")) & F.col("timestamp").between(F.col("_since"), F.col("_until"))
    return rows.join(broadcast_if_small(spans), inside, how)


def _dealt(spark: SparkSession, ticks: int, days: int) -> tuple[int, int]:
    """Into how many tasks ticks are dealt, so that none grows with the table, and how many may share a day."""
    tasks = max(ticks // TASK_TICKS, min(ticks // LEAST_TICKS, spark.sparkContext.defaultParallelism)) + 1
    return tasks, 2 * -(-tasks // days) if tasks > 1 else 1


def refresh_scores(
    spark: SparkSession, store: str, scores: str, load_id: str, span: int = SPAN_SECONDS, variant: str = "sample"
) -> list[_dt.date]:
    """Bring the scores up to date with a finished load of the store; returns the days whose scores changed.

    Loads are taken one after the other. Taking one again changes nothing.
    """
    store, table = store.rstrip("/"), f"{scores.rstrip('/')}/scores"
    ensure_checkpoint_dir(spark)
    model, schema = MODELS[variant]
    spans = _changed_spans(read_load(spark, store, load_id), span).checkpoint()
    days = _days(spans)
    if loads.rows_loaded(spark, table, load_id) is not None:
        return sorted(d for d in days if d in {r[loads.DAY] for r in loads.current_loads(spark, table)})
    around = _days(spans, before=span)
    tasks, buckets = _dealt(spark, sum(r["ticks"] for r in loads.current_loads(spark, store) if r[loads.DAY] in around), len(around))
    context = _within(loads.read_loads(spark, store, TICKS_SCHEMA, around), spans, "left_semi", before=span)
    changed = _within(tick_frames(context, tasks, buckets, span), spans, "left_semi")
    scored = model(changed, span=span, method="known").withColumn(loads.DAY, loads.day_of())

    revised: set[_dt.date] = set()
    if loads.holds_loads(spark, table):
        earlier = loads.read_loads(spark, table, schema, days)
        revised = {r[0] for r in _within(earlier, spans, "left_semi").select(loads.DAY).distinct().collect()}
    if revised:
        kept = _within(loads.read_loads(spark, table, schema, revised), spans, "left_anti").drop(loads.LOAD)
        # Rebalancing by day leaves few files for each; new scores are dealt by day already.
        scored = scored.unionByName(kept.hint("rebalance", loads.DAY))
    loads.replace_days(scored, table, load_id, revised)
    return sorted(r[loads.DAY] for r in loads.current_loads(spark, table) if r[loads.LOAD] == load_id)


def read_scores(spark: SparkSession, scores: str, variant: str = "sample", days: set[_dt.date] | None = None) -> DataFrame:
    """The stored scores, of all days or some."""
    schema = MODELS[variant][1]
    return loads.read_loads(spark, f"{scores.rstrip('/')}/scores", schema, days).select(*schema.names)


def unscored_loads(spark: SparkSession, store: str, scores: str) -> list[str]:
    """Loads of the store that the scores do not have yet, oldest first."""
    sums = f"{scores.rstrip('/')}/scores"
    known = {r[0] for r in loads.about(spark, sums).select(loads.LOAD).distinct().collect()} if loads.holds_loads(spark, sums) else set()
    current = {r[loads.LOAD] for r in loads.about(spark, store.rstrip("/")).where("size(replaces) = 0").collect()}
    return sorted(current - known)


def score_rollup(scores: DataFrame) -> DataFrame:
    """Scores counted by token, UTC day, status and bin of a quarter, with their mean; undefined scores have no bin."""
    place = F.floor(F.round("zscore", 9) * BINS_PER_SCORE).cast("int")
    counted = scores.groupBy("token", loads.day_of().alias(loads.DAY), "zscore_status", place.alias("score_bin"))
    return counted.agg(F.count("*").alias("ticks"), F.avg("zscore").alias("mean_zscore"))


def refresh_rollup(spark: SparkSession, scores: str, rollup: str, load_id: str, days: list[_dt.date]) -> None:
    """Count the scores of changed days anew; other days stay untouched."""
    if days:
        changed = score_rollup(read_scores(spark, scores, "population", set(days)))
        loads.replace_days(changed, rollup.rstrip("/"), load_id, days)


def read_rollup(spark: SparkSession, rollup: str, days: set[_dt.date] | None = None) -> DataFrame:
    """The stored rollup, of all days or some."""
    rows = loads.read_loads(spark, rollup.rstrip("/"), ROLLUP_SCHEMA, days)
    return rows.select("token", loads.DAY, "zscore_status", "score_bin", "ticks", "mean_zscore")
