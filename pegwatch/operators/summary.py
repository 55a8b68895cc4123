"""Load checks and run metadata: one-row summaries and per-poll records.

All are single aggregations with map-side partial aggregation, so they read
the data once and shuffle only partial results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_summary(snapshots: DataFrame) -> DataFrame:
    """Count, mean price, mean deviation and largest absolute deviation of a
    snapshot batch, the last two also as percentages."""
    dev = F.col("deviation_from_peg")
    base = snapshots.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg("price").alias("mean_price"),
        F.avg(dev).alias("mean_deviation"),
        F.max(F.abs(dev)).alias("max_abs_deviation"),
    )
    return base.select(
        "row_count",
        "mean_price",
        "mean_deviation",
        "max_abs_deviation",
        (F.col("mean_deviation") * F.lit(100.0)).alias("mean_deviation_pct"),
        (F.col("max_abs_deviation") * F.lit(100.0)).alias("max_abs_deviation_pct"),
    )


def store_counts(ticks: DataFrame) -> DataFrame:
    """Total stored rows and the exact number of distinct token strings."""
    return ticks.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("token").alias("token_count"),
    )


def load_report(batch: DataFrame, token: str = "token_symbol") -> DataFrame:
    """Rows loaded, 'success' or 'empty', and distinct tokens of one load."""
    counts = batch.agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_distinct(token).alias("tokens_loaded"),
    )
    status = F.when(F.col("rows_loaded") > 0, F.lit("success")).otherwise(F.lit("empty"))
    return counts.select("rows_loaded", status.alias("status"), "tokens_loaded")


def records_json(snapshots: DataFrame) -> DataFrame:
    """One JSON list of {token, price, deviation_from_1} per polled second,
    sorted by token, price, then deviation."""
    record = F.struct(
        F.col("token_symbol").alias("token"),
        F.col("price").alias("price"),
        F.col("deviation_from_peg").alias("deviation_from_1"),
    )
    grouped = snapshots.groupBy("timestamp").agg(F.sort_array(F.collect_list(record)).alias("_r"))
    return grouped.select(
        "timestamp",
        F.to_json("_r", {"ignoreNullFields": "false"}).alias("records"),
    )
