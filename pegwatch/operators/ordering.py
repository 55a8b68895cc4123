"""Row orders used by the reports and distributed row numbering.

Newest first is ``timestamp DESC, token ASC, price DESC`` with NULL prices
last; oldest first is its exact reverse. Ticks that tie on all three keys
agree on every derived value, so an order over them is well defined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pegwatch.operators.sizing import broadcast_if_small
from pegwatch.session import ensure_checkpoint_dir


def newest_first(with_token: bool = True) -> list[Column]:
    keys = [F.col("timestamp").desc()]
    if with_token:
        keys.append(F.col("token").asc())
    keys.append(F.col("price").desc_nulls_last())
    return keys


def oldest_first(with_token: bool = True) -> list[Column]:
    keys = [F.col("timestamp").asc()]
    if with_token:
        keys.append(F.col("token").desc())
    keys.append(F.col("price").asc_nulls_first())
    return keys


def newest_key() -> Column:
    """A struct whose maximum is the newest row of a token (NULL price lowest)."""
    return F.struct(F.col("timestamp").alias("t"), F.col("price").alias("p"))


def top_n(df: DataFrame, order: list[Column], n: int, position: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` numbered from 1.

    Planned as a per-partition top-k followed by a merge of at most ``n`` rows
    per partition, so only a bounded result ever reaches one task.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def number_rows(df: DataFrame, order: list[Column], position: str = "position") -> DataFrame:
    """Number all rows of ``df`` 1, 2, 3 ... in ``order``, without funnelling
    them through one task.

    The rows are range-partitioned and sorted, tagged with their partition
    and an increasing id, and checkpointed to the shared checkpoint folder so
    the tagging is fixed even if a task is retried. Each row's number is then
    the count of rows in earlier partitions plus its place in its own
    partition; the per-partition counts are one row per partition.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_mid").alias("_first")
    )
    offsets = counts.withColumn(
        "_before",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_first", "_before")
    numbered = tagged.join(broadcast_if_small(offsets), "_pid")
    pos = F.col("_before") + (F.col("_mid") - F.col("_first")) + F.lit(1)
    return numbered.withColumn(position, pos).drop("_pid", "_mid", "_first", "_before")
