"""Trailing-window statistics and the two z-score models.

The frame of a tick is every tick of the same token whose timestamp lies in
``[timestamp - span, timestamp]``, both ends inclusive, so peers sharing a
second and exact copies share one frame.

Two ways to compute the frame statistics are offered:

``method="prefix"`` (default) scales with the data:

1. Ticks are first reduced to one row per (token, second) with a partial
   (map-side) aggregate: row count, non-NULL count, mean, sum of squares about
   the mean, minimum and maximum. Every tick of a second shares the same
   frame, so nothing is lost, and the reduced table is bounded by
   tokens x seconds of history however many readings land per second.
2. Time is cut into blocks one second longer than the span, so a frame is the
   end of one block plus the start of the next. Each second is placed in its
   own block and, as context, in the next one. The window is partitioned by
   (token, block): a busy token is spread over one task per block.
3. The start of the frame comes from a running sum forwards over the block,
   its end from a running sum backwards over the context, where a second
   counts for all frames up to ``span`` later. Nothing is ever subtracted, so
   a value outside the frame, however large, leaves no trace. Both parts are
   merged by their means and sums of squares, and the cost is linear in the
   rows instead of rows x frame size.
4. A frame whose values are all equal must get a standard deviation of
   exactly 0 (the z-score is then undefined). Sums cannot promise that, so
   flatness is decided by the smallest and largest value of the frame.
5. The per-second statistics are joined back to the ticks on (token, second).

``method="frame"`` uses Spark's bounded ``rangeBetween`` frame directly. It
re-aggregates the whole frame for every row, so it is only for small data and
as a check of the fast path.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pegwatch.operators.health import PEG, peg_deviation
from pegwatch.schemas import ZSCORE_POPULATION_COLUMNS, ZSCORE_SAMPLE_COLUMNS

SPAN_SECONDS = 86400
FRAME_COLUMNS = ["observations_24h", "_n", "rolling_mean_24h", "_m2"]
UNUSUAL_Z = 1.0
OUTLIER_Z = 2.0
# Labels compare |z| rounded to this many decimals, so a z that is exactly a
# threshold in decimal arithmetic does not flip on the last bit of a double.
STATUS_DECIMALS = 9

def _frame_stats_plain(
    df: DataFrame, key: str, time: str, value: str, span: int
) -> DataFrame:
    w = Window.partitionBy(key).orderBy(time).rangeBetween(-span, 0)
    v = F.col(value)
    return df.withColumns(
        {
            "observations_24h": F.count(F.lit(1)).over(w),
            "_n": F.count(v).over(w),
            "rolling_mean_24h": F.avg(v).over(w),
            "_m2": F.var_pop(v).over(w) * F.count(v).over(w),
        }
    ).withColumn(
        "_m2", F.when(F.col("_n") > 0, F.col("_m2"))
    )


def second_sums(df: DataFrame, key: str = "token", time: str = "timestamp", value: str = "deviation_from_peg") -> DataFrame:
    """Mergeable sums per (token, second): rows, values, their mean, squares about it, smallest and largest."""
    v = F.col(value)
    return df.groupBy(key, time).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(v).alias("_cnt"),
        F.avg(v).alias("_mu"),
        (F.var_pop(v) * F.count(v)).alias("_sq"),
        F.min(v).alias("_lo"),
        F.max(v).alias("_hi"),
    )


def second_stats(
    df: DataFrame,
    value: str = "deviation_from_peg",
    key: str = "token",
    time: str = "timestamp",
    span: int = SPAN_SECONDS,
    sums: DataFrame | None = None,
) -> DataFrame:
    """Frame statistics per (token, second), before they are joined back.

    ``sums`` gives the ``second_sums`` of the ticks, if they are known.

    Columns: ``key``, ``time``, ``observations_24h``, ``_n``,
    ``rolling_mean_24h``, ``_m2`` and the second's own smallest and largest
    value ``_lo`` / ``_hi``. At most one row per token and second of history.
    """
    seconds = second_sums(df, key, time, value) if sums is None else sums
    placed = _placed(seconds, time, span, span + 1)
    return _block_frames(placed, [key, "_block"], time, span).select(key, time, *FRAME_COLUMNS, "_lo", "_hi")


def _placed(rows: DataFrame, time: str, span: int, width: int) -> DataFrame:
    """Each row in its own block of ``width`` seconds, at least a span, and as context in the next one."""
    t, own = F.col(time), F.col("_own")
    home = F.floor(t / F.lit(width))
    placed = rows.withColumn("_own", F.explode(F.array(F.lit(True), F.lit(False))))
    return placed.withColumn("_block", F.when(own, home).otherwise(home + 1))


def tick_frames(ticks: DataFrame, tasks: int, buckets: int, span: int = SPAN_SECONDS) -> DataFrame:
    """Ticks (``token``, ``timestamp``, ``price``) with their deviation and frame statistics, moved only once.

    Every token's block goes to one of ``tasks`` partitions as a whole, and a block's tokens to at most ``buckets`` of
    them. With a span of a day, blocks are UTC days, so what is written by day needs no other exchange. A task holds
    one token's block at a time, in a few dozen bytes a tick, so it has no need to spill however dense the ticks are.
    """
    bucket = F.pmod(F.xxhash64("token"), F.lit(buckets))
    placed = _placed(ticks.select("token", "timestamp", "price"), "timestamp", span, max(span, 1)).withColumn("_bucket", bucket)
    dealt = placed.repartition(tasks, "_block", "_bucket").groupBy("_block", "_bucket", "token")

    def frames(block: pa.Table) -> pa.Table:
        return _token_frames(block, span)

    schema = "token string, timestamp bigint, price double, observations_24h bigint, _n bigint, rolling_mean_24h double, _m2 double"
    framed = peg_deviation(dealt.applyInArrow(frames, schema))
    return framed.select("token", "timestamp", "price", "deviation_from_peg", *FRAME_COLUMNS)


def _token_frames(block: pa.Table, span: int) -> pa.Table:
    """One token's ticks in their own block, with the statistics of frames that reach back into the block before."""
    own, earlier = (block.filter(mine).sort_by("timestamp") for mine in (block["_own"], pc.invert(block["_own"])))
    time, before = own["timestamp"].to_numpy(), earlier["timestamp"].to_numpy()
    # A frame is the first ticks of its own block and the last ones of the block before.
    sizes = np.searchsorted(time, time, "right"), len(before) - np.searchsorted(before, time - span, "left")
    with np.errstate(all="ignore"):
        parts = [_growing_stats(own["price"], 1), _growing_stats(earlier["price"], -1)]
        (n1, mean1, m1, low1, high1), (n2, mean2, m2, low2, high2) = ([x[k] for x in part] for part, k in zip(parts, sizes))
        n, apart = n1 + n2, mean2 - mean1
        alone = [n2 == 0, n1 == 0]
        mean = np.select(alone, [mean1, mean2], mean1 + apart * n2 / n)
        squares = np.select(alone, [m1, m2], m1 + m2 + apart * apart * n1 * n2 / n)
        squares[np.minimum(low1, low2) == np.maximum(high1, high2)] = 0.0
    stats = [pa.array(sizes[0] + sizes[1]), pa.array(n), pa.array(mean, mask=n == 0), pa.array(squares, mask=n == 0)]
    return pa.table([own["token"], own["timestamp"], own["price"], *stats], ["token", "timestamp", "price", *FRAME_COLUMNS])


def _growing_stats(prices: pa.ChunkedArray, step: int) -> list[np.ndarray]:
    """Of the first 0, 1, 2 and more prices (from the end with a ``step`` of -1): how many are known, and their
    deviations' mean, sum of squares about it, smallest and largest."""
    known, values = prices.is_valid().to_numpy()[::step], prices.to_numpy()[::step] - PEG
    # Deviations are summed about the first one, which every part holds.
    first = values[known.argmax()] if known.any() else 0.0
    apart = np.where(known, values - first, 0.0)
    n, total, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (known, apart, apart * apart))
    low, high = (
        grow.accumulate(np.concatenate([[none], np.where(known, values, none)])) for grow, none in ((np.minimum, np.inf), (np.maximum, -np.inf))
    )
    return [n, first + total / n, np.maximum(squares - total * total / n, 0.0), low, high]


def _block_frames(placed: DataFrame, block: list[str], time: str, span: int) -> DataFrame:
    """The rows in their own blocks, with the statistics of their frames."""
    own, has = F.col("_own"), F.col("_cnt") > 0
    # ``_at`` is the second itself in its own block; as context in the next
    # block it is the last second whose frame still holds it.
    placed = placed.withColumn("_at", F.when(own, F.col(time)).otherwise(F.col(time) + F.lit(span)))

    forwards = Window.partitionBy(*block).orderBy("_at")
    backwards = Window.partitionBy(*block).orderBy(F.col("_at").desc())
    whole = forwards.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Values are shifted by one that lies in every frame of their part.
    shifted = placed.withColumn(
        "_c",
        F.when(own, F.first(F.when(own & has, F.col("_mu")), ignorenulls=True).over(whole)).otherwise(
            F.last(F.when(~own & has, F.col("_mu")), ignorenulls=True).over(whole)
        ),
    )
    dev = F.col("_mu") - F.col("_c")
    prepared = shifted.withColumns(
        {"_s1": F.col("_cnt") * dev, "_s2": F.col("_sq") + F.col("_cnt") * dev * dev}
    )

    def part(mine: Column, window: Window, name: str) -> dict[str, Column]:
        upto = window.rangeBetween(Window.unboundedPreceding, 0)

        def total(c: str) -> Column:
            return F.sum(F.when(mine, F.col(c))).over(upto)

        return {
            f"_rows{name}": F.coalesce(total("_rows"), F.lit(0)),
            f"_n{name}": F.coalesce(total("_cnt"), F.lit(0)),
            f"_S1{name}": total("_s1"),
            f"_S2{name}": total("_s2"),
            f"_c{name}": F.max(F.when(mine, F.col("_c"))).over(upto),
            f"_lo{name}": F.min(F.when(mine, F.col("_lo"))).over(upto),
            f"_hi{name}": F.max(F.when(mine, F.col("_hi"))).over(upto),
        }

    summed = prepared.withColumns(part(own, forwards, "1")).withColumns(part(~own, backwards, "2")).where(own)

    n1, n2 = F.col("_n1"), F.col("_n2")
    n = n1 + n2
    means = [F.col(f"_c{k}") + F.col(f"_S1{k}") / F.col(f"_n{k}") for k in (1, 2)]
    squares = [F.greatest(F.col(f"_S2{k}") - F.col(f"_S1{k}") * F.col(f"_S1{k}") / F.col(f"_n{k}"), F.lit(0.0)) for k in (1, 2)]
    apart = means[1] - means[0]
    low, high = F.least("_lo1", "_lo2"), F.greatest("_hi1", "_hi2")
    mean = F.when(n2 == 0, means[0]).when(n1 == 0, means[1]).otherwise(means[0] + apart * n2 / n)
    m2 = (
        F.when(n2 == 0, squares[0])
        .when(n1 == 0, squares[1])
        .otherwise(squares[0] + squares[1] + apart * apart * n1 * n2 / n)
    )
    flat = (low == high) & ~F.isnan(high)
    return summed.select(
        "*",
        (F.col("_rows1") + F.col("_rows2")).cast("bigint").alias("observations_24h"),
        n.cast("bigint").alias("_n"),
        F.when(n > 0, mean).alias("rolling_mean_24h"),
        F.when(n > 0, F.when(flat, F.lit(0.0)).otherwise(m2)).alias("_m2"),
    )


def _frame_stats_prefix(
    df: DataFrame, key: str, time: str, value: str, span: int
) -> DataFrame:
    return join_second_stats(df, second_stats(df, value, key, time, span), key, time)


def join_second_stats(
    df: DataFrame, stats: DataFrame, key: str = "token", time: str = "timestamp"
) -> DataFrame:
    """Attach per-second frame statistics (from ``second_stats``) to the
    ticks they were computed from, with an equi-join on (token, second)."""
    t = F.col(time)
    stats = stats.select(
        F.col(key).alias("_k"),
        t.alias("_t"),
        "observations_24h",
        "_n",
        "rolling_mean_24h",
        "_m2",
    )
    joined = df.join(
        stats,
        on=[F.col(key).eqNullSafe(F.col("_k")), t.eqNullSafe(F.col("_t"))],
        how="inner",
    )
    return joined.drop("_k", "_t")


def frame_stats(
    df: DataFrame,
    value: str = "deviation_from_peg",
    key: str = "token",
    time: str = "timestamp",
    span: int = SPAN_SECONDS,
    method: str = "prefix",
    stats: DataFrame | None = None,
) -> DataFrame:
    """Add trailing-frame statistics to every row of ``df``.

    Adds ``observations_24h`` (rows in the frame, NULL values included),
    ``_n`` (non-NULL values), ``rolling_mean_24h`` and ``_m2`` (sum of squared
    distances from the frame mean, exactly 0 for a flat frame). ``stats``
    reuses per-second statistics already computed from ``df`` by
    ``second_stats``; with ``method="known"``, ``df`` has the statistics
    already, from ``tick_frames``.
    """
    if stats is not None:
        return join_second_stats(df, stats, key, time)
    if method == "known":
        return df
    if method == "prefix":
        return _frame_stats_prefix(df, key, time, value, span)
    if method == "frame":
        return _frame_stats_plain(df, key, time, value, span)
    raise ValueError(f"unknown method {method!r}")


def stddev_pop_expr() -> Column:
    """Population standard deviation from the frame statistics (0 for one value)."""
    n = F.col("_n")
    return F.when(n > 0, F.sqrt(F.col("_m2") / n))


def stddev_samp_expr() -> Column:
    """Sample standard deviation from the frame statistics (NULL below two values)."""
    n = F.col("_n")
    return F.when(n > 1, F.sqrt(F.col("_m2") / (n - F.lit(1))))


def zscore_status_expr(
    z: str | Column = "zscore", unusual: float = UNUSUAL_Z, outlier: float = OUTLIER_Z
) -> Column:
    """'outlier' above ``outlier``, 'unusual' above ``unusual``, else 'normal'
    (an undefined z included), on |z| rounded to nine decimals."""
    a = F.abs(F.col(z) if isinstance(z, str) else z)

    def above(threshold: float) -> Column:
        # What rounds to more than a threshold is half a last decimal above it or more; rounding each score is slow.
        return a >= F.lit(float(round(Decimal(str(threshold)), STATUS_DECIMALS) + Decimal(5).scaleb(-STATUS_DECIMALS - 1)))

    return F.when(above(outlier), F.lit("outlier")).when(above(unusual), F.lit("unusual")).otherwise(F.lit("normal"))


def _with_deviation(df: DataFrame) -> DataFrame:
    if "deviation_from_peg" in df.columns:
        return df
    return peg_deviation(df)


def rolling_mean(ticks: DataFrame, span: int = SPAN_SECONDS, method: str = "prefix") -> DataFrame:
    """Trailing mean of each token's peg deviation at every tick."""
    s = frame_stats(_with_deviation(ticks), span=span, method=method)
    return s.select("token", "timestamp", "price", "deviation_from_peg", "rolling_mean_24h")


def rolling_stddev(
    ticks: DataFrame, span: int = SPAN_SECONDS, ddof: int = 0, method: str = "prefix"
) -> DataFrame:
    """Trailing standard deviation, population (``ddof=0``) or sample (``ddof=1``)."""
    s = frame_stats(_with_deviation(ticks), span=span, method=method)
    sd = stddev_pop_expr() if ddof == 0 else stddev_samp_expr()
    return s.select(
        "token", "timestamp", "price", "deviation_from_peg", sd.alias("rolling_stddev_24h")
    )


def rolling_count(ticks: DataFrame, span: int = SPAN_SECONDS, method: str = "prefix") -> DataFrame:
    """Rows of the same token in the trailing window, NULL prices included."""
    s = frame_stats(_with_deviation(ticks), span=span, method=method)
    return s.select("token", "timestamp", "price", "observations_24h")


def zscore(df: DataFrame, fallback: float | None = None) -> DataFrame:
    """Add ``zscore`` = (deviation - mean) / stddev when the stddev is
    positive, else ``fallback`` (NULL for the population model, 0 for the
    sample model). A NULL deviation with a positive stddev gives NULL."""
    sd = F.col("rolling_stddev_24h")
    z = (F.col("deviation_from_peg") - F.col("rolling_mean_24h")) / sd
    guarded = F.when(sd > 0, z)
    if fallback is not None:
        guarded = guarded.otherwise(F.lit(float(fallback)))
    return df.withColumn("zscore", guarded)


def zscore_status(df: DataFrame, unusual: float = UNUSUAL_Z, outlier: float = OUTLIER_Z) -> DataFrame:
    """Add ``zscore_status`` from ``zscore``."""
    return df.withColumn("zscore_status", zscore_status_expr("zscore", unusual, outlier))


def min_observations(df: DataFrame, n: int = 2) -> DataFrame:
    """Keep rows whose frame holds at least ``n`` ticks (applied after the
    window, so dropped rows still count in their neighbours' frames)."""
    return df.where(F.col("observations_24h") >= n)


def zscore_population(
    ticks: DataFrame,
    span: int = SPAN_SECONDS,
    min_observations_24h: int = 2,
    method: str = "prefix",
    stats: DataFrame | None = None,
) -> DataFrame:
    """Population z-score model.

    z = (deviation - mean) / stddev_pop when the stddev is positive, else NULL.
    Rows whose frame holds fewer than ``min_observations_24h`` ticks are
    dropped after the window, so they still count in their neighbours' frames.
    """
    s = frame_stats(_with_deviation(ticks), span=span, method=method, stats=stats)
    scored = zscore_status(zscore(s.withColumn("rolling_stddev_24h", stddev_pop_expr())))
    return min_observations(scored, min_observations_24h).select(*ZSCORE_POPULATION_COLUMNS)


def zscore_sample(
    ticks: DataFrame, span: int = SPAN_SECONDS, method: str = "prefix", stats: DataFrame | None = None
) -> DataFrame:
    """Sample z-score model used by the loaders.

    z = (deviation - mean) / stddev_samp when the stddev is positive (NULL for a
    NULL deviation), else 0. Every tick is kept, whatever its frame size.
    """
    s = frame_stats(_with_deviation(ticks), span=span, method=method, stats=stats)
    scored = zscore_status(zscore(s.withColumn("rolling_stddev_24h", stddev_samp_expr()), fallback=0.0))
    return scored.select(*ZSCORE_SAMPLE_COLUMNS)


def zscore_range(
    ticks: DataFrame,
    variant: str = "population",
    span: int = SPAN_SECONDS,
    min_observations_24h: int = 2,
    stats: DataFrame | None = None,
) -> tuple[float, float] | None:
    """Smallest and largest defined z-score of a model, read from the
    per-second statistics without joining them back to the ticks.

    Within a second every tick shares the frame mean and stddev, and
    (d - mean) / sd is monotonic in d for a positive sd, so the extremes come
    from the second's smallest and largest deviation, computed with the same
    double operations as the per-tick score. Returns None when no z-score is
    defined.
    """
    if stats is None:
        stats = second_stats(_with_deviation(ticks), span=span)
    sd = stddev_pop_expr() if variant == "population" else stddev_samp_expr()
    scored = stats.withColumn("_sd", sd).where(F.col("_sd") > 0)
    if variant == "population":
        scored = scored.where(F.col("observations_24h") >= min_observations_24h)
    mean = F.col("rolling_mean_24h")
    row = scored.agg(
        F.min((F.col("_lo") - mean) / F.col("_sd")).alias("lo"),
        F.max((F.col("_hi") - mean) / F.col("_sd")).alias("hi"),
    ).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"], row["hi"]


def zscore_for_period(
    ticks: DataFrame,
    start: int,
    end: int,
    span: int = SPAN_SECONDS,
    method: str = "prefix",
) -> DataFrame:
    """Population z-scores of the ticks in ``[start, end]``.

    The input is cut to ``[start - span, end]`` before the window, which reads
    the whole trailing frame of every tick in the period and nothing more; the
    cut is a plain filter, so it reaches the Parquet scan (and a day partition
    of the store). Rows before ``start`` are then trimmed.
    """
    t = F.col("timestamp")
    window_input = ticks.where((t >= F.lit(start - span)) & (t <= F.lit(end)))
    scored = zscore_population(window_input, span=span, method=method)
    return scored.where((t >= F.lit(start)) & (t <= F.lit(end)))
