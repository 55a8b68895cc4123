"""From landed oracle readings to validated ticks.

A reading belongs to a token when the token is on the watchlist (exact,
case-sensitive match; repeats count once) and the reading's feed address
equals the token's registered address ignoring letter case. Its price is the
fixed-point answer divided by ``10^decimals``; readings without an answer or
scale, or with a price that is not positive, are dropped while other tokens
still load.

The registry side of every join is tiny and is broadcast after a size check,
so the readings themselves are never shuffled on the way to the store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pegwatch.functions.scalar import epoch_seconds
from pegwatch.operators.health import PEG
from pegwatch.operators.sizing import broadcast_if_small
from pegwatch.schemas import SNAPSHOT_COLUMNS


class NoValidReadings(RuntimeError):
    """Raised when a run produced no valid price at all."""


def feed_key(address: str | Column) -> Column:
    """Case-insensitive form of a feed address used for matching."""
    c = F.col(address) if isinstance(address, str) else address
    return F.lower(c)


def watched_feeds(feeds: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Registered feeds whose symbol is on the watchlist: (token_symbol, _feed)."""
    watched = feeds.join(watchlist.select("token_symbol"), "token_symbol", "left_semi")
    return watched.select("token_symbol", feed_key("feed_address").alias("_feed"))


def resolve_feeds(
    rounds: DataFrame, feeds: DataFrame, watchlist: DataFrame, *more: str
) -> DataFrame:
    """Label each reading of a watched feed with its token symbol; ``more``
    names further columns of ``rounds`` to keep.

    Readings of unknown or unwatched feeds drop out; nothing is validated here.
    """
    registry = broadcast_if_small(watched_feeds(feeds, watchlist))
    joined = rounds.join(registry, feed_key(rounds["feed_address"]) == registry["_feed"], "inner")
    return joined.select(
        "token_symbol", rounds["feed_address"], "polled_at", "answer", "decimals", *more
    )


def price_expr(answer: str = "answer", decimals: str = "decimals") -> Column:
    """Fixed-point answer as a double divided by ten to the scale (NULL when
    either is missing, or when the scale underflows ten's power to zero)."""
    return F.try_divide(F.col(answer).cast("double"), F.pow(F.lit(10.0), F.col(decimals).cast("double")))


def valid_reading_expr(answer: str = "answer", decimals: str = "decimals") -> Column:
    """True for a reading with an answer, a scale and a positive price.

    A missing answer or scale makes the price NULL, which is not positive,
    and a decimal answer cannot give NaN, so one comparison decides.
    """
    return F.coalesce(price_expr(answer, decimals) > F.lit(0.0), F.lit(False))


def scale_answer(df: DataFrame) -> DataFrame:
    """Add ``price`` from the fixed-point answer."""
    return df.withColumn("price", price_expr())


def valid_prices(df: DataFrame) -> DataFrame:
    """Keep readings with a positive price (failed reads and zeros drop)."""
    return df.where(valid_reading_expr())


def tick_deviation(df: DataFrame, peg: float = PEG, name: str = "deviation_from_peg") -> DataFrame:
    """Signed distance of the price from the peg."""
    return df.withColumn(name, F.col("price") - F.lit(peg))


def stamp_ticks(df: DataFrame, column: str = "polled_at") -> DataFrame:
    """``timestamp`` = whole epoch seconds of the poll time (the round's own
    update time is ignored)."""
    return df.withColumn("timestamp", epoch_seconds(column))


def snapshot_columns(df: DataFrame) -> DataFrame:
    """The four snapshot columns in their fixed order."""
    return df.select(*SNAPSHOT_COLUMNS)


def require_rows(df: DataFrame, what: str = "reading") -> DataFrame:
    """Fail when ``df`` is empty; reads at most one row to decide."""
    if df.isEmpty():
        raise NoValidReadings(f"no valid {what}: every token failed")
    return df


def price_snapshot(
    rounds: DataFrame, feeds: DataFrame, watchlist: DataFrame, require: bool = True
) -> DataFrame:
    """Resolve, scale, validate and stamp readings into snapshot rows."""
    resolved = resolve_feeds(rounds, feeds, watchlist)
    snap = snapshot_columns(
        tick_deviation(stamp_ticks(scale_answer(valid_prices(resolved))))
    )
    return require_rows(snap) if require else snap


def sort_snapshot(df: DataFrame) -> DataFrame:
    """Order a snapshot by symbol, then time, so that a busy symbol is sorted by several tasks."""
    return df.orderBy("token_symbol", "timestamp")


def conform_ticks(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows in the tick-store layout; the landed deviation is kept
    as ``deviation_from_1`` and no load time is attached yet."""
    return snapshots.select(
        "timestamp",
        F.col("token_symbol").alias("token"),
        "price",
        F.col("deviation_from_peg").alias("deviation_from_1"),
    )


def readings_to_ticks(
    rounds: DataFrame, feeds: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Validated tick rows (without load time) from landed readings."""
    snap = price_snapshot(rounds, feeds, watchlist, require=False)
    return conform_ticks(snap)


def unresolved_tokens(rounds: DataFrame, feeds: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Watched symbols that produced no price, with the reason.

    'no_feed': no registry row carries the symbol. 'no_valid_reading': the
    symbol's feed exists but none of its readings has a valid price.
    Readings are first reduced to the distinct registered feeds with a valid
    reading (a map-side aggregate), so only a handful of keys meet the
    watchlist.
    """
    wanted = watchlist.select("token_symbol").where(F.col("token_symbol").isNotNull()).distinct()
    no_feed = wanted.join(feeds.select("token_symbol"), "token_symbol", "left_anti").withColumn(
        "reason", F.lit("no_feed")
    )
    registry = feeds.select("token_symbol", feed_key("feed_address").alias("_feed"))
    with_feed = wanted.join(registry, "token_symbol", "inner")
    keys = broadcast_if_small(registry.select("_feed").distinct())
    live = (
        rounds.where(valid_reading_expr())
        .select(feed_key("feed_address").alias("_feed"))
        .join(keys, "_feed", "left_semi")
        .distinct()
    )
    alive = with_feed.join(live, "_feed", "left_semi").select("token_symbol").distinct()
    dead = with_feed.select("token_symbol").distinct().join(alive, "token_symbol", "left_anti")
    return no_feed.unionByName(dead.withColumn("reason", F.lit("no_valid_reading")))


def rejected_readings(rounds: DataFrame, feeds: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Every reading the ingest drops, with the first reason that applies:
    'unknown_feed', 'not_watched', 'failed_read', 'non_positive_price'."""
    listed = watchlist.select("token_symbol").distinct().withColumn("_listed", F.lit(True))
    per_feed = (
        feeds.join(listed, "token_symbol", "left")
        .groupBy(feed_key("feed_address").alias("_feed"))
        .agg(F.max(F.coalesce(F.col("_listed"), F.lit(False))).alias("_watched"))
    )
    lookup = broadcast_if_small(per_feed)
    joined = rounds.join(lookup, feed_key(rounds["feed_address"]) == lookup["_feed"], "left")
    reason = (
        F.when(F.col("_feed").isNull(), F.lit("unknown_feed"))
        .when(~F.col("_watched"), F.lit("not_watched"))
        .when(F.col("answer").isNull() | F.col("decimals").isNull(), F.lit("failed_read"))
        .when(~valid_reading_expr(), F.lit("non_positive_price"))
    )
    return (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(rounds["feed_address"], "polled_at", "answer", "decimals", "reason")
    )


def feed_staleness(
    rounds: DataFrame, feeds: DataFrame, watchlist: DataFrame, bucket_seconds: int = 86400
) -> DataFrame:
    """Health of each watched feed: readings, failed reads, first and last
    valid poll, the longest time a poll came after the round it returned was
    published (an oracle that repeats one old round stands out), and the longest gap in whole seconds between consecutive
    valid polls. A watched feed without readings is listed with zero counts.

    Valid polls are first reduced to distinct (token, second) pairs with a
    map-side aggregate, so the work is bounded by feeds x seconds of history.
    Gaps inside a day come from a window over one (token, day) at a time; a
    gap that spans midnight is the distance from a day's last valid second to
    the next day's first, taken over one row per (token, day). A busy feed
    therefore never lands in a single task.
    """
    resolved = resolve_feeds(rounds, feeds, watchlist, "updated_at")
    failed = F.col("answer").isNull() | F.col("decimals").isNull()
    counts = resolved.groupBy("token_symbol").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(valid_reading_expr(), F.lit(1))).alias("valid_readings"),
        F.count(F.when(failed, F.lit(1))).alias("failed_reads"),
        F.min(F.when(valid_reading_expr(), F.col("polled_at"))).alias("first_valid_at"),
        F.max(F.when(valid_reading_expr(), F.col("polled_at"))).alias("last_valid_at"),
        F.max(F.when(valid_reading_expr(), epoch_seconds("polled_at") - F.col("updated_at"))).alias("longest_lag_seconds"),
    )
    seconds = (
        resolved.where(valid_reading_expr())
        .select("token_symbol", epoch_seconds("polled_at").alias("sec"))
        .distinct()
        .withColumn("_day", F.floor(F.col("sec") / F.lit(bucket_seconds)))
    )
    in_day = Window.partitionBy("token_symbol", "_day").orderBy("sec")
    days = (
        seconds.withColumn("_gap", F.col("sec") - F.lag("sec").over(in_day))
        .groupBy("token_symbol", "_day")
        .agg(F.min("sec").alias("_first"), F.max("sec").alias("_last"), F.max("_gap").alias("_gap"))
    )
    across = Window.partitionBy("token_symbol").orderBy("_day")
    gaps = (
        days.withColumn("_cross", F.col("_first") - F.lag("_last").over(across))
        .groupBy("token_symbol")
        .agg(F.greatest(F.max("_gap"), F.max("_cross")).alias("longest_gap_seconds"))
    )
    watched = watched_feeds(feeds, watchlist).select("token_symbol", F.col("_feed").alias("feed"))
    out = watched.join(counts, "token_symbol", "left").join(gaps, "token_symbol", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "token_symbol",
        "feed",
        F.coalesce("readings", zero).alias("readings"),
        F.coalesce("valid_readings", zero).alias("valid_readings"),
        F.coalesce("failed_reads", zero).alias("failed_reads"),
        (F.col("failed_reads") / F.col("readings")).alias("failed_share"),
        "first_valid_at",
        "last_valid_at",
        "longest_gap_seconds",
        "longest_lag_seconds",
    )
