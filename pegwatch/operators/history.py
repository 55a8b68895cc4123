"""Repairing and rebuilding price history: missed readings, clean ticks and each oracle's own rounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pegwatch.operators.health import deviation
from pegwatch.operators.ingest import resolve_feeds, scale_answer, valid_prices

TICK_KEY = ["timestamp", "token", "price"]
# A round id is the oracle's phase times this, plus a counter within the phase.
ROUNDS_PER_PHASE = 2**64
# Rounds of a token that one window partition orders.
ROUND_BLOCK = 65536


def missing_ticks(ticks: DataFrame, stored: DataFrame) -> DataFrame:
    """Each distinct tick (second, token and price) that ``stored`` does not hold."""
    return ticks.distinct().join(stored.select(*TICK_KEY), TICK_KEY, "left_anti").select(*ticks.columns)


def usable_price(price: str = "price") -> Column:
    """True for a finite price above 0, false for anything else, NULL and NaN included."""
    p = F.col(price)
    return F.coalesce((p > F.lit(0.0)) & (p < F.lit(float("inf"))), F.lit(False))


def clean_ticks(ticks: DataFrame) -> DataFrame:
    """One tick per second, token and price, so that models weigh a reading once.

    Tokens are upper-cased and lose surrounding spaces, unusable prices drop out, the deviation follows from the price,
    and the earliest load time stays.
    """
    rows = ticks.where(usable_price()).withColumn("token", F.upper(F.trim("token")))
    merged = rows.groupBy(*TICK_KEY).agg(F.min("loaded_at").alias("loaded_at"))
    return merged.select(*TICK_KEY, deviation().alias("deviation_from_1"), "loaded_at")


def round_history(rounds: DataFrame, feeds: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Each published round of a watched token once, with its price move and the rounds missed before it.

    The price is that of the newest poll, the largest on a tie. Missed rounds are unknown when the oracle moved to a new
    phase. A token's rounds are ordered in blocks, and one row per block is carried on to the next, so a long history
    does not land in one task.
    """
    valid = scale_answer(valid_prices(resolve_feeds(rounds, feeds, watchlist, "round_id", "updated_at")))
    number = F.col("round_id")

    def start_of(size: int) -> Column:
        return number - number % F.lit(str(size)).cast("decimal(25,0)")

    seen = (
        valid.where(number.isNotNull())
        .groupBy(F.col("token_symbol").alias("token"), "round_id")
        .agg(
            F.max(F.struct("polled_at", "price"))["price"].alias("price"),
            F.max("updated_at").alias("updated_at"),
            F.min("polled_at").alias("first_seen"),
            F.max("polled_at").alias("last_seen"),
            F.count_distinct("polled_at").alias("polls"),
        )
        .withColumn("_block", start_of(ROUND_BLOCK))
    )
    this = F.struct("round_id", "price")
    ends = seen.groupBy("token", "_block").agg(F.max(this).alias("_end"))
    carried = ends.select(
        "token", "_block", F.lag("_end").over(Window.partitionBy("token").orderBy("_block")).alias("_carried")
    )
    within = F.lag(this).over(Window.partitionBy("token", "_block").orderBy("round_id"))
    ordered = seen.withColumn("_within", within).join(carried, ["token", "_block"])
    linked = ordered.withColumn("_previous", F.coalesce("_within", "_carried"))
    previous = F.col("_previous.round_id")
    phase = F.lit(str(ROUNDS_PER_PHASE)).cast("decimal(25,0)")
    same_phase = start_of(ROUNDS_PER_PHASE) == previous - previous % phase
    return linked.select(
        "token",
        "round_id",
        "price",
        "updated_at",
        "first_seen",
        "last_seen",
        "polls",
        (F.col("price") - F.col("_previous.price")).alias("price_change"),
        F.when(same_phase, number - previous - F.lit(1)).cast("decimal(25,0)").alias("missed_rounds"),
    )
