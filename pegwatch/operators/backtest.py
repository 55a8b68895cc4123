"""Backtest of the z-score alarm: does an outlier announce that a token is about to leave its peg?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pegwatch.operators.health import PEG, peg_status_expr
from pegwatch.operators.rolling import second_stats, stddev_pop_expr, zscore_status_expr
from pegwatch.session import ensure_checkpoint_dir

HORIZON_SECONDS = 86400


def graded_seconds(health: DataFrame) -> DataFrame:
    """Each second of a token with a price: whether any tick was critical, and if none was, whether any was an outlier.

    Ticks of one second share their frame, so its smallest and largest deviation decide for all of them.
    """
    sd = stddev_pop_expr()

    def either(test) -> Column:
        return test(F.col("_lo")) | test(F.col("_hi"))

    critical = either(lambda d: peg_status_expr(d + F.lit(PEG)) == F.lit("critical"))
    outlier = either(lambda d: zscore_status_expr(F.when(sd > 0, (d - F.col("rolling_mean_24h")) / sd)) == F.lit("outlier"))
    seconds = second_stats(health).where(F.col("_lo").isNotNull())
    return seconds.select("token", "timestamp", critical.alias("critical"), (~critical & outlier).alias("alarm"))


def depeg_starts(seconds: DataFrame) -> DataFrame:
    """Add ``start``: a critical second whose previous second is not critical, or that has none.

    Seconds are compared within a day, and one row per day is carried on to the next.
    """
    days = seconds.withColumn("_day", F.floor(F.col("timestamp") / F.lit(86400)))
    ends = days.groupBy("token", "_day").agg(F.max_by("critical", "timestamp").alias("_end"))
    carried = ends.select("token", "_day", F.lag("_end").over(Window.partitionBy("token").orderBy("_day")).alias("_carried"))
    within = F.lag("critical").over(Window.partitionBy("token", "_day").orderBy("timestamp"))
    previous = F.coalesce("_within", "_carried", F.lit(False))
    joined = days.withColumn("_within", within).join(carried, ["token", "_day"])
    return joined.withColumn("start", F.col("critical") & ~previous).drop("_day", "_within", "_carried")


def outlier_backtest(health: DataFrame, horizon: int = HORIZON_SECONDS) -> DataFrame:
    """Per token: depegs, those announced by an alarm up to ``horizon`` seconds before, how early, and false alarms.

    Time is cut into blocks of one horizon. Each event is placed in its own block and in the one before, so that one
    window per (token, block), read backwards, tells every alarm its next depeg, and every depeg its earliest alarm.
    """
    ensure_checkpoint_dir(health.sparkSession)
    seconds = graded_seconds(health).checkpoint()
    t, width = F.col("timestamp"), F.lit(horizon)
    block = F.floor(t / width)

    def place(at_block: Column, at: Column, role: str) -> Column:
        return F.struct(at_block.alias("block"), at.alias("at"), F.lit(role).alias("role"))

    places = F.when(
        F.col("start"), F.array(place(block, t, "depeg"), place(block - 1, t, "depeg"), place(block - 1, t - width, "seek alarm"))
    ).when(F.col("alarm"), F.array(place(block, t, "alarm"), place(block - 1, t, "alarm"), place(block, t, "seek depeg")))
    events = depeg_starts(seconds).select("token", F.inline(places))

    role, at = F.col("role"), F.col("at")
    # At the same second events come first, so that an alarm exactly one horizon ahead counts.
    later = (
        Window.partitionBy("token", "block")
        .orderBy(at.desc(), role.startswith("seek"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    answered = events.select(
        "token",
        "role",
        "at",
        F.min(F.when(role == "alarm", at)).over(later).alias("next_alarm"),
        F.min(F.when(role == "depeg", at)).over(later).alias("next_depeg"),
    )
    is_depeg, is_alarm = role == "seek alarm", role == "seek depeg"
    lead = F.when(is_depeg & (F.col("next_alarm") < at + width), at + width - F.col("next_alarm"))
    in_time = F.coalesce(F.col("next_depeg") <= at + width, F.lit(False))
    counts = answered.groupBy("token").agg(
        F.count_if(is_depeg).alias("depegs"),
        F.count(lead).alias("announced_depegs"),
        F.count_if(is_alarm).alias("alarms"),
        F.count_if(is_alarm & ~in_time).alias("false_alarms"),
        F.avg(lead).alias("mean_lead_seconds"),
    )
    every = seconds.select("token").distinct().join(counts, "token", "left")
    return every.fillna(0, ["depegs", "announced_depegs", "alarms", "false_alarms"])
