"""Report tables behind the deviation and z-score dashboards.

Every function takes health rows (``peg_health``) or z-score rows
(``zscore_population``) and returns a DataFrame. Matrices are kept in long
form (one row per second and token); ``pivot_wide`` turns one into the wide
layout for display. Filters on a token are exact, case-sensitive equality and
are applied before any limit, so they reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pegwatch.functions.scalar import format_fixed, format_time, status_label, to_datetime
from pegwatch.operators.health import exclude_tokens, for_token
from pegwatch.operators.ordering import newest_first, newest_key, number_rows, oldest_first, top_n
from pegwatch.operators.sizing import broadcast_if_small
from pegwatch.session import ensure_checkpoint_dir

DEFAULT_EXCLUDED = ("DAI",)
HEALTH_SLICE_ROWS = 1000
ZSCORE_SLICE_ROWS = 5000
RECENT_PRICE_ROWS = 50
RECENT_ZSCORE_ROWS = 100
HISTOGRAM_BINS = 30


def with_datetime(df: DataFrame, name: str = "datetime") -> DataFrame:
    """Add the naive UTC date-time of ``timestamp``."""
    return df.withColumn(name, to_datetime("timestamp"))


def busiest_token(ticks: DataFrame) -> str | None:
    """The token with the most rows; ties go to the smallest string."""
    row = (
        ticks.groupBy("token")
        .count()
        .orderBy(F.col("count").desc(), F.col("token").asc())
        .select("token")
        .first()
    )
    return None if row is None else row["token"]


def token_series(health: DataFrame, exclude=DEFAULT_EXCLUDED) -> DataFrame:
    """Long-form price and deviation series per token; NULL prices stay."""
    return with_datetime(exclude_tokens(health, exclude)).select(
        "datetime", "token", "price", "deviation_from_peg"
    )


def pivot_long(df: DataFrame, value: str, strict: bool = False) -> DataFrame:
    """Mean of non-NULL ``value`` per (datetime, token); missing cells stay
    missing. With ``strict`` a repeated cell fails the query."""
    agg = [F.avg(value).alias(value)]
    if strict:
        agg.append(F.count(F.lit(1)).alias("_cells"))
    cells = with_datetime(df).groupBy("datetime", "token").agg(*agg)
    if strict:
        cells = cells.withColumn(
            value,
            F.when(
                F.col("_cells") > 1,
                F.raise_error(F.lit("a (datetime, token) cell occurs more than once")),
            ).otherwise(F.col(value)),
        ).drop("_cells")
    return cells.select("datetime", "token", value)


def pivot_wide(long: DataFrame, value: str, tokens: list[str]) -> DataFrame:
    """Time-by-token matrix with one column per listed token."""
    return long.groupBy("datetime").pivot("token", tokens).agg(F.first(value))


def pivot_prices(health: DataFrame, strict: bool = False) -> DataFrame:
    return pivot_long(health, "price", strict)


def pivot_deviations(health: DataFrame, strict: bool = False) -> DataFrame:
    return pivot_long(health, "deviation_from_peg", strict)


def cross_token_mean(health: DataFrame, exclude=DEFAULT_EXCLUDED) -> DataFrame:
    """Mean price and deviation over the tokens present at each second; each
    token weighs once however many rows it has in that second."""
    rows = with_datetime(exclude_tokens(health, exclude))
    cells = rows.groupBy("datetime", "token").agg(
        F.avg("price").alias("price"), F.avg("deviation_from_peg").alias("deviation_from_peg")
    )
    return cells.groupBy("datetime").agg(
        F.avg("price").alias("price"), F.avg("deviation_from_peg").alias("deviation_from_peg")
    )


def latest_per_token(health: DataFrame, exclude=DEFAULT_EXCLUDED) -> DataFrame:
    """Newest health values per token, each column from the newest row where
    that column is not NULL. One aggregate with partial (map-side) steps."""
    rows = exclude_tokens(health, exclude)
    order = newest_key()

    def newest(c: str) -> Column:
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c)

    cols = ["timestamp", "price", "deviation_from_peg", "deviation_from_peg_pct", "peg_status"]
    return rows.groupBy("token").agg(*[newest(c) for c in cols]).select("token", *cols)


def newest_per_token(df: DataFrame, columns: list[str]) -> DataFrame:
    """The newest whole row of every token (timestamp, then price, NULL last)."""
    picked = df.groupBy("token").agg(
        F.max_by(F.struct(*[F.col(c) for c in columns]), newest_key()).alias("_row")
    )
    return picked.select("token", *[F.col("_row")[c].alias(c) for c in columns])


def zscore_heatmap(zscores: DataFrame, exclude=DEFAULT_EXCLUDED) -> DataFrame:
    """Mean of defined z-scores per (token, datetime); cells with no defined
    score are dropped."""
    rows = with_datetime(exclude_tokens(zscores, exclude)).where(F.col("zscore").isNotNull())
    return rows.groupBy("token", "datetime").agg(F.avg("zscore").alias("zscore"))


def zscore_pivot(zscores: DataFrame, exclude=DEFAULT_EXCLUDED, strict: bool = False) -> DataFrame:
    """Long-form z-score matrix; cells whose scores are all undefined stay."""
    return pivot_long(exclude_tokens(zscores, exclude), "zscore", strict)


HISTOGRAM_SCHEMA = T.StructType(
    [
        T.StructField("bin", T.IntegerType()),
        T.StructField("bin_start", T.DoubleType()),
        T.StructField("bin_end", T.DoubleType()),
        T.StructField("frequency", T.LongType()),
    ]
)


def zscore_histogram(
    zscores: DataFrame, bins: int = HISTOGRAM_BINS, token: str | None = None,
    exclude=DEFAULT_EXCLUDED, value_range: tuple[float, float] | None = None,
) -> DataFrame:
    """Counts of defined z-scores in ``bins`` equal-width bins from the
    smallest to the largest score; the largest lands in the last bin and a
    flat series in bin 1. The range is two numbers read first (or passed in
    as ``value_range``, e.g. from ``rolling.zscore_range``), then the binning
    is one grouped count."""
    rows = for_token(exclude_tokens(zscores, exclude), token).where(F.col("zscore").isNotNull())
    spark = zscores.sparkSession
    if value_range is None:
        rng = rows.agg(F.min("zscore").alias("lo"), F.max("zscore").alias("hi")).first()
        value_range = None if rng is None or rng["lo"] is None else (rng["lo"], rng["hi"])
    if value_range is None:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    lo, hi = F.lit(value_range[0]), F.lit(value_range[1])
    width = hi - lo
    z = F.col("zscore")
    raw_bin = F.floor(F.lit(float(bins)) * (z - lo) / width) + F.lit(1)
    bin_no = F.when(width == 0, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).cast("int")
    counted = rows.select(bin_no.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("frequency"))
    b = F.col("bin")
    return counted.select(
        "bin",
        (lo + (b - F.lit(1)) * width / F.lit(float(bins))).alias("bin_start"),
        (lo + b * width / F.lit(float(bins))).alias("bin_end"),
        "frequency",
    )


def status_counts(
    zscores: DataFrame, exclude=DEFAULT_EXCLUDED, column: str = "zscore_status"
) -> DataFrame:
    """Rows per status, ranked by count (ties by status); absent statuses
    are omitted. Statuses are a fixed set of three, so the ranking sees at
    most three rows."""
    counts = exclude_tokens(zscores, exclude).groupBy(column).agg(
        F.count(F.lit(1)).alias("count")
    )
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col(column).asc()))
    return counts.withColumn("rank", rank.cast("int"))


def distinct_tokens(ticks: DataFrame) -> DataFrame:
    """Tokens in order of first appearance (ties by token), numbered from 1."""
    firsts = ticks.groupBy("token").agg(F.min("timestamp").alias("first_timestamp"))
    numbered = number_rows(firsts, [F.col("first_timestamp").asc(), F.col("token").asc()])
    return numbered.select("token", "first_timestamp", F.col("position").cast("int").alias("position"))


def model_order(health: DataFrame) -> DataFrame:
    """Health rows numbered by token ascending, then newest first within a
    token (price descending, NULL last)."""
    cols = ["token", "timestamp", "price", "deviation_from_peg", "peg_status"]
    order = [F.col("token").asc(), F.col("timestamp").desc(), F.col("price").desc_nulls_last()]
    numbered = number_rows(health.select(*cols), order)
    return numbered.select(F.col("position").cast("bigint").alias("position"), *cols)


HEALTH_SLICE_COLUMNS = [
    "timestamp", "token", "price", "deviation_from_peg", "deviation_from_peg_pct", "peg_status",
]


def health_slice(health: DataFrame, token: str | None = None, n: int = HEALTH_SLICE_ROWS) -> DataFrame:
    """Newest ``n`` health rows in total (not per token), position 1 newest."""
    rows = for_token(health, token)
    head = top_n(rows, newest_first(), n)
    return with_datetime(head).select(
        F.col("position").cast("int").alias("position"), *HEALTH_SLICE_COLUMNS, "datetime"
    )


def chronological_health(health: DataFrame, n: int = HEALTH_SLICE_ROWS) -> DataFrame:
    """The newest ``n`` health rows, numbered oldest first."""
    head = health.orderBy(*newest_first()).limit(n)
    numbered = head.withColumn("position", F.row_number().over(Window.orderBy(*oldest_first())))
    return with_datetime(numbered).select(
        F.col("position").cast("int").alias("position"), *HEALTH_SLICE_COLUMNS, "datetime"
    )


ZSCORE_SLICE_COLUMNS = [
    "timestamp", "token", "price", "deviation_from_peg", "rolling_mean_24h",
    "rolling_stddev_24h", "zscore", "zscore_status",
]


def zscore_slice(zscores: DataFrame, token: str | None = None, n: int = ZSCORE_SLICE_ROWS) -> DataFrame:
    """Newest ``n`` z-score rows in total, position 1 newest."""
    head = top_n(for_token(zscores, token), newest_first(), n)
    return with_datetime(head).select(
        F.col("position").cast("int").alias("position"), *ZSCORE_SLICE_COLUMNS, "datetime"
    )


def health_for_token(health: DataFrame, token: str, n: int = HEALTH_SLICE_ROWS) -> DataFrame:
    """Newest ``n`` health rows of one token (filter before the limit)."""
    head = top_n(for_token(health, token), newest_first(with_token=False), n)
    return head.select(F.col("position").cast("int").alias("position"), *HEALTH_SLICE_COLUMNS)


def current_health(health: DataFrame, token: str) -> DataFrame:
    """The newest health row of one token."""
    head = for_token(health, token).orderBy(*newest_first(with_token=False)).limit(1)
    return head.select(
        "token", "timestamp", "price", "deviation_from_peg", "deviation_from_peg_pct", "peg_status"
    )


ZSCORE_CARD_COLUMNS = [
    "token", "timestamp", "zscore", "rolling_mean_24h", "rolling_stddev_24h", "zscore_status",
]


def current_zscore(
    zscores: DataFrame, token: str, as_coded: bool = False, n: int = ZSCORE_SLICE_ROWS
) -> DataFrame:
    """The z-score card of one token.

    By default the newest scored row. With ``as_coded`` the dashboard's own
    pick: the last of the newest ``n`` rows, i.e. the oldest row of that slice.
    """
    rows = for_token(zscores, token)
    if as_coded:
        head = rows.orderBy(*newest_first(with_token=False)).limit(n)
        pick = head.orderBy(*oldest_first(with_token=False)).limit(1)
    else:
        pick = rows.orderBy(*newest_first(with_token=False)).limit(1)
    return pick.select(*ZSCORE_CARD_COLUMNS)


def recent_prices(
    health: DataFrame,
    n: int = RECENT_PRICE_ROWS,
    slice_rows: int = HEALTH_SLICE_ROWS,
    exclude=DEFAULT_EXCLUDED,
    as_coded: bool = False,
) -> DataFrame:
    """Recent price table with formatted times.

    Excluded tokens are removed after the slice limit, so they still use up
    places. By default the ``n`` newest remaining rows, newest first; with
    ``as_coded`` the ``n`` oldest remaining rows, oldest first.
    """
    head = exclude_tokens(health.orderBy(*newest_first()).limit(slice_rows), exclude)
    order = oldest_first() if as_coded else newest_first()
    table = top_n(head, order, n)
    return table.select(
        F.col("position").cast("int").alias("position"),
        format_time("timestamp").alias("time_text"),
        "token",
        "price",
        "deviation_from_peg_pct",
        "peg_status",
    )


def recent_zscores(
    zscores: DataFrame,
    n: int = RECENT_ZSCORE_ROWS,
    slice_rows: int = ZSCORE_SLICE_ROWS,
    exclude=DEFAULT_EXCLUDED,
) -> DataFrame:
    """The ``n`` newest scored rows left after removing excluded tokens from
    the newest ``slice_rows``."""
    head = exclude_tokens(zscores.orderBy(*newest_first()).limit(slice_rows), exclude)
    table = top_n(head, newest_first(), n)
    return table.select(
        F.col("position").cast("int").alias("position"),
        format_time("timestamp").alias("time_text"),
        "token",
        "zscore",
        "zscore_status",
        "deviation_from_peg",
    )


def epoch_to_datetime(ticks: DataFrame) -> DataFrame:
    """Each distinct stored second with its naive UTC date-time."""
    return ticks.select("timestamp").distinct().select("timestamp", to_datetime("timestamp").alias("datetime"))


def format_times(ticks: DataFrame) -> DataFrame:
    """Each distinct stored second as display text."""
    return ticks.select("timestamp").distinct().select("timestamp", format_time("timestamp").alias("time_text"))


def newest_scores(health: DataFrame) -> DataFrame:
    """The newest scored row of every token in the population model, without scoring the history.

    The frame of a token's newest tick is its last 24 hours, so one aggregate over these gives the row. Only tokens
    whose newest tick is alone in its frame, and thus not scored, are scored as a whole.
    """
    from pegwatch.operators.rolling import SPAN_SECONDS, stddev_pop_expr, zscore, zscore_population, zscore_status

    columns = ["zscore", "rolling_mean_24h", "rolling_stddev_24h", "zscore_status"]
    last = health.groupBy(F.col("token").alias("_token")).agg(F.max("timestamp").alias("_last"))
    same = F.col("token").eqNullSafe(F.col("_token")) & (F.col("timestamp") >= F.col("_last") - F.lit(SPAN_SECONDS))
    d = F.col("deviation_from_peg")
    frames = health.join(broadcast_if_small(last), same).groupBy("token").agg(
        F.count("*").alias("_rows"),
        F.count(d).alias("_n"),
        F.avg(d).alias("rolling_mean_24h"),
        F.when(F.min(d) == F.max(d), F.lit(0.0)).otherwise(F.var_pop(d) * F.count(d)).alias("_m2"),
        F.max(F.when(F.col("timestamp") == F.col("_last"), d)).alias("deviation_from_peg"),
    )
    scored = zscore_status(zscore(frames.withColumn("rolling_stddev_24h", stddev_pop_expr())))
    alone = scored.where("_rows < 2").select(F.col("token").alias("_token"))
    rest = zscore_population(health.join(alone, F.col("token").eqNullSafe(F.col("_token")), "left_semi"))
    return scored.where("_rows >= 2").select("token", *columns).union(newest_per_token(rest, columns))


def current_cards(health: DataFrame, zscores: DataFrame | None = None) -> DataFrame:
    """Newest health row and newest scored row of every token, side by side.

    Both sides are one row per token; a token without scored rows keeps NULL
    z-score values. Without ``zscores``, only each token's newest tick is scored.
    """
    h = newest_per_token(health, ["timestamp", "price", "deviation_from_peg", "deviation_from_peg_pct", "peg_status"])
    columns = ["zscore", "rolling_mean_24h", "rolling_stddev_24h", "zscore_status"]
    z = newest_scores(health) if zscores is None else newest_per_token(zscores, columns)
    return h.join(z, "token", "left")


def format_metrics(health: DataFrame, zscores: DataFrame | None = None) -> DataFrame:
    """Display strings of each token's current metrics."""
    cards = current_cards(health, zscores)
    return cards.select(
        "token",
        format_fixed("price", 6, prefix="$").alias("price_text"),
        format_fixed("deviation_from_peg", 6).alias("deviation_text"),
        format_fixed("deviation_from_peg_pct", 4, suffix="%").alias("pct_text"),
        format_fixed("rolling_mean_24h", 6).alias("mean_text"),
        format_fixed("rolling_stddev_24h", 6).alias("stddev_text"),
        format_fixed("zscore", 3).alias("zscore_text"),
    )


def status_labels(health: DataFrame, zscores: DataFrame | None = None) -> DataFrame:
    """Title-cased peg and z-score status of each token's newest rows;
    'Unknown' when a token has no scored row."""
    cards = current_cards(health, zscores)
    return cards.select(
        "token",
        status_label("peg_status").alias("peg_label"),
        F.coalesce(status_label("zscore_status"), F.lit("Unknown")).alias("zscore_label"),
    )


# Headings of the two tables of recent rows.
PRICE_HEADINGS = {
    "position": "Position", "time_text": "Timestamp", "token": "Token", "price": "Price", "deviation_from_peg_pct": "Deviation %", "peg_status": "Status",
}
ZSCORE_HEADINGS = {
    "position": "Position", "time_text": "Timestamp", "token": "Token", "zscore": "Z-Score", "zscore_status": "Status", "deviation_from_peg": "Deviation",
}


def display_columns(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Select and relabel report columns for display, in the given order."""
    return df.select(*[F.col(c).alias(label) for c, label in labels.items()])


def deviation_report(health: DataFrame, token: str | None = None, exclude=DEFAULT_EXCLUDED) -> dict[str, DataFrame]:
    """Every table behind the deviation page, built over one slice.

    The newest ``HEALTH_SLICE_ROWS`` health rows (of one token, or all) are
    the slice; excluded tokens are removed after the limit, as the page does.
    The slice is at most a thousand rows, so it is cached once and the
    report tables are computed from it.
    """
    head = for_token(health, token).orderBy(*newest_first()).limit(HEALTH_SLICE_ROWS).cache()
    shown = exclude_tokens(head, exclude)
    tables = {
        "slice": health_slice(health, token),
        "chronological": chronological_health(for_token(health, token)),
        "price_matrix": pivot_prices(shown),
        "deviation_matrix": pivot_deviations(shown),
        "cross_token_mean": cross_token_mean(shown, ()),
        "latest": latest_per_token(shown, ()),
        "tokens": distinct_tokens(shown),
        "series": token_series(shown, ()),
        "recent_prices": recent_prices(head, exclude=exclude),
        "recent_prices_as_coded": recent_prices(head, exclude=exclude, as_coded=True),
    }
    if token:
        tables["current"] = current_health(head, token)
    return tables


def zscore_report(zscores: DataFrame, token: str | None = None, exclude=DEFAULT_EXCLUDED) -> dict[str, DataFrame]:
    """Every table behind the z-score page, built over one cached slice of
    the newest ``ZSCORE_SLICE_ROWS`` scored rows."""
    head = for_token(zscores, token).orderBy(*newest_first()).limit(ZSCORE_SLICE_ROWS).cache()
    shown = exclude_tokens(head, exclude)
    tables = {
        "slice": zscore_slice(zscores, token),
        "heatmap": zscore_heatmap(shown, ()),
        "matrix": zscore_pivot(shown, ()),
        "histogram": zscore_histogram(shown, exclude=()),
        "status_counts": status_counts(shown, ()),
        "tokens": distinct_tokens(shown),
        "series": with_datetime(shown).select("datetime", "token", "zscore", "deviation_from_peg"),
        "recent": recent_zscores(head, exclude=exclude),
    }
    if token:
        tables["current"] = current_zscore(head, token)
        tables["current_as_coded"] = current_zscore(head, token, as_coded=True)
    return tables


def daily_peg_summary(health: DataFrame) -> DataFrame:
    """Per token and UTC day: ticks, ticks in each band, the healthy share,
    price range, mean deviation and largest absolute deviation.

    One grouped aggregate with map-side partial aggregation; a busy token is
    spread over its days.
    """
    status = F.col("peg_status")

    def band(name: str) -> Column:
        return F.count(F.when(status == F.lit(name), F.lit(1))).alias(name)

    daily = health.groupBy("token", F.to_date(to_datetime("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("ticks"),
        band("healthy"),
        band("warning"),
        band("critical"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("deviation_from_peg").alias("mean_deviation"),
        F.max("abs_deviation_from_peg").alias("max_abs_deviation"),
    )
    return daily.select(
        "token", "day", "ticks", "healthy", "warning", "critical",
        (F.col("healthy") / F.col("ticks")).alias("healthy_share"),
        "min_price", "max_price", "mean_deviation", "max_abs_deviation",
    )


def newest_zscore_rows(
    health: DataFrame, n: int, token: str | None = None, span: int | None = None
) -> DataFrame:
    """The newest ``n`` rows of the population z-score model (of one token,
    or all), without scoring the whole history.

    The n-th newest health row gives a cut-off second. Only ticks from one
    span before the cut-off are scored, which holds the full frame of every
    tick at or after it, and the scored ticks at or after the cut-off are
    kept. Model rows are a subset of health rows, so when at least ``n`` of
    them remain they include the newest ``n`` of the whole model; otherwise
    the whole history is scored. The result has at most ``n`` rows and is
    cached.
    """
    from pegwatch.operators.rolling import SPAN_SECONDS, zscore_population

    width = SPAN_SECONDS if span is None else span
    order = newest_first(with_token=token is None)
    rows = for_token(health, token)
    cut = rows.orderBy(*order).limit(n).agg(F.min("timestamp").alias("cut")).first()["cut"]
    if cut is None:
        return zscore_population(rows, span=width).limit(0)
    t = F.col("timestamp")
    recent = zscore_population(rows.where(t >= F.lit(cut - width)), span=width).where(t >= F.lit(cut))
    head = recent.orderBy(*order).limit(n).cache()
    if head.count() >= n:
        return head
    head.unpersist()
    return zscore_population(rows, span=width).orderBy(*order).limit(n).cache()


def depeg_episodes(health: DataFrame, day_seconds: int = 86400) -> DataFrame:
    """Depeg episodes: maximal runs of consecutive critical polled seconds of
    a token.

    A polled second (a distinct token and timestamp) is critical when any of
    its ticks is critical; a non-critical polled second ends a run, a gap in
    polling does not. Ticks without a price tell nothing about the peg and are left out. Each episode reports its first and last second, its
    length, the polled seconds and ticks in it, the price range and the
    largest absolute deviation.

    Seconds are numbered by runs with a running count of non-critical
    seconds. The count runs inside one (token, day) window of at most a day of
    seconds, plus an offset per (token, day) from a running sum over days, so
    neither a busy token nor a long history lands in one task. Episodes are
    then one grouped aggregate.
    """
    crit = F.col("peg_status") == F.lit("critical")
    secs = health.where(F.col("price").isNotNull()).groupBy("token", "timestamp").agg(
        F.max(crit).alias("_crit"),
        F.count(F.lit(1)).alias("ticks"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.max("abs_deviation_from_peg").alias("max_abs_deviation"),
    ).withColumn("_day", F.floor(F.col("timestamp") / F.lit(day_seconds)))
    calm = F.when(F.col("_crit"), F.lit(0)).otherwise(F.lit(1))
    in_day = Window.partitionBy("token", "_day").orderBy("timestamp").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = secs.withColumn("_local", F.sum(calm).over(in_day))
    per_day = secs.groupBy("token", "_day").agg(F.sum(calm).alias("_calm"))
    before = Window.partitionBy("token").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(
        "token", "_day", F.coalesce(F.sum("_calm").over(before), F.lit(0)).alias("_offset")
    )
    runs = local.join(broadcast_if_small(offsets), ["token", "_day"]).where(F.col("_crit"))
    episodes = runs.groupBy("token", (F.col("_offset") + F.col("_local")).alias("_run")).agg(
        F.min("timestamp").alias("start_timestamp"),
        F.max("timestamp").alias("end_timestamp"),
        F.count(F.lit(1)).alias("polled_seconds"),
        F.sum("ticks").alias("ticks"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.max("max_abs_deviation").alias("max_abs_deviation"),
    )
    return episodes.select(
        "token",
        "start_timestamp",
        "end_timestamp",
        (F.col("end_timestamp") - F.col("start_timestamp")).alias("duration_seconds"),
        "polled_seconds",
        "ticks",
        "min_price",
        "max_price",
        "max_abs_deviation",
    )


def hourly_price_bars(ticks: DataFrame) -> DataFrame:
    """Open, high, low, close and time-weighted average price per token and UTC hour with a price.

    A second's price is the mean of its ticks' prices. For the average, a price holds until the token's next second
    with a price, so an hour begins with the last earlier price; a token's first hour counts from its first second.
    Weights are summed within one (token, hour) at a time, and only one row per hour is carried on to the next.
    """
    hour = F.floor(F.col("timestamp") / F.lit(3600)) * F.lit(3600)
    seconds = (
        ticks.where(F.col("price").isNotNull())
        .groupBy("token", "timestamp")
        .agg(F.avg("price").alias("price"))
        .withColumn("_hour", hour)
    )
    end = F.col("_hour") + F.lit(3600)
    until = F.coalesce(F.lead("timestamp").over(Window.partitionBy("token", "_hour").orderBy("timestamp")), end)
    hours = (
        seconds.withColumn("_held", F.col("price") * (until - F.col("timestamp")))
        .groupBy("token", "_hour")
        .agg(
            F.min_by("price", "timestamp").alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", "timestamp").alias("close"),
            F.sum("_held").alias("_held"),
            F.min("timestamp").alias("_first"),
            F.count(F.lit(1)).alias("seconds"),
        )
    )
    earlier = F.lag("close").over(Window.partitionBy("token").orderBy("_hour"))
    missing = F.col("_first") - F.col("_hour")
    carried = hours.withColumn("_earlier", earlier)
    twap = F.when(F.col("_earlier").isNull(), F.col("_held") / (F.lit(3600) - missing)).otherwise(
        (F.col("_held") + F.col("_earlier") * missing) / F.lit(3600)
    )
    return carried.select(
        "token", to_datetime("_hour").alias("hour"), "open", "high", "low", "close", twap.alias("twap"), "seconds"
    )


PAGE_COLUMNS = ("timestamp", "token", "price", "deviation_from_peg", "deviation_from_peg_pct", "peg_status")


def deviation_page(health: DataFrame, exclude=DEFAULT_EXCLUDED) -> DataFrame:
    """The deviation page as one table, computed from one slice of the newest rows.

    Section ``current`` has each token's newest value of every column, ``series`` the slice oldest first and
    ``recent`` its newest rows; ``position`` counts from 1 within each. The slice is bounded, so it is numbered in one
    task.
    """
    ensure_checkpoint_dir(health.sparkSession)
    head = exclude_tokens(health.orderBy(*newest_first()).limit(HEALTH_SLICE_ROWS), exclude)
    number = F.row_number().over(Window.orderBy(*newest_first()))
    rows = head.select(*PAGE_COLUMNS, number.alias("_n")).checkpoint()
    total = F.count(F.lit(1)).over(Window.partitionBy())
    newest = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("_n"))).alias(c) for c in PAGE_COLUMNS if c != "token"]
    current = rows.groupBy("token").agg(*newest).withColumn("position", F.row_number().over(Window.orderBy("token")))
    series = rows.withColumn("position", (total - F.col("_n") + 1).cast("int"))
    recent = rows.where(F.col("_n") <= F.lit(RECENT_PRICE_ROWS)).withColumn("position", F.col("_n"))
    sections = [
        frame.select(F.lit(name).alias("section"), "position", *PAGE_COLUMNS)
        for name, frame in (("current", current), ("series", series), ("recent", recent))
    ]
    return sections[0].union(sections[1]).union(sections[2])


ZSCORE_PAGE_SCHEMA = (
    "section STRING, position INT, timestamp BIGINT, token STRING, zscore DOUBLE, zscore_status STRING, "
    "deviation_from_peg DOUBLE, bin_start DOUBLE, bin_end DOUBLE, frequency BIGINT"
)


def zscore_page(health: DataFrame, exclude=DEFAULT_EXCLUDED) -> DataFrame:
    """The z-score page as one table, computed from one slice of the newest scored rows.

    Section ``cells`` has the mean score per second and token, ``histogram`` the scores in equal bins, ``status`` the
    rows per status and ``recent`` the newest rows; ``position`` counts from 1 within each. The slice is bounded, so it
    is numbered in one task.
    """
    ensure_checkpoint_dir(health.sparkSession)
    head = newest_zscore_rows(health, ZSCORE_SLICE_ROWS)
    number = F.row_number().over(Window.orderBy(*newest_first()))
    rows = exclude_tokens(head, exclude).withColumn("position", number).checkpoint()
    head.unpersist()
    cells = rows.groupBy("timestamp", "token").agg(F.avg("zscore").alias("zscore"))
    sections = {
        "cells": cells.withColumn("position", F.row_number().over(Window.orderBy("timestamp", "token"))),
        "histogram": zscore_histogram(rows, exclude=()).withColumnRenamed("bin", "position"),
        "status": status_counts(rows, ()).withColumnsRenamed({"rank": "position", "count": "frequency"}),
        "recent": rows.where(F.col("position") <= F.lit(RECENT_ZSCORE_ROWS)).select(
            "position", "timestamp", "token", "zscore", "zscore_status", "deviation_from_peg"
        ),
    }
    page = health.sparkSession.createDataFrame([], ZSCORE_PAGE_SCHEMA)
    for name, frame in sections.items():
        page = page.unionByName(frame.withColumn("section", F.lit(name)), allowMissingColumns=True)
    return page
