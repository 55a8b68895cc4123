import datetime as dt
import math
from decimal import Decimal

import pytest

from fixtures import T0, ticks_df
from pegwatch.operators.backtest import outlier_backtest
from pegwatch.operators.health import peg_health
from pegwatch.operators.history import round_history
from pegwatch.operators.rolling import zscore_sample
from pegwatch.plans import jobs as J
from pegwatch.schemas import FEEDS_SCHEMA, ROUNDS_SCHEMA, TICKS_SCHEMA, WATCHLIST_SCHEMA
from pegwatch.sources import store as ST
from pegwatch.streaming import jobs as SJ

PHASE = 2**64


def _registry(spark):
    # Made up for the test.
    return spark.createDataFrame([("USDC", "0xA1")], FEEDS_SCHEMA), spark.createDataFrame([("USDC",)], WATCHLIST_SCHEMA)


def _readings(spark, rows):
    """Readings of one feed: (seconds after T0, answer, round id)."""
    start = dt.datetime(2024, 1, 1)
    data = [
        ("0xa1", start + dt.timedelta(seconds=s), None if a is None else Decimal(a), 4, None if r is None else Decimal(r), None)
        for s, a, r in rows
    ]
    return spark.createDataFrame(data, ROUNDS_SCHEMA)


def test_backfill_appends_what_is_missing_and_nothing_twice(spark, scratch):
    store = f"{scratch}/ticks"
    ST.seed_store(ticks_df(spark, [("USDC", 0, 1.0), ("USDC", 60, 1.0)]), store)
    rounds = _readings(spark, [(0, 10000, 1), (60, 10001, 2), (60, 10001, 2), (60, 10002, 3), (120, None, 4), (180, 0, 5)])
    first = J.backfill_readings(rounds, *_registry(spark), store)
    assert (first.rows_loaded, first.status) == (2, "success")
    added = ST.read_load(spark, store, first.load_id).collect()
    assert sorted((r["timestamp"] - T0, r["price"]) for r in added) == [(60, 1.0001), (60, 1.0002)]
    assert J.backfill_readings(rounds, *_registry(spark), store).rows_loaded == 0
    assert ST.read_store(spark, store).count() == 4


def test_clean_history_merges_spellings_and_quarantines(spark, scratch):
    early, late = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)
    rows = [
        (T0, " usdc", 1.5, 9.0, late), (T0, "USDC", 1.5, None, early), (T0, "USDC", 1.25, None, None),
        (T0, "USDC", None, None, early), (T0, "USDC", math.nan, None, None), (T0, "usdt", math.inf, 1.0, None), (T0, "DAI", -1.0, 0.0, None),
    ]
    ticks = spark.createDataFrame(rows, TICKS_SCHEMA)
    store, quarantine = f"{scratch}/clean", f"{scratch}/quarantine"
    assert J.clean_tick_history(ticks, store, quarantine) == J.CleanResult(7, 2, 1, 4)
    kept = {tuple(r) for r in ST.read_store(spark, store).collect()}
    assert kept == {(T0, "USDC", 1.5, 0.5, early), (T0, "USDC", 1.25, 0.25, None)}
    again = J.clean_tick_history(ST.read_store(spark, store), f"{scratch}/again", quarantine)
    assert again == J.CleanResult(2, 2, 0, 0)
    with pytest.raises(ValueError):
        J.clean_tick_history(ticks, store, quarantine)


def test_round_history_counts_missed_rounds_within_a_phase(spark):
    far = 65536 * 3
    rounds = _readings(
        spark,
        [(0, 10000, PHASE + 1), (60, 10000, PHASE + 1), (60, 10000, PHASE + 1), (120, 10002, PHASE + 4), (180, 10001, PHASE + far),
         (240, 10001, 2 * PHASE + 1), (300, 10001, None)],
    )
    found = {int(r["round_id"]): r for r in round_history(rounds, *_registry(spark)).collect()}
    assert {k: r["polls"] for k, r in found.items()} == {PHASE + 1: 2, PHASE + 4: 1, PHASE + far: 1, 2 * PHASE + 1: 1}
    missed = {k: r["missed_rounds"] for k, r in found.items()}
    assert missed == {PHASE + 1: None, PHASE + 4: 2, PHASE + far: far - 5, 2 * PHASE + 1: None}
    assert found[PHASE + 1]["price_change"] is None
    assert found[2 * PHASE + 1]["price_change"] == 0.0


def test_backtest_counts_an_alarm_exactly_one_day_ahead(spark):
    calm = [("USDC", 60 * i, 1.0 + 0.0001 * (i % 2)) for i in range(20)]
    for gap, announced in ((86400, 1), (86401, 0)):
        ticks = ticks_df(spark, calm + [("USDC", 1200, 1.004), ("USDC", 1200 + gap, 0.9), ("USDC", 1260 + gap, 0.9), ("DAI", 0, 1.0)])
        rows = {r["token"]: tuple(r)[1:] for r in outlier_backtest(peg_health(ticks)).collect()}
        assert rows == {"USDC": (1, announced, 1, 1 - announced, 86400.0 if announced else None), "DAI": (0, 0, 0, 0, None)}


def test_monitor_restarts_and_keeps_scores_and_view_fresh(spark, scratch):
    store, landing = f"{scratch}/ticks", f"{scratch}/landing"
    ST.seed_store(ticks_df(spark, [("USDC", 0, 1.0), ("USDT", 0, None)]), store)

    def run():
        log = SJ.IngestLog()
        SJ.continuous_peg_monitor(
            SJ.rounds_stream(spark, landing), *_registry(spark), store, f"{scratch}/scores", f"{scratch}/checkpoint",
            view_name="monitored_health", trigger="availableNow", log=log,
        ).awaitTermination()
        return [(b.rows_loaded, b.status, b.total_rows, b.token_count) for b in log.batches]

    def scores(df):
        return sorted(map(repr, df.collect()))

    for rows, reports in (
        ([(120, 10010, 2), (180, 10020, 3)], [(2, "success", 4, 2)]),
        ([(240, 0, 4)], [(0, "empty", 4, 2)]),
        ([(60, 9990, 1)], [(1, "success", 5, 2)]),
    ):
        _readings(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        assert run() == reports
    assert run() == []
    rebuilt = zscore_sample(peg_health(ST.read_store(spark, store)))
    assert scores(SJ.read_zscore_days(spark, f"{scratch}/scores")) == scores(rebuilt)
    assert spark.newSession().table("monitored_health").count() == 5
