"""Loads by day: merging, pruning, replays, and scores that follow them."""

import datetime as dt
import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from fixtures import T0, ticks_df
from pegwatch.operators.health import peg_health
from pegwatch.operators.reports import newest_per_token, newest_scores
from pegwatch.operators.rolling import tick_frames, zscore_for_period, zscore_population, zscore_sample
from pegwatch.plans import scores as SC
from pegwatch.schemas import SNAPSHOTS_SCHEMA, TICKS_SCHEMA
from pegwatch.sources import loads as LD
from pegwatch.sources import store as ST

DAY = 86400


def _ticks(n, seed, days=4):
    """Made-up ticks of three tokens over some days, with copies, missing prices and a flat token."""
    rng = random.Random(seed)
    rows = [("USDT", rng.randrange(days * DAY), 1.0) for _ in range(n // 4)]
    rows += [(rng.choice(["USDC", "DAI"]), rng.randrange(days * DAY), rng.choice([None, 1.0, 0.99, 1 + rng.gauss(0, 0.002)])) for _ in range(n)]
    return rows + rows[:3]


def _rows(frame):
    return sorted(map(repr, frame.collect()))


def test_merging_days_keeps_every_tick_and_leaves_one_file_each(spark, scratch):
    store, rows = f"{scratch}/ticks", _ticks(60, 1)
    for k in range(3):
        ST.seed_store(ticks_df(spark, rows[k::3]), store, f"load-{k}")
    before = _rows(ST.read_store(spark, store))
    report = {r.day: r for r in ST.compact_store(spark, store).collect()}
    newest = max(r[LD.DAY] for r in LD.current_loads(spark, store))
    assert len(report) == 3 and newest not in report
    assert all(r.files_after == 1 < r.files_before for r in report.values())
    assert _rows(ST.read_store(spark, store)) == before
    assert ST.compact_store(spark, store).count() == 0
    ST.seed_store(ticks_df(spark, [("USDC", 5, 1.5)]), store, "late")
    assert [r.ticks for r in ST.compact_store(spark, store).collect()] == [next(r.ticks for d, r in report.items() if d == min(report)) + 1]
    assert ST.read_store(spark, store).count() == len(rows) + 1 == LD.load_counts(spark, store)[0]
    ST.publish_health_view(spark, store, "health_after_merge")
    assert spark.table("health_after_merge").count() == len(rows) + 1


def test_a_merge_that_changes_rows_is_not_published(spark, scratch, monkeypatch):
    store, rows = f"{scratch}/ticks", _ticks(40, 2)
    for k in range(2):
        ST.seed_store(ticks_df(spark, rows[k::2]), store, f"load-{k}")
    before, real = _rows(ST.read_store(spark, store)), LD._scan

    def scan(spark, location, schema, folders):
        found = real(spark, location, schema, folders)
        return found.withColumn("price", F.lit(1.0)) if "load_id=merge" in folders[0] else found

    monkeypatch.setattr(LD, "_scan", scan)
    with pytest.raises(RuntimeError, match="stayed as it was"):
        ST.compact_store(spark, store)
    monkeypatch.undo()
    assert _rows(ST.read_store(spark, store)) == before


def test_scores_of_one_day_read_only_the_days_they_need(spark, scratch):
    store = f"{scratch}/ticks"
    ST.seed_store(ticks_df(spark, _ticks(200, 3, days=6)), store)
    start = T0 - T0 % DAY + 3 * DAY
    period = start, start + DAY - 1
    ticks = ST.read_store(spark, store, start - DAY, period[1])
    assert {f.split("day=")[1].split("/")[0] for f in ticks.inputFiles()} == {str(LD.day_at(start - DAY)), str(LD.day_at(start))}
    got = zscore_for_period(peg_health(ticks), *period)
    assert _rows(got) == _rows(zscore_for_period(peg_health(ST.read_store(spark, store)), *period)) != []


def test_loading_reads_no_earlier_load_and_half_written_loads_stay_unseen(spark, scratch):
    store = f"{scratch}/ticks"
    ST.seed_store(ticks_df(spark, [("USDC", 0, 1.0)]), store, "first")
    for path in glob.glob(f"{store}/data/load_id=first/*/*.parquet") + glob.glob(f"{store}/loads/load_id=first/*.parquet"):
        os.truncate(path, 3)  # deliberately corrupted for the test
    assert ST.write_load(ticks_df(spark, [("USDC", 1, 1.0)]), store, "second") == 1
    assert ST.read_load(spark, store, "second").count() == 1
    other = f"{scratch}/other"
    ST.seed_store(ticks_df(spark, [("USDC", 0, 1.0)]), other, "whole")
    ticks_df(spark, [("USDC", 1, 1.0)]).write.parquet(f"{other}/data/load_id=half/day=2024-01-01")
    assert ST.read_store(spark, other).count() == 1


@pytest.mark.parametrize("variant", ["sample", "population"])
def test_scores_and_rollup_follow_loads_in_any_order(spark, scratch, variant):
    store, table, rollup = (f"{scratch}/{n}" for n in ("ticks", "scores", "rollup"))
    rows = _ticks(90, 7)
    rows += [("USDC", 2 * DAY + 5, 1e6), ("USDC", 2 * DAY + 5, 1.0)]
    model = zscore_sample if variant == "sample" else zscore_population

    def rounded(frame):
        return sorted(repr([round(v, 9) if isinstance(v, float) and abs(v) < 1e3 else f"{v:.9e}" if isinstance(v, float) else v for v in r]) for r in frame.collect())

    for k in range(3):
        load = f"load-{k}"
        ST.seed_store(ticks_df(spark, rows[k::3]), store, load)
        for _ in range(2):  # taking a load again changes nothing
            days = SC.refresh_scores(spark, store, table, load, variant=variant)
            if variant == "population":
                SC.refresh_rollup(spark, table, rollup, load, days)
        expected = model(peg_health(ST.read_store(spark, store)))
        assert rounded(SC.read_scores(spark, table, variant)) == rounded(expected)
    if variant == "population":
        assert rounded(SC.read_rollup(spark, rollup)) == rounded(SC.score_rollup(expected).select(SC.read_rollup(spark, rollup).columns))


def test_a_late_tick_changes_only_the_seconds_after_it(spark, scratch):
    store, table = f"{scratch}/ticks", f"{scratch}/scores"
    ST.seed_store(ticks_df(spark, _ticks(120, 9)), store, "load-0")
    SC.refresh_scores(spark, store, table, "load-0")
    late = ("USDC", DAY + 40_000, 0.97)
    ST.seed_store(ticks_df(spark, [late]), store, "load-1")
    scored = []
    real = SC.MODELS["sample"]

    def watched(ticks, **kw):
        scored.extend((r.token, r.timestamp - T0) for r in ticks.collect())
        return real[0](ticks, **kw)

    SC.MODELS["sample"] = (watched, real[1])
    try:
        SC.refresh_scores(spark, store, table, "load-1")
    finally:
        SC.MODELS["sample"] = real
    assert scored and all(token == "USDC" and late[1] <= t <= late[1] + DAY for token, t in scored)


def test_readers_keep_the_earlier_table_while_a_new_one_is_written(spark, scratch):
    table, ticks = f"{scratch}/table", ticks_df(spark, [("USDC", 0, 1.0)])
    ST.write_table_version(ticks, table)
    ticks.union(ticks).write.parquet(f"{table}/version=v-99999999")  # not finished
    assert ST.read_table_version(spark, table, TICKS_SCHEMA).count() == 1


def test_plain_csv_readers_see_the_last_snapshot(spark, scratch):
    for n in (3, 2):
        ST.write_csv_run(spark.createDataFrame([(T0 + i, "USDC", 1.0, 0.0) for i in range(n)], SNAPSHOTS_SCHEMA), scratch)
    lines = [line for path in glob.glob(f"{scratch}/latest/*.csv") for line in open(path)]
    assert sum(not line.startswith("timestamp,") for line in lines) == 2


def test_newest_scores_equal_those_of_the_whole_history(spark):
    rows = _ticks(80, 11) + [("LONE", 0, 1.0), ("LONE", 60, 0.99), ("LONE", 3 * DAY, 1.1), ("ONCE", 5, 1.0), ("GONE", 9, None), ("GONE", 9, None)]
    health = peg_health(ticks_df(spark, rows))
    columns = ["zscore", "rolling_mean_24h", "rolling_stddev_24h", "zscore_status"]
    got = {r.token: r for r in newest_scores(health).collect()}
    want = {r.token: r for r in newest_per_token(zscore_population(health), columns).collect()}
    assert got.keys() == want.keys() and "ONCE" not in got
    for token, r in want.items():
        assert all(a == b or abs(a - b) < 1e-9 for a, b in zip(r[1:4], got[token][1:4])) and r[4] == got[token][4]


def test_days_of_seconds_beyond_any_date(spark):
    out = spark.createDataFrame([(0,), (-1,), (2**62,), (None,)], "timestamp long").select(LD.day_of()).collect()
    assert [r[0] for r in out] == [dt.date(1970, 1, 1), dt.date(1969, 12, 31), None, None]


def test_ticks_move_once_to_be_scored_however_many_tasks_share_them(spark, scratch):
    rows = _ticks(150, 13, days=4) + [("USDC", DAY, 1.0), ("USDC", 2 * DAY, 0.9), ("NONE", 5, None)]
    ticks = ticks_df(spark, rows)
    for tasks, buckets, span in ((1, 1, DAY), (7, 3, DAY), (4, 2, 3600)):
        got = zscore_sample(tick_frames(ticks, tasks, buckets, span), method="known")
        moves = got._jdf.queryExecution().executedPlan().toString().count("Exchange")
        assert moves == 1 and got.rdd.getNumPartitions() == tasks
        want = zscore_sample(peg_health(ticks), span=span, method="frame")
        assert sorted(repr([round(v, 6) if isinstance(v, float) else v for v in r]) for r in got.collect()) == sorted(
            repr([round(v, 6) if isinstance(v, float) else v for v in r]) for r in want.collect()
        )


def test_dense_days_are_scored_without_buffered_windows(spark):
    # One token with several ticks a second, which windows would hold in wide rows and spill.
    seconds = spark.range(40_000).select((F.col("id") % 10_000 + DAY - 5_000).alias("timestamp"), F.lit("USDC").alias("token"), (1 + F.col("id") % 7 / 1000).alias("price"))
    got = zscore_sample(tick_frames(seconds, 2, 1), method="known")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and plan.count("Sort ") == 1
    summary = [F.count("*"), *[F.round(F.sum(c), 4) for c in ("rolling_mean_24h", "rolling_stddev_24h", "zscore")], F.sum((F.col("zscore_status") == "unusual").cast("int"))]
    assert got.agg(*summary).first() == zscore_sample(seconds).agg(*summary).first()


def test_a_load_is_dealt_by_day_before_it_is_written(spark, scratch):
    landed = ticks_df(spark, _ticks(200, 21, days=3)).repartition(4)
    ST.seed_store(landed, scratch)
    assert [r["files"] for r in LD.current_loads(spark, scratch) if r["ticks"]] == [1, 1, 1]
    assert _rows(ST.read_store(spark, scratch)) == _rows(landed.select(*ST.TICK_COLUMNS))
