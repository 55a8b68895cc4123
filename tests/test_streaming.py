import os

from fixtures import T0, ZSCORE_TICKS, ticks_df
from pegwatch.operators.health import peg_health
from pegwatch.operators.rolling import zscore_sample
from pegwatch.streaming import jobs as SJ

LATE = ("USDC", 120, 1.0002)


def _land(spark, folder, name, rows):
    """Add one file of ``rows`` to the landing folder (``name`` documents it)."""
    ticks_df(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def _landing(spark, scratch):
    """The fixture ticks as three files; USDC at second 120 lands last."""
    folder = os.path.join(scratch, "landing")
    early = [r for r in ZSCORE_TICKS if r != LATE]
    _land(spark, folder, "part1", early[:5])
    _land(spark, folder, "part2", early[5:])
    return folder


def _scores(df):
    return sorted((r["token"], r["timestamp"], r["price"], round(r["zscore"], 9), r["zscore_status"]) for r in df.collect())


def test_refresh_revises_scores_after_a_late_tick(spark, scratch):
    landing = _landing(spark, scratch)
    store, table, cp = (os.path.join(scratch, x) for x in ("ticks", "zscores", "cp"))

    def run():
        stream = SJ.ticks_stream(spark, landing, max_files_per_trigger=1)
        SJ.stream_zscore_refresh(stream, store, table, cp, trigger="availableNow").awaitTermination()

    run()
    before = {(r["token"], r["timestamp"] - T0): r for r in SJ.read_zscore_days(spark, table).collect()}
    assert before[("USDC", 180)]["zscore"] != 0.0
    _land(spark, landing, "part3", [LATE])
    run()
    after = SJ.read_zscore_days(spark, table)
    expected = zscore_sample(peg_health(ticks_df(spark, ZSCORE_TICKS)))
    assert _scores(after) == _scores(expected)
    # Restarting from the checkpoint with nothing new changes nothing.
    run()
    assert _scores(SJ.read_zscore_days(spark, table)) == _scores(expected)
    assert SJ.read_store(spark, store).count() == len(ZSCORE_TICKS)


def test_replayed_batch_adds_no_rows(spark, scratch):
    landing = _landing(spark, scratch)
    store, table = os.path.join(scratch, "ticks"), os.path.join(scratch, "zscores")
    batch = ticks_df(spark, ZSCORE_TICKS[:4])
    SJ.init_store(spark, store)
    for _ in range(2):
        SJ.write_load(batch, store, "stream-000000000000")
    assert SJ.read_store(spark, store).count() == 4
    assert landing


def test_health_stream_equals_batch(spark, scratch):
    landing = _landing(spark, scratch)
    sink, cp = os.path.join(scratch, "health"), os.path.join(scratch, "cp")
    SJ.stream_health_view(SJ.ticks_stream(spark, landing, max_files_per_trigger=1), sink, cp, trigger="availableNow").awaitTermination()
    SJ.stream_health_view(SJ.ticks_stream(spark, landing), sink, cp, trigger="availableNow").awaitTermination()
    got = sorted(map(tuple, SJ.read_health_sink(spark, sink).collect()), key=str)
    want = sorted(map(tuple, peg_health(ticks_df(spark, [r for r in ZSCORE_TICKS if r != LATE])).collect()), key=str)
    assert got == want


def test_continuous_ingest_reports_empty_batches(spark, scratch):
    import datetime as dt
    from decimal import Decimal

    from pegwatch.schemas import FEEDS_SCHEMA, ROUNDS_SCHEMA, WATCHLIST_SCHEMA

    # Registry and readings are made up for the test.
    feeds = spark.createDataFrame([("USDC", "0xAA")], FEEDS_SCHEMA)
    watch = spark.createDataFrame([("USDC",)], WATCHLIST_SCHEMA)
    landing = os.path.join(scratch, "rounds")
    poll = dt.datetime(2024, 1, 1, 0, 0, 1, 500000)
    for answer in (100010000, 0):
        rows = [("0xaa", poll, Decimal(answer), 8, None, None)]
        spark.createDataFrame(rows, ROUNDS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    log = SJ.IngestLog()
    store, cp = os.path.join(scratch, "ticks"), os.path.join(scratch, "cp")
    stream = SJ.rounds_stream(spark, landing, max_files_per_trigger=1)
    SJ.continuous_price_ingest(stream, feeds, watch, store, cp, trigger="availableNow", log=log).awaitTermination()
    assert sorted(b.status for b in log.batches) == ["empty", "success"]
    rows = SJ.read_store(spark, store).collect()
    assert len(rows) == 1 and rows[0]["timestamp"] == 1704067201 and rows[0]["token"] == "USDC"
    assert rows[0]["loaded_at"] is not None


def test_population_refresh_equals_batch(spark, scratch):
    landing = _landing(spark, scratch)
    _land(spark, landing, "part3", [LATE])
    store, table, cp = (os.path.join(scratch, x) for x in ("ticks", "zscores", "cp"))
    stream = SJ.ticks_stream(spark, landing, max_files_per_trigger=1)
    SJ.stream_zscore_refresh(stream, store, table, cp, trigger="availableNow", variant="population").awaitTermination()
    from pegwatch.operators.rolling import zscore_population

    def scores(df):
        return sorted((r["token"], r["timestamp"], r["price"], None if r["zscore"] is None else round(r["zscore"], 9), r["zscore_status"]) for r in df.collect())

    expected = zscore_population(peg_health(ticks_df(spark, ZSCORE_TICKS)))
    assert scores(SJ.read_zscore_days(spark, table, "population")) == scores(expected)


def test_streams_on_one_store_keep_each_others_rows(spark, scratch):
    landing = _landing(spark, scratch)
    store, table = os.path.join(scratch, "ticks"), os.path.join(scratch, "zscores")
    for checkpoint in ("first", "second"):
        stream = SJ.ticks_stream(spark, landing)
        SJ.stream_zscore_refresh(stream, store, table, os.path.join(scratch, checkpoint), trigger="availableNow").awaitTermination()
    assert SJ.read_store(spark, store).count() == 2 * (len(ZSCORE_TICKS) - 1)


def test_a_span_shorter_than_a_day_is_rescored(spark, scratch):
    landing = _landing(spark, scratch)
    store, table, cp = (os.path.join(scratch, x) for x in ("ticks", "zscores", "cp"))
    stream = SJ.ticks_stream(spark, landing)
    SJ.stream_zscore_refresh(stream, store, table, cp, trigger="availableNow", span=3600).awaitTermination()
    expected = zscore_sample(peg_health(SJ.read_store(spark, store)), span=3600)
    assert _scores(SJ.read_zscore_days(spark, table)) == _scores(expected)


def test_tables_of_part_files_stream_like_single_files(spark, data_dir, scratch):
    from pegwatch.plans import queries

    source = f"{data_dir}/sf0.001"
    for name in ("ticks", "rounds", "feeds", "watchlist"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for query in (queries.stream_health_view, queries.continuous_price_ingest, queries.stream_zscore_refresh):
        assert query(spark, scratch).count() == query(spark, source).count() > 0
