import datetime as dt
from decimal import Decimal

import pytest

from pegwatch.operators.ingest import NoValidReadings
from pegwatch.plans import jobs as J
from pegwatch.schemas import FEEDS_SCHEMA, ROUNDS_SCHEMA, WATCHLIST_SCHEMA
from pegwatch.sources import store as ST

POLL = dt.datetime(2024, 1, 1, 0, 0, 2, 999999)


def _inputs(spark, answers):
    # Registry and readings are made up for the test.
    feeds = spark.createDataFrame([("USDC", "0xAbC1"), ("USDT", "0xabc2")], FEEDS_SCHEMA)
    watch = spark.createDataFrame([("USDC",), ("USDT",), ("USDC",)], WATCHLIST_SCHEMA)
    rows = [(addr, POLL, None if a is None else Decimal(a), 8, None, None) for addr, a in answers]
    return spark.createDataFrame(rows, ROUNDS_SCHEMA), feeds, watch


def test_daily_ingest_appends_validated_rows_with_one_load_time(spark, scratch):
    rounds, feeds, watch = _inputs(spark, [("0xabc1", 100020000), ("0xABC1", 100020000), ("0xabc2", 0), ("0xabc9", 1)])
    store = f"{scratch}/ticks"
    when = dt.datetime(2024, 1, 2, 3, 4, 5)
    result = J.daily_price_ingest(rounds, feeds, watch, store, loaded_at=when)
    assert (result.rows_loaded, result.status) == (2, "success")
    rows = ST.read_load(spark, store, result.load_id).collect()
    assert len(rows) == 2
    assert {(r["timestamp"], r["token"], r["price"], r["loaded_at"]) for r in rows} == {(1704067202, "USDC", 1.0002, when)}
    assert rows[0]["deviation_from_1"] == 1.0002 - 1.0


def test_daily_ingest_fails_without_writing(spark, scratch):
    rounds, feeds, watch = _inputs(spark, [("0xabc1", 0), ("0xabc2", None), ("0xabc2", -5)])
    store = f"{scratch}/ticks"
    with pytest.raises(NoValidReadings):
        J.daily_price_ingest(rounds, feeds, watch, store)
    assert ST.read_store(spark, store).count() == 0


def test_fetch_to_csv_sorts_and_summarises(spark, scratch, capsys):
    rounds, feeds, watch = _inputs(spark, [("0xabc2", 99990000), ("0xabc1", 100020000)])
    folder = f"{scratch}/data"
    result = J.fetch_snapshot_to_csv(rounds, feeds, watch, folder)
    assert result.summary["row_count"] == 2
    assert "2 rows" in capsys.readouterr().out
    back = ST.read_csv_run(spark, folder, J.SNAPSHOTS_SCHEMA).collect()
    assert [r["token_symbol"] for r in back] == ["USDC", "USDT"]
    with pytest.raises(NoValidReadings):
        bad, f2, w2 = _inputs(spark, [("0xabc1", 0)])
        J.fetch_snapshot_to_csv(bad, f2, w2, f"{scratch}/other")
