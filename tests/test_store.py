import datetime as dt

import pytest
from fixtures import T0, ZSCORE_TICKS, ticks_df
from pegwatch.operators.health import peg_health
from pegwatch.operators.ingest import conform_ticks
from pegwatch.operators.rolling import zscore_sample
from pegwatch.plans import jobs as J
from pegwatch.schemas import SNAPSHOTS_SCHEMA, TICK_COLUMNS
from pegwatch.sources import store as ST


def _snapshots(spark):
    return spark.createDataFrame(
        [(T0 + 400, "USDC", 1.0005, 0.0005), (T0 + 400, "USDC", 1.0005, 0.0005), (T0 + 400, "USDT", 0.998, 0.998 - 1.0)],
        SNAPSHOTS_SCHEMA,
    )


def test_init_store_is_create_if_missing(spark, scratch):
    store = f"{scratch}/ticks"
    ST.init_store(spark, store)
    assert ST.read_store(spark, store).count() == 0
    assert ST.read_store(spark, store).columns == TICK_COLUMNS
    ST.seed_store(ticks_df(spark, ZSCORE_TICKS), store)
    ST.init_store(spark, store)
    ST.init_store(spark, store)
    assert ST.read_store(spark, store).count() == len(ZSCORE_TICKS)


def test_append_keeps_copies_and_stamps_one_load_time(spark, scratch):
    store = f"{scratch}/ticks"
    ST.init_store(spark, store)
    ST.seed_store(ticks_df(spark, ZSCORE_TICKS), store)
    when = dt.datetime(2024, 5, 1, 12, 0, 0, 123456)
    lid = ST.append_ticks(conform_ticks(_snapshots(spark)), store, loaded_at=when)
    everything = ST.read_store(spark, store).collect()
    assert len(everything) == len(ZSCORE_TICKS) + 3
    appended = ST.read_load(spark, store, lid).collect()
    assert len(appended) == 3
    assert {r["loaded_at"] for r in appended} == {when}
    assert sorted(r["deviation_from_1"] for r in appended) == sorted([0.0005, 0.0005, 0.998 - 1.0])


def test_rewriting_a_load_replaces_only_that_load(spark, scratch):
    store = f"{scratch}/ticks"
    rows = conform_ticks(_snapshots(spark))
    ST.append_ticks(rows, store, load_id="batch-1")
    ST.append_ticks(rows, store, load_id="batch-2")
    ST.append_ticks(rows, store, load_id="batch-1")
    assert ST.read_store(spark, store).count() == 6


def test_health_view_sees_later_appends(spark, scratch):
    store = f"{scratch}/ticks"
    ST.init_store(spark, store)
    ST.publish_health_view(spark, store, "health_under_test")
    assert spark.table("health_under_test").count() == 0
    ST.append_ticks(conform_ticks(_snapshots(spark)), store)
    rows = spark.table("health_under_test").collect()
    assert len(rows) == 3
    assert {r["peg_status"] for r in rows} == {"healthy", "warning"}


def test_materialized_table_stays_until_refresh(spark, scratch):
    store, table = f"{scratch}/ticks", f"{scratch}/zscores"
    ST.init_store(spark, store)
    ST.seed_store(ticks_df(spark, ZSCORE_TICKS), store)
    version = J.materialize_zscore(zscore_sample(peg_health(ST.read_store(spark, store))), table)
    ST.append_ticks(conform_ticks(_snapshots(spark)), store)
    assert J.read_zscore_table(spark, table, "sample").count() == len(ZSCORE_TICKS)
    result = J.snapshot_load_and_refresh(_snapshots(spark), store, table)
    assert result.total_rows == len(ZSCORE_TICKS) + 6
    assert result.token_count == 3
    assert J.read_zscore_table(spark, table, "sample").count() == len(ZSCORE_TICKS) + 6
    assert J.read_zscore_table(spark, table, "sample", version).count() == len(ZSCORE_TICKS)


def test_csv_round_trip_is_exact(spark, scratch):
    snaps = spark.createDataFrame(
        [(T0, "USDC", 0.1 + 0.2, 0.1 + 0.2 - 1.0), (T0, "USDT", 1.0000011730254876, 1.1730254876329838e-06)],
        SNAPSHOTS_SCHEMA,
    )
    folder = f"{scratch}/csv"
    ST.write_csv_run(snaps, folder)
    run = ST.write_csv_run(snaps.limit(1), folder)
    back = ST.read_csv_run(spark, folder, SNAPSHOTS_SCHEMA)
    assert back.count() == 1
    assert ST.read_csv_run(spark, folder, SNAPSHOTS_SCHEMA, run).count() == 1
    ST.write_csv_run(snaps, folder)
    assert sorted(map(tuple, ST.read_csv_run(spark, folder, SNAPSHOTS_SCHEMA).collect())) == sorted(map(tuple, snaps.collect()))


def test_a_plain_table_stays_whole_and_refuses_loads(spark, scratch):
    location = f"{scratch}/plain"
    rows = ticks_df(spark, [("USDC", 0, 1.0), ("USDT", 5, 0.999)])
    rows.write.parquet(location)
    ST.init_store(spark, location)
    assert ST.read_store(spark, location).count() == 2
    with pytest.raises(ValueError, match="without loads"):
        ST.write_load(rows, location, "more")
