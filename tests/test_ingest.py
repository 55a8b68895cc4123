import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T
from pegwatch.operators.ingest import (
    NoValidReadings,
    conform_ticks,
    price_snapshot,
    rejected_readings,
    resolve_feeds,
    unresolved_tokens,
)
from pegwatch.operators.summary import load_report, records_json, snapshot_summary, store_counts
from pegwatch.schemas import FEEDS_SCHEMA, SNAPSHOTS_SCHEMA, WATCHLIST_SCHEMA

ROUNDS4 = T.StructType(
    [
        T.StructField("feed_address", T.StringType()),
        T.StructField("polled_at", T.TimestampNTZType()),
        T.StructField("answer", T.DecimalType(38, 0)),
        T.StructField("decimals", T.IntegerType()),
    ]
)

# Addresses below are made up for the test.
A_USDC = "0xAbCdEf0000000000000000000000000000000001"
A_USDT = "0x00000000000000000000000000000000000000a2"
A_DAI = "0x00000000000000000000000000000000000000a3"
A_FRAX = "0x00000000000000000000000000000000000000a4"
POLL = dt.datetime(2024, 1, 1, 0, 0, 0, 750000)


def registry(spark):
    feeds = spark.createDataFrame(
        [("USDC", A_USDC), ("USDT", A_USDT), ("DAI", A_DAI), ("FRAX", A_FRAX)], FEEDS_SCHEMA
    )
    watch = spark.createDataFrame([("USDC",), ("USDT",), ("USDT",), ("dai",), ("GUSD",), ("FRAX",)], WATCHLIST_SCHEMA)
    return feeds, watch


def rounds(spark, rows):
    return spark.createDataFrame(
        [(a, POLL, None if v is None else Decimal(v), d) for a, v, d in rows], ROUNDS4
    )


def test_scaling_and_validation(spark):
    feeds, watch = registry(spark)
    r = rounds(
        spark,
        [
            (A_USDC.lower(), 99980000, 8),
            (A_USDC.upper().replace("0X", "0x"), 100040000, 8),
            (A_USDT, 999800000000000000, 18),
            (A_USDT, 0, 8),
            (A_USDT, -1, 8),
            (A_USDT, None, 8),
            (A_USDT, 99990000, None),
            (A_DAI, 100000000, 8),
            ("0x00000000000000000000000000000000000000ff", 100000000, 8),
        ],
    )
    snap = price_snapshot(r, feeds, watch).collect()
    prices = sorted((s["token_symbol"], s["price"]) for s in snap)
    assert prices == [("USDC", 0.9998), ("USDC", 1.0004), ("USDT", 0.9998)]
    assert all(s["timestamp"] == 1704067200 for s in snap)
    assert all(s["deviation_from_peg"] == s["price"] - 1.0 for s in snap)
    summary = snapshot_summary(spark.createDataFrame([(1, "USDC", 0.9998, 0.9998 - 1.0), (1, "USDC", 1.0004, 1.0004 - 1.0)], SNAPSHOTS_SCHEMA)).first()
    assert summary["row_count"] == 2
    assert summary["mean_price"] == pytest.approx(1.0001, abs=1e-12)
    assert summary["mean_deviation"] == pytest.approx(0.0001, abs=1e-12)
    assert summary["max_abs_deviation"] == pytest.approx(0.0004, abs=1e-12)
    assert summary["mean_deviation_pct"] == pytest.approx(0.01, abs=1e-10)


def test_only_invalid_readings_fail_the_run(spark):
    feeds, watch = registry(spark)
    r = rounds(spark, [(A_USDC, 0, 8), (A_USDC, -1, 8), (A_USDC, None, 8)])
    with pytest.raises(NoValidReadings):
        price_snapshot(r, feeds, watch)


def test_resolve_unresolved_and_rejected_partition_the_rounds(spark):
    feeds, watch = registry(spark)
    r = rounds(
        spark,
        [
            (A_USDC.lower(), 99980000, 8),
            (A_USDC, 99980000, 8),
            (A_USDT, None, 8),
            (A_USDT, 0, 8),
            (A_DAI, 100000000, 8),
            ("0xdeadbeef00000000000000000000000000000000", 100000000, 8),
        ],
    )
    resolved = resolve_feeds(r, feeds, watch).collect()
    assert sorted(x["token_symbol"] for x in resolved) == ["USDC", "USDC", "USDT", "USDT"]
    assert {x["feed_address"] for x in resolved if x["token_symbol"] == "USDC"} == {A_USDC, A_USDC.lower()}
    reasons = {tuple(x) for x in unresolved_tokens(r, feeds, watch).collect()}
    assert reasons == {("dai", "no_feed"), ("GUSD", "no_feed"), ("USDT", "no_valid_reading"), ("FRAX", "no_valid_reading")}
    rejected = sorted(x["reason"] for x in rejected_readings(r, feeds, watch).collect())
    assert rejected == ["failed_read", "non_positive_price", "not_watched", "unknown_feed"]
    loaded = price_snapshot(r, feeds, watch).count()
    assert loaded + len(rejected) == r.count()


def word(v: int) -> str:
    return format(v % (1 << 256), "064x")


def payload(round_id, answer, started, updated, answered):
    return "0x" + "".join(word(v) for v in (round_id, answer, started, updated, answered))


def test_snapshot_reports(spark):
    snaps = spark.createDataFrame(
        [(5, "USDT", 1.0004, 0.0004), (5, "USDC", 0.1 + 0.2, 0.1 + 0.2 - 1.0), (5, "USDC", 0.1 + 0.2, 0.1 + 0.2 - 1.0), (6, "DAI", 1.0, 0.0)],
        SNAPSHOTS_SCHEMA,
    )
    import json

    recs = {r["timestamp"]: json.loads(r["records"]) for r in records_json(snaps).collect()}
    assert [x["token"] for x in recs[5]] == ["USDC", "USDC", "USDT"]
    assert recs[5][0]["price"] == 0.1 + 0.2
    assert list(recs[5][0].keys()) == ["token", "price", "deviation_from_1"]
    rep = load_report(snaps).first()
    assert (rep["rows_loaded"], rep["status"], rep["tokens_loaded"]) == (4, "success", 3)
    assert load_report(snaps.limit(0)).first()["status"] == "empty"
    ticks = conform_ticks(snaps)
    assert ticks.columns == ["timestamp", "token", "price", "deviation_from_1"]
    counts = store_counts(ticks.withColumnRenamed("token", "token")).first()
    assert (counts["total_rows"], counts["token_count"]) == (4, 3)


def _decode_in_python(payload):
    """Straightforward decoding of one payload, for comparison."""
    import re

    none = (None,) * 5
    if payload is None or not re.fullmatch(r"0x[0-9a-fA-F]{320}", payload):
        return none
    words = [int(payload[2 + 64 * i : 66 + 64 * i], 16) for i in range(5)]
    answer = words[1] - (1 << 256) if words[1] >> 255 else words[1]

    def fits(v, digits):
        return v if abs(v) < 10**digits else None

    secs = [w if w < (1 << 63) else None for w in words[2:4]]
    return (fits(words[0], 25), fits(answer, 38), secs[0], secs[1], fits(words[4], 25))
