import datetime as dt

import pytest
from pyspark.sql import functions as F

from pegwatch.functions.scalar import batch_time_ntz, epoch_seconds, format_time, ntz_literal, status_label, to_datetime


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_time_conversions_ignore_the_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # 02:30 on 2024-03-10 does not exist in New York local time.
        rows = [(dt.datetime(2024, 3, 10, 2, 30, 0, 999999), 1710037800), (dt.datetime(2024, 1, 1), 1704067200)]
        df = spark.createDataFrame(rows, "ts timestamp_ntz, s long")
        out = df.select(
            epoch_seconds("ts").alias("e"), to_datetime("s").alias("d"), format_time("s").alias("f")
        ).collect()
        assert [r["e"] for r in out] == [1710037800, 1704067200]
        assert [r["d"] for r in out] == [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 1, 1)]
        assert [r["f"] for r in out] == ["2024-03-10 02:30:00", "2024-01-01 00:00:00"]
        lit = df.select(ntz_literal(dt.datetime(2024, 5, 1, 1, 2, 3, 456789)).alias("x")).first()["x"]
        assert lit == dt.datetime(2024, 5, 1, 1, 2, 3, 456789)
        now = df.select(batch_time_ntz().alias("n")).first()["n"]
        utc_now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        assert abs((utc_now - now).total_seconds()) < 120
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_status_label(spark):
    df = spark.createDataFrame([("healthy",), ("outlier",), (None,)], "s string")
    assert [r[0] for r in df.select(status_label("s")).collect()] == ["Healthy", "Outlier", None]
    assert df.select(F.coalesce(status_label("s"), F.lit("Unknown"))).collect()[2][0] == "Unknown"
