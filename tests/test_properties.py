"""Property checks of the z-score models on generated tick sets."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fixtures import ticks_df
from pegwatch.operators.health import peg_health
from pegwatch.operators.rolling import zscore_population, zscore_sample

prices = st.one_of(
    st.none(),
    st.sampled_from([1.0, 0.9999, 1.0001, 0.999, 1.005]),
    st.floats(min_value=0.9, max_value=1.1, allow_nan=False),
)
offsets = st.one_of(st.integers(0, 3 * 86400), st.sampled_from([0, 1, 86399, 86400, 86401, 172800]))
ticks = st.lists(st.tuples(st.sampled_from(["A", "B", "a "]), offsets, prices), min_size=1, max_size=60)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=ticks)
def test_z_is_bounded_by_frame_size(spark, rows):
    health = peg_health(ticks_df(spark, rows))
    pop = zscore_population(health).where(F.col("zscore").isNotNull()).collect()
    for r in pop:
        n = r["observations_24h"]
        assert abs(r["zscore"]) <= math.sqrt(n - 1) + 1e-9
    samp = zscore_sample(health).collect()
    for r in samp:
        if r["zscore"] is None:
            assert r["price"] is None
        elif r["rolling_stddev_24h"] is None or r["rolling_stddev_24h"] == 0:
            assert r["zscore"] == 0.0 and r["zscore_status"] == "normal"


@SETTINGS
@given(rows=ticks)
def test_tokens_are_scored_independently(spark, rows):
    together = zscore_population(peg_health(ticks_df(spark, rows))).where(F.col("token") == "A")
    alone = zscore_population(peg_health(ticks_df(spark, [r for r in rows if r[0] == "A"])))

    def key(df):
        return sorted(
            (r["timestamp"], -1.0 if r["price"] is None else r["price"], r["observations_24h"], r["zscore_status"],
             None if r["zscore"] is None else round(r["zscore"], 9))
            for r in df.collect()
        )

    assert key(together) == key(alone)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(st.sampled_from(["A", "B"]), offsets, prices), min_size=2, max_size=30),
       cuts=st.lists(st.integers(0, 29), min_size=1, max_size=3), data=st.data())
def test_stream_refresh_equals_batch_for_any_split(spark, rows, cuts, data):
    import os
    import tempfile

    from pegwatch.operators.rolling import zscore_sample as batch_model
    from pegwatch.streaming import jobs as SJ

    order = data.draw(st.permutations(list(range(len(rows)))))
    arrival = [rows[i] for i in order]
    bounds = sorted({0, len(arrival), *[c % len(arrival) for c in cuts]})
    work = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(work, "landing")
    for lo, hi in zip(bounds, bounds[1:]):
        ticks_df(spark, arrival[lo:hi]).coalesce(1).write.mode("append").parquet(landing)
    stream = SJ.ticks_stream(spark, landing, max_files_per_trigger=1)
    SJ.stream_zscore_refresh(
        stream, os.path.join(work, "ticks"), os.path.join(work, "z"), os.path.join(work, "cp"), trigger="availableNow"
    ).awaitTermination()

    def key(df):
        return sorted(
            (r["token"], r["timestamp"], -1.0 if r["price"] is None else r["price"], r["zscore_status"],
             None if r["zscore"] is None else round(r["zscore"], 9))
            for r in df.collect()
        )

    assert key(SJ.read_zscore_days(spark, os.path.join(work, "z"))) == key(batch_model(peg_health(ticks_df(spark, rows))))
