import math
import random

import pytest
from pyspark.sql import functions as F

from fixtures import T0, ZSCORE_EXPECTED, ZSCORE_TICKS, ticks_df
from pegwatch.operators.health import peg_health
from pegwatch.operators.rolling import (
    frame_stats,
    rolling_count,
    zscore_for_period,
    zscore_population,
    zscore_sample,
    zscore_status_expr,
)


def _key(r):
    return (r["token"], r["timestamp"] - T0, r["price"])


@pytest.mark.parametrize("method", ["prefix", "frame"])
def test_population_model_fixture(spark, method):
    out = {_key(r): r for r in zscore_population(peg_health(ticks_df(spark, ZSCORE_TICKS)), method=method).collect()}
    for key, (n, mean, z, status, _, _) in ZSCORE_EXPECTED.items():
        if status == "dropped":
            assert key not in out
            continue
        r = out[key]
        assert r["observations_24h"] == n
        assert r["rolling_mean_24h"] == pytest.approx(mean, abs=5e-9)
        if z is None:
            assert r["zscore"] is None
        else:
            assert r["zscore"] == pytest.approx(z, abs=5e-7)
        assert r["zscore_status"] == status
    assert len(out) == 8


@pytest.mark.parametrize("method", ["prefix", "frame"])
def test_sample_model_fixture(spark, method):
    out = {_key(r): r for r in zscore_sample(peg_health(ticks_df(spark, ZSCORE_TICKS)), method=method).collect()}
    assert len(out) == len(ZSCORE_EXPECTED)
    for key, (n, mean, _, _, z, status) in ZSCORE_EXPECTED.items():
        r = out[key]
        assert r["rolling_mean_24h"] == pytest.approx(mean, abs=5e-9)
        assert r["zscore"] == pytest.approx(z, abs=5e-7)
        assert r["zscore_status"] == status
        if n < 2:
            assert r["rolling_stddev_24h"] is None


def test_threshold_z_of_two_is_unusual(spark):
    rows = [("USDC", 60 * i, 0.9999) for i in range(4)] + [("USDC", 240, 1.00144673)]
    for method in ["prefix", "frame"]:
        last = [r for r in zscore_population(peg_health(ticks_df(spark, rows)), method=method).collect() if r["timestamp"] == T0 + 240][0]
        assert last["zscore"] == pytest.approx(2.0, abs=1e-9)
        assert last["zscore_status"] == "unusual"


def test_flat_frame_has_zero_stddev_exactly(spark):
    rows = [("USDC", 0, 0.1), ("USDC", 10, 0.1), ("USDC", 20, 0.1), ("USDC", 90000, 0.3), ("USDC", 90100, 0.3)]
    out = {r["timestamp"] - T0: r for r in zscore_population(peg_health(ticks_df(spark, rows))).collect()}
    assert out[10]["rolling_stddev_24h"] == 0.0 and out[10]["zscore"] is None
    assert out[20]["rolling_stddev_24h"] == 0.0
    # The frame of 90100 holds only the two 0.3 readings (0.1 readings left it).
    assert out[90100]["rolling_stddev_24h"] == 0.0
    assert out[90100]["observations_24h"] == 2


def test_null_prices_count_as_rows_but_not_values(spark):
    rows = [("USDC", 0, None), ("USDC", 5, 1.001), ("USDC", 6, None)]
    counts = {r["timestamp"] - T0: r["observations_24h"] for r in rolling_count(peg_health(ticks_df(spark, rows))).collect()}
    assert counts == {0: 1, 5: 2, 6: 3}
    stats = {r["timestamp"] - T0: r for r in frame_stats(peg_health(ticks_df(spark, rows))).collect()}
    assert stats[0]["_n"] == 0 and stats[0]["rolling_mean_24h"] is None
    assert stats[6]["_n"] == 1


@pytest.mark.parametrize("odd", [0.0, 2.0, 1e6, float("nan")])
def test_a_price_leaves_no_trace_once_it_has_left_the_frame(spark, odd):
    rng = random.Random(9)
    calm = [("USDC", 90000 + 3000 * i, round(rng.gauss(1.0, 0.0002), 6)) for i in range(60)]
    rows = [("USDC", 0, odd), ("USDC", 200, 1.0)] + calm
    with_odd = {r["timestamp"]: r for r in zscore_population(peg_health(ticks_df(spark, rows))).collect()}
    without = zscore_population(peg_health(ticks_df(spark, calm))).collect()
    assert len(without) == 59
    for row in without:
        other = with_odd[row["timestamp"]]
        assert other["zscore_status"] == row["zscore_status"]
        assert other["rolling_mean_24h"] == pytest.approx(row["rolling_mean_24h"], rel=1e-9, abs=1e-15)
        assert other["rolling_stddev_24h"] == pytest.approx(row["rolling_stddev_24h"], rel=1e-9)


def _random_ticks(seed, n=600):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        tok = rng.choice(["A", "B", "b", "C "])
        off = rng.randrange(0, 5 * 86400)
        if rng.random() < 0.3:
            off = 86400 * rng.randrange(0, 5) + rng.choice([0, 1, 86399, 86400])
        price = rng.choice([None, 1.0, 0.9999, 1.0001, round(rng.gauss(1.0, 0.002), 8), rng.gauss(1.0, 0.01)])
        out.append((tok, off, price))
    # Repeated readings make flat stretches and exact copies.
    out += out[: n // 10]
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_prefix_equals_plain_frame(spark, seed):
    health = peg_health(ticks_df(spark, _random_ticks(seed)))
    fast = frame_stats(health).collect()
    plain = frame_stats(health, method="frame").collect()

    def index(rows):
        return sorted(((r["token"], r["timestamp"], -1 if r["price"] is None else r["price"]), r) for r in rows)

    assert len(fast) == len(plain)
    for (ka, a), (kb, b) in zip(index(fast), index(plain)):
        assert ka == kb
        assert a["observations_24h"] == b["observations_24h"]
        assert a["_n"] == b["_n"]
        if b["rolling_mean_24h"] is None:
            assert a["rolling_mean_24h"] is None
            continue
        assert a["rolling_mean_24h"] == pytest.approx(b["rolling_mean_24h"], rel=1e-9, abs=1e-15)
        assert a["_m2"] == pytest.approx(b["_m2"], rel=1e-7, abs=1e-18)
        if b["_m2"] == 0.0:
            assert a["_m2"] == 0.0


def test_input_order_does_not_matter(spark):
    rows = _random_ticks(7, 300)
    a = zscore_population(peg_health(ticks_df(spark, rows)))
    shuffled = list(rows)
    random.Random(3).shuffle(shuffled)
    b = zscore_population(peg_health(ticks_df(spark, shuffled).repartition(5)))
    cols = ["token", "timestamp", "price", "zscore_status", "observations_24h"]
    assert sorted(map(tuple, a.select(cols).collect()), key=str) == sorted(map(tuple, b.select(cols).collect()), key=str)


def test_period_scores_match_full_history(spark):
    rows = _random_ticks(11, 400)
    health = peg_health(ticks_df(spark, rows))
    start, end = T0 + 2 * 86400, T0 + 3 * 86400 - 1
    period = zscore_for_period(health, start, end).collect()
    full = zscore_population(health).where((F.col("timestamp") >= start) & (F.col("timestamp") <= end)).collect()
    key = lambda r: (r["token"], r["timestamp"], str(r["price"]))
    assert sorted(map(key, period)) == sorted(map(key, full))
    fz = {key(r): r["zscore"] for r in full}
    for r in period:
        if r["zscore"] is None:
            assert fz[key(r)] is None
        else:
            assert math.isclose(r["zscore"], fz[key(r)], rel_tol=1e-9)


def test_empty_input_keeps_schema(spark):
    empty = peg_health(ticks_df(spark, []))
    assert zscore_population(empty).count() == 0
    assert zscore_sample(empty).columns[:2] == ["timestamp", "token"]


@pytest.mark.parametrize("variant", ["population", "sample"])
def test_zscore_range_matches_per_tick_extremes(spark, variant):
    from pegwatch.operators.rolling import zscore_range

    health = peg_health(ticks_df(spark, _random_ticks(5)))
    model = zscore_population if variant == "population" else zscore_sample
    scored = model(health)
    if variant == "sample":
        scored = scored.where(F.col("rolling_stddev_24h") > 0)
    expected = scored.agg(F.min("zscore"), F.max("zscore")).first()
    assert zscore_range(health, variant) == (expected[0], expected[1])


def test_labels_are_those_of_rounded_scores_without_rounding_each(spark):
    edges = [t + d for t in (1.0, 2.0) for d in (0.0, 4e-10, 5e-10, 6e-10)]
    near = [math.nextafter(e, to) for e in edges for to in (0.0, 9.0)]
    scores = spark.createDataFrame([(s * z,) for z in [*edges, *near, 0.0, math.inf, math.nan] for s in (1, -1)] + [(None,)], "zscore double")
    size = F.round(F.abs("zscore"), 9)
    expected = F.when(size > 2.0, "outlier").when(size > 1.0, "unusual").otherwise("normal")
    labels = scores.select("zscore", zscore_status_expr().alias("label"))
    assert "round(" not in labels._jdf.queryExecution().optimizedPlan().toString()
    assert labels.where(F.col("label") != expected).collect() == []
