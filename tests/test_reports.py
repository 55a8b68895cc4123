import pytest
from pyspark.sql import functions as F

from fixtures import T0, ZSCORE_TICKS, ticks_df
from pegwatch.operators import reports as RP
from pegwatch.operators.health import peg_health
from pegwatch.operators.rolling import zscore_population


@pytest.fixture()
def health(spark):
    return peg_health(ticks_df(spark, ZSCORE_TICKS))


@pytest.fixture()
def zscores(health):
    return zscore_population(health)


def test_latest_per_token_without_dai(health):
    got = {r["token"]: (r["price"], r["peg_status"]) for r in RP.latest_per_token(health).collect()}
    assert got == {"USDC": (0.99, "critical"), "USDT": (1.003, "warning")}


def test_latest_per_token_takes_columns_separately(spark):
    rows = peg_health(ticks_df(spark, [("USDC", 0, 1.0002), ("USDC", 60, None)]))
    r = RP.latest_per_token(rows).first()
    assert r["timestamp"] == T0 + 60 and r["peg_status"] == "critical" and r["price"] == 1.0002


def test_cross_token_mean_at_t0(health):
    at0 = [r for r in RP.cross_token_mean(health).collect() if r["datetime"].timestamp() == T0][0]
    assert at0["price"] == pytest.approx(1.0002, abs=1e-12)


def test_status_counts_without_dai(zscores):
    got = {r["zscore_status"]: (r["count"], r["rank"]) for r in RP.status_counts(zscores).collect()}
    assert got == {"normal": (3, 1), "unusual": (2, 2), "outlier": (1, 3)}


def test_current_zscore_both_modes(zscores):
    newest = RP.current_zscore(zscores, "USDC").first()
    assert newest["timestamp"] == T0 + 300
    coded = RP.current_zscore(zscores, "USDC", as_coded=True).first()
    assert coded["timestamp"] == T0 + 60 and coded["zscore"] is None


def test_recent_prices_both_modes(health):
    usdc = health.where(F.col("token") == "USDC")
    assert [r["time_text"][-2:] for r in RP.recent_prices(usdc, n=2).collect()] == ["00", "00"]
    newest = [r["position"] for r in RP.recent_prices(usdc, n=2).orderBy("position").collect()]
    assert newest == [1, 2]
    new = RP.recent_prices(usdc, n=2).orderBy("position").collect()
    old = RP.recent_prices(usdc, n=2, as_coded=True).orderBy("position").collect()
    assert [r["time_text"] for r in new] == ["2024-01-01 00:05:00", "2024-01-01 00:04:00"]
    assert [r["time_text"] for r in old] == ["2024-01-01 00:00:00", "2024-01-01 00:01:00"]


def test_heatmap_drops_undefined_cells_pivot_keeps_them(zscores):
    at60 = lambda df: [r for r in df.collect() if r["datetime"].timestamp() == T0 + 60]
    assert at60(RP.zscore_heatmap(zscores)) == []
    cells = at60(RP.zscore_pivot(zscores))
    assert len(cells) == 1 and cells[0]["zscore"] is None


def test_pivot_averages_or_fails_in_strict_mode(health):
    cells = [r for r in RP.pivot_prices(health).collect() if r["token"] == "DAI" and r["datetime"].timestamp() == T0 + 60]
    assert cells[0]["price"] == pytest.approx(0.99985, abs=1e-12)
    with pytest.raises(Exception):
        RP.pivot_prices(health, strict=True).collect()
    wide = RP.pivot_wide(RP.pivot_prices(health), "price", ["USDC", "USDT", "DAI"])
    assert wide.columns == ["datetime", "USDC", "USDT", "DAI"]


def test_histogram_bins_cover_all_scores(zscores):
    hist = RP.zscore_histogram(zscores).collect()
    defined = zscores.where((F.col("token") != "DAI") & F.col("zscore").isNotNull()).count()
    assert sum(r["frequency"] for r in hist) == defined
    assert max(r["bin"] for r in hist) == 30 and min(r["bin"] for r in hist) == 1


def test_histogram_of_flat_series_is_one_bin(spark):
    flat = spark.createDataFrame([("USDC", 1, 0.5), ("USDC", 2, 0.5)], "token string, timestamp long, zscore double")
    assert [(r["bin"], r["frequency"]) for r in RP.zscore_histogram(flat).collect()] == [(1, 2)]
    assert RP.zscore_histogram(flat.limit(0)).count() == 0


def test_numbering_is_dense_and_ordered(spark, health):
    ordered = RP.model_order(health).orderBy("position").collect()
    assert [r["position"] for r in ordered] == list(range(1, len(ZSCORE_TICKS) + 1))
    assert [r["token"] for r in ordered][:2] == ["DAI", "DAI"]
    keys = [(r["token"], -r["timestamp"], -r["price"]) for r in ordered]
    assert keys == sorted(keys)
    tokens = RP.distinct_tokens(ticks_df(spark, ZSCORE_TICKS)).orderBy("position").collect()
    assert [(r["token"], r["position"]) for r in tokens] == [("DAI", 1), ("USDC", 2), ("USDT", 3)]


def test_formatting_rounds_from_the_binary_value(spark):
    from pegwatch.functions.scalar import format_fixed

    df = spark.createDataFrame([(0.0625,), (-0.0001,), (None,), (1.0005,)], "v double")
    got = [r[0] for r in df.select(format_fixed("v", 3)).collect()]
    assert got == ["0.062", "-0.000", None, "1.000"]


def test_cards_and_labels(spark):
    rows = [("USDC", 0, 1.0), ("USDC", 60, 1.002), ("USDT", 0, 1.0)]
    health = peg_health(ticks_df(spark, rows))
    z = zscore_population(health)
    labels = {r["token"]: (r["peg_label"], r["zscore_label"]) for r in RP.status_labels(health, z).collect()}
    assert labels == {"USDC": ("Warning", "Normal"), "USDT": ("Healthy", "Unknown")}
    texts = {r["token"]: r for r in RP.format_metrics(health, z).collect()}
    assert texts["USDC"]["price_text"] == "$1.002000"
    assert texts["USDC"]["pct_text"] == "0.2000%"
    assert texts["USDT"]["zscore_text"] is None


def test_newest_zscore_rows_equals_full_model(spark):
    rows = [("USDC", 60 * i, 1.0 + 0.0001 * (i % 3)) for i in range(6)]
    # Isolated ticks: their frames hold one tick, so the model drops them.
    rows += [("USDC", 86400 * d, 1.0) for d in (10, 20, 30)]
    rows += [("USDT", 60 * i, 1.0 - 0.0002 * (i % 2)) for i in range(4)]
    health = peg_health(ticks_df(spark, rows))
    full = zscore_population(health)
    for n, token in [(3, None), (3, "USDC"), (2, "USDT"), (50, None), (1, "USDC")]:
        got = RP.newest_zscore_rows(health, n, token)
        from pegwatch.operators.health import for_token
        from pegwatch.operators.ordering import newest_first

        want = for_token(full, token).orderBy(*newest_first(with_token=token is None)).limit(n)
        key = lambda df: sorted((r["token"], r["timestamp"], r["price"], r["zscore_status"]) for r in df.collect())
        assert key(got) == key(want), (n, token)


def test_depeg_episodes_span_days_and_polling_gaps(spark):
    day = 86400
    rows = [
        ("USDC", day - 10, 0.90),          # critical, continues past midnight
        ("USDC", day + 5, 0.89),
        ("USDC", 3 * day, 0.95),           # polling gap of two days does not end it
        ("USDC", 3 * day + 1, 1.0),        # healthy: ends the episode
        ("USDC", 3 * day + 2, None),       # a missing price tells nothing
        ("USDC", 3 * day + 3, 0.99),       # a new episode
        ("USDC", 3 * day + 3, 1.0),        # same second, any critical tick counts
        ("USDT", 7, 1.02),
    ]
    got = sorted(tuple(r) for r in RP.depeg_episodes(peg_health(ticks_df(spark, rows))).collect())
    base = T0
    assert [(g[0], g[1] - base, g[2] - base, g[3], g[4], g[5]) for g in got] == [
        ("USDC", day - 10, 3 * day, 2 * day + 10, 3, 3),
        ("USDC", 3 * day + 3, 3 * day + 3, 0, 1, 2),
        ("USDT", 7, 7, 0, 1, 1),
    ]
    assert got[0][6] == 0.89 and got[0][7] == 0.95


def test_page_bundles_build_every_table(spark, health, zscores):
    page = RP.deviation_report(health, token="USDC")
    assert {"slice", "chronological", "price_matrix", "latest", "recent_prices", "current"} <= set(page)
    assert page["current"].first()["timestamp"] == T0 + 300
    assert page["latest"].count() == 1
    zpage = RP.zscore_report(zscores)
    assert {"heatmap", "matrix", "histogram", "status_counts", "recent"} <= set(zpage)
    assert {r["zscore_status"]: r["count"] for r in zpage["status_counts"].collect()} == {"normal": 3, "unusual": 2, "outlier": 1}
    shown = RP.display_columns(zpage["recent"], {"time_text": "Time", "token": "Token", "zscore": "Z-Score"})
    assert shown.columns == ["Time", "Token", "Z-Score"]
