import pytest

from fixtures import T0, ticks_df
from pegwatch.operators.health import exclude_tokens, for_token, peg_health


@pytest.mark.parametrize(
    "price,status",
    [
        (1.0, "healthy"),
        (0.9995, "healthy"),
        (1.001, "healthy"),
        (0.999, "warning"),
        (1.005, "warning"),
        (0.995, "critical"),
        (0.88, "critical"),
        (None, "critical"),
    ],
)
def test_bands_compare_unrounded_doubles(spark, price, status):
    row = peg_health(ticks_df(spark, [("USDC", 0, price)])).first()
    assert row["peg_status"] == status
    if price is None:
        assert row["deviation_from_peg"] is None and row["abs_deviation_from_peg"] is None
    else:
        assert row["deviation_from_peg"] == price - 1.0
        assert row["abs_deviation_from_peg"] == abs(price - 1.0)
        assert row["deviation_from_peg_pct"] == (price - 1.0) * 100


def test_stored_deviation_is_ignored_and_copies_kept(spark):
    from pegwatch.schemas import TICKS_SCHEMA

    rows = [(T0, "USDC", 1.002, 0.5, None), (T0, "USDC", 1.002, 0.5, None), (T0, "usdc ", 0.9, None, None)]
    out = peg_health(spark.createDataFrame(rows, TICKS_SCHEMA)).collect()
    assert len(out) == 3
    assert {r["token"] for r in out} == {"USDC", "usdc "}
    assert all(r["deviation_from_peg"] == r["price"] - 1.0 for r in out)


def test_exclude_is_exact_and_keeps_variants(spark):
    df = peg_health(ticks_df(spark, [("DAI", 0, 1.0), ("dai", 0, 1.0), ("DAI ", 0, 1.0), ("USDC", 0, 1.0)]))
    kept = sorted(r["token"] for r in exclude_tokens(df, ["DAI"]).collect())
    assert kept == ["DAI ", "USDC", "dai"]
    assert for_token(df, "All").count() == 4
    assert for_token(df, "dai").count() == 1
