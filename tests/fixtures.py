"""Small hand-built inputs with known answers."""

from __future__ import annotations

from pegwatch.schemas import TICKS_SCHEMA

# 2024-01-01 00:00:00 UTC.
T0 = 1704067200

# (token, seconds after T0, price) of the rolling z-score fixture.
ZSCORE_TICKS = [
    ("USDC", 0, 1.0000),
    ("USDC", 60, 1.0000),
    ("USDC", 120, 1.0002),
    ("USDC", 180, 0.9999),
    ("USDC", 240, 1.0001),
    ("USDC", 300, 0.9900),
    ("USDT", 0, 1.0004),
    ("USDT", 86400, 1.0020),
    ("USDT", 172801, 1.0030),
    ("DAI", 0, 1.0000),
    ("DAI", 60, 1.0003),
    ("DAI", 60, 0.9994),
]

# Expected (token, offset, price) -> (n, mean, population z, population
# status, sample z, sample status); None where the population model drops
# the row or the z-score is undefined.
ZSCORE_EXPECTED = {
    ("USDC", 0, 1.0000): (1, 0.0, "dropped", "dropped", 0.0, "normal"),
    ("USDC", 60, 1.0000): (2, 0.0, None, "normal", 0.0, "normal"),
    ("USDC", 120, 1.0002): (3, 0.00006667, 1.414214, "unusual", 1.154701, "unusual"),
    ("USDC", 180, 0.9999): (4, 0.000025, -1.147079, "unusual", -0.993399, "normal"),
    ("USDC", 240, 1.0001): (5, 0.00004, 0.588348, "normal", 0.526235, "normal"),
    ("USDC", 300, 0.9900): (6, -0.00163333, -2.235376, "outlier", -2.040610, "outlier"),
    ("USDT", 0, 1.0004): (1, 0.0004, "dropped", "dropped", 0.0, "normal"),
    ("USDT", 86400, 1.0020): (2, 0.0012, 1.0, "normal", 0.707107, "normal"),
    ("USDT", 172801, 1.0030): (1, 0.003, "dropped", "dropped", 0.0, "normal"),
    ("DAI", 0, 1.0000): (1, 0.0, "dropped", "dropped", 0.0, "normal"),
    ("DAI", 60, 1.0003): (3, -0.0001, 1.069045, "unusual", 0.872872, "normal"),
    ("DAI", 60, 0.9994): (3, -0.0001, -1.336306, "unusual", -1.091089, "unusual"),
}


def ticks_df(spark, rows, loaded_at=None):
    """Tick rows (token, offset, price) as a DataFrame in the store layout."""
    data = [(T0 + off, tok, price, None if price is None else price - 1.0, loaded_at) for tok, off, price in rows]
    return spark.createDataFrame(data, TICKS_SCHEMA)
