"""Per-tick peg health: deviation from the peg and a three-band status.

One projection over the ticks, with no shuffle. The bands compare the doubles
as computed, without rounding, so 1.001 is healthy while 0.999 is a warning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pegwatch.schemas import HEALTH_COLUMNS

PEG = 1.0
HEALTHY_BAND = 0.001
WARNING_BAND = 0.005


def deviation(price: str | Column = "price", peg: float = PEG) -> Column:
    """Signed distance of a price from the peg."""
    p = F.col(price) if isinstance(price, str) else price
    return p - F.lit(peg)


def peg_deviation(df: DataFrame, price: str = "price", peg: float = PEG) -> DataFrame:
    """Add the signed, absolute and percentage deviation from the peg."""
    d = deviation(price, peg)
    return df.withColumns(
        {
            "deviation_from_peg": d,
            "abs_deviation_from_peg": F.abs(d),
            "deviation_from_peg_pct": d * F.lit(100.0),
        }
    )


def peg_status_expr(
    price: str | Column = "price",
    peg: float = PEG,
    healthy: float = HEALTHY_BAND,
    warning: float = WARNING_BAND,
) -> Column:
    """'healthy' within ``healthy`` of the peg, 'warning' within ``warning``,
    'critical' otherwise; a NULL price falls through to 'critical'."""
    a = F.abs(deviation(price, peg))
    return (
        F.when(a <= F.lit(healthy), F.lit("healthy"))
        .when(a <= F.lit(warning), F.lit("warning"))
        .otherwise(F.lit("critical"))
    )


def peg_status(
    df: DataFrame,
    healthy: float = HEALTHY_BAND,
    warning: float = WARNING_BAND,
    price: str = "price",
    peg: float = PEG,
) -> DataFrame:
    """Add ``peg_status`` from the price."""
    return df.withColumn("peg_status", peg_status_expr(price, peg, healthy, warning))


def peg_health(
    ticks: DataFrame,
    peg: float = PEG,
    healthy: float = HEALTHY_BAND,
    warning: float = WARNING_BAND,
) -> DataFrame:
    """Grade every tick; the stored ``deviation_from_1`` is ignored and
    recomputed from the price. Never sorts, so it stays a cheap view."""
    graded = peg_status(peg_deviation(ticks, peg=peg), healthy, warning, peg=peg)
    return graded.select(*HEALTH_COLUMNS)


def exclude_tokens(df: DataFrame, tokens=("DAI",), column: str = "token") -> DataFrame:
    """Drop rows whose token equals one of ``tokens`` exactly (case and
    spaces count). NULL tokens are kept."""
    if not tokens:
        return df
    c = F.col(column)
    return df.where(c.isNull() | ~c.isin(list(tokens)))


def for_token(df: DataFrame, token: str | None = None, column: str = "token") -> DataFrame:
    """Exact equality filter on one token; ``None`` or 'All' keeps every row."""
    if token is None or token == "All":
        return df
    return df.where(F.col(column) == F.lit(token))
