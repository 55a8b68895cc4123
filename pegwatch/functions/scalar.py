"""Scalar column functions: time conversion, display formatting, labels.

All but ``format_fixed`` are built-in Spark expressions and stay inside
whole-stage code generation.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Naive UTC epoch used for every seconds <-> date-time conversion.
EPOCH = "1970-01-01 00:00:00"

# Display format of times on the dashboard: yyyy-MM-dd HH:mm:ss.


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch() -> Column:
    return F.lit(EPOCH).cast("timestamp_ntz")


def epoch_seconds(ts: str | Column) -> Column:
    """Whole epoch seconds of a naive UTC TIMESTAMP_NTZ, fraction cut off.

    Built from the date and clock fields, which a TIMESTAMP_NTZ carries as
    they are, so no session time zone or daylight-saving rule is involved.
    """
    c = _col(ts)
    days = F.datediff(F.to_date(c), F.lit(EPOCH[:10]).cast("date")).cast("bigint")
    return days * F.lit(86400) + F.hour(c) * F.lit(3600) + F.minute(c) * F.lit(60) + F.second(c)


def to_datetime(seconds: str | Column) -> Column:
    """Epoch seconds to a naive UTC TIMESTAMP_NTZ, with no time-zone shift
    (interval arithmetic on TIMESTAMP_NTZ is zone-free)."""
    return _epoch() + F.make_dt_interval(secs=_col(seconds).cast("decimal(18,6)"))


def format_time(seconds: str | Column) -> Column:
    """Epoch seconds as 'yyyy-MM-dd HH:mm:ss' text in UTC.

    Printed from the date-time's own fields; ``date_format`` would pass a
    TIMESTAMP_NTZ through the session time zone first.
    """
    d = to_datetime(seconds)
    return F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d",
        F.year(d), F.month(d), F.dayofmonth(d), F.hour(d), F.minute(d), F.second(d),
    )


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a naive ``datetime`` (taken as UTC)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def batch_time_ntz() -> Column:
    """The query's (or micro-batch's) current time as naive UTC TIMESTAMP_NTZ.

    Built from the epoch microseconds, so the session time zone has no effect.
    """
    micros = F.unix_micros(F.current_timestamp()).cast("decimal(20,0)")
    return _epoch() + F.make_dt_interval(secs=(micros / F.lit(1000000)).cast("decimal(18,6)"))


def status_label(status: str | Column) -> Column:
    """Title-cased status text: 'healthy' -> 'Healthy'."""
    return F.initcap(_col(status))


def _fixed_formatter(decimals: int, prefix: str, suffix: str):
    pattern = f"{{:.{decimals}f}}"

    def fmt(values: pd.Series) -> pd.Series:
        out = [
            None if v is None or pd.isna(v) else f"{prefix}{pattern.format(v)}{suffix}"
            for v in values
        ]
        return pd.Series(out, dtype=object)

    return fmt


def format_fixed(value: str | Column, decimals: int, prefix: str = "", suffix: str = "") -> Column:
    """Fixed-point text of a double, rounded from its exact binary value.

    Halves go to even and a negative value that rounds to zero keeps its
    sign, as in C's printf. Spark's ``format_string`` rounds the shortest
    decimal form half-up instead (0.0625 -> '0.063'), so the formatting runs
    as an Arrow-batched pandas UDF. It is meant for report rows, one per token.
    """
    udf = pandas_udf(_fixed_formatter(decimals, prefix, suffix), "string")
    return udf(_col(value).cast("double"))
