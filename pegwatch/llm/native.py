"""Small column helpers for work that stays in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def count_matches(text: Column, pattern: str) -> Column:
    """Number of matches as long; NULL counts as the empty text."""
    return F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0)).cast("long")


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each entry of an array joined with all before it, such as running sums or maxima.

    Every step doubles how far entries reach back, so the work grows little faster than the array.
    """
    steps = F.array(*[F.lit(1 << n) for n in range(30)])

    def double(known: Column, step: Column) -> Column:
        further = F.transform(known, lambda own, i: F.when(i >= step, join(own, known[i - step])).otherwise(own))
        return F.when(F.size(known) > step, further).otherwise(known)

    return F.aggregate(steps, values, double)
