"""Rates and rounding used by every report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round1(x: Column | str) -> Column:
    """Round a double to one decimal, ties to even, as ``rint(x * 10) / 10``.

    Spark's ``round`` breaks ties away from zero, so it is never used for rates.
    """
    return F.rint(_col(x).cast("double") * 10) / 10


def percent(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100`` in double, dividing first; null when ``whole`` is 0 or null."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * 100
