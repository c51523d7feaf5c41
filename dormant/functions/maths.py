"""Guarded arithmetic used by features and scalers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def round_half_even(column: str | Column, places: int) -> Column:
    """Multiply, round half to even, divide: the usual floating-point rounding.

    Unlike ``bround``, which rounds the decimal text of the double, this rounds
    the binary value, so 0.5015 gives 0.501.
    """
    scale = float(10**places)
    return F.rint(_col(column) * scale) / scale


def clip(column: str | Column, lo: Column | float | None, hi: Column | float | None) -> Column:
    """Clip to ``[lo, hi]`` in double; null stays null (``least``/``greatest`` would not)."""
    c = _col(column).cast("double")
    out = c
    if lo is not None:
        lo_c = lo if isinstance(lo, Column) else F.lit(float(lo))
        out = F.when(c < lo_c, lo_c).otherwise(out)
    if hi is not None:
        hi_c = hi if isinstance(hi, Column) else F.lit(float(hi))
        out = F.when(c > hi_c, hi_c).otherwise(out)
    return out


def dimension_mean(columns: Sequence[str | Column]) -> Column:
    """Row-wise mean of the non-null values; null when all are null."""
    cols = [_col(c) for c in columns]
    total = sum((F.coalesce(c.cast("double"), F.lit(0.0)) for c in cols), F.lit(0.0))
    present = sum((c.isNotNull().cast("int") for c in cols), F.lit(0))
    return F.try_divide(total, present.cast("double"))
