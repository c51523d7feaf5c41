"""Outlier-resistant scalers: a fit (an aggregate giving ``lo`` and ``hi``) and an apply (a column).

Bounds are the 5th and 95th percentiles of the values a scaler is fitted on,
exact and linearly interpolated. Applying clips in raw units to the bounds and
min-max scales to [0, 1]; a constant variable (``hi == lo``) scales to 0, and
a null stays null. Every apply takes its bounds as literals, so a member's
value never depends on the batch it is scored with.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dormant.functions.maths import clip
from dormant.operators.quantiles import approx_quantiles, exact_quantiles

LOW_PERCENTILE = 0.05
HIGH_PERCENTILE = 0.95
ZERO_INFLATED_FLOOR = 0.1

LINEAR = "linear"
LOG = "log"
ZERO_INFLATED = "zero_inflated"
ORDINAL = "ordinal"
NONE = "none"
SCALERS = (LINEAR, LOG, ZERO_INFLATED, ORDINAL, NONE)


class ScalerFitError(ValueError):
    """A scaler cannot be fitted on the given values."""


@dataclass(frozen=True)
class Bounds:
    """Fitted bounds of one variable; ``None`` when it had no value to fit on."""

    lo: float | None
    hi: float | None
    n: int = 0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit(x: float) -> Column:
    return F.lit(float(x))


# -- apply ------------------------------------------------------------------
def scale_linear(c: str | Column, b: Bounds, inverted: bool = False) -> Column:
    """``(clip(x) - lo) / (hi - lo)``; 0 when ``hi == lo``; null stays null."""
    x = _col(c).cast("double")
    if b.lo is None or b.hi is None:
        scaled = F.when(x.isNotNull(), F.lit(None).cast("double"))
    elif b.hi == b.lo:
        scaled = F.when(x.isNotNull(), F.lit(0.0))
    else:
        scaled = (clip(x, b.lo, b.hi) - _lit(b.lo)) / _lit(b.hi - b.lo)
    return (F.lit(1.0) - scaled) if inverted else scaled


def _log_scaled(x: Column, b: Bounds) -> Column:
    if b.hi == b.lo:
        return F.when(x.isNotNull(), F.lit(0.0))
    lo_l = F.log1p(_lit(b.lo))
    hi_l = F.log1p(_lit(b.hi))
    return (F.log1p(clip(x, b.lo, b.hi)) - lo_l) / (hi_l - lo_l)


def check_log_bounds(name: str, b: Bounds) -> None:
    if b.lo is not None and b.lo <= -1:
        raise ScalerFitError(f"log scaler of {name}: lower bound {b.lo} is -1 or less")


def scale_log(c: str | Column, b: Bounds, inverted: bool = False, name: str = "value") -> Column:
    """Clip in raw units, then min-max on ``log1p``; 0 when ``hi == lo``; null stays null."""
    x = _col(c).cast("double")
    if b.lo is None or b.hi is None:
        scaled = F.when(x.isNotNull(), F.lit(None).cast("double"))
    else:
        check_log_bounds(name, b)
        scaled = _log_scaled(x, b)
    return (F.lit(1.0) - scaled) if inverted else scaled


def scale_zero_inflated(c: str | Column, b: Bounds, inverted: bool = False, name: str = "value") -> Column:
    """0 for null or non-positive; ``0.1 + 0.9 * log-scaled`` for a positive value.

    Bounds come from the positives only. Without any (null bounds), a positive
    value cannot be scaled and fails the job.
    """
    x = _col(c).cast("double")
    zero = x.isNull() | (x <= 0)
    if b.lo is None or b.hi is None:
        positive = F.raise_error(
            F.lit(f"zero-inflated scaler of {name} was fitted without positive values")
        ).cast("double")
    else:
        positive = _lit(ZERO_INFLATED_FLOOR) + _lit(1 - ZERO_INFLATED_FLOOR) * _log_scaled(x, b)
    value = F.when(zero, F.lit(0.0)).otherwise(positive)
    return (F.lit(1.0) - value) if inverted else value


def ordinal_code(c: str | Column, order: Sequence[str]) -> Column:
    """0-based position of a label in ``order``, matched exactly; -1 for null or unknown."""
    pos = F.array_position(F.array(*[F.lit(v) for v in order]), _col(c))
    return (F.coalesce(pos, F.lit(0)) - 1).cast("int")


def scale_ordinal(c: str | Column, order: Sequence[str], b: Bounds, inverted: bool = False) -> Column:
    """``(code - lo) / (hi - lo)`` limited to [0, 1]; when ``hi == lo``, 1 above ``lo`` else 0. Never null."""
    code = ordinal_code(c, order)
    if b.lo is None or b.hi is None:
        scaled = F.lit(0.0)
    elif b.hi == b.lo:
        scaled = F.when(code > F.lit(b.lo), F.lit(1.0)).otherwise(F.lit(0.0))
    else:
        raw = (code - _lit(b.lo)) / _lit(b.hi - b.lo)
        scaled = F.when(raw < 0, F.lit(0.0)).when(raw > 1, F.lit(1.0)).otherwise(raw)
    return (F.lit(1.0) - scaled) if inverted else scaled


def unscaled(c: str | Column, inverted: bool = False) -> Column:
    x = _col(c).cast("double")
    return (F.lit(1.0) - x) if inverted else x


# -- fit --------------------------------------------------------------------
def fit_values(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Long ``(variable, value)`` rows of the values each variable is fitted on (nulls dropped)."""
    parts = F.array(
        *[F.struct(F.lit(name).alias("variable"), expr.cast("double").alias("value")) for name, expr in columns.items()]
    )
    return df.select(F.explode(parts).alias("x")).select("x.variable", "x.value").where(
        F.col("value").isNotNull()
    )


def fit_percentile_bounds(
    df: DataFrame,
    columns: Mapping[str, Column],
    low: float = LOW_PERCENTILE,
    high: float = HIGH_PERCENTILE,
) -> dict[str, Bounds]:
    """Exact ``low``/``high`` percentile bounds of several variables in one pass over ``df``."""
    values = fit_values(df, columns)
    q = exact_quantiles(values, ["variable"], "value", [low, high])
    rows = q.collect()
    found: dict[str, dict[int, float | None]] = {}
    counts: dict[str, int] = {}
    for r in rows:
        found.setdefault(r["variable"], {})[r["pi"]] = r["quantile"]
        counts[r["variable"]] = int(r["n"])
    out = {}
    for name in columns:
        got = found.get(name)
        if not got:
            out[name] = Bounds(None, None, 0)
        else:
            out[name] = Bounds(got.get(0), got.get(1), counts[name])
    return out


def approx_percentile_bounds(
    df: DataFrame,
    columns: Mapping[str, Column],
    low: float = LOW_PERCENTILE,
    high: float = HIGH_PERCENTILE,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate bounds per variable: actual values whose rank is within n/accuracy of the target."""
    values = fit_values(df, columns)
    approx = approx_quantiles(values, ["variable"], "value", [low, high], accuracy)
    names = df.sparkSession.createDataFrame([(n,) for n in columns], "variable string")
    return names.join(approx, "variable", "left").select(
        "variable",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.col("q0").alias("lo"),
        F.col("q1").alias("hi"),
    )


def winsorize(c: str | Column, b: Bounds) -> Column:
    """Clip to the bounds; null stays null."""
    return clip(_col(c), b.lo, b.hi)
