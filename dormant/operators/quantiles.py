"""Exact and approximate quantiles that scale past one task's memory.

``percentile`` keeps every value of a group in one task. The exact quantile
here narrows each target rank down to a small bracket of values in three
passes, the same way for groups of any size, and only ranks the values inside
the bracket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 100_000
#: Half-width of the bracket in fractions of the group size, ten times the sketch's rank error.
MARGIN = 10.0 / ACCURACY


def approx_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: Sequence[float],
    accuracy: int = 10_000,
) -> DataFrame:
    """``percentile_approx`` per group: one actual value per prob, rank error at most n/accuracy."""
    agg = df.where(F.col(value).isNotNull()).groupBy(*groups).agg(
        F.count(value).alias("n"),
        F.percentile_approx(F.col(value).cast("double"), list(probs), accuracy).alias("_q"),
    )
    return agg.select(
        *groups,
        "n",
        *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))],
    )


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: Sequence[float],
    discrete: bool = False,
) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    With a group's n non-null values sorted as v0..v(n-1), the p-quantile at
    h = (n-1)p is v(floor h) + (h - floor h)(v(ceil h) - v(floor h)). Returns
    one row per group and prob index: ``groups..., pi, n, quantile``; a group
    without a value has no row. ``discrete`` gives the smallest value with at
    least the share p of the values at or below it instead. Meant for a bounded number of groups (the
    variables, or variables x segments): the per-group brackets are
    broadcast.
    """
    if not groups:
        keyed = df.withColumn("_all", F.lit(0))
        return exact_quantiles(keyed, ["_all"], value, probs, discrete).drop("_all")
    groups = list(groups)
    base = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("_v"))
    ends = [max(0.0, p - MARGIN) for p in probs] + [min(1.0, p + MARGIN) for p in probs]

    def rank(p: float) -> Column:
        n = F.col("n")
        return F.greatest(F.ceil(F.round(n * p, 6)) - 1, F.lit(0)).cast("double") if discrete else (n - 1) * F.lit(float(p))

    sketch = base.groupBy(*groups).agg(
        F.count("_v").alias("n"), F.percentile_approx("_v", ends, ACCURACY).alias("_q")
    )
    brackets = sketch.select(
        *groups,
        "n",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("pi"),
                        rank(p).alias("_h"),
                        F.col("_q")[i].alias("_lo"),
                        F.col("_q")[len(probs) + i].alias("_hi"),
                    )
                    for i, p in enumerate(probs)
                ]
            )
        ),
    )
    # The rank (n-1)p may lie one place outside the sketch's ranks, which matters where the margin is less than
    # a place. So each bracket takes in the next value on either side; null if there is none.
    # Broadcast: one row per group and prob, as many as the caller's variables and segments, never as the data.
    key = [*groups, "pi"]
    wider = (
        base.join(F.broadcast(brackets), groups)
        .groupBy(*key, "n", "_h")
        .agg(
            F.max(F.when(F.col("_v") < F.col("_lo"), F.col("_v"))).alias("_lo"),
            F.min(F.when(F.col("_v") > F.col("_hi"), F.col("_v"))).alias("_hi"),
        )
    )
    # All values below a bracket are counted together, under null.
    counts = (
        base.join(F.broadcast(wider), groups)
        .where(F.col("_hi").isNull() | (F.col("_v") <= F.col("_hi")))
        .groupBy(*key, "n", "_h", F.when(F.col("_lo").isNull() | (F.col("_v") >= F.col("_lo")), F.col("_v")).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_count"))
    )
    up_to = Window.partitionBy(*key).orderBy(F.col("_v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    first, second = F.floor("_h"), F.ceil("_h")
    found = (
        counts.withColumn("_upto", F.sum("_count").over(up_to))
        .groupBy(*key, "n", "_h")
        .agg(
            F.min(F.when(F.col("_upto") > first, F.col("_v"))).alias("_v0"),
            F.min(F.when(F.col("_upto") > second, F.col("_v"))).alias("_v1"),
            F.coalesce(F.max(F.when(F.col("_v").isNull(), F.col("_upto"))), F.lit(0)).alias("_below"),
        )
    )
    t, gap = F.col("_h") - first, F.col("_v1") - F.col("_v0")
    # Interpolate from the nearer end, which keeps the result within the two values.
    between = F.when(t >= 0.5, F.col("_v1") - gap * (F.lit(1.0) - t)).otherwise(F.col("_v0") + gap * t)
    quantile = F.when(
        (F.col("_below") <= first) & F.col("_v1").isNotNull(), F.when(t == 0, F.col("_v0")).otherwise(between)
    ).otherwise(F.raise_error(F.lit("quantile rank outside its bracket")).cast("double"))
    return found.select(*key, "n", quantile.alias("quantile"))
