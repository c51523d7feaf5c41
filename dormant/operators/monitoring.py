"""Monitoring a frozen model version against a new month.

A version's percentile bounds cover 90% of its training values. When a later
month has many more values below ``lo`` or above ``hi``, the clipped scores
stop telling members apart and the version is due for retraining. The drift
of whole distributions and the share of members who keep their priority tell
the same from the sides of input and output.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dormant.operators.quantiles import exact_quantiles
from dormant.operators.scaling import LINEAR, LOG, ZERO_INFLATED
from dormant.operators.scoring import ScoreModel, variable_input


def bounds_coverage(features: DataFrame, model: ScoreModel) -> DataFrame:
    """Per percentile-scaled variable: values seen, and the shares below ``lo``, above ``hi`` and missing.

    Values are those the scaler is fitted on (nulls as 0 where the
    specification says so; positives only for zero-inflated variables). One
    aggregate over the unpivoted feature table.
    """
    spec = model.spec
    parts = []
    for v in spec.variables:
        if v.scaler not in (LINEAR, LOG, ZERO_INFLATED):
            continue
        x = variable_input(v).cast("double")
        value = F.when(x > 0, x) if v.scaler == ZERO_INFLATED else x
        b = model.bounds.get(v.name)
        lo = F.lit(b.lo if b else None).cast("double")
        hi = F.lit(b.hi if b else None).cast("double")
        parts.append(
            F.struct(
                F.lit(v.name).alias("variable"),
                F.lit(v.scaler).alias("scaler"),
                lo.alias("lo"),
                hi.alias("hi"),
                value.alias("value"),
                F.col(v.name).isNull().alias("missing"),
            )
        )
    long = features.select(F.explode(F.array(*parts)).alias("x")).select("x.*")
    n = F.count("value")
    return long.groupBy("variable", "scaler", "lo", "hi").agg(
        n.alias("n"),
        F.try_divide(F.count(F.when(F.col("value") < F.col("lo"), 1)), n).alias("below_share"),
        F.try_divide(F.count(F.when(F.col("value") > F.col("hi"), 1)), n).alias("above_share"),
        (F.count(F.when(F.col("missing"), 1)) / F.count(F.lit(1))).alias("missing_share"),
    )


#: Least share of a bin, so that an empty bin has a logarithm.
LEAST_SHARE = 0.0001


def score_drift(training: DataFrame, months: Sequence[DataFrame], variables: Sequence[str]) -> DataFrame:
    """Population stability index of each variable in each month against the training batch.

    Sums (p - q) ln(p / q) over bins, where p and q are a bin's shares of all
    rows in the month and in training. Numbers fall into tenths of the training
    values, each text is a bin, and so are nulls. Equal distributions give 0.
    """
    texts = [name for name, kind in training.dtypes if kind == "string"]

    def long(features: DataFrame) -> DataFrame:
        def value(name: str) -> Column:
            number = F.lit(None) if name in texts else F.round(F.col(name).cast("double"), 9)
            text = F.col(name) if name in texts else F.lit(None)
            return F.struct(F.lit(name).alias("variable"), number.cast("double").alias("number"), text.cast("string").alias("text"))

        return features.select(F.inline(F.array(*map(value, variables))))

    tenths = exact_quantiles(long(training), ["variable"], "number", [k / 10 for k in range(1, 10)], discrete=True)
    # At most nine numbers per variable.
    edges = {row.variable: row.edges for row in tenths.groupBy("variable").agg(F.collect_set("quantile").alias("edges")).collect()}
    edges_of = F.create_map(*[F.lit(x) for name in variables for x in (name, edges.get(name, []))]) if edges else None

    def counts(features: DataFrame, name: str) -> DataFrame:
        below = F.size(F.filter(edges_of[F.col("variable")], lambda edge: edge < F.col("number"))) if edges else F.lit(0)
        place = F.when(F.col("number").isNotNull(), below.cast("string")).otherwise(F.col("text"))
        return long(features).groupBy("variable", place.alias("bin")).agg(F.count(F.lit(1)).alias(name))

    def drift(month: DataFrame) -> DataFrame:
        period = month.agg(F.max("period").alias("period"))
        both = counts(month, "now").unionByName(counts(training, "then"), allowMissingColumns=True)
        bins = both.groupBy("variable", "bin").agg(*[F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in ("now", "then")])
        totals = bins.groupBy("variable").agg(F.sum("now").alias("members"), F.sum("then").alias("trained"))
        p = F.greatest(F.col("now") / F.col("members"), F.lit(LEAST_SHARE))
        q = F.greatest(F.col("then") / F.col("trained"), F.lit(LEAST_SHARE))
        result = bins.join(totals, "variable").groupBy("variable", "members").agg(
            (F.coalesce(F.sum(F.when(F.col("bin").isNull(), F.col("now"))), F.lit(0)) / F.col("members")).alias("missing_share"),
            F.sum((p - q) * F.log(p / q)).alias("psi"),
        )
        return result.join(F.broadcast(period)).select("period", "variable", "members", "missing_share", "psi")

    return reduce(DataFrame.unionByName, map(drift, months))


def priority_stability(earlier: DataFrame, scores: DataFrame, priorities: DataFrame) -> DataFrame:
    """What became of one run's High members in the next run, per priority they had.

    ``earlier`` and ``priorities`` hold ``member_id`` and ``priority`` of the
    High members of the two runs, ``scores`` all members of the later run with
    their ``segment``. A member is kept, changed, no longer High, or gone.
    """
    later = scores.select("member_id", F.coalesce(F.col("segment") == "High", F.lit(False)).alias("high")).join(
        priorities.select("member_id", F.col("priority").alias("new_priority")), "member_id", "left"
    )
    same = F.col("priority").eqNullSafe(F.col("new_priority"))
    counted = {"kept": F.col("high") & same, "changed": F.col("high") & ~same, "left_high": ~F.col("high"), "gone": F.col("high").isNull()}
    return (
        earlier.select("member_id", "priority")
        .join(later, "member_id", "left")
        .groupBy("priority")
        .agg(F.count(F.lit(1)).alias("members"), *[F.count_if(what).alias(name) for name, what in counted.items()])
        .withColumn("kept_share", F.col("kept") / F.col("members"))
    )
