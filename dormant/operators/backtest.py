"""Scores of a past month held against the reactivations that followed."""

from __future__ import annotations

from math import exp

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dormant.functions.dates import Month, month_window
from dormant.functions.ids import with_normalized_id
from dormant.operators.scoring import ScoreSpec

MONTHS_AFTER = 6
#: Weight of the squared coefficients, halved by the optimizer, beside the mean log loss.
PENALTY = 0.01


def with_outcome(scores: DataFrame, reactivations: DataFrame, month: Month) -> DataFrame:
    """Scores with ``reactivated``: whether the member came back in the six months after ``month``."""
    back = (
        reactivations.where(month_window("reactivated_on", month + 1, month + MONTHS_AFTER))
        .transform(with_normalized_id)
        .select("member_id", F.lit(True).alias("reactivated"))
        .distinct()
    )
    return scores.join(back, "member_id", "left").withColumn("reactivated", F.coalesce("reactivated", F.lit(False)))


def reactivation_backtest(outcomes: DataFrame) -> DataFrame:
    """Members, reactivations, their rate, and the rate over that of all members, per segment.

    Members without a segment count as ``unscored``. The overall rate is summed
    from the segments' own few rows.
    """
    segments = outcomes.groupBy(F.coalesce("segment", F.lit("unscored")).alias("segment")).agg(
        F.count(F.lit(1)).alias("members"), F.count_if("reactivated").alias("reactivated")
    )
    everyone = Window.partitionBy(F.lit(0))
    rate = F.col("reactivated") / F.col("members")
    overall = F.sum("reactivated").over(everyone) / F.sum("members").over(everyone)
    return segments.select(
        "segment", "members", "reactivated", rate.alias("reactivation_rate"), F.try_divide(rate, overall).alias("lift")
    )


def learned_weights(outcomes: DataFrame, spec: ScoreSpec) -> DataFrame:
    """Each dimension's weight beside the odds ratio that a logistic model of reactivation gives it.

    Members with a missing dimension are left out. Without both outcomes there
    is nothing to learn, and every odds ratio is null.
    """
    rows = outcomes.dropna(subset=list(spec.dimensions)).select(*spec.dimensions, F.col("reactivated").cast("double").alias("label"))
    ratios = dict.fromkeys((*spec.dimensions, "intercept"))
    if rows.select("label").distinct().count() == 2:
        fit = LogisticRegression(regParam=PENALTY, standardization=False, tol=1e-10, maxIter=1000).fit(
            VectorAssembler(inputCols=list(spec.dimensions), outputCol="features").transform(rows)
        )
        ratios = dict(zip(ratios, map(exp, (*fit.coefficients, fit.intercept))))
    weights = dict(spec.weights)
    return outcomes.sparkSession.createDataFrame(
        [(term, weights.get(term), ratio) for term, ratio in ratios.items()], "term string, weight double, odds_ratio double"
    )
