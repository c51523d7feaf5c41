"""What scores said about members who came back, and how long members stay inactive after their first score."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dormant.functions.dates import Month, month_index
from dormant.functions.ids import with_normalized_id
from dormant.operators.snapshots import union_by_name

MONTHS_WATCHED = 6
UNSCORED = "unscored"
#: Scores that differ less than this many decimals show count as equal when probabilities are learned.
SCORE_DECIMALS = 6


def score_before_return(runs: Mapping[dt.date, DataFrame], reactivations: DataFrame) -> DataFrame:
    """Every return after the first run, with the last score that the member had before it.

    ``runs`` holds the scores of each monthly run by its day. A run on the day
    of the return comes too late for it, and a run without a score for the
    member doesn't count. Scores and returns are stacked and sorted by member
    and day, and each return takes the score above it, so members' histories
    are never paired with each other.
    """
    scores = union_by_name(
        scored.where(F.col("score").isNotNull()).select("member_id", F.lit(day).alias("day"), "score", "segment") for day, scored in runs.items()
    )
    returns = (
        reactivations.where(F.col("reactivated_on") > F.lit(min(runs)))
        .transform(with_normalized_id)
        .where(F.col("member_id").isNotNull())
        .select("member_id", F.col("reactivated_on").alias("day"))
        .distinct()
    )
    run = F.when(F.col("score").isNotNull(), F.struct(F.col("day").alias("run"), "score", "segment"))
    before = Window.partitionBy("member_id").orderBy("day", F.col("score").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    stacked = scores.unionByName(returns, allowMissingColumns=True).withColumn("last", F.last(run, ignorenulls=True).over(before))
    return stacked.where(F.col("score").isNull()).select(
        "member_id",
        F.col("day").alias("reactivated_on"),
        F.date_format("last.run", "yyyyMM").alias("run_period"),
        F.col("last.score").alias("score"),
        F.col("last.segment").alias("segment"),
        F.date_diff("day", "last.run").alias("days_since_run"),
    )


def time_to_return(runs: Mapping[dt.date, DataFrame], reactivations: DataFrame, until: Month) -> DataFrame:
    """Share of members still inactive each month after their first score, by the segment they then had.

    Members are watched from the month after their first run up to ``until``,
    so those who were scored late are only followed for a few months. Each
    month's share counts only members who were still watched and inactive
    (Kaplan-Meier estimate), which keeps the others from looking loyal.
    """
    entries = union_by_name(
        scored.select("member_id", F.lit(Month.of(day).index).alias("entry"), F.coalesce("segment", F.lit(UNSCORED)).alias("segment"))
        for day, scored in runs.items()
    )
    entered = entries.groupBy("member_id").agg(F.min(F.struct("entry", "segment")).alias("first")).select("member_id", "first.*")
    returns = reactivations.transform(with_normalized_id).select("member_id", month_index("reactivated_on").alias("back")).distinct()
    months = F.min(F.when((F.col("back") > F.col("entry")) & (F.col("back") <= until.index), F.col("back") - F.col("entry")))
    followed = (
        entered.join(returns, "member_id", "left")
        .groupBy("member_id", "entry", "segment")
        .agg(months.alias("returned"))
        .groupBy("segment", F.coalesce("returned", F.lit(until.index) - F.col("entry")).alias("months"))
        .agg(F.count(F.lit(1)).alias("members"), F.count("returned").alias("returned"))
    )
    # From here on there is a row per segment and month.
    per_month = (
        followed.select("segment", F.explode(F.sequence(F.lit(1), F.lit(MONTHS_WATCHED))).alias("n"), "months", "members", "returned")
        .groupBy("segment", "n")
        .agg(
            F.sum(F.when(F.col("months") >= F.col("n"), F.col("members")).otherwise(0)).alias("at_risk"),
            F.sum(F.when(F.col("months") == F.col("n"), F.col("returned")).otherwise(0)).alias("reactivated"),
        )
        .where(F.col("at_risk") > 0)
    )
    so_far = Window.partitionBy("segment").orderBy("n")
    return per_month.withColumn("still_inactive", F.product(1 - F.col("reactivated") / F.col("at_risk")).over(so_far))


def fit_return_probability(outcomes: DataFrame) -> IsotonicRegressionModel:
    """The non-decreasing function of the score that fits best what became of members.

    ``outcomes`` has ``score`` and ``reactivated``; rows without a score are
    left out. Members are counted by score first, so the fit reads a row per
    different score.
    """
    counted = (
        outcomes.where(F.col("score").isNotNull())
        .groupBy(F.round("score", SCORE_DECIMALS).alias("score"))
        .agg(F.avg(F.col("reactivated").cast("double")).alias("share"), F.count(F.lit(1)).cast("double").alias("members"))
    )
    return IsotonicRegression(featuresCol="score", labelCol="share", weightCol="members").fit(counted)


def return_probability(scores: DataFrame, model: IsotonicRegressionModel) -> DataFrame:
    """``period``, ``member_id``, ``score`` and ``probability`` of every row, null without a score.

    Between the scores that the model was fitted on, the function runs in
    straight lines; outside of them it stays level.
    """
    rounded = scores.withColumn("rounded", F.round(F.coalesce("score", F.lit(0.0)), SCORE_DECIMALS))
    predicted = model.setFeaturesCol("rounded").setPredictionCol("predicted").transform(rounded)
    return predicted.select("period", "member_id", "score", F.when(F.col("score").isNotNull(), F.col("predicted")).alias("probability"))
