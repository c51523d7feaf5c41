"""Segment profiles of a scored batch: what each segment looks like, for review.

Every variable is unpivoted once into long ``(variable, segment, value)``
rows; counts, means, shares, exact medians and modes are grouped aggregates
over that one frame (modes by counting values, never by collecting a group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dormant.operators.features import FEATURE_COLUMNS
from dormant.operators.quantiles import approx_quantiles, exact_quantiles
from dormant.operators.scoring import DIMENSIONS, SEGMENTS

HISTOGRAM_BINS = 40
MODE_DECIMALS = 9
TEXT_VARIABLES = ("clv_label",)
MEDIAN_VARIABLES = ("months_inactive",)
MEAN_VARIABLES = ("avg_overdue", "overdue_share")

FEATURE_NAMES = tuple(n for n, _ in FEATURE_COLUMNS if n not in ("period", "member_id"))
PROFILE_VARIABLES = (*FEATURE_NAMES, *DIMENSIONS, "score")
NUMERIC_VARIABLES = tuple(v for v in PROFILE_VARIABLES if v not in TEXT_VARIABLES)

PROFILE_COLUMNS = ("variable", "segment", "n", "median", "mean", "nonzero_share", "mode_num", "mode_text")


def scores_with_features(scores: DataFrame, features: DataFrame) -> DataFrame:
    """Each score row with its raw features (null when the member has no feature row)."""
    feats = features.select("period", "member_id", *FEATURE_NAMES)
    # A row per member: a broadcast would gather the features on the driver.
    return scores.join(feats.hint("merge"), ["period", "member_id"], "left").select(*scores.columns, *FEATURE_NAMES)


def score_histogram(scores: DataFrame, cuts: tuple[float, float], bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins over the observed score range; the last bin is closed on the right.

    Each score is placed with ``floor`` and then moved by one bin if it falls
    on the other side of an edge as the edges are computed, so counts agree
    with the published ``lower`` and ``upper``.
    """
    valid = scores.where(F.col("score").isNotNull()).select("score")
    # The observed range is two numbers: read them once and use them as literals.
    row = valid.agg(F.min("score").alias("lo"), F.max("score").alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        lo, hi = 0.0, 0.0
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    spark = scores.sparkSession
    edges = spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + (F.col("id") - 1) * F.lit(w)).alias("lower"),
        (F.lit(lo) + F.col("id") * F.lit(w)).alias("upper"),
    )
    guess = F.floor((F.col("score") - F.lit(lo)) / F.lit(w)).cast("int") + 1
    placed = valid.withColumn("_b", F.least(F.greatest(guess, F.lit(1)), F.lit(bins)))
    lower = F.lit(lo) + (F.col("_b") - 1) * F.lit(w)
    upper = F.lit(lo) + F.col("_b") * F.lit(w)
    placed = placed.withColumn(
        "bin",
        F.when((F.col("score") < lower) & (F.col("_b") > 1), F.col("_b") - 1)
        .when((F.col("score") >= upper) & (F.col("_b") < bins), F.col("_b") + 1)
        .otherwise(F.col("_b")),
    )
    counts = placed.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    return edges.join(counts, "bin", "left").select(
        F.col("bin").cast("int"),
        "lower",
        "upper",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.lit(float(cuts[0])).alias("low_cut"),
        F.lit(float(cuts[1])).alias("high_cut"),
    ).orderBy("bin")


def _long(df: DataFrame, variables: Sequence[str], with_segment: bool = True) -> DataFrame:
    parts = F.array(
        *[F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value")) for v in variables]
    )
    keys = ["segment"] if with_segment else []
    return df.select(*keys, F.explode(parts).alias("x")).select(*keys, "x.variable", "x.value")


def _long_text(df: DataFrame, variables: Sequence[str], with_segment: bool = True) -> DataFrame:
    parts = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("string").alias("text")) for v in variables])
    keys = ["segment"] if with_segment else []
    return df.select(*keys, F.explode(parts).alias("x")).select(*keys, "x.variable", "x.text")


def _mode(long: DataFrame, value: str) -> DataFrame:
    """Most frequent non-null value per (variable, segment); ties go to the smallest."""
    counts = long.where(F.col(value).isNotNull()).groupBy("variable", "segment", value).agg(
        F.count(F.lit(1)).alias("_c")
    )
    first = F.min(F.struct((-F.col("_c")).alias("rarity"), F.col(value).alias("mode")))
    return counts.groupBy("variable", "segment").agg(first["mode"].alias("mode"))


def _numeric_stats(long: DataFrame) -> DataFrame:
    return long.groupBy("variable", "segment").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        (F.count(F.when(F.col("value") != 0, F.lit(1))) / F.count(F.lit(1))).alias("nonzero_share"),
    )


def _numeric_stats_and_modes(long: DataFrame) -> DataFrame:
    """``_numeric_stats`` with the most frequent rounded value, ties going to the smallest.

    Values are summed up by their rounded value first, so everything comes
    from one scan and the shuffled rows are different values, not members.
    """
    by_value = long.groupBy("variable", "segment", F.round("value", MODE_DECIMALS).alias("rounded")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("value").alias("filled"),
        F.sum("value").alias("total"),
        F.count_if(F.col("value") != 0).alias("nonzero"),
    )
    first = F.min(F.when(F.col("filled") > 0, F.struct((-F.col("rows")).alias("rarity"), F.col("rounded").alias("mode"))))
    return by_value.groupBy("variable", "segment").agg(
        F.sum("filled").alias("n"),
        F.try_divide(F.sum("total"), F.sum("filled")).alias("mean"),
        (F.sum("nonzero") / F.sum("rows")).alias("nonzero_share"),
        first["mode"].alias("mode_num"),
    )


def segment_profile(swf: DataFrame) -> DataFrame:
    """Per variable and segment: count, mode, median, mean and non-zero share."""
    rows = swf.where(F.col("segment").isNotNull())
    long = _long(rows, NUMERIC_VARIABLES)
    stats = _numeric_stats_and_modes(long)
    medians = exact_quantiles(long, ["variable", "segment"], "value", [0.5]).select(
        "variable", "segment", F.col("quantile").alias("median")
    )
    numeric = (
        stats.join(medians, ["variable", "segment"], "left")
        .select(
            "variable", "segment", F.col("n").cast("long"), "median", "mean", "nonzero_share", "mode_num",
            F.lit(None).cast("string").alias("mode_text"),
        )
    )
    text = _long_text(rows, TEXT_VARIABLES)
    text_stats = text.groupBy("variable", "segment").agg(F.count("text").alias("n"))
    text_modes = _mode(text, "text").withColumnRenamed("mode", "mode_text")
    textual = text_stats.join(text_modes, ["variable", "segment"], "left").select(
        "variable",
        "segment",
        F.col("n").cast("long"),
        F.lit(None).cast("double").alias("median"),
        F.lit(None).cast("double").alias("mean"),
        F.lit(None).cast("double").alias("nonzero_share"),
        F.lit(None).cast("double").alias("mode_num"),
        "mode_text",
    )
    return numeric.unionByName(textual).select(*PROFILE_COLUMNS)


def approx_segment_profile(swf: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Numeric part of the segment profile with ``percentile_approx`` medians."""
    rows = swf.where(F.col("segment").isNotNull())
    long = _long(rows, NUMERIC_VARIABLES)
    stats = _numeric_stats(long)
    med = approx_quantiles(long, ["variable", "segment"], "value", [0.5], accuracy).select(
        "variable", "segment", F.col("q0").alias("median_approx")
    )
    return stats.join(med, ["variable", "segment"], "left").select(
        "variable", "segment", F.col("n").cast("long"), "median_approx", "mean", "nonzero_share"
    )


def _headline_rule(variable: Column, few_values: Column, modes_differ: Column) -> Column:
    return (
        F.when(variable.isin(list(MEDIAN_VARIABLES)), F.lit("median"))
        .when(variable.isin(list(MEAN_VARIABLES)), F.lit("mean"))
        .when(variable.isin(list(TEXT_VARIABLES)) | few_values, F.lit("mode"))
        .when(modes_differ, F.lit("mode"))
        .otherwise(F.lit("mean"))
    )


def representative_value(profile: DataFrame, swf: DataFrame) -> DataFrame:
    """Each profile row with its headline value: median, mean or mode by a fixed rule.

    The rule, first match wins: ``months_inactive`` takes the median; the
    overdue mean and share take the mean; a text variable, or one with at most
    two distinct values over the whole batch, takes the mode; a variable whose
    modes differ between segments takes the mode; any other the mean.
    """
    distinct_num = _long(swf, NUMERIC_VARIABLES, with_segment=False).groupBy("variable").agg(
        F.count_distinct("value").alias("_distinct")
    )
    distinct_text = _long_text(swf, TEXT_VARIABLES, with_segment=False).groupBy("variable").agg(
        F.count_distinct("text").alias("_distinct")
    )
    distinct = distinct_num.unionByName(distinct_text)
    modes = profile.groupBy("variable").agg(
        (F.count_distinct("mode_num") + F.count_distinct("mode_text")).alias("_modes")
    )
    joined = profile.join(distinct, "variable", "left").join(modes, "variable", "left")
    rule = _headline_rule(F.col("variable"), F.coalesce(F.col("_distinct"), F.lit(0)) <= 2, F.col("_modes") > 1)
    joined = joined.withColumn("_rule", rule)
    is_text = F.col("variable").isin(list(TEXT_VARIABLES))
    value_num = (
        F.when(is_text, F.lit(None).cast("double"))
        .when(F.col("_rule") == "median", F.col("median"))
        .when(F.col("_rule") == "mean", F.col("mean"))
        .otherwise(F.col("mode_num"))
    )
    value_text = F.when(is_text, F.col("mode_text"))
    return joined.select(*PROFILE_COLUMNS, value_num.alias("value_num"), value_text.alias("value_text"))


WIDE_VARIABLES = tuple(v for v in PROFILE_VARIABLES)


def segment_profile_wide(representative: DataFrame) -> DataFrame:
    """One row per segment (Low, Medium, High): member count and every headline value side by side."""
    spark = representative.sparkSession
    per_segment = representative.groupBy("segment").agg(
        F.max(F.when(F.col("variable") == "score", F.col("n"))).alias("n_members"),
        *[
            F.max(F.when(F.col("variable") == v, F.col("value_text" if v in TEXT_VARIABLES else "value_num"))).alias(v)
            for v in WIDE_VARIABLES
        ],
    )
    labels = spark.range(len(SEGMENTS)).select(
        F.element_at(F.array(*[F.lit(s) for s in SEGMENTS]), (F.col("id") + 1).cast("int")).alias("segment"),
        F.col("id").alias("_order"),
    )
    return (
        labels.join(per_segment, "segment", "left")
        .orderBy("_order")
        .select("segment", F.col("n_members").cast("long"), *WIDE_VARIABLES)
    )
