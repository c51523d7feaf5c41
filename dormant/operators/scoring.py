"""The score: specification, fitted model, scoring, segments and priorities.

A specification lists each variable with its dimension, scaler and
inversion, the dimension weights and the CLV label order. Fitting gives a
``ScoreModel``: bounds per variable plus segment and priority cuts. One set of
column expressions serves training and inference; with the bounds as
literals, scoring is a pure projection (no shuffle) and a member's score does
not depend on the batch.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dormant.functions.maths import dimension_mean
from dormant.operators.quantiles import exact_quantiles
from dormant.operators.scaling import (
    LINEAR,
    LOG,
    NONE,
    ORDINAL,
    SCALERS,
    ZERO_INFLATED,
    Bounds,
    ScalerFitError,
    check_log_bounds,
    fit_percentile_bounds,
    ordinal_code,
    scale_linear,
    scale_log,
    scale_ordinal,
    scale_zero_inflated,
    unscaled,
)

SEGMENTS = ("Low", "Medium", "High")
HIGH = "High"
DIMENSIONS = ("severity", "engagement", "recency", "bond", "external")
SCORE_COLUMNS = ("period", "member_id", *DIMENSIONS, "score")


class WeightsError(ValueError):
    """Dimension weights do not sum to 1."""


class CutsError(ValueError):
    """Two cut points are equal, so a band would be empty."""


@dataclass(frozen=True)
class Variable:
    name: str
    dimension: str
    scaler: str
    inverted: bool = False
    null_as_zero: bool = False

    def __post_init__(self) -> None:
        if self.scaler not in SCALERS:
            raise ValueError(f"unknown scaler {self.scaler!r} for {self.name}")


@dataclass(frozen=True)
class ScoreSpec:
    """Variables, dimension weights and the ordered CLV labels."""

    variables: tuple[Variable, ...]
    weights: tuple[tuple[str, float], ...]
    clv_order: tuple[str, ...]

    def validate(self) -> "ScoreSpec":
        total = sum(w for _, w in self.weights)
        if not math.isclose(total, 1.0, rel_tol=0, abs_tol=1e-9):
            raise WeightsError(f"dimension weights sum to {total}, not 1")
        dims = {d for d, _ in self.weights}
        for v in self.variables:
            if v.dimension not in dims:
                raise ValueError(f"variable {v.name} has dimension {v.dimension} without a weight")
        return self

    @property
    def dimensions(self) -> tuple[str, ...]:
        return tuple(d for d, _ in self.weights)

    def weight(self, dimension: str) -> float:
        return dict(self.weights)[dimension]

    def variable(self, name: str) -> Variable:
        for v in self.variables:
            if v.name == name:
                return v
        raise KeyError(name)

    def with_weights(self, **weights: float) -> "ScoreSpec":
        return replace(self, weights=tuple((d, float(weights.get(d, w))) for d, w in self.weights))


def _v(name: str, dim: str, scaler: str, inverted: bool = False, null_as_zero: bool = False) -> Variable:
    return Variable(name, dim, scaler, inverted, null_as_zero)


# The default specification: 21 variables in five dimensions.
DEFAULT_SPEC = ScoreSpec(
    variables=(
        _v("months_inactive", "severity", LINEAR, True),
        _v("overdue_share", "severity", LINEAR, True),
        _v("avg_paid", "severity", ZERO_INFLATED),
        _v("withdrawal_intents", "severity", ZERO_INFLATED, True),
        _v("product_count", "engagement", LINEAR, null_as_zero=True),
        _v("company_count", "engagement", LINEAR, null_as_zero=True),
        _v("benefit_to_income", "engagement", LOG),
        _v("total_events", "engagement", LOG),
        _v("capitalized_value", "engagement", LOG),
        _v("months_since_reactivation", "recency", LOG),
        _v("months_since_upgrade", "recency", LINEAR, True),
        _v("branch_visits", "recency", ZERO_INFLATED),
        _v("ticket_count", "recency", ZERO_INFLATED, True),
        _v("paid_ratio", "bond", LINEAR),
        _v("reactivation_count", "bond", LINEAR, True),
        _v("clv_label", "bond", ORDINAL),
        _v("contribution_balance", "bond", LOG),
        _v("near_maturity", "bond", NONE),
        _v("alert_payment_habit", "external", NONE, True),
        _v("alert_credit_status", "external", NONE, True),
        _v("alert_payment_capacity", "external", NONE, True),
    ),
    weights=(
        ("severity", 0.22),
        ("engagement", 0.22),
        ("recency", 0.22),
        ("bond", 0.22),
        ("external", 0.12),
    ),
    clv_order=("Low", "Medium", "High", "Top"),
)

# The four value variables of the priority index, each on its own score scaler, not inverted.
PRIORITY_VARIABLES = ("product_count", "paid_ratio", "contribution_balance", "capitalized_value")


@dataclass(frozen=True)
class ScoreModel:
    """A fitted, frozen model version."""

    version: str
    spec: ScoreSpec
    bounds: dict[str, Bounds] = field(default_factory=dict)
    segment_cuts: tuple[float, float] | None = None
    priority_cuts: tuple[float, float] | None = None


# -- scoring ------------------------------------------------------------------
def variable_input(v: Variable) -> Column:
    c = F.col(v.name)
    return F.coalesce(c, F.lit(0)) if v.null_as_zero else c


def scaled_variable(v: Variable, b: Bounds | None, spec: ScoreSpec, inverted: bool | None = None) -> Column:
    """The scaled value of one variable under its scaler."""
    inv = v.inverted if inverted is None else inverted
    x = variable_input(v)
    b = b or Bounds(None, None, 0)
    if v.scaler == LINEAR:
        return scale_linear(x, b, inv)
    if v.scaler == LOG:
        return scale_log(x, b, inv, v.name)
    if v.scaler == ZERO_INFLATED:
        return scale_zero_inflated(x, b, inv, v.name)
    if v.scaler == ORDINAL:
        return scale_ordinal(x, spec.clv_order, b, inv)
    return unscaled(x, inv)


def dimension_columns(model: ScoreModel) -> dict[str, Column]:
    spec = model.spec
    out = {}
    for dim in spec.dimensions:
        members = [scaled_variable(v, model.bounds.get(v.name), spec) for v in spec.variables if v.dimension == dim]
        out[dim] = dimension_mean(members)
    return out


def score_features(features: DataFrame, model: ScoreModel) -> DataFrame:
    """Five dimensions and the 0-100 score per feature row; null when any dimension is null."""
    spec = model.spec.validate()
    dims = dimension_columns(model)
    staged = features.select("period", "member_id", *[dims[d].alias(d) for d in spec.dimensions])
    score = sum((F.col(d) * F.lit(spec.weight(d)) for d in spec.dimensions), F.lit(0.0)) * F.lit(100.0)
    return staged.select("period", "member_id", *spec.dimensions, score.alias("score"))


def explain_scores(features: DataFrame, model: ScoreModel) -> DataFrame:
    """The points out of 100 that each variable gives and costs each member.

    A dimension's weight is shared equally by the variables that the member has
    there, so a member's points add up to the score. A variable without a value
    gives and costs nothing: both are null.
    """
    spec = model.spec.validate()
    values = {v.name: scaled_variable(v, model.bounds.get(v.name), spec).cast("double") for v in spec.variables}
    scaled = features.select("period", "member_id", *[value.alias(name) for name, value in values.items()])

    def part(v: Variable) -> Column:
        present = [F.col(other.name).isNotNull().cast("int") for other in spec.variables if other.dimension == v.dimension]
        share = F.try_divide(F.lit(100.0 * spec.weight(v.dimension)), sum(present, F.lit(0)))
        return F.struct(
            F.lit(v.name).alias("variable"),
            F.lit(v.dimension).alias("dimension"),
            F.col(v.name).alias("scaled"),
            (share * F.col(v.name)).alias("points"),
            (share * (1 - F.col(v.name))).alias("points_lost"),
        )

    return scaled.select("period", "member_id", F.inline(F.array(*map(part, spec.variables))))


# -- fitting ------------------------------------------------------------------
def fit_bounds(features: DataFrame, spec: ScoreSpec) -> dict[str, Bounds]:
    """Fit every scaler of ``spec`` on ``features`` in two passes over the data.

    Percentile scalers go through one exact-quantile job (linear and log on
    their non-null values, zero-inflated on the positives only); ordinal codes
    through one min/max aggregate.
    """
    spec.validate()
    pct = {}
    for v in spec.variables:
        x = variable_input(v).cast("double")
        if v.scaler in (LINEAR, LOG):
            pct[v.name] = x
        elif v.scaler == ZERO_INFLATED:
            pct[v.name] = F.when(x > 0, x)
    bounds = fit_percentile_bounds(features, pct) if pct else {}
    for v in spec.variables:
        if v.scaler == LOG:
            check_log_bounds(v.name, bounds[v.name])
    ordinals = [v for v in spec.variables if v.scaler == ORDINAL]
    if ordinals:
        aggs = []
        for v in ordinals:
            code = ordinal_code(F.col(v.name), spec.clv_order)
            aggs += [F.min(code).alias(f"{v.name}__lo"), F.max(code).alias(f"{v.name}__hi"), F.count(F.lit(1)).alias(f"{v.name}__n")]
        row = features.agg(*aggs).first()
        for v in ordinals:
            lo, hi = row[f"{v.name}__lo"], row[f"{v.name}__hi"]
            bounds[v.name] = Bounds(
                None if lo is None else float(lo), None if hi is None else float(hi), int(row[f"{v.name}__n"])
            )
    for v in spec.variables:
        bounds.setdefault(v.name, Bounds(None, None, 0))
    return bounds


def fit_segment_cuts(scores: DataFrame) -> tuple[float, float]:
    """Mean -/+ half a sample standard deviation of the non-null scores, rounded half to even."""
    row = scores.where(F.col("score").isNotNull()).agg(
        F.rint(F.avg("score") - 0.5 * F.stddev_samp("score")).alias("low"),
        F.rint(F.avg("score") + 0.5 * F.stddev_samp("score")).alias("high"),
    ).first()
    low, high = row["low"], row["high"]
    if low is None or high is None:
        raise CutsError("segment cuts need at least two scores")
    if low == high:
        raise CutsError(f"segment cuts are equal ({low})")
    return float(low), float(high)


def segment_of(score: Column, cuts: tuple[float, float]) -> Column:
    """Low for ``[0, a]``, Medium for ``(a, b]``, High for ``(b, 100]``; otherwise null."""
    a, b = cuts
    return (
        F.when((score >= 0) & (score <= a), F.lit("Low"))
        .when((score > a) & (score <= b), F.lit("Medium"))
        .when((score > b) & (score <= 100), F.lit("High"))
    )


def assign_segment(scores: DataFrame, cuts: tuple[float, float]) -> DataFrame:
    return scores.withColumn("segment", segment_of(F.col("score"), cuts))


# -- priorities -----------------------------------------------------------------
def priority_index(model: ScoreModel) -> Column:
    """Mean of the non-null scaled value variables, on the score's own bounds, not inverted."""
    spec = model.spec
    parts = [scaled_variable(spec.variable(n), model.bounds.get(n), spec, inverted=False) for n in PRIORITY_VARIABLES]
    return dimension_mean(parts)


def fit_priority_cuts(indexes: DataFrame, column: str = "priority_index") -> tuple[float, float]:
    """Terciles of the non-null priority indexes; equal cuts are an error."""
    q = exact_quantiles(indexes.select(F.col(column).alias("v")), [], "v", [1 / 3, 2 / 3]).collect()
    got = {r["pi"]: r["quantile"] for r in q}
    t1, t2 = got.get(0), got.get(1)
    if t1 is None or t2 is None:
        raise CutsError("priority cuts need at least one index")
    if t1 == t2:
        raise CutsError(f"priority cuts are equal ({t1})")
    return float(t1), float(t2)


def priority_of(index: Column, cuts: tuple[float, float]) -> Column:
    """3 up to ``t1``, 2 up to ``t2``, 1 above; null stays null."""
    t1, t2 = cuts
    return (
        F.when(index <= t1, F.lit(3)).when(index <= t2, F.lit(2)).when(index > t2, F.lit(1)).cast("int")
    )


def outreach_order() -> list[Column]:
    """Priority 1 first (nulls last), then higher index, then member id."""
    return [
        F.col("priority").asc_nulls_last(),
        F.col("priority_index").desc_nulls_last(),
        F.col("member_id").asc_nulls_last(),
    ]


def fit_model(features: DataFrame, spec: ScoreSpec, version: str) -> tuple[ScoreModel, DataFrame]:
    """Fit bounds and segment cuts on a feature table; returns the model and the labelled scores."""
    bounds = fit_bounds(features, spec)
    model = ScoreModel(version, spec, bounds)
    scores = score_features(features, model)
    cuts = fit_segment_cuts(scores)
    model = replace(model, segment_cuts=cuts)
    return model, assign_segment(scores, cuts)


__all__ = [
    "DEFAULT_SPEC",
    "DIMENSIONS",
    "HIGH",
    "PRIORITY_VARIABLES",
    "SEGMENTS",
    "CutsError",
    "ScalerFitError",
    "ScoreModel",
    "ScoreSpec",
    "Variable",
    "WeightsError",
    "assign_segment",
    "explain_scores",
    "fit_bounds",
    "fit_model",
    "fit_priority_cuts",
    "fit_segment_cuts",
    "outreach_order",
    "priority_index",
    "priority_of",
    "score_features",
    "segment_of",
]
