"""Scalers, quantiles, cuts and segments on small built batches."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dormant.operators.quantiles import approx_quantiles, exact_quantiles
from dormant.operators.scaling import (
    Bounds,
    ScalerFitError,
    check_log_bounds,
    fit_percentile_bounds,
    scale_linear,
    scale_log,
    scale_ordinal,
    scale_zero_inflated,
    winsorize,
)
from dormant.operators.scoring import (
    DEFAULT_SPEC,
    CutsError,
    ScoreModel,
    WeightsError,
    assign_segment,
    fit_bounds,
    fit_priority_cuts,
    fit_segment_cuts,
    priority_of,
    score_features,
)


def _values(spark, values):
    return spark.createDataFrame([(None if v is None else float(v),) for v in values], "x double")


def test_exact_quantiles_match_numpy_linear_interpolation(spark):
    rng = np.random.default_rng(7)
    rows = []
    expected = {}
    for g, n in (("a", 1), ("b", 2), ("c", 57), ("d", 400)):
        vals = np.round(rng.lognormal(3, 2, n), 2)
        vals[: n // 5] = vals[0]  # repeated values
        rows += [(g, float(v)) for v in vals] + [(g, None)]
        expected[g] = np.quantile(vals, [0.05, 1 / 3, 0.5, 0.95])
    df = spark.createDataFrame(rows, "g string, v double")
    got = exact_quantiles(df, ["g"], "v", [0.05, 1 / 3, 0.5, 0.95]).collect()
    for r in got:
        assert r["quantile"] == pytest.approx(expected[r["g"]][r["pi"]], rel=1e-12, abs=1e-12)


@pytest.mark.parametrize("size", [3, 20_011, 250_007])
def test_exact_quantiles_of_groups_of_any_size(spark, size):
    """Distinct values in one group, and a few values with very many ties in the other."""
    probs = [0.0, 0.05, 1 / 3, 0.5, 2 / 3, 0.95, 1.0]
    number = F.col("id")
    df = spark.range(size).select(
        F.explode(F.array(*[F.struct(F.lit(g).alias("g"), v.cast("double").alias("v")) for g, v in (
            ("distinct", F.pow(number * 7919 % size, 1.5)), ("ties", F.floor(F.sqrt(number % 50))))])).alias("r")
    ).select("r.*")
    numbers = np.arange(size)
    expected = {
        "distinct": np.quantile((numbers * 7919 % size) ** 1.5, probs),
        "ties": np.quantile(np.floor(np.sqrt(numbers % 50)), probs),
    }
    got = exact_quantiles(df, ["g"], "v", probs).collect()
    assert len(got) == 2 * len(probs)
    for r in got:
        assert r["n"] == size
        assert r["quantile"] == pytest.approx(expected[r["g"]][r["pi"]], rel=1e-12)


def test_approx_quantiles_return_actual_values_near_the_rank(spark):
    vals = [float(i) for i in range(1000)]
    df = spark.createDataFrame([("a", v) for v in vals], "g string, v double")
    r = approx_quantiles(df, ["g"], "v", [0.05, 0.95]).first()
    assert r["q0"] in vals and abs(r["q0"] - 49.95) <= 0.001 * 1000 + 1
    assert r["q1"] in vals and abs(r["q1"] - 949.05) <= 0.001 * 1000 + 1


def test_winsorize_bounds_and_clip(spark):
    df = _values(spark, [1, 2, 3, 4, 100, None])
    b = fit_percentile_bounds(df, {"x": F.col("x")})["x"]
    assert b.lo == pytest.approx(1.2) and b.hi == pytest.approx(80.8)
    got = [r[0] for r in df.select(winsorize("x", b)).collect()]
    assert got[0] == pytest.approx(1.2) and got[4] == pytest.approx(80.8) and got[5] is None


def test_linear_constant_column(spark):
    df = _values(spark, [3, 3, None])
    b = fit_percentile_bounds(df, {"x": F.col("x")})["x"]
    rows = df.select(scale_linear("x", b).alias("s"), scale_linear("x", b, True).alias("i")).collect()
    assert [(r.s, r.i) for r in rows] == [(0.0, 1.0), (0.0, 1.0), (None, None)]


def test_log_scale(spark):
    df = _values(spark, [9, -5, 500, None])
    got = [r[0] for r in df.select(scale_log("x", Bounds(0.0, 99.0))).collect()]
    assert got[0] == pytest.approx(0.5) and got[1] == 0.0 and got[2] == 1.0 and got[3] is None


def test_log_bound_at_minus_one_fails():
    with pytest.raises(ScalerFitError):
        check_log_bounds("x", Bounds(-1.0, 5.0))


def test_zero_inflated(spark):
    df = _values(spark, [None, 0, 1, 3, 50])
    got = [r[0] for r in df.select(scale_zero_inflated("x", Bounds(1.0, 7.0))).collect()]
    assert got[:3] == [0.0, 0.0, pytest.approx(0.1)]
    assert got[3] == pytest.approx(0.55) and got[4] == pytest.approx(1.0)
    inv = [r[0] for r in df.select(scale_zero_inflated("x", Bounds(1.0, 7.0), inverted=True)).collect()]
    assert inv[0] == 1.0


def test_zero_inflated_without_positives_fails_on_a_positive(spark):
    ok = _values(spark, [None, 0, -2]).select(scale_zero_inflated("x", Bounds(None, None)))
    assert [r[0] for r in ok.collect()] == [0.0, 0.0, 0.0]
    with pytest.raises(Exception):
        _values(spark, [0, 4]).select(scale_zero_inflated("x", Bounds(None, None))).collect()


def test_ordinal(spark):
    order = ("a", "b", "c")
    df = spark.createDataFrame([("a",), ("b",), ("c",), ("zz",), (None,)], "x string")
    with_unknown = Bounds(-1.0, 2.0)  # fitted on a, c, null
    got = [r[0] for r in df.select(scale_ordinal("x", order, with_unknown)).collect()]
    assert got == pytest.approx([1 / 3, 2 / 3, 1.0, 0.0, 0.0])
    known_only = Bounds(0.0, 2.0)  # fitted on a, c
    got = [r[0] for r in df.select(scale_ordinal("x", order, known_only)).collect()]
    assert got == pytest.approx([0.0, 0.5, 1.0, 0.0, 0.0])
    one_code = Bounds(0.0, 0.0)
    got = [r[0] for r in df.select(scale_ordinal("x", order, one_code)).collect()]
    assert got == [0.0, 1.0, 1.0, 0.0, 0.0]


def test_segment_cuts_round_half_to_even(spark):
    df = spark.createDataFrame([(40.0,), (49.0,), (58.0,), (None,)], "score double")
    assert fit_segment_cuts(df) == (44.0, 54.0)


def test_equal_segment_cuts_fail(spark):
    df = spark.createDataFrame([(50.0,), (50.0,)], "score double")
    with pytest.raises(CutsError):
        fit_segment_cuts(df)


def test_assign_segment(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 44.0, 44.01, 53.0, 100.0, 100.1, -1.0, None]], "score double")
    got = [r.segment for r in assign_segment(df, (44.0, 53.0)).collect()]
    assert got == ["Low", "Low", "Medium", "Medium", "High", None, None, None]


def test_priority_cuts_and_priorities(spark):
    df = spark.createDataFrame([(v,) for v in [0.1, 0.2, 0.4, 0.6, 0.9, None]], "priority_index double")
    t1, t2 = fit_priority_cuts(df)
    assert (round(t1, 6), round(t2, 6)) == (0.266667, 0.533333)
    got = [r[0] for r in df.select(priority_of(F.col("priority_index"), (t1, t2))).collect()]
    assert got == [3, 3, 2, 1, 1, None]


def test_weights_must_sum_to_one():
    with pytest.raises(WeightsError):
        DEFAULT_SPEC.with_weights(external=0.2).validate()


def _feature_rows(spark):
    from dormant.operators.features import FEATURE_SCHEMA

    rows = []
    for i in range(30):
        rows.append(
            (
                "202608", str(1000 + i), i % 13, 10.0 * i, 5.0 * (i % 4), 1.0 * (i % 3), (i % 5) / 10, i % 3,
                None if i == 0 else i % 7, i % 5, 0.01 * i, float(i % 9), 1000.0 * i if i % 2 else None,
                i % 2 if i % 2 else None, float(i), i % 12, float(i % 4), None if i % 3 else i % 4, (i % 10) / 10,
                i % 3, ["Low", "Medium", "High", "Top", None, "Weird"][i % 6], 50.0 * i, i % 2, 0, (i + 1) % 2,
            )
        )
    return spark.createDataFrame(rows, FEATURE_SCHEMA)


def test_scores_in_range_and_batch_independent(spark):
    features = _feature_rows(spark)
    bounds = fit_bounds(features, DEFAULT_SPEC)
    model = ScoreModel("t", DEFAULT_SPEC, bounds)
    full = {r.member_id: r for r in score_features(features, model).collect()}
    for r in full.values():
        for d in ("severity", "engagement", "recency", "bond", "external"):
            assert r[d] is None or 0.0 <= r[d] <= 1.0
        assert r.score is None or 0.0 <= r.score <= 100.0
    alone = score_features(features.where(F.col("member_id") == "1007"), model).first()
    assert alone.score == full["1007"].score


def test_plan_of_scoring_has_no_shuffle(spark):
    features = _feature_rows(spark)
    model = ScoreModel("t", DEFAULT_SPEC, fit_bounds(features, DEFAULT_SPEC))
    plan = score_features(features, model)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
