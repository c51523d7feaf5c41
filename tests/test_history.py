"""Reports over the members' history, on small tables worked out by hand."""

from __future__ import annotations

import datetime as dt
from math import exp, log
from types import SimpleNamespace

import pytest

from dormant.functions.dates import Month
from dormant.operators.backtest import learned_weights, reactivation_backtest, with_outcome
from dormant.operators.population import inactivity_spells
from dormant.operators.scaling import Bounds
from dormant.operators.scoring import DEFAULT_SPEC, ScoreModel, explain_scores, score_features
from dormant.operators.features import FEATURE_SCHEMA
from dormant.sources.tables import SCHEMAS


def _table(spark, name, rows):
    """Rows given as dictionaries; columns not named are null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def test_spells_end_with_one_month_of_absence(spark):
    def inactive(member, *months):
        core = {"member_id": member, "is_current": 1, "source_system": "CORE", "status_type": 1, "status_name": "Inactive"}
        return [core | {"loaded_at": dt.datetime(2026, m, 5)} for m in months]

    rows = inactive("1", 1, 2, 2, 4, 5) + inactive("01.0", 2) + inactive("2", 3) + inactive("3", 6)
    sources = SimpleNamespace(membership=_table(spark, "membership", rows))
    spells = inactivity_spells(sources, Month.parse("202601"), Month.parse("202605"))
    assert sorted(map(tuple, spells.collect())) == [
        ("1", "202601", "202602", 2, True, False),
        ("1", "202604", "202605", 2, False, True),
        ("2", "202603", "202603", 1, False, False),
    ]


def test_points_add_up_to_the_score(spark):
    bounds = {v.name: Bounds(1.0, 5.0, 9) for v in DEFAULT_SPEC.variables}
    model = ScoreModel("made", DEFAULT_SPEC, bounds)
    names = FEATURE_SCHEMA.fieldNames()
    types = {f.name: f.dataType.typeName() for f in FEATURE_SCHEMA.fields}

    def value(name, gap):
        if name in gap:
            return None
        fixed = {"period": "202609", "member_id": str(len(gap)), "clv_label": "High"}
        return fixed.get(name, 2.0 if types[name] == "double" else False if types[name] == "boolean" else 1)

    gaps = ([], ["avg_paid"], ["months_inactive", "clv_label", "paid_ratio"])
    features = spark.createDataFrame([tuple(value(n, gap) for n in names) for gap in gaps], FEATURE_SCHEMA)
    scores = {r.member_id: r.score for r in score_features(features, model).collect()}
    parts = explain_scores(features, model).collect()
    assert len(parts) == 3 * 21
    for member, score in scores.items():
        mine = [p for p in parts if p.member_id == member and p.scaled is not None]
        assert sum(p.points for p in mine) == pytest.approx(score)
        assert sum(p.points + p.points_lost for p in mine) == pytest.approx(100)


def _scores(spark, rows):
    return spark.createDataFrame(rows, "member_id string, segment string, " + ", ".join(f"{d} double" for d in DEFAULT_SPEC.dimensions))


def test_backtest_counts_the_half_year_after_the_month(spark):
    scores = _scores(spark, [(str(i), "High" if i < 2 else "Low" if i < 6 else None, *[0.5] * 5) for i in range(8)])
    dates = [("0", (2026, 4, 1)), (" 00", (2026, 5, 1)), ("1", (2026, 3, 31)), ("2.0", (2026, 9, 30)), ("3", (2026, 10, 1)), ("9", (2026, 5, 1))]
    reactivations = _table(spark, "reactivations", [{"member_id": m, "reactivated_on": dt.date(*d)} for m, d in dates] + [{"member_id": "4"}])
    outcomes = with_outcome(scores, reactivations, Month.parse("202603"))
    assert sorted(map(tuple, reactivation_backtest(outcomes).collect())) == [
        ("High", 2, 1, 0.5, 2.0), ("Low", 4, 1, 0.25, 1.0), ("unscored", 2, 0, 0.0, 0.0)
    ]
    nobody = with_outcome(scores, _table(spark, "reactivations", []), Month.parse("202603"))
    assert {r.lift for r in reactivation_backtest(nobody).collect()} == {None}
    assert [r.odds_ratio for r in learned_weights(nobody, DEFAULT_SPEC).collect()] == [None] * 6


def test_learned_weights_are_at_the_minimum(spark):
    from pyspark.sql import functions as F

    # Only the first dimension varies, and more of its high values come back.
    data = [(float(x), came) for x, yes, no in ((0, 10, 30), (1, 25, 15)) for came in [True] * yes + [False] * no]
    outcomes = _scores(spark, [(str(i), "Low", x, *[0.5] * 4) for i, (x, _) in enumerate(data)])
    outcomes = outcomes.withColumn("reactivated", F.element_at(F.array(*[F.lit(c) for _, c in data]), F.col("member_id").cast("int") + 1))
    got = {r.term: (r.weight, r.odds_ratio) for r in learned_weights(outcomes, DEFAULT_SPEC).collect()}
    a, b = log(got["intercept"][1]), log(got["severity"][1])
    rest = [log(got[d][1]) for d in DEFAULT_SPEC.dimensions[1:]]
    wrong = [(1 / (1 + exp(-(a + b * x + 0.5 * sum(rest)))) - came, x) for x, came in data]
    assert sum(e for e, _ in wrong) / len(data) == pytest.approx(0, abs=1e-5)
    assert sum(e * x for e, x in wrong) / len(data) + 2 * 0.005 * b == pytest.approx(0, abs=1e-5)
    assert got["severity"][0] == 0.22 and got["intercept"][0] is None
