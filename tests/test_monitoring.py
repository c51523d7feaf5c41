"""Monitoring of a model version on small batches worked out by hand."""

from __future__ import annotations

from math import log

import pytest

from dormant import jobs
from dormant.operators.monitoring import priority_stability, score_drift
from dormant.operators.scoring import DEFAULT_SPEC, ScoreModel


def test_drift_is_zero_for_equal_distributions_and_counts_every_bin(spark):
    schema = "period string, income double, label string"
    trained = spark.createDataFrame([("202606", float(i), "Low") for i in range(1, 11)], schema)
    same = spark.createDataFrame([("202607", float(i), "Low") for i in range(1, 11)], schema)
    # All ten rows lose their income; half of them have another label.
    moved = spark.createDataFrame([("202608", None, "Low" if i % 2 else "Top") for i in range(10)], schema)
    rows = {(r.period, r.variable): r for r in score_drift(trained, [same, moved], ["income", "label"]).collect()}
    assert len(rows) == 4
    assert rows["202607", "income"].psi == rows["202607", "label"].psi == 0
    least = 0.0001
    assert rows["202608", "label"].psi == pytest.approx((0.5 - 1) * log(0.5) + (0.5 - least) * log(0.5 / least))
    assert rows["202608", "income"].psi == pytest.approx(10 * (least - 0.1) * log(least / 0.1) + (1 - least) * log(1 / least))
    assert (rows["202608", "income"].missing_share, rows["202608", "income"].members) == (1, 10)


def test_priority_stability_accounts_for_every_member(spark):
    earlier = spark.createDataFrame([(m, 1) for m in "abcde"] + [("f", 2)], "member_id string, priority int")
    scores = spark.createDataFrame(
        [("a", "High"), ("b", "High"), ("c", "Low"), ("d", None), ("f", "High"), ("new", "High")], "member_id string, segment string"
    )
    priorities = spark.createDataFrame([("a", 1), ("b", 3), ("f", 2), ("new", 1)], "member_id string, priority int")
    rows = sorted(map(tuple, priority_stability(earlier, scores, priorities).collect()))
    assert rows == [(1, 5, 1, 1, 2, 1, 0.2), (2, 1, 1, 0, 0, 0, 1.0)]


def test_drift_takes_the_training_batch_from_the_version(monkeypatch):
    built = []
    monkeypatch.setattr(jobs, "_training", lambda spark, source_dir, day: ("scores", f"trained {day}", ScoreModel("v", DEFAULT_SPEC)))
    monkeypatch.setattr(jobs, "cached_features", lambda spark, source_dir, day: built.append(day) or day)
    monkeypatch.setattr("dormant.operators.monitoring.score_drift", lambda training, months, variables: (training, months))
    assert jobs.score_drift(None, "") == (f"trained {jobs.MONITORED_DAY}", list(jobs.MONITORED_RUNS))
    assert sorted(built) == sorted(jobs.MONITORED_RUNS)
