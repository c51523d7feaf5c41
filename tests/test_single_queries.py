"""Jobs that have no reference SQL, held against results worked out from stored tables."""

from __future__ import annotations

from collections import Counter
from statistics import mean, stdev

import pytest

from dormant import jobs
from dormant.operators.scaling import LINEAR, LOG, ZERO_INFLATED
from dormant.operators.scoring import variable_input


def test_latest_period(spark, sf0001):
    assert [tuple(row) for row in jobs.latest_period(spark, sf0001).collect()] == [("202609",)]


def test_attributes_belong_to_the_population(spark, sf0001):
    members = {row.member_id for row in jobs.population_keys(spark, sf0001).collect()}
    rows = jobs.member_attributes(spark, sf0001).collect()
    assert len(rows) == len(members) and {row.member_id for row in rows} == members


def test_segment_transitions_cover_both_runs(spark, sf0001):
    moved = jobs.segment_transitions(spark, sf0001).collect()
    compared = jobs.compare_model_versions(spark, sf0001).collect()
    present = Counter()
    for row in moved:
        present["now"] += row.members * (row.current_state != "absent")
        assert (row.previous_state, row.current_state) != ("absent", "absent")
    assert present["now"] == sum(row.members for row in compared) > 0


def test_approximate_profile_is_close(spark, sf0001):
    exact = {(row.variable, row.segment): row for row in jobs.segment_profile(spark, sf0001).collect()}
    for row in jobs.approx_segment_profile(spark, sf0001).collect():
        same = exact[row.variable, row.segment]
        assert row.n == same.n and row.nonzero_share == pytest.approx(same.nonzero_share)
        assert (row["mean"] is None) == (same["mean"] is None) and (same["mean"] is None or row["mean"] == pytest.approx(same["mean"]))


def test_a_fitted_version_labels_its_batch(spark, sf0001):
    rows = jobs.fit_score_model(spark, sf0001).collect()
    scores = {row.member_id: row.score for row in jobs.fit_score(spark, sf0001).collect()}
    assert {row.member_id: row.score for row in rows} == pytest.approx(scores)
    known = [score for score in scores.values() if score is not None]
    low, high = (round(mean(known) + side * stdev(known) / 2) for side in (-1, 1))
    for row in rows:
        label = None if row.score is None else "Low" if row.score <= low else "Medium" if row.score <= high else "High"
        assert row.segment == label


def test_approximate_bounds_enclose_nine_tenths(spark, sf0001):
    spec, features = jobs.DEFAULT_SPEC, jobs.cached_features(spark, sf0001, jobs.TRAINING_DAY)
    bounds = {row.variable: row for row in jobs.approx_scaler_bounds(spark, sf0001).collect()}
    scaled = [one for one in spec.variables if one.scaler in (LINEAR, LOG, ZERO_INFLATED)]
    assert bounds.keys() == {one.name for one in scaled}
    inputs = features.select([variable_input(one).cast("double").alias(one.name) for one in scaled]).collect()
    for one in scaled:
        values = [row[one.name] for row in inputs if row[one.name] is not None]
        values = [value for value in values if value > 0 or one.scaler != ZERO_INFLATED]
        found = bounds[one.name]
        assert found.n == len(values)
        for bound, share in ((found.lo, 0.05), (found.hi, 0.95)) if values else ():
            step = 1 / len(values)
            assert sum(value < bound for value in values) * step <= share + step
            assert sum(value <= bound for value in values) * step >= share - step
