"""End-to-end laws of the jobs on the small test tables."""

from __future__ import annotations

from dormant import jobs
from dormant.operators.scoring import DEFAULT_SPEC, ScoreModel, fit_bounds, score_features
from tests.compare import assert_same_rows


def test_model_reproduces_its_training_scores(spark, sf001):
    scores, features, model = jobs._training(spark, sf001)
    again = score_features(features, model).select("period", "member_id", "severity", "engagement", "recency", "bond", "external", "score")
    assert_same_rows(again.collect(), [tuple(r) for r in scores.drop("segment").collect()], places=9)


def test_fit_score_equals_refit_bounds(spark, sf001):
    features = jobs.cached_features(spark, sf001, jobs.TRAINING_DAY)
    model = ScoreModel("x", DEFAULT_SPEC, fit_bounds(features, DEFAULT_SPEC))
    assert_same_rows(jobs.fit_score(spark, sf001).collect(), [tuple(r) for r in score_features(features, model).collect()])


def test_score_month_rerun_is_idempotent_and_ledger_has_no_repeats(spark, sf001):
    first = jobs.upsert_ledger(spark, sf001).collect()
    second = jobs.upsert_ledger(spark, sf001).collect()
    assert_same_rows(first, [tuple(r) for r in second])
    ids = [r.member_id for r in second]
    assert len(ids) == len(set(ids))


def test_backfill_has_each_member_once(spark, sf0001):
    ledger = jobs.backfill_scores(spark, sf0001)
    ids = [r.member_id for r in ledger.collect()]
    assert ids and len(ids) == len(set(ids))
    again = jobs.backfill_scores(spark, sf0001).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, ledger.collect()))


def test_streams_equal_batch_counts(spark, sf001):
    batch = jobs.partition_counts(spark, sf001).collect()
    stream = jobs.partition_count_stream(spark, sf001).collect()
    assert_same_rows(stream, [tuple(r) for r in batch])
    trend = {r.period: r.population for r in jobs.population_trend(spark, sf001).collect()}
    pop = {r.load_month: r.population for r in jobs.population_stream(spark, sf001).collect()}
    assert all(pop[m] == n for m, n in trend.items() if n)


def test_approx_counts_within_two_percent(spark, sf001):
    exact = {(r.source, r.load_month): r.n_members for r in jobs.partition_counts(spark, sf001).collect()}
    approx = {(r.source, r.load_month): r.n_members_approx for r in jobs.approx_partition_counts(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - v) <= 0.02 * v for k, v in exact.items())


def test_month_filters_reach_the_scan(spark, sf001):
    plan = jobs.month_snapshot_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(loaded_at), GreaterThanOrEqual(loaded_at" in plan


def test_quarantine_counts_add_up(spark, sf001):
    rows = jobs.quarantine_invalid_ids(spark, sf001).collect()
    assert len(rows) == 12 and all(r.invalid_rows <= r.total_rows for r in rows)
    assert any(r.invalid_rows > 0 for r in rows)


def test_segment_profile_wide_has_three_rows(spark, sf001):
    wide = jobs.segment_profile_wide(spark, sf001).collect()
    assert [r.segment for r in wide] == ["Low", "Medium", "High"]
    n = {r.segment: r.n_members for r in wide}
    counts = {r.segment: r["count"] for r in jobs._training(spark, sf001)[0].groupBy("segment").count().collect()}
    assert all(n[s] == counts.get(s) for s in n)


def test_priority_list_is_ordered(spark, sf001):
    rows = jobs.prioritize_high_segment(spark, sf001).collect()
    keys = [(r.priority if r.priority is not None else 9, -(r.priority_index or 0), r.member_id) for r in rows]
    assert keys == sorted(keys)


def test_bounds_coverage_matches_a_brute_force_count(spark, sf001):
    from dormant.operators.monitoring import bounds_coverage

    scores, features, model = jobs._training(spark, sf001)
    got = {r.variable: r for r in bounds_coverage(features, model).collect()}
    rows = features.collect()
    for v in model.spec.variables:
        if v.scaler not in ("linear", "log", "zero_inflated"):
            continue
        raw = [r[v.name] for r in rows]
        vals = [0 if (x is None and v.null_as_zero) else x for x in raw]
        vals = [x for x in vals if x is not None and (v.scaler != "zero_inflated" or x > 0)]
        b = model.bounds[v.name]
        r = got[v.name]
        assert r.n == len(vals)
        if vals and b.lo is not None:
            assert r.below_share == sum(x < b.lo for x in vals) / len(vals)
            assert r.above_share == sum(x > b.hi for x in vals) / len(vals)
            # On its own training batch a percentile bound leaves at most about 5% outside.
            assert r.below_share <= 0.05 + 1 / len(vals) and r.above_share <= 0.05 + 1 / len(vals)
        assert r.missing_share == sum(x is None for x in raw) / len(raw)
