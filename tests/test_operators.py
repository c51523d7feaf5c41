"""Table operators on small hand-built tables: resolution, survivors, features, ledger, storage."""

from __future__ import annotations

import datetime as dt
import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from dormant.functions.dates import Month
from dormant.operators.context import PeriodContext
from dormant.operators.extracts import Extracts
from dormant.operators.features import FEATURE_SCHEMA, months_since_upgrade, reactivation_count, months_since_reactivation, trailing_billing
from dormant.operators.ledger import RUN_SCORE_SCHEMA, new_members, read_ledger, upsert_ledger
from dormant.operators.profiling import score_histogram, scores_with_features, segment_profile
from dormant.operators.snapshots import UnresolvedMonthError, first_row_per_member, resolve_partition
from dormant.plans.outreach import high_segment_features, ranked
from dormant.sources.model_store import MissingVersionError, VersionExistsError, load_model, save_model
from dormant.sources.stage import MissingPeriodError, read_period, write_period
from dormant.sources.tables import SCHEMAS, Sources, load_sources, read_files


def _ts(y, m, d=5):
    return dt.datetime(y, m, d, 3, 0, 0)


def _sources_with_counts(spark, counts_per_month: list[int], source: str = "holdings"):
    """Scored sources where ``source`` has the given member counts in May..August 2026 and the others are full."""
    tables = {name: spark.createDataFrame([], SCHEMAS[name]) for name in SCHEMAS}
    months = [(2026, 5), (2026, 6), (2026, 7), (2026, 8)]

    def rows(name, counts):
        out = []
        for (y, m), n in zip(months, counts):
            for i in range(n):
                base = {"member_id": str(100 + i), "loaded_at": _ts(y, m), "period": f"{y}{m:02d}"}
                if name == "holdings":
                    base.update(product_key=1, product_group="Savings", is_held=1)
                out.append(tuple(base.get(f.name) for f in SCHEMAS[name].fields))
        return spark.createDataFrame(out, SCHEMAS[name])

    for name in ("holdings", "profiles", "demographics", "invoices", "payments"):
        tables[name] = rows(name, counts_per_month if name == source else [100, 100, 100, 100])
    return Sources(tables)


@pytest.mark.parametrize(
    "counts, expected",
    [([100, 100, 100, 90], "202608"), ([100, 100, 100, 89], "202607"), ([0, 0, 0, 5], "202608")],
)
def test_resolve_partition(spark, counts, expected):
    resolved = resolve_partition(_sources_with_counts(spark, counts), Month.parse("202608"))
    assert resolved["holdings"].period == expected
    assert resolved["billing"].period == "202608"


def test_resolve_partition_fails_without_a_complete_month(spark):
    with pytest.raises(UnresolvedMonthError):
        resolve_partition(_sources_with_counts(spark, [100, 80, 60, 40]), Month.parse("202608"))


def test_months_resolve_without_other_groups(spark):
    context = PeriodContext(_sources_with_counts(spark, [100, 80, 60, 40], "invoices"), "2026-09-15")
    assert context.resolved("profiles").period == "202608"
    with pytest.raises(UnresolvedMonthError):
        context.resolved("billing")


def test_first_row_per_member_keeps_one_whole_row(spark):
    df = spark.createDataFrame(
        [
            ("202607", "1", 5.0, _ts(2026, 8, 1)),
            ("202608", "1", 7.0, _ts(2026, 8, 1)),
            ("202608", "1", None, _ts(2026, 8, 1)),
            ("202608", "2", 1.0, _ts(2026, 8, 2)),
            ("202608", "2", 1.0, _ts(2026, 8, 2)),
            ("202609", "2", 9.0, _ts(2026, 8, 1)),
        ],
        "period string, member_id string, tenure_years double, loaded_at timestamp_ntz",
    )
    got = {r.member_id: (r.period, r.tenure_years) for r in first_row_per_member(df).collect()}
    assert got == {"1": ("202608", None), "2": ("202608", 1.0)}


def _fake(spark, **parts):
    keys = spark.createDataFrame([("202609", m) for m in parts.pop("members")], "period string, member_id string")
    ctx = SimpleNamespace(keys=keys, month=Month.parse("202609"), as_of=dt.date(2026, 9, 15), **parts.pop("ctx", {}))
    return SimpleNamespace(ctx=ctx, **parts)


def test_trailing_billing(spark):
    billing = spark.createDataFrame(
        [("202607", "1", 60.0, 120.0, None, 300.0), ("202608", "1", None, 120.0, None, None), ("202601", "1", 5.0, 999.0, None, 1.0)],
        "period string, member_id string, overdue double, billed double, overdue_paid double, paid double",
    )
    ex = _fake(spark, members=["1", "2"], billing=billing)
    got = {r.member_id: r for r in trailing_billing(ex, Month.parse("202608")).collect()}
    assert (got["1"].avg_billed, got["1"].avg_paid, got["1"].avg_overdue) == (40.0, 40.0, 60.0)
    assert got["1"].overdue_share == pytest.approx(0.6)
    assert (got["2"].avg_billed, got["2"].avg_paid, got["2"].avg_overdue, got["2"].overdue_share) == (0.0, 0.0, 0.0, 0.0)


def test_months_since_upgrade(spark):
    history = spark.createDataFrame(
        [("202603", "1", 1), ("202605", "1", 2), ("202608", "1", 2), ("202608", "2", 4), ("202606", "3", 3), ("202607", "3", 1)],
        "period string, member_id string, product_count bigint",
    )
    ex = _fake(spark, members=["1", "2", "3", "4"], product_history=history)
    got = {r.member_id: r.months_since_upgrade for r in months_since_upgrade(ex, Month.parse("202608")).collect()}
    assert got == {"1": 3, "2": 12, "3": 12, "4": 12}


def test_prior_reactivations_count_and_distance(spark):
    raw = spark.createDataFrame(
        [("1", dt.date(2025, 12, 3)), ("1", dt.date(2025, 12, 20)), ("1", dt.date(2026, 9, 2)), ("1.0", None)],
        SCHEMAS["reactivations"],
    )
    keys = spark.createDataFrame([("202609", "1"), ("202609", "2")], "period string, member_id string")
    ctx = SimpleNamespace(
        keys=keys, month=Month.parse("202609"), as_of=dt.date(2026, 9, 15), sources=SimpleNamespace(reactivations=raw)
    )
    ex = Extracts(ctx)
    demo = spark.createDataFrame([("2", 4.0)], "member_id string, tenure_years double")
    ex.__dict__["demographics_survivors"] = demo
    counts = {r.member_id: r.reactivation_count for r in reactivation_count(ex).collect()}
    assert counts == {"1": 1, "2": 0}
    dist = {r.member_id: r.months_since_reactivation for r in months_since_reactivation(ex).collect()}
    assert dist == {"1": 9.0, "2": 48.0}


def test_months_inactive_from_latest_created_record(spark):
    raw = spark.createDataFrame(
        [
            (1, "7", _ts(2026, 3, 16).replace(hour=0), _ts(2026, 3, 20)),
            (2, "7", _ts(2020, 1, 1), _ts(2020, 1, 2)),
            (3, "8", _ts(2026, 1, 1), None),
            (4, "8", _ts(2025, 1, 1), _ts(2026, 2, 1)),
            (5, "9", None, _ts(2026, 2, 1)),
        ],
        SCHEMAS["status_history"],
    )
    keys = spark.createDataFrame([("202609", m) for m in "789"], "period string, member_id string")
    ctx = SimpleNamespace(keys=keys, month=Month.parse("202609"), as_of=dt.date(2026, 9, 15), sources=SimpleNamespace(status_history=raw))
    got = {r.member_id: r.months_inactive for r in Extracts(ctx).inactivity.collect()}
    assert got == {"7": 5, "8": 8, "9": None}


def _scores(spark, period, members):
    return spark.createDataFrame(
        [(period, m, 0.5, 0.5, 0.5, 0.5, 0.5, 50.0, "Medium", "v") for m in members], RUN_SCORE_SCHEMA
    )


def test_seen_members_are_not_broadcast(spark):
    rows = spark.createDataFrame([("202608", "1"), ("202609", "2")], "period string, member_id string")
    fresh = new_members(rows, rows, "202609")
    assert "Broadcast" not in fresh._jdf.queryExecution().executedPlan().toString()
    assert [r.member_id for r in fresh.collect()] == ["2"]


def test_ledger_new_members_and_upsert(spark):
    root = tempfile.mkdtemp(prefix="ledger-")
    for period, member in (("202608", "1"), ("202609", "2"), ("202610", "3")):
        upsert_ledger(_scores(spark, period, [member]), root, period)
    run = _scores(spark, "202609", ["1", "3", "4"])
    fresh = new_members(run, read_ledger(spark, root), "202609")
    assert sorted(r.member_id for r in fresh.collect()) == ["3", "4"]
    upsert_ledger(fresh, root, "202609")
    ledger = sorted((r.period, r.member_id) for r in read_ledger(spark, root).collect())
    assert ledger == [("202608", "1"), ("202609", "3"), ("202609", "4"), ("202610", "3")]
    upsert_ledger(spark.createDataFrame([], RUN_SCORE_SCHEMA), root, "202609")
    ledger = sorted((r.period, r.member_id) for r in read_ledger(spark, root).collect())
    assert ledger == [("202608", "1"), ("202610", "3")]


def test_missing_ledger_is_empty(spark):
    assert read_ledger(spark, tempfile.mkdtemp(prefix="none-") + "/absent").count() == 0


def test_stage_period_rewrite_and_missing_period(spark):
    root = tempfile.mkdtemp(prefix="stage-")
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    write_period(df, root, "t", "202608")
    write_period(df.limit(1), root, "t", "202608")
    schema = df.schema.add("period", "string")
    assert read_period(spark, root, "t", "202608", schema).count() == 1
    with pytest.raises(MissingPeriodError):
        read_period(spark, root, "t", "202609", schema)


def test_model_store_is_write_once(spark):
    from dormant.operators.scaling import Bounds
    from dormant.operators.scoring import DEFAULT_SPEC, ScoreModel

    root = tempfile.mkdtemp(prefix="models-")
    bounds = {v.name: Bounds(0.0, 1.0, 3) for v in DEFAULT_SPEC.variables}
    model = ScoreModel("v1", DEFAULT_SPEC, bounds, (44.0, 53.0), (0.2, 0.5))
    save_model(spark, root, model)
    with pytest.raises(VersionExistsError):
        save_model(spark, root, model)
    back = load_model(spark, root, "v1")
    assert back.segment_cuts == (44.0, 53.0) and back.priority_cuts == (0.2, 0.5)
    assert back.spec == DEFAULT_SPEC and back.bounds["paid_ratio"] == Bounds(0.0, 1.0, 3)
    with pytest.raises(MissingVersionError):
        load_model(spark, root, "v2")


def test_read_files_by_extension(spark):
    root = tempfile.mkdtemp(prefix="files-")
    with pytest.raises(FileNotFoundError):
        read_files(spark, {"reactivations": f"{root}/absent.csv"}, SCHEMAS)
    with pytest.raises(ValueError):
        read_files(spark, {"reactivations": f"{root}/table.xlsx"}, SCHEMAS)
    rows = [(" 01003123456 ", dt.date(2026, 1, 2)), ("1003123456.0", None), ("", dt.date(2025, 5, 6)), (None, None)]
    df = spark.createDataFrame(rows, SCHEMAS["reactivations"])
    (
        df.write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(f"{root}/r.csv")
    )
    back = read_files(spark, {"reactivations": f"{root}/r.csv"}, SCHEMAS)["reactivations"]
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_segment_profile_example(spark):
    swf = spark.createDataFrame([(v, "Low") for v in [3.0, 3.0, 1.0, 1.0, 0.0, None]], "score double, segment string")
    for name in ("severity", "engagement", "recency", "bond", "external"):
        swf = swf.withColumn(name, F.lit(None).cast("double"))
    from dormant.operators.profiling import FEATURE_NAMES

    for name in FEATURE_NAMES:
        swf = swf.withColumn(name, F.lit(None).cast("string" if name == "clv_label" else "double"))
    row = segment_profile(swf).where(F.col("variable") == "score").first()
    assert (row.n, row.mode_num, row.median, row.mean) == (5, 1.0, 1.0, pytest.approx(1.6))
    assert row.nonzero_share == pytest.approx(4 / 6)


def test_histogram_counts_every_score_once(spark):
    scores = spark.createDataFrame([(float(v),) for v in [10, 10.5, 20, 30, 40, 50, 60, 70, 80, 90]] + [(None,)], "score double")
    hist = score_histogram(scores, (40.0, 60.0)).collect()
    assert len(hist) == 40 and sum(r.n for r in hist) == 10
    assert hist[0].n == 2 and hist[-1].n == 1 and hist[0].lower == 10.0 and hist[-1].upper == pytest.approx(90.0)


def test_ranked_positions_have_no_gaps(spark):
    df = spark.createDataFrame(
        [(str(i), [1, 2, 3, None][i % 4], (i * 37 % 11) / 10.0) for i in range(50)],
        "member_id string, priority int, priority_index double",
    ).repartition(5)
    out = ranked(df).orderBy("position").collect()
    assert [r.position for r in out] == list(range(1, 51))
    keys = [(r.priority if r.priority is not None else 99, -r.priority_index, r.member_id) for r in out]
    assert keys == sorted(keys)


def test_extracts_never_gather_members_on_the_driver(spark, sf0001):
    ex = Extracts(PeriodContext(load_sources(spark, sf0001), "2026-09-15"))
    plans = {name: df._jdf.queryExecution().executedPlan().toString() for name, df in ex.named().items()}
    assert [name for name, plan in plans.items() if "BroadcastExchange" in plan] == []


def test_scores_meet_features_without_a_broadcast(spark):
    features = spark.createDataFrame([], FEATURE_SCHEMA)
    scores = spark.createDataFrame([], RUN_SCORE_SCHEMA)
    for joined in (scores_with_features(scores, features), high_segment_features(scores, features)):
        assert "Broadcast" not in joined._jdf.queryExecution().sparkPlan().toString()
        assert "SortMergeJoin" in joined._jdf.queryExecution().sparkPlan().toString()
