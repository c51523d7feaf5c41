"""Every job of the package as a function of ``(spark, source_dir)``.

``source_dir`` holds one Parquet file per source table. Each job runs with
its documented defaults: scoring date 2026-09-15, training date 2026-08-15.
Jobs that need a trained model version or a seeded ledger build them with the
package's own training and monthly jobs, under a working folder below the
session's checkpoint folder, and reuse them within the application.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dormant.functions.dates import Month, month_index
from dormant.functions.ids import normalize_member_id as canonical_id
from dormant.functions.text import parse_yes_no as reads_yes, second_dot_field
from dormant.operators import features as FT
from dormant.operators.backtest import (
    learned_weights as _learned_weights,
    reactivation_backtest as _reactivation_backtest,
    with_outcome,
)
from dormant.operators.contacts import contacts_during_inactivity as _contacts_during_inactivity
from dormant.operators.context import PeriodContext
from dormant.operators.extracts import Extracts, ticket_category as _ticket_category
from dormant.operators.history import add_month, membership_history as _membership_history
from dormant.operators.ledger import LEDGER_STAGE, RUN_SCORE_SCHEMA, read_ledger, run_counts as _run_counts
from dormant.operators.losses import losses_before_inactivity as _losses_before_inactivity
from dormant.operators.population import inactivity_spells as _inactivity_spells, population_trend as _population_trend
from dormant.operators.product_churn import product_group_churn as _product_group_churn
from dormant.operators.profiling import (
    approx_segment_profile as _approx_segment_profile,
    representative_value as _representative_value,
    score_histogram as _score_histogram,
    scores_with_features as _scores_with_features,
    segment_profile as _segment_profile,
    segment_profile_wide as _segment_profile_wide,
)
from dormant.operators.quality import quarantine_invalid_ids as _quarantine
from dormant.operators.reach import product_reach as _product_reach, store_reach
from dormant.operators.reconciliation import billing_by_segment as _billing_by_segment, billing_reconciliation as _billing_reconciliation
from dormant.operators.returns import (
    fit_return_probability,
    return_probability,
    score_before_return as _score_before_return,
    time_to_return as _time_to_return,
)
from dormant.operators.scaling import (
    Bounds,
    approx_percentile_bounds,
    check_log_bounds,
    fit_percentile_bounds,
    ordinal_code,
    scale_linear as _scale_linear,
    scale_log as _scale_log,
    scale_ordinal as _scale_ordinal,
    scale_zero_inflated as _scale_zero_inflated,
    winsorize as _winsorize,
)
from dormant.operators.scoring import (
    DEFAULT_SPEC,
    ScoreModel,
    assign_segment as _assign_segment,
    explain_scores as _explain_scores,
    fit_bounds,
    fit_model,
    fit_priority_cuts as _fit_priority_cuts,
    fit_segment_cuts as _fit_segment_cuts,
    score_features,
)
from dormant.operators.snapshots import (
    approx_partition_counts as _approx_partition_counts,
    first_row_per_member as _first_row_per_member,
    load_completeness_report as _load_completeness_report,
    partition_counts as _partition_counts,
    resolve_partition as _resolve_partition,
)
from dormant.plans.extract import build_and_store_features, extract_raw_snapshot as _extract_raw_snapshot
from dormant.plans.inference import (
    NEW_MEMBERS_STAGE,
    PRIORITIES_STAGE,
    PRIORITY_SCHEMA,
    RUN_SCORES_STAGE,
    apply_model,
    backfill_scores as _backfill_scores,
    export_reports as _export_reports,
    monthly_scoring_run as _monthly_scoring_run,
    ranked_priorities,
    score_month as _score_month,
)
from dormant.plans.outreach import high_segment_features as _high_segment_features, ranked, with_priority, with_priority_index
from dormant.plans.training import (
    characterize,
    fit_score_model as _fit_score_model,
    train_model_version as _train_model_version,
    training_features,
    training_scores,
)
from dormant.session import path_exists, source_key, unique_name, work_root
from dormant.sources.model_store import load_model, registry_view, training_outputs, version_exists
from dormant.sources.stage import latest_period as _latest_period, period_path, read_period, stage_counts
from dormant.sources.tables import TABLE_NAMES, Sources, load_sources, month_snapshot
from dormant.streaming.counts import partition_count_stream as _partition_count_stream
from dormant.streaming.counts import population_stream as _population_stream

SCORING_DAY = dt.date(2026, 9, 15)
TRAINING_DAY = dt.date(2026, 8, 15)
#: A version that has been in use for three monthly runs.
MONITORED_DAY = dt.date(2026, 6, 15)
MONITORED_RUNS = (dt.date(2026, 7, 15), TRAINING_DAY, SCORING_DAY)
TEST_VERSION = "v_test"
PROFILE_MONTH = Month.parse("202608")
#: Far enough back that the six months after it are known.
BACKTEST_DAY = dt.date(2026, 3, 15)
FOLLOWED_RUNS = tuple(dt.date(2026, month, 15) for month in range(3, 9))
HISTORY = (Month.parse("202505"), Month.parse("202609"))


# -- shared plumbing ------------------------------------------------------------
def _sources(spark: SparkSession, source_dir: str) -> Sources:
    return load_sources(spark, source_dir)


def _shared_sources(spark: SparkSession, source_dir: str) -> Sources:
    """The sources with summaries of their loads, for jobs that build the features of several periods."""
    return load_sources(spark, source_dir, _root(spark, source_dir, "summaries"))


def _extracts(spark: SparkSession, source_dir: str, as_of: dt.date = SCORING_DAY) -> Extracts:
    return Extracts(PeriodContext(_sources(spark, source_dir), as_of))


def _root(spark: SparkSession, source_dir: str, *parts: str) -> str:
    return work_root(spark, source_key(spark, source_dir), *parts)


def _version_name(as_of: dt.date) -> str:
    return TEST_VERSION if as_of == TRAINING_DAY else f"{TEST_VERSION}_{as_of:%Y%m%d}"


def trained_version(spark: SparkSession, source_dir: str, as_of: dt.date = TRAINING_DAY) -> tuple[ScoreModel, str]:
    """The version trained at ``as_of`` on these sources (trained once per application)."""
    models = _root(spark, source_dir, "models")
    version = _version_name(as_of)
    if not version_exists(spark, models, version):
        _train_model_version(spark, _shared_sources(spark, source_dir), as_of, version, models).count()
    return load_model(spark, models, version), models


def _run_root(spark: SparkSession, source_dir: str, version: str, *parts: str) -> str:
    return _root(spark, source_dir, "runs", version, *parts)


def _ran(spark: SparkSession, run_root: str, period: str) -> bool:
    """Whether a period's run is complete: its ledger rows, written last, have been committed."""
    return path_exists(spark, f"{period_path(run_root, LEDGER_STAGE, period)}/_SUCCESS")


def scored_month(
    spark: SparkSession, source_dir: str, as_of: dt.date, train_as_of: dt.date = TRAINING_DAY, seed: dt.date | None = TRAINING_DAY
) -> tuple[DataFrame, str, ScoreModel]:
    """Run the monthly job at ``as_of`` on the version trained at ``train_as_of``, the ledger first seeded at ``seed``.

    Runs without a seed have folders of their own, so they leave the seeded ledger as it is.
    """
    model, models = trained_version(spark, source_dir, train_as_of)
    run_root = _run_root(spark, source_dir, model.version, "seeded" if seed else f"alone-{as_of:%Y%m}")
    sources = _shared_sources(spark, source_dir)
    if seed is not None and seed < as_of and not _ran(spark, run_root, Month.of(seed).period):
        _monthly_scoring_run(spark, sources, seed, model.version, models, run_root)
    period = Month.of(as_of).period
    if not _ran(spark, run_root, period):
        _monthly_scoring_run(spark, sources, as_of, model.version, models, run_root)
    scores = read_period(spark, run_root, RUN_SCORES_STAGE, period, RUN_SCORE_SCHEMA)
    return scores, run_root, model


def _training(spark: SparkSession, source_dir: str, as_of: dt.date = TRAINING_DAY) -> tuple[DataFrame, DataFrame, ScoreModel]:
    """Training scores (with segment), training features and the model of the version trained at ``as_of``."""
    model, models = trained_version(spark, source_dir, as_of)
    period = Month.of(as_of).period
    scores = training_scores(spark, models, model.version, period)
    features = training_features(spark, models, model.version, period)
    return scores, features, model


def cached_features(spark: SparkSession, source_dir: str, as_of: dt.date) -> DataFrame:
    """The feature table of ``as_of``, built once per application and then read from storage."""
    from dormant.operators.features import FEATURE_SCHEMA

    root = _root(spark, source_dir, "feature_cache")
    period = Month.of(as_of).period
    if not path_exists(spark, f"{root}/features/period={period}/_SUCCESS"):
        build_and_store_features(Extracts(PeriodContext(_shared_sources(spark, source_dir), as_of)), root)
    return read_period(spark, root, "features", period, FEATURE_SCHEMA)


def _survivors(df: DataFrame) -> DataFrame:
    """Survivor per normalised member, the raw id kept as the first tie-breaker."""
    cols = [c for c in df.columns if c not in ("member_id", "loaded_at", "period")]
    keyed = df.withColumn("raw_member_id", F.col("member_id")).withColumn(
        "member_id", canonical_id("member_id")
    ).where(F.col("member_id").isNotNull())
    return _first_row_per_member(keyed, tie_columns=["raw_member_id", *cols])


def _month_survivors(spark: SparkSession, source_dir: str, table: str, month: Month = PROFILE_MONTH) -> DataFrame:
    return _survivors(month_snapshot(_sources(spark, source_dir)[table], month))


# -- extracts ---------------------------------------------------------------------
def profile_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population members' profile rows of the resolved profile month, event counters summed."""
    return _extracts(spark, source_dir).profile


def demographics_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demographics joined to tenure, with yearly withdrawal requests."""
    return _extracts(spark, source_dir).demographics


def billing_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six months of invoice and payment sums per population member and month."""
    return _extracts(spark, source_dir).billing


def prior_reactivations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct reactivation months before the scoring month."""
    return _extracts(spark, source_dir).reactivations


def product_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct product groups held in the resolved holdings month."""
    return _extracts(spark, source_dir).product_counts


def withdrawal_intents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Withdrawal requests over the thirteen months before the scoring month."""
    return _extracts(spark, source_dir).withdrawal_intents


def plan_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total capitalised value and months to the latest plan maturity."""
    return _extracts(spark, source_dir).plans


def ticket_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests and complaints filed in the year up to the scoring date."""
    return _extracts(spark, source_dir).tickets


def ticket_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw ticket categories mapped to their group."""
    return _ticket_category(_sources(spark, source_dir).tickets)


def months_inactive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole months since the status change on the most recently created record."""
    return _extracts(spark, source_dir).inactivity


def trailing_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twelve months of product counts ending at the resolved holdings month."""
    return _extracts(spark, source_dir).product_history


def union_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twelve holdings loads' product counts, stacked with duplicates."""
    return _extracts(spark, source_dir).product_counts_per_load


def inactive_population(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inactive members of the scoring period."""
    return _extracts(spark, source_dir).ctx.population


def population_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (period, member) of the population."""
    return _extracts(spark, source_dir).ctx.keys


def restrict_to_population(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket rows of population members, unchanged."""
    ex = _extracts(spark, source_dir)
    from dormant.operators.population import restrict_to_population as restrict

    return restrict(ex.ctx.sources.tickets, ex.ctx.keys)


def reference_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Anchor month of the holdings history and of the billing window."""
    ex = _extracts(spark, source_dir)
    target = ex.ctx.month
    rows = [
        ("holdings_history", target.period, FT.reference_period(ex.product_history, target).period),
        ("billing", target.period, FT.reference_period(ex.billing, target).period),
    ]
    return spark.createDataFrame(rows, "extract string, target_period string, reference_period string")


# -- features ---------------------------------------------------------------------
def parse_yes_no(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct company-flag spelling with how it reads."""
    profiles = _sources(spark, source_dir).profiles
    values = profiles.select(
        F.explode(F.array(*[F.col(c) for c in FT.COMPANY_FLAGS])).alias("raw_value")
    ).distinct()
    return values.select("raw_value", reads_yes("raw_value").alias("is_yes"))


def company_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return FT.company_count(_extracts(spark, source_dir))


def paid_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    return FT.paid_ratio(_extracts(spark, source_dir))


def near_maturity(spark: SparkSession, source_dir: str) -> DataFrame:
    return FT.near_maturity(_extracts(spark, source_dir))


def clv_label(spark: SparkSession, source_dir: str) -> DataFrame:
    return _extracts(spark, source_dir).clv


def external_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return FT.external_alerts(_extracts(spark, source_dir))


def benefit_to_income(spark: SparkSession, source_dir: str) -> DataFrame:
    return FT.benefit_to_income(_extracts(spark, source_dir))


def reactivation_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return FT.reactivation_count(_extracts(spark, source_dir))


def months_since_reactivation(spark: SparkSession, source_dir: str) -> DataFrame:
    return FT.months_since_reactivation(_extracts(spark, source_dir))


def months_since_upgrade(spark: SparkSession, source_dir: str) -> DataFrame:
    return FT.months_since_upgrade(_extracts(spark, source_dir))


def trailing_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    return FT.trailing_billing(_extracts(spark, source_dir))


def member_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    return FT.member_attributes(_extracts(spark, source_dir))


def build_feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature table of the scoring period, stored under its period."""
    ex = _extracts(spark, source_dir)
    return build_and_store_features(ex, _root(spark, source_dir, "features_run"))


# -- keys, snapshots, completeness -------------------------------------------------
def normalize_member_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw member id of the twelve tables with its canonical form."""
    sources = _sources(spark, source_dir)
    raw = reduce(
        DataFrame.unionByName,
        [sources[t].select(F.col("member_id").alias("raw_id")).where(F.col("raw_id").isNotNull()).distinct() for t in TABLE_NAMES],
    ).distinct()
    return raw.select("raw_id", canonical_id("raw_id").alias("member_id"))


def first_row_per_member(spark: SparkSession, source_dir: str) -> DataFrame:
    """Survivor per member of the August 2026 tenure load."""
    snap = month_snapshot(_sources(spark, source_dir).tenure, PROFILE_MONTH)
    keyed = snap.select(
        canonical_id("member_id").alias("member_id"),
        F.col("member_id").alias("raw_member_id"),
        "period",
        "tenure_years",
        "loaded_at",
    ).where(F.col("member_id").isNotNull())
    return _first_row_per_member(keyed, tie_columns=["raw_member_id", "tenure_years"])


def month_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The August 2026 holdings load, every row unchanged."""
    return month_snapshot(_sources(spark, source_dir).holdings, PROFILE_MONTH)


def partition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _partition_counts(_sources(spark, source_dir)).drop("month_index")


def approx_partition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _approx_partition_counts(_sources(spark, source_dir))


def load_completeness_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_completeness_report(_sources(spark, source_dir))


def resolve_partition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolved month per source group; fails when a group has none."""
    sources = _sources(spark, source_dir)
    ideal = Month.of(SCORING_DAY) - 1
    resolved = _resolve_partition(sources, ideal)
    rows = [(g, m.period) for g, m in sorted(resolved.items())]
    return spark.createDataFrame(rows, "source_group string, resolved_period string")


def population_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return _population_trend(_sources(spark, source_dir), *HISTORY)


def inactivity_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each member was inactive, over the whole history."""
    return _inactivity_spells(_sources(spark, source_dir), *HISTORY)


def contacts_during_inactivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets and withdrawal requests that fall into each member's periods of inactivity."""
    return _contacts_during_inactivity(_sources(spark, source_dir), *HISTORY)


def membership_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every member's status history, built up from one monthly load after another."""
    root, membership = _root(spark, source_dir, "history", unique_name("run")), _sources(spark, source_dir).membership
    for index in range(HISTORY[0].index, HISTORY[1].index + 1):
        add_month(membership, root, Month(index))
    return _membership_history(spark, root)


def losses_before_inactivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """What members give up, and in what order, in the half year before they become inactive."""
    return _losses_before_inactivity(_sources(spark, source_dir), *HISTORY)


def billing_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billed and paid amounts by period, concept and the members' segment in the training batch, with all subtotals."""
    scores, _, _ = _training(spark, source_dir)
    return _billing_by_segment(_sources(spark, source_dir), scores)


def product_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members that each product group reached in any range of months, from one stored summary a month."""
    root, holdings = _root(spark, source_dir, "reach", unique_name("run")), _sources(spark, source_dir).holdings
    for index in range(HISTORY[0].index, HISTORY[1].index + 1):
        store_reach(holdings, root, Month(index))
    return _product_reach(spark, root)


def product_group_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members that each product group gains, keeps and loses per month."""
    return _product_group_churn(_sources(spark, source_dir).holdings)


def billing_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Everything billed against everything collected; the single matches are stored for follow-up."""
    return _billing_reconciliation(_sources(spark, source_dir), _root(spark, source_dir, "reconciliation", unique_name("run")))


def quarantine_invalid_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invalid-id counts per table; invalid rows written to a quarantine folder."""
    return _quarantine(_sources(spark, source_dir), _root(spark, source_dir, "quarantine", unique_name("run")))


# -- scalers --------------------------------------------------------------------
def winsorize(spark: SparkSession, source_dir: str) -> DataFrame:
    surv = _month_survivors(spark, source_dir, "profiles")
    b = fit_percentile_bounds(surv, {"benefit_value": F.col("benefit_value")})["benefit_value"]
    return surv.select("member_id", "benefit_value", _winsorize("benefit_value", b).alias("clipped"))


def clip_to_model(spark: SparkSession, source_dir: str) -> DataFrame:
    train = _month_survivors(spark, source_dir, "profiles", PROFILE_MONTH - 1)
    b = fit_percentile_bounds(train, {"benefit_value": F.col("benefit_value")})["benefit_value"]
    batch = _month_survivors(spark, source_dir, "profiles")
    return batch.select("member_id", "benefit_value", _winsorize("benefit_value", b).alias("clipped"))


def scale_linear(spark: SparkSession, source_dir: str) -> DataFrame:
    surv = _month_survivors(spark, source_dir, "tenure")
    b = fit_percentile_bounds(surv, {"tenure_years": F.col("tenure_years")})["tenure_years"]
    return surv.select(
        "member_id",
        "tenure_years",
        _scale_linear("tenure_years", b).alias("scaled"),
        _scale_linear("tenure_years", b, inverted=True).alias("inverted"),
    )


def scale_log(spark: SparkSession, source_dir: str) -> DataFrame:
    surv = _month_survivors(spark, source_dir, "demographics")
    b = fit_percentile_bounds(surv, {"contribution_balance": F.col("contribution_balance")})["contribution_balance"]
    check_log_bounds("contribution_balance", b)
    return surv.select(
        "member_id", "contribution_balance", _scale_log("contribution_balance", b).alias("scaled")
    )


def scale_zero_inflated(spark: SparkSession, source_dir: str) -> DataFrame:
    surv = _month_survivors(spark, source_dir, "profiles")
    b = fit_percentile_bounds(surv, {"branch_visits": F.when(F.col("branch_visits") > 0, F.col("branch_visits"))})[
        "branch_visits"
    ]
    value = _scale_zero_inflated("branch_visits", b, name="branch_visits")
    return surv.select("member_id", "branch_visits", value.alias("value"), (F.lit(1.0) - value).alias("inverted"))


def scale_ordinal(spark: SparkSession, source_dir: str) -> DataFrame:
    order = DEFAULT_SPEC.clv_order
    surv = _month_survivors(spark, source_dir, "profiles").select(
        "member_id", second_dot_field("clv_range").alias("clv_label")
    )
    code = ordinal_code("clv_label", order)
    row = surv.agg(F.min(code).alias("lo"), F.max(code).alias("hi")).first()
    b = Bounds(None if row["lo"] is None else float(row["lo"]), None if row["hi"] is None else float(row["hi"]))
    return surv.select("member_id", "clv_label", code.alias("code"), _scale_ordinal("clv_label", order, b).alias("scaled"))


def dimension_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    lin = scale_linear(spark, source_dir).select("member_id", F.col("scaled").alias("a"))
    log = scale_log(spark, source_dir).select("member_id", F.col("scaled").alias("b"))
    zi = scale_zero_inflated(spark, source_dir).select("member_id", F.col("value").alias("c"))
    from dormant.functions.maths import dimension_mean as mean_of

    joined = lin.join(log, "member_id", "full").join(zi, "member_id", "full")
    return joined.select("member_id", mean_of(["a", "b", "c"]).alias("mean"))


def approx_scaler_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 5th/95th percentiles of every percentile-scaled score variable."""
    features = _training(spark, source_dir)[1]
    from dormant.operators.scaling import LINEAR, LOG, ZERO_INFLATED
    from dormant.operators.scoring import variable_input

    cols = {}
    for v in DEFAULT_SPEC.variables:
        x = variable_input(v).cast("double")
        if v.scaler in (LINEAR, LOG):
            cols[v.name] = x
        elif v.scaler == ZERO_INFLATED:
            cols[v.name] = F.when(x > 0, x)
    return approx_percentile_bounds(features, cols)


# -- scoring --------------------------------------------------------------------
def fit_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of the training batch under scalers fitted on that batch."""
    features = cached_features(spark, source_dir, TRAINING_DAY)
    bounds = fit_bounds(features, DEFAULT_SPEC)
    return score_features(features, ScoreModel("fit", DEFAULT_SPEC, bounds))


def fit_score_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit scalers and segment cuts on the training batch, store them as a new version, label the batch."""
    root = _root(spark, source_dir, "fit_score_model", unique_name("v"))
    ex = _extracts(spark, source_dir, TRAINING_DAY)
    features = build_and_store_features(ex, root)
    model, scores = _fit_score_model(features, DEFAULT_SPEC, unique_name("v"), root)
    from dormant.sources.model_store import save_model

    save_model(spark, root, model)
    return scores


def fit_segment_cuts(spark: SparkSession, source_dir: str) -> DataFrame:
    scores, _, model = _training(spark, source_dir)
    low, high = _fit_segment_cuts(scores)
    return spark.createDataFrame([(low, high)], "low_cut double, high_cut double")


def assign_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    scores, _, model = _training(spark, source_dir)
    return _assign_segment(scores.select("period", "member_id", "score"), model.segment_cuts)


def apply_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scoring batch scored on the frozen bounds of the training version."""
    model, _ = trained_version(spark, source_dir)
    features = cached_features(spark, source_dir, SCORING_DAY)
    return score_features(features, model)


def explain_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why each member of the scoring month has their score, variable by variable."""
    model, _ = trained_version(spark, source_dir)
    return _explain_scores(cached_features(spark, source_dir, SCORING_DAY), model)


def _backtest_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """A past month's members, scored and labelled on their own batch, with what became of them."""
    _, scores = fit_model(cached_features(spark, source_dir, BACKTEST_DAY), DEFAULT_SPEC, "backtest")
    return with_outcome(scores, _sources(spark, source_dir).reactivations, Month.of(BACKTEST_DAY))


def reactivation_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether members of higher segments were reactivated more often in the following half year."""
    return _reactivation_backtest(_backtest_outcomes(spark, source_dir))


def learned_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weights set by experts beside what reactivations of the following half year suggest."""
    return _learned_weights(_backtest_outcomes(spark, source_dir), DEFAULT_SPEC)


def _features_of(spark: SparkSession, source_dir: str, days: Sequence[dt.date]) -> list[DataFrame]:
    """The feature tables of several months, which don't depend on each other."""
    with ThreadPoolExecutor(max_workers=3) as pool:
        return list(pool.map(lambda day: cached_features(spark, source_dir, day), days))


def _followed_runs(spark: SparkSession, source_dir: str) -> dict[dt.date, DataFrame]:
    """Scores of six monthly runs on the version trained at the first one, whose features the training stored."""
    _, trained, model = _training(spark, source_dir, BACKTEST_DAY)
    features = [trained, *_features_of(spark, source_dir, FOLLOWED_RUNS[1:])]
    return {day: apply_model(some, model) for day, some in zip(FOLLOWED_RUNS, features)}


def score_before_reactivation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last score that each returning member had before the return."""
    return _score_before_return(_followed_runs(spark, source_dir), _sources(spark, source_dir).reactivations)


def time_to_reactivation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of members still inactive one to six months after their first score, by segment."""
    return _time_to_return(_followed_runs(spark, source_dir), _sources(spark, source_dir).reactivations, Month.of(SCORING_DAY))


def reactivation_probability(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each member of a monthly run is to return within half a year, judged by an earlier run.

    The function from scores to probabilities is stored with the model version.
    """
    model, models = trained_version(spark, source_dir, BACKTEST_DAY)
    path = f"{training_outputs(spark, models, model.version)}/return_probability"
    if not path_exists(spark, path):
        month = Month.of(BACKTEST_DAY)
        scores = training_scores(spark, models, model.version, month.period)
        fit_return_probability(with_outcome(scores, _sources(spark, source_dir).reactivations, month)).save(path)
    return return_probability(apply_model(cached_features(spark, source_dir, SCORING_DAY), model), IsotonicRegressionModel.load(path))


def _training_high(spark: SparkSession, source_dir: str) -> tuple[DataFrame, ScoreModel]:
    scores, features, model = _training(spark, source_dir)
    return with_priority_index(_high_segment_features(scores, features), model), model


def priority_index(spark: SparkSession, source_dir: str) -> DataFrame:
    high, _ = _training_high(spark, source_dir)
    return high.select("member_id", "priority_index")


def fit_priority_cuts(spark: SparkSession, source_dir: str) -> DataFrame:
    high, _ = _training_high(spark, source_dir)
    t1, t2 = _fit_priority_cuts(high)
    return spark.createDataFrame([(t1, t2)], "t1 double, t2 double")


def assign_priority(spark: SparkSession, source_dir: str) -> DataFrame:
    high, model = _training_high(spark, source_dir)
    return with_priority(high, model.priority_cuts).select("member_id", "priority_index", "priority")


def priority_order(spark: SparkSession, source_dir: str) -> DataFrame:
    high, model = _training_high(spark, source_dir)
    listed = ranked(with_priority(high, model.priority_cuts).select("member_id", "priority", "priority_index"))
    return listed.select("position", "member_id", "priority", "priority_index").orderBy("position")


def train_priority_cuts(spark: SparkSession, source_dir: str) -> DataFrame:
    high, model = _training_high(spark, source_dir)
    from dormant.plans.outreach import PRIORITY_COLUMNS

    return ranked(with_priority(high, model.priority_cuts)).orderBy("position").select(*PRIORITY_COLUMNS)


def model_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    model, models = trained_version(spark, source_dir)
    return registry_view(spark, models, model.version)


def train_model_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a fresh version at the training date; returns its labelled training scores."""
    models = _root(spark, source_dir, "models")
    return _train_model_version(spark, _shared_sources(spark, source_dir), TRAINING_DAY, unique_name("v"), models)


# -- inference ------------------------------------------------------------------
def score_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return scored_month(spark, source_dir, SCORING_DAY)[0]


def monthly_scoring_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full monthly run at the scoring date (idempotent: rerunning replaces the month)."""
    model, models = trained_version(spark, source_dir)
    _, run_root, _ = scored_month(spark, source_dir, TRAINING_DAY)
    return _monthly_scoring_run(spark, _shared_sources(spark, source_dir), SCORING_DAY, model.version, models, run_root)


def _run_stage(spark: SparkSession, source_dir: str, stage: str, schema: T.StructType) -> DataFrame:
    _, run_root, _ = scored_month(spark, source_dir, SCORING_DAY)
    return read_period(spark, run_root, stage, Month.of(SCORING_DAY).period, schema)


def new_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run_stage(spark, source_dir, NEW_MEMBERS_STAGE, RUN_SCORE_SCHEMA)


def prioritize_high_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    from dormant.plans.outreach import PRIORITY_COLUMNS
    from dormant.operators.scoring import outreach_order

    df = _run_stage(spark, source_dir, PRIORITIES_STAGE, PRIORITY_SCHEMA)
    return df.orderBy(*outreach_order()).select(*PRIORITY_COLUMNS)


def run_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    scores, run_root, _ = scored_month(spark, source_dir, SCORING_DAY)
    period = Month.of(SCORING_DAY).period
    fresh = read_period(spark, run_root, NEW_MEMBERS_STAGE, period, RUN_SCORE_SCHEMA)
    return _run_counts(scores, fresh, period)


def high_segment_features(spark: SparkSession, source_dir: str) -> DataFrame:
    scores, run_root, _ = scored_month(spark, source_dir, SCORING_DAY)
    from dormant.operators.features import FEATURE_SCHEMA

    features = read_period(spark, run_root, "features", Month.of(SCORING_DAY).period, FEATURE_SCHEMA)
    return _high_segment_features(scores, features)


def upsert_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ledger after the scoring month was run twice on a ledger seeded at the training date."""
    model, models = trained_version(spark, source_dir)
    _, run_root, _ = scored_month(spark, source_dir, SCORING_DAY)
    _monthly_scoring_run(spark, _shared_sources(spark, source_dir), SCORING_DAY, model.version, models, run_root)
    return read_ledger(spark, run_root)


def backfill_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    model, models = trained_version(spark, source_dir, dt.date(2026, 6, 15))
    run_root = _root(spark, source_dir, "backfill", model.version)
    days = [dt.date(2026, m, 15) for m in (6, 7, 8, 9)]
    return _backfill_scores(spark, _shared_sources(spark, source_dir), days, model.version, models, run_root)


def segment_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    july = dt.date(2026, 7, 15)
    prev, _, _ = scored_month(spark, source_dir, TRAINING_DAY, train_as_of=july, seed=None)
    curr, _, _ = scored_month(spark, source_dir, SCORING_DAY, train_as_of=july, seed=None)

    def state(df: DataFrame, name: str) -> DataFrame:
        return df.select("member_id", F.coalesce("segment", F.lit("unscored")).alias(name))

    joined = state(prev, "previous_state").join(state(curr, "current_state"), "member_id", "full")
    return joined.select(
        F.coalesce("previous_state", F.lit("absent")).alias("previous_state"),
        F.coalesce("current_state", F.lit("absent")).alias("current_state"),
    ).groupBy("previous_state", "current_state").agg(F.count(F.lit(1)).alias("members"))


def compare_model_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    a, _, _ = scored_month(spark, source_dir, SCORING_DAY, train_as_of=dt.date(2026, 7, 15), seed=None)
    b, _, _ = scored_month(spark, source_dir, SCORING_DAY, train_as_of=TRAINING_DAY, seed=None)
    sa = a.select("member_id", F.coalesce("segment", F.lit("unscored")).alias("segment_a"), F.col("score").alias("sa"))
    sb = b.select("member_id", F.coalesce("segment", F.lit("unscored")).alias("segment_b"), F.col("score").alias("sb"))
    return sa.join(sb, "member_id", "inner").groupBy("segment_a", "segment_b").agg(
        F.count(F.lit(1)).alias("members"), F.avg(F.col("sb") - F.col("sa")).alias("mean_score_change")
    )


def bounds_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of the scoring month falls outside the bounds of the version trained a month earlier."""
    from dormant.operators.monitoring import bounds_coverage as coverage

    model, _ = trained_version(spark, source_dir)
    return coverage(cached_features(spark, source_dir, SCORING_DAY), model)


def score_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each score variable has moved since the version was trained, for the three months after it."""
    from dormant.operators.monitoring import score_drift as drift

    _, trained, model = _training(spark, source_dir, MONITORED_DAY)
    return drift(trained, _features_of(spark, source_dir, MONITORED_RUNS), [v.name for v in model.spec.variables])


def priority_stability(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many High members keep their priority from each monthly run to the next on one version."""
    from dormant.operators.monitoring import priority_stability as stability

    runs = []
    for day in MONITORED_RUNS:
        scores, run_root, _ = scored_month(spark, source_dir, day, train_as_of=MONITORED_DAY, seed=None)
        period = Month.of(day).period
        runs.append((period, scores, read_period(spark, run_root, PRIORITIES_STAGE, period, PRIORITY_SCHEMA)))
    first, second = (
        stability(earlier, scores, priorities).select(F.lit(period).alias("period"), "*")
        for (_, _, earlier), (period, scores, priorities) in zip(runs, runs[1:])
    )
    return first.unionByName(second)


# -- profiles -------------------------------------------------------------------
def scores_with_features(spark: SparkSession, source_dir: str) -> DataFrame:
    scores, features, _ = _training(spark, source_dir)
    return _scores_with_features(scores, features)


def score_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    scores, _, model = _training(spark, source_dir)
    return _score_histogram(scores, model.segment_cuts)


def segment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return _segment_profile(scores_with_features(spark, source_dir))


def representative_value(spark: SparkSession, source_dir: str) -> DataFrame:
    swf = scores_with_features(spark, source_dir)
    return _representative_value(_segment_profile(swf), swf)


def segment_profile_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    return _segment_profile_wide(representative_value(spark, source_dir))


def characterize_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training profile report; histogram and wide profile written alongside."""
    scores, features, model = _training(spark, source_dir)
    root = _root(spark, source_dir, "characterize", unique_name("run"))
    return characterize(scores, features, model.segment_cuts, root, Month.of(TRAINING_DAY).period)


def approx_segment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return _approx_segment_profile(scores_with_features(spark, source_dir))


# -- storage --------------------------------------------------------------------
def extract_raw_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    ex = _extracts(spark, source_dir)
    return _extract_raw_snapshot(ex, _root(spark, source_dir, "extract_run"))


def write_raw_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extracts stored for the training date, then twice for the scoring date; counts read back."""
    root = _root(spark, source_dir, "raw_store", unique_name("run"))
    for day in (TRAINING_DAY, SCORING_DAY, SCORING_DAY):
        _extract_raw_snapshot(_extracts(spark, source_dir, day), root).collect()
    from dormant.plans.extract import EXTRACT_NAMES, RAW_STAGE, RUN_KEY

    return stage_counts(spark, f"{root}/{RAW_STAGE}", EXTRACT_NAMES, "extract", RUN_KEY)


def write_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Features, run scores and new members of the scoring date, written twice; counts read back."""
    model, models = trained_version(spark, source_dir)
    run = unique_name("run")
    root = _root(spark, source_dir, "stage_store", run)
    ledger_root = _root(spark, source_dir, "stage_ledger", run)
    sources = _shared_sources(spark, source_dir)
    seed = cached_features(spark, source_dir, TRAINING_DAY)
    _score_month(seed, model, _root(spark, source_dir, "stage_seed", run), Month.of(TRAINING_DAY).period, ledger_root)
    for _ in range(2):
        ex = Extracts(PeriodContext(sources, SCORING_DAY))
        features = build_and_store_features(ex, root)
        _score_month(features, model, root, ex.ctx.period, ledger_root)
    return stage_counts(spark, root, ["features", RUN_SCORES_STAGE, NEW_MEMBERS_STAGE]).withColumn("stage", F.when(F.col("stage") == RUN_SCORES_STAGE, F.lit("scores")).otherwise(F.col("stage")))


def _feature_stage(spark: SparkSession, source_dir: str, days: list[dt.date]) -> str:
    for day in days:
        cached_features(spark, source_dir, day)
    return _root(spark, source_dir, "feature_cache")


def read_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    root = _feature_stage(spark, source_dir, [TRAINING_DAY, SCORING_DAY])
    from dormant.operators.features import FEATURE_SCHEMA

    cols = ["period", "member_id", *[v.name for v in DEFAULT_SPEC.variables]]
    return read_period(spark, root, "features", Month.of(SCORING_DAY).period, FEATURE_SCHEMA, cols)


def latest_period(spark: SparkSession, source_dir: str) -> DataFrame:
    root = _feature_stage(spark, source_dir, [dt.date(2026, 7, 15), TRAINING_DAY, SCORING_DAY])
    from dormant.operators.features import FEATURE_SCHEMA

    p = _latest_period(spark, root, "features", FEATURE_SCHEMA)
    return spark.createDataFrame([(p,)], "latest_period string")


def export_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Priority list, new members and the version's profiles as CSV; no shared copy."""
    scores, run_root, model = scored_month(spark, source_dir, SCORING_DAY)
    _, models = trained_version(spark, source_dir)
    period = Month.of(SCORING_DAY).period
    train_period = Month.of(TRAINING_DAY).period
    tpath = training_outputs(spark, models, model.version)
    from dormant.operators.profiling import PROFILE_COLUMNS

    rep_schema = T.StructType(
        [T.StructField("period", T.StringType())]
        + [T.StructField(c, T.LongType() if c == "n" else (T.StringType() if c in ("variable", "segment", "mode_text", "value_text") else T.DoubleType())) for c in (*PROFILE_COLUMNS, "value_num", "value_text")]
    )
    rep = read_period(spark, tpath, "segment_profile", train_period, rep_schema).drop("period")
    reports = {
        "priorities": ranked_priorities(spark, run_root, period).drop("period"),
        "new_members": read_period(spark, run_root, NEW_MEMBERS_STAGE, period, RUN_SCORE_SCHEMA),
        "segment_profile": rep,
        "segment_profile_wide": _segment_profile_wide(rep),
    }
    out_root = _root(spark, source_dir, "exports", unique_name("run"))
    return _export_reports(reports, out_root, period)


# -- streams --------------------------------------------------------------------
def partition_count_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return _partition_count_stream(spark, source_dir, _root(spark, source_dir, "streams", unique_name("counts")))


def population_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return _population_stream(spark, source_dir, _root(spark, source_dir, "streams", unique_name("population")))


__all__ = [name for name in dir() if not name.startswith("_")]
