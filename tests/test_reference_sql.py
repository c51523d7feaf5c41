"""Every query that has reference SQL returns the same rows as that SQL on DuckDB."""

from __future__ import annotations

import pytest

from dormant import jobs
from dormant.oracle import reference_sql
from tests.compare import assert_same_rows, duckdb_rows

JOBS = {
    "normalize_member_id": jobs.normalize_member_id,
    "inactive_population": jobs.inactive_population,
    "population_keys": jobs.population_keys,
    "withdrawal_intents": jobs.withdrawal_intents,
    "prior_reactivations": jobs.prior_reactivations,
    "reactivation_count": jobs.reactivation_count,
    "ticket_category": jobs.ticket_category,
    "ticket_counts": jobs.ticket_counts,
    "plan_summary": jobs.plan_summary,
    "near_maturity": jobs.near_maturity,
    "partition_counts": jobs.partition_counts,
    "month_snapshot": jobs.month_snapshot_job,
    "parse_yes_no": jobs.parse_yes_no,
    "months_inactive": jobs.months_inactive,
}


def test_every_sql_file_has_a_job():
    assert set(reference_sql()) <= set(JOBS) | set(EXTRA_JOBS)


EXTRA_JOBS = {
    "product_counts": jobs.product_counts,
    "trailing_months": jobs.trailing_months,
    "load_completeness_report": jobs.load_completeness_report,
    "resolve_partition": jobs.resolve_partition,
    "billing_payments": jobs.billing_payments,
    "population_trend": jobs.population_trend,
    "clv_label": jobs.clv_label,
    "external_alerts": jobs.external_alerts,
    "company_count": jobs.company_count,
    "trailing_billing": jobs.trailing_billing,
    "profile_snapshot": jobs.profile_snapshot,
    "demographics_extract": jobs.demographics_extract,
    "paid_ratio": jobs.paid_ratio,
    "benefit_to_income": jobs.benefit_to_income,
    "months_since_upgrade": jobs.months_since_upgrade,
    "months_since_reactivation": jobs.months_since_reactivation,
    "first_row_per_member": jobs.first_row_per_member,
    "restrict_to_population": jobs.restrict_to_population,
    "union_extracts": jobs.union_extracts,
    "reference_period": jobs.reference_period,
    "build_feature_table": jobs.build_feature_table,
    "fit_score": jobs.fit_score,
    "fit_segment_cuts": jobs.fit_segment_cuts,
    "assign_segment": jobs.assign_segment,
    "score_histogram": jobs.score_histogram,
    "priority_index": jobs.priority_index,
    "fit_priority_cuts": jobs.fit_priority_cuts,
    "assign_priority": jobs.assign_priority,
    "segment_profile": jobs.segment_profile,
    "apply_score": jobs.apply_score,
    "score_month": jobs.score_month,
    "new_members": jobs.new_members,
    "run_counts": jobs.run_counts,
    "high_segment_features": jobs.high_segment_features,
    "prioritize_high_segment": jobs.prioritize_high_segment,
    "scores_with_features": jobs.scores_with_features,
    "train_priority_cuts": jobs.train_priority_cuts,
    "priority_order": jobs.priority_order,
    "representative_value": jobs.representative_value,
    "characterize_segments": jobs.characterize_segments,
    "segment_profile_wide": jobs.segment_profile_wide,
    "model_registry": jobs.model_registry,
    "extract_raw_snapshot": jobs.extract_raw_snapshot,
    "write_raw_snapshot": jobs.write_raw_snapshot,
    "write_stage": jobs.write_stage,
    "read_stage": jobs.read_stage,
    "monthly_scoring_run": jobs.monthly_scoring_run,
    "upsert_ledger": jobs.upsert_ledger,
    "export_reports": jobs.export_reports,
    "winsorize": jobs.winsorize,
    "clip_to_model": jobs.clip_to_model,
    "scale_linear": jobs.scale_linear,
    "scale_log": jobs.scale_log,
    "scale_zero_inflated": jobs.scale_zero_inflated,
    "scale_ordinal": jobs.scale_ordinal,
    "dimension_mean": jobs.dimension_mean,
    "contacts_during_inactivity": jobs.contacts_during_inactivity,
    "membership_history": jobs.membership_history,
}


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    source = str(data_dir / scale)
    job = {**JOBS, **EXTRA_JOBS}[name]
    df = job(spark, source)
    cols, expected = duckdb_rows(source, reference_sql()[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert_same_rows(df.collect(), expected)
