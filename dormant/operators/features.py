"""One feature row per inactive member of a period.

Every feature is a per-member frame left-joined onto the population keys. All
right sides hold at most one row per member (aggregates or survivors), so the
joins never multiply rows, and since they all join on ``member_id`` the
population side keeps its hash partitioning from one join to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dormant.functions.dates import Month, month_index_of_period
from dormant.functions.maths import round_half_even
from dormant.functions.text import is_alert, parse_yes_no
from dormant.operators.extracts import BILLING_MONTHS, Extracts
from dormant.operators.snapshots import first_row_per_member

COMPANY_FLAGS = ("is_bank", "is_health", "is_insurance", "is_other")
ALERT_COLUMNS = ("alert_payment_habit", "alert_credit_status", "alert_payment_capacity")
NEAR_MATURITY_MONTHS = 90
NO_UPGRADE_MONTHS = 12

FEATURE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("period", "string"),
    ("member_id", "string"),
    ("months_inactive", "int"),
    ("avg_billed", "double"),
    ("avg_paid", "double"),
    ("avg_overdue", "double"),
    ("overdue_share", "double"),
    ("withdrawal_intents", "bigint"),
    ("product_count", "bigint"),
    ("company_count", "int"),
    ("benefit_to_income", "double"),
    ("total_events", "double"),
    ("capitalized_value", "double"),
    ("near_maturity", "int"),
    ("months_since_reactivation", "double"),
    ("months_since_upgrade", "int"),
    ("branch_visits", "double"),
    ("ticket_count", "bigint"),
    ("paid_ratio", "double"),
    ("reactivation_count", "bigint"),
    ("clv_label", "string"),
    ("contribution_balance", "double"),
    ("alert_payment_habit", "int"),
    ("alert_credit_status", "int"),
    ("alert_payment_capacity", "int"),
)

_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType()}
FEATURE_SCHEMA = T.StructType([T.StructField(n, _TYPES[t]) for n, t in FEATURE_COLUMNS])


# -- expressions --------------------------------------------------------------
def company_count_expr() -> Column:
    """Number of the four company flags read as yes (0-4)."""
    return sum((parse_yes_no(c).cast("int") for c in COMPANY_FLAGS), F.lit(0)).cast("int")


def paid_ratio_expr(instalments: str = "instalments_paid", tenure: str = "tenure_years") -> Column:
    """Instalments paid over expected monthly instalments, 3 places, capped at 1; 0 for zero tenure."""
    ratio = round_half_even(F.col(instalments) / (F.col(tenure) * 12.0), 3)
    capped = F.when(ratio > 1.0, F.lit(1.0)).otherwise(ratio)
    return (
        F.when(F.col(tenure).isNull(), F.lit(None).cast("double"))
        .when(F.col(tenure) == 0, F.lit(0.0))
        .otherwise(capped)
    )


def near_maturity_expr(months: str = "months_to_maturity") -> Column:
    """1 when 0 to 90 months remain to maturity, inclusive; 0 otherwise; null stays null."""
    return F.col(months).between(0, NEAR_MATURITY_MONTHS).cast("int")


def benefit_to_income_expr(benefit: str = "benefit_value", income: str = "income") -> Column:
    """Benefit over income to 3 places; null for zero or missing income and for a negative ratio."""
    ratio = round_half_even(F.try_divide(F.col(benefit), F.col(income)), 3)
    return F.when(ratio >= 0, ratio)


# -- per-member features ------------------------------------------------------
def company_count(ex: Extracts) -> DataFrame:
    """Companies each population member is a customer of; 0 without a profile row."""
    counts = ex.profile_survivors.select("member_id", company_count_expr().alias("company_count"))
    return ex.ctx.keys.join(counts, "member_id", "left").select(
        "member_id", F.coalesce("company_count", F.lit(0)).cast("int").alias("company_count")
    )


def paid_ratio(ex: Extracts) -> DataFrame:
    """Paid ratio of each member with a demographics row, from its survivor."""
    return ex.demographics_survivors.select("member_id", paid_ratio_expr().alias("paid_ratio"))


def near_maturity(ex: Extracts) -> DataFrame:
    """Near-maturity flag for each member with plans."""
    return ex.plans.select("member_id", "months_to_maturity", near_maturity_expr().alias("near_maturity"))


def external_alerts(ex: Extracts) -> DataFrame:
    """The three external alert flags of each member with a profile row."""
    return ex.profile_survivors.select("member_id", *[is_alert(c).alias(c) for c in ALERT_COLUMNS])


def benefit_to_income(ex: Extracts) -> DataFrame:
    """Benefit-to-income ratio of each member with a profile row."""
    demo = ex.demographics_survivors.select("member_id", "income")
    return (
        ex.profile_survivors.select("member_id", "benefit_value")
        .join(demo, "member_id", "left")
        .select("member_id", benefit_to_income_expr().alias("benefit_to_income"))
    )


def _reactivation_summary(ex: Extracts) -> DataFrame:
    return ex.reactivations.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("reactivation_count"),
        F.max(month_index_of_period("period")).alias("last_reactivation"),
    )


def reactivation_count(ex: Extracts) -> DataFrame:
    """Distinct earlier reactivation months per population member; 0 when none."""
    return ex.ctx.keys.join(_reactivation_summary(ex), "member_id", "left").select(
        "member_id", F.coalesce("reactivation_count", F.lit(0)).cast("long").alias("reactivation_count")
    )


def _since_reactivation(period: Month) -> Column:
    return F.coalesce(
        (F.lit(period.index) - F.col("last_reactivation")).cast("double"),
        F.col("tenure_years") * 12.0,
    )


def months_since_reactivation(ex: Extracts) -> DataFrame:
    """Months since the last prior reactivation; else tenure in months; else null."""
    demo = ex.demographics_survivors.select("member_id", "tenure_years")
    return (
        ex.ctx.keys.join(_reactivation_summary(ex), "member_id", "left")
        .join(demo, "member_id", "left")
        .select("member_id", _since_reactivation(ex.ctx.month).alias("months_since_reactivation"))
    )


def reference_period(extract: DataFrame, target: Month) -> Month:
    """Latest row period strictly before ``target`` anywhere in ``extract``; else ``target - 1``.

    Taken over the whole extract, not per member: a one-value aggregate.
    """
    row = extract.where(F.col("period") < F.lit(target.period)).agg(F.max("period").alias("p")).first()
    if row is None or row["p"] is None:
        return target - 1
    return Month.parse(row["p"])


def months_since_upgrade(ex: Extracts, reference: Month | None = None) -> DataFrame:
    """Months from the reference month back to the latest rise in product count; 12 when none.

    A rise compares a row with the member's previous row present, so gaps
    are skipped and the first row is never a rise.
    """
    ref = reference or reference_period(ex.product_history, ex.ctx.month)
    w = Window.partitionBy("member_id").orderBy("period")
    hist = ex.product_history.withColumn("_prev", F.lag("product_count").over(w))
    rises = hist.groupBy("member_id").agg(
        F.max(F.when(F.col("product_count") > F.col("_prev"), month_index_of_period("period"))).alias(
            "_last_rise"
        )
    )
    return ex.ctx.keys.join(rises.hint("merge"), "member_id", "left").select(
        "member_id",
        F.coalesce(F.lit(ref.index) - F.col("_last_rise"), F.lit(NO_UPGRADE_MONTHS))
        .cast("int")
        .alias("months_since_upgrade"),
    )


def trailing_billing(ex: Extracts, reference: Month | None = None) -> DataFrame:
    """Six-month average billed, paid and overdue per population member, and the overdue share.

    Billed and paid are sums over the fixed window length; overdue is the
    mean of the months that have it. Sums run in decimal, so the result does
    not depend on the order rows are added in.
    """
    ref = reference or reference_period(ex.billing, ex.ctx.month)
    first = ref - (BILLING_MONTHS - 1)
    rows = ex.billing.where(F.col("period").between(first.period, ref.period))

    def dec(c: str) -> Column:
        return F.col(c).cast("decimal(38,2)")

    sums = rows.groupBy("member_id").agg(
        F.sum(dec("billed")).alias("_billed"),
        F.sum(dec("paid")).alias("_paid"),
        F.sum(dec("overdue")).alias("_overdue"),
        F.count("overdue").alias("_n_overdue"),
    )
    billed = F.coalesce(F.col("_billed").cast("double"), F.lit(0.0)) / float(BILLING_MONTHS)
    paid = F.coalesce(F.col("_paid").cast("double"), F.lit(0.0)) / float(BILLING_MONTHS)
    overdue = F.coalesce(F.try_divide(F.col("_overdue").cast("double"), F.col("_n_overdue")), F.lit(0.0))
    out = sums.select(
        "member_id",
        billed.alias("avg_billed"),
        paid.alias("_paid_raw"),
        overdue.alias("avg_overdue"),
    )
    out = out.withColumn(
        "avg_paid",
        F.when(F.col("_paid_raw") < 0, F.lit(0.0))
        .when(F.col("_paid_raw") > F.col("avg_billed"), F.col("avg_billed"))
        .otherwise(F.col("_paid_raw")),
    )
    denom = F.col("avg_overdue") + F.col("avg_billed")
    out = out.withColumn("overdue_share", F.when(denom > 0, F.col("avg_overdue") / denom).otherwise(0.0))
    cols = ["avg_billed", "avg_paid", "avg_overdue", "overdue_share"]
    return ex.ctx.keys.join(out.select("member_id", *cols).hint("merge"), "member_id", "left").select(
        "member_id", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in cols]
    )


def _product_count_survivors(ex: Extracts) -> DataFrame:
    return first_row_per_member(ex.product_counts).select("member_id", "product_count")


def _profile_values(ex: Extracts) -> DataFrame:
    return ex.profile_survivors.select(
        "member_id",
        F.lit(True).alias("_has_profile"),
        "total_events",
        F.coalesce("branch_visits", F.lit(0.0)).alias("branch_visits"),
        company_count_expr().alias("company_count"),
        "benefit_value",
        *[is_alert(c).alias(c) for c in ALERT_COLUMNS],
    )


def _demographic_values(ex: Extracts) -> DataFrame:
    return ex.demographics_survivors.select(
        "member_id",
        "income",
        "tenure_years",
        "contribution_balance",
        F.coalesce("withdrawal_intents", F.lit(0)).cast("long").alias("withdrawal_intents"),
        paid_ratio_expr().alias("paid_ratio"),
    )


def _plan_values(ex: Extracts) -> DataFrame:
    return ex.plans.select("member_id", "capitalized_value", near_maturity_expr().alias("near_maturity"))


def member_attributes(ex: Extracts) -> DataFrame:
    """Nine single-value attributes per population member, from survivors, with their fills."""
    plans = _plan_values(ex)
    joined = (
        ex.ctx.keys.select("member_id")
        .join(_product_count_survivors(ex), "member_id", "left")
        .join(_demographic_values(ex), "member_id", "left")
        .join(ex.inactivity, "member_id", "left")
        .join(plans, "member_id", "left")
        .join(_profile_values(ex), "member_id", "left")
        .join(ex.tickets, "member_id", "left")
    )
    return joined.select(
        "member_id",
        F.coalesce("product_count", F.lit(0)).cast("long").alias("product_count"),
        "contribution_balance",
        F.col("withdrawal_intents").cast("long").alias("withdrawal_intents"),
        F.col("months_inactive").cast("int").alias("months_inactive"),
        "capitalized_value",
        F.col("near_maturity").cast("int").alias("near_maturity"),
        "total_events",
        F.col("ticket_count").cast("long").alias("ticket_count"),
        "branch_visits",
    )


def build_feature_table(ex: Extracts) -> DataFrame:
    """The 25-column feature table of the period: 21 score variables, billing averages, keys."""
    month = ex.ctx.month
    billing = trailing_billing(ex)
    upgrade = months_since_upgrade(ex)
    plans = _plan_values(ex)
    joined = ex.ctx.keys
    for part in (
        ex.inactivity,
        billing,
        _demographic_values(ex),
        _product_count_survivors(ex),
        _profile_values(ex),
        plans,
        _reactivation_summary(ex),
        upgrade,
        ex.tickets,
        ex.clv,
    ):
        # A row per member: a broadcast would gather each of these tables on the driver.
        joined = joined.join(part.hint("merge"), "member_id", "left")
    values = {
        "period": F.col("period"),
        "member_id": F.col("member_id"),
        "months_inactive": F.col("months_inactive"),
        "avg_billed": F.col("avg_billed"),
        "avg_paid": F.col("avg_paid"),
        "avg_overdue": F.col("avg_overdue"),
        "overdue_share": F.col("overdue_share"),
        "withdrawal_intents": F.col("withdrawal_intents"),
        "product_count": F.coalesce("product_count", F.lit(0)),
        "company_count": F.coalesce("company_count", F.lit(0)),
        "benefit_to_income": benefit_to_income_expr(),
        "total_events": F.col("total_events"),
        "capitalized_value": F.col("capitalized_value"),
        "near_maturity": F.col("near_maturity"),
        "months_since_reactivation": _since_reactivation(month),
        "months_since_upgrade": F.col("months_since_upgrade"),
        "branch_visits": F.col("branch_visits"),
        "ticket_count": F.col("ticket_count"),
        "paid_ratio": F.col("paid_ratio"),
        "reactivation_count": F.coalesce("reactivation_count", F.lit(0)),
        "clv_label": F.col("clv_label"),
        "contribution_balance": F.col("contribution_balance"),
        "alert_payment_habit": F.col("alert_payment_habit"),
        "alert_credit_status": F.col("alert_credit_status"),
        "alert_payment_capacity": F.col("alert_payment_capacity"),
    }
    return joined.select(*[values[n].cast(t).alias(n) for n, t in FEATURE_COLUMNS])
