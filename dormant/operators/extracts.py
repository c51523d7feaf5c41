"""Per-source extracts of one period, restricted to its population.

Each extract reads only the load months it needs (a range filter on
``loaded_at`` that reaches the Parquet scan), normalises member ids, and is
restricted to the population with a semi join. Aggregating extracts group
first and restrict afterwards: the partial aggregate runs map-side, so a
member with a very large number of rows is combined inside each task before
anything is shuffled, and the semi join then only sees one row per group.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dormant.functions.dates import Month, month_index, ntz
from dormant.functions.ids import with_normalized_id
from dormant.operators.context import PeriodContext
from dormant.operators.holdings import held_groups_of_loads
from dormant.operators.population import restrict_to_population
from dormant.sources.tables import month_snapshot

# Ticket categories counted as requests, complaints or external requirements;
# every other category is "other". Spellings are the source system's, including
# one mis-encoded "Petición".
TICKET_CATEGORY_GROUPS: dict[str, tuple[str, ...]] = {
    "requests": ("Request", "Petition", "Petiti¢n", "Right of Petition", "Regulator Request"),
    "complaints": (
        "Claim",
        "Complaint",
        "Claim Simple Risk",
        "Claim Priority Risk",
        "Claim Vital Risk",
        "Life Risk Case",
    ),
    "external": ("Control Bodies", "Government And Court Requirements"),
}
# The category that means "no ticket type applies"; such tickets are dropped.
TICKET_NOT_APPLICABLE = "None / Not Applicable"
TICKET_OTHER_GROUP = "other"
COUNTED_TICKET_GROUPS = ("requests", "complaints")

HOLDINGS_HISTORY_MONTHS = 12
BILLING_MONTHS = 6
WITHDRAWAL_MONTHS = 13
PLANS_LAG_MONTHS = 2
TICKET_YEARS = 1


def _with_member(df: DataFrame, id_column: str = "member_id") -> DataFrame:
    """Replace the raw id by the normalised one and drop rows whose id does not normalise."""
    return with_normalized_id(df, id_column).where(F.col(id_column).isNotNull())


def ticket_group(column: str | Column, groups: Mapping[str, tuple[str, ...]] = TICKET_CATEGORY_GROUPS) -> Column:
    """Category group of a raw ticket category, matched exactly; unlisted categories are "other"."""
    c = F.col(column) if isinstance(column, str) else column
    expr = None
    for group, names in groups.items():
        cond = c.isin(list(names))
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr.otherwise(F.lit(TICKET_OTHER_GROUP)) if expr is not None else F.lit(TICKET_OTHER_GROUP)


def ticket_category(
    tickets: DataFrame,
    groups: Mapping[str, tuple[str, ...]] = TICKET_CATEGORY_GROUPS,
    not_applicable: str = TICKET_NOT_APPLICABLE,
) -> DataFrame:
    """Distinct raw categories with their group; "not applicable" and null are dropped."""
    return (
        tickets.select("category")
        .where(F.col("category").isNotNull() & (F.col("category") != not_applicable))
        .distinct()
        .select("category", ticket_group("category", groups).alias("category_group"))
    )


def _year_before(day: dt.date, years: int) -> dt.date:
    try:
        return day.replace(year=day.year - years)
    except ValueError:
        return day.replace(year=day.year - years, day=28)


def product_rows(ctx: PeriodContext, first: Month, last: Month) -> DataFrame:
    """Held, grouped holdings rows loaded in ``first``..``last``, with the load month."""
    rows = month_snapshot(ctx.sources.holdings, first, last).where(
        (F.col("is_held") == 1) & F.col("product_group").isNotNull()
    )
    return _with_member(rows).select(
        "period", "member_id", "product_group", month_index("loaded_at").alias("load_index")
    )


class Extracts:
    """The raw extracts of one period, each computed at most once."""

    def __init__(self, ctx: PeriodContext) -> None:
        self.ctx = ctx

    # -- holdings -----------------------------------------------------------
    def _held_loads(self) -> tuple[Month, Month]:
        """First and last of the twelve holdings loads that end at the resolved month."""
        last = self.ctx.resolved("holdings")
        return last - (HOLDINGS_HISTORY_MONTHS - 1), last

    @cached_property
    def held_counts(self) -> DataFrame:
        """Product groups per (row period, member): in all twelve loads, and in the latest one.

        One scan serves the counts of the month and the history, and those of
        other periods too where the sources keep summaries.
        """
        first, last = self._held_loads()
        loads = _with_member(held_groups_of_loads(self.ctx.sources, first, last).where(F.col("mask") != 0))
        latest = F.when(F.col("load_index") == last.index, F.col("mask")).otherwise(0)
        # Joined by member, the rows already lie where both sums need them.
        parts = restrict_to_population(loads, self.ctx.keys, normalized=True).groupBy("period", "member_id", "part").agg(
            F.bit_or("mask").alias("all"), F.bit_or(latest).alias("latest")
        )
        counted = parts.groupBy("period", "member_id").agg(
            F.sum(F.bit_count("all")).alias("product_count"), F.sum(F.bit_count("latest")).alias("latest_count")
        )
        return counted.persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def product_counts(self) -> DataFrame:
        """Distinct product groups held per (row period, member) in the resolved holdings month."""
        return self.held_counts.where(F.col("latest_count") > 0).select(
            "period", "member_id", F.col("latest_count").alias("product_count")
        )

    @cached_property
    def product_history(self) -> DataFrame:
        """Twelve months of product counts ending at the resolved holdings month."""
        return self.held_counts.select("period", "member_id", "product_count")

    @cached_property
    def product_counts_per_load(self) -> DataFrame:
        """The twelve loads' product counts, stacked: one part per load month, duplicates kept.

        Grouping by the load month as well is the same as computing each
        load's extract separately and stacking them by name.
        """
        keys = ["load_index", "period", "member_id"]
        # Distinct first, so the map-side partial aggregate collapses repeated rows.
        rows = product_rows(self.ctx, *self._held_loads())
        groups = restrict_to_population(rows.distinct(), self.ctx.keys, normalized=True)
        counted = groups.groupBy(*keys).agg(F.count("product_group").alias("product_count"))
        return counted.select("period", "member_id", "product_count")

    # -- profile ------------------------------------------------------------
    @cached_property
    def profile(self) -> DataFrame:
        """Profile rows of the resolved profile month, one per input row, counters summed."""
        month = self.ctx.resolved("profiles")
        rows = restrict_to_population(
            _with_member(month_snapshot(self.ctx.sources.profiles, month)), self.ctx.keys, normalized=True
        )
        total = (
            F.col("events_education") + F.col("events_recreation") + F.col("events_foundation")
        ).cast("double")
        return rows.select(
            "period",
            "member_id",
            "is_bank",
            "is_health",
            "is_insurance",
            "is_other",
            "benefit_value",
            "branch_visits",
            total.alias("total_events"),
            "alert_payment_habit",
            "alert_credit_status",
            "alert_payment_capacity",
            "clv_range",
        )

    # -- demographics -------------------------------------------------------
    @cached_property
    def withdrawal_intents(self) -> DataFrame:
        """Withdrawal requests per member over the thirteen months before the scoring month."""
        lo = int((self.ctx.month - WITHDRAWAL_MONTHS).period)
        hi = int((self.ctx.month - 1).period)
        rows = _with_member(self.ctx.sources.withdrawals.where(F.col("period").between(lo, hi)))
        counted = rows.groupBy("member_id").agg(F.count(F.lit(1)).alias("withdrawal_intents"))
        return restrict_to_population(counted, self.ctx.keys, normalized=True)

    @cached_property
    def demographics(self) -> DataFrame:
        """Demographics of the resolved month inner-joined to tenure, with withdrawal requests.

        Both sides are de-duplicated before the join: the result is a set, so
        exact repeats can go first, and a member's repeated rows never
        multiply.
        """
        month = self.ctx.resolved("demographics")
        demo = restrict_to_population(
            _with_member(month_snapshot(self.ctx.sources.demographics, month)), self.ctx.keys, normalized=True
        )
        demo = demo.select(
            "period",
            "member_id",
            "income",
            "instalments_paid",
            "contribution_balance",
        ).distinct()
        tenure = _with_member(month_snapshot(self.ctx.sources.tenure, month)).select(
            "period", "member_id", "tenure_years"
        ).distinct()
        # A row per member: a broadcast would gather these tables on the driver.
        joined = demo.join(tenure.hint("merge"), ["period", "member_id"], "inner")
        return (
            joined.join(self.withdrawal_intents.hint("merge"), "member_id", "left")
            .select(
                "period",
                "member_id",
                "income",
                "instalments_paid",
                "contribution_balance",
                "tenure_years",
                F.col("withdrawal_intents").cast("long").alias("withdrawal_intents"),
            )
            .distinct()
        )

    # -- billing ------------------------------------------------------------
    @cached_property
    def billing(self) -> DataFrame:
        """Invoices and payments summed per (row period, member) over six loads, then matched.

        Each side is summed before the full outer join; money is summed as
        decimal and only then turned into double.
        """
        last = self.ctx.resolved("billing")
        first = last - (BILLING_MONTHS - 1)

        def summed(name: str, amounts: tuple[str, str]) -> DataFrame:
            rows = month_snapshot(self.ctx.sources[name], first, last).where(F.col("concept").isNotNull())
            agg = _with_member(rows).groupBy("period", "member_id").agg(
                *[F.sum(a).cast("double").alias(a) for a in amounts]
            )
            return restrict_to_population(agg, self.ctx.keys, normalized=True)

        inv = summed("invoices", ("overdue", "billed"))
        pay = summed("payments", ("overdue_paid", "paid"))
        return inv.join(pay, ["period", "member_id"], "full").select(
            "period", "member_id", "overdue", "billed", "overdue_paid", "paid"
        )

    # -- plans, tickets, inactivity, reactivations --------------------------
    @cached_property
    def plans(self) -> DataFrame:
        """Per member with plans: total capitalised value and month boundaries to the latest maturity."""
        month = self.ctx.month - PLANS_LAG_MONTHS
        rows = _with_member(month_snapshot(self.ctx.sources.plans, month))
        agg = rows.groupBy("member_id").agg(
            F.sum("capitalized_value").cast("double").alias("capitalized_value"),
            F.max("matures_at").alias("_latest"),
        )
        agg = restrict_to_population(agg, self.ctx.keys, normalized=True)
        return agg.select(
            "member_id",
            "capitalized_value",
            (month_index("_latest") - F.lit(self.ctx.month.index)).cast("int").alias("months_to_maturity"),
        )

    @cached_property
    def tickets(self) -> DataFrame:
        """Requests and complaints per member from midnight a year before ``as_of`` to midnight of ``as_of``."""
        start = _year_before(self.ctx.as_of, TICKET_YEARS)
        rows = self.ctx.sources.tickets.where(
            F.col("created_at").between(ntz(start), ntz(self.ctx.as_of))
            & ticket_group("category").isin(list(COUNTED_TICKET_GROUPS))
            & (F.col("category") != TICKET_NOT_APPLICABLE)
        )
        counted = _with_member(rows).groupBy("member_id").agg(F.count(F.lit(1)).alias("ticket_count"))
        return restrict_to_population(counted, self.ctx.keys, normalized=True)

    @cached_property
    def inactivity(self) -> DataFrame:
        """Whole months since the status change on each member's most recently created record.

        The latest record is found with a max over a sort key (null creation
        date first, then the smallest record number), an aggregate that
        combines map-side instead of sorting every member's rows.
        """
        rows = _with_member(self.ctx.sources.status_history)
        pick = rows.groupBy("member_id").agg(
            F.max(
                F.struct(
                    F.col("created_at").isNull().alias("k0"),
                    F.col("created_at").alias("k1"),
                    (F.lit(0) - F.col("row_id")).alias("k2"),
                    F.col("status_changed_at").alias("changed"),
                )
            ).alias("latest")
        )
        pick = restrict_to_population(pick, self.ctx.keys, normalized=True)
        elapsed = F.months_between(ntz(self.ctx.as_of), F.col("latest.changed"), False)
        return pick.select("member_id", elapsed.cast("int").alias("months_inactive"))

    @cached_property
    def reactivations(self) -> DataFrame:
        """Distinct (month, member) reactivations strictly before the scoring month."""
        rows = self.ctx.sources.reactivations.where(
            F.col("reactivated_on").isNotNull()
            & (F.col("reactivated_on") < F.lit(self.ctx.month.first_day))
        )
        distinct = _with_member(rows).select(
            F.date_format("reactivated_on", "yyyyMM").alias("period"), "member_id"
        ).distinct()
        return restrict_to_population(distinct, self.ctx.keys, normalized=True)

    # -- derived from the profile -------------------------------------------
    @cached_property
    def profile_survivors(self) -> DataFrame:
        from dormant.operators.snapshots import first_row_per_member

        return first_row_per_member(self.profile)

    @cached_property
    def demographics_survivors(self) -> DataFrame:
        from dormant.operators.snapshots import first_row_per_member

        return first_row_per_member(self.demographics)

    @cached_property
    def clv(self) -> DataFrame:
        """CLV label of each member with a profile row, from its survivor."""
        from dormant.functions.text import second_dot_field

        return self.profile_survivors.select("member_id", second_dot_field("clv_range").alias("clv_label"))

    def named(self) -> dict[str, DataFrame]:
        """The eleven extracts stored for a period, by name."""
        return {
            "population": self.ctx.population,
            "product_counts": self.product_counts,
            "product_history": self.product_history,
            "profile": self.profile,
            "demographics": self.demographics,
            "reactivations": self.reactivations,
            "billing": self.billing,
            "plans": self.plans,
            "tickets": self.tickets,
            "inactivity": self.inactivity,
            "clv": self.clv,
        }
