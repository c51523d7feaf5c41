"""Load completeness and month resolution, survivors, and stacking of extracts.

A monthly load can be late or partial. Before a job reads "the" month of a
source it resolves the newest complete load: a month is complete when it is
non-empty and holds at least ``threshold`` of the previous month's members.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dormant.functions.dates import Month, load_month, month_index, month_window, period_of_index
from dormant.operators.holdings import held_groups_of_loads
from dormant.sources.tables import SCORED_SOURCES, Sources

# Source groups resolved together: the billing month must be complete for both tables.
SOURCE_GROUPS: dict[str, tuple[str, ...]] = {
    "holdings": ("holdings",),
    "profiles": ("profiles",),
    "demographics": ("demographics",),
    "billing": ("invoices", "payments"),
}


class UnresolvedMonthError(RuntimeError):
    """No complete load month was found within the allowed steps back."""


def union_by_name(frames: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Stack extracts by column name, keeping duplicates."""
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to stack")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), frames)


def _member_rows(sources: Sources, first: Month | None, last: Month | None, names: Iterable[str] = SCORED_SOURCES) -> DataFrame:
    """(source, load month index, raw member id) of every counted row of the named sources."""
    parts = []
    for name in names:
        if name == "holdings" and sources.summary_root:
            loads = held_groups_of_loads(sources, first, last)
            parts.append(loads.select(F.lit(name).alias("source"), F.col("load_index").alias("month_index"), "member_id"))
            continue
        df = sources[name]
        if first is not None and last is not None:
            df = df.where(month_window("loaded_at", first, last))
        if name == "holdings":
            df = df.where(F.col("is_held") == 1)
        parts.append(
            df.where(F.col("member_id").isNotNull()).select(
                F.lit(name).alias("source"),
                month_index("loaded_at").alias("month_index"),
                F.col("member_id"),
            )
        )
    return union_by_name(parts)


def partition_counts(
    sources: Sources, first: Month | None = None, last: Month | None = None, names: Iterable[str] = SCORED_SOURCES
) -> DataFrame:
    """Distinct raw member ids per source and load month (holdings: held rows only).

    Counts are over the whole load, not normalised and not restricted to a
    population. Months without rows have no row. The distinct count is planned
    as a two-phase aggregate on (source, month, member), so a large month is
    spread over many tasks.
    """
    counted = (
        _member_rows(sources, first, last, names)
        .groupBy("source", "month_index")
        .agg(F.count_distinct("member_id").alias("n_members"))
    )
    return counted.select(
        "source",
        period_of_index("month_index").alias("load_month"),
        "month_index",
        "n_members",
    )


def approx_partition_counts(sources: Sources, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of ``partition_counts``, for monitoring very large loads.

    ``rsd`` 0.005 uses 2^16 registers per group: small months are counted
    almost exactly (linear counting) and large ones with a 0.5% standard error.
    """
    return (
        _member_rows(sources, None, None)
        .groupBy("source", "month_index")
        .agg(F.approx_count_distinct("member_id", rsd).cast("double").alias("n_members_approx"))
        .select("source", period_of_index("month_index").alias("load_month"), "n_members_approx")
    )


def _completeness(counts: DataFrame, threshold: float) -> Column:
    prev = F.col("prev_members")
    return (F.col("n_members") > 0) & (
        F.col("n_members") >= prev * F.lit(Decimal(str(threshold)))
    )


def load_completeness_report(sources: Sources, threshold: float = 0.9) -> DataFrame:
    """Every scored source x every month from the first to the last load, with the completeness flag."""
    # One row per source and month: read once, so the tables aren't scanned again for the months between.
    counted = partition_counts(sources)
    counts = counted.sparkSession.createDataFrame(counted.collect(), counted.schema)
    bounds = counts.agg(F.min("month_index").alias("lo"), F.max("month_index").alias("hi"))
    # The grid depends on the data's month range: one row of bounds, crossed
    # with the fixed list of sources, exploded to months (a few dozen rows).
    grid = (
        bounds.select(F.explode(F.array(*[F.lit(s) for s in SCORED_SOURCES])).alias("source"), "lo", "hi")
        .select("source", F.explode(F.sequence("lo", "hi")).alias("month_index"))
    )
    w = Window.partitionBy("source").orderBy("month_index")
    report = (
        grid.join(counts.select("source", "month_index", "n_members"), ["source", "month_index"], "left")
        .withColumn("n_members", F.coalesce("n_members", F.lit(0)).cast("long"))
        .withColumn("prev_members", F.coalesce(F.lag("n_members").over(w), F.lit(0)).cast("long"))
    )
    return report.select(
        "source",
        period_of_index("month_index").alias("load_month"),
        "n_members",
        "prev_members",
        _completeness(report, threshold).alias("complete"),
    )


def resolve_partition_frame(
    sources: Sources,
    ideal: Month,
    threshold: float = 0.9,
    max_steps_back: int = 2,
    groups: Mapping[str, Sequence[str]] = SOURCE_GROUPS,
) -> DataFrame:
    """Per source group, the newest complete month among ``ideal``, ``ideal-1``, ..., ``ideal-max_steps_back``.

    A group's month passes when every source of the group passes. Groups with
    no passing candidate get a null ``resolved_period``. Only the tables of
    ``groups`` are read, or the counts of all sources where these keep summaries.
    """
    oldest = ideal - max_steps_back
    names = sorted({s for members in groups.values() for s in members})
    if sources.summary_root:
        counts = sources.summary("partition_counts", lambda: partition_counts(sources)).where(
            F.col("source").isin(names) & F.col("month_index").between(oldest.index - 1, ideal.index)
        )
    else:
        counts = partition_counts(sources, oldest - 1, ideal, names)
    spark = counts.sparkSession
    # Months without rows count 0. Adding them as rows takes no join, and so no broadcast of these few rows.
    zeros = spark.range(1).select(F.explode(F.array(*[F.lit(s) for s in names])).alias("source")).select(
        "source", F.explode(F.sequence(F.lit(oldest.index - 1), F.lit(ideal.index))).alias("month_index"), F.lit(0).alias("n_members")
    )
    filled = (
        zeros.unionByName(counts.select("source", "month_index", "n_members"))
        .groupBy("source", "month_index")
        .agg(F.sum("n_members").alias("n_members"))
    )
    w = Window.partitionBy("source").orderBy("month_index")
    flagged = filled.withColumn("prev_members", F.coalesce(F.lag("n_members").over(w), F.lit(0)).cast("long"))
    flagged = flagged.withColumn("passes", _completeness(flagged, threshold)).where(
        F.col("month_index") >= oldest.index
    )
    groups_of = F.array_compact(
        F.array(*[F.when(F.col("source").isin(list(members)), F.lit(g)) for g, members in groups.items()])
    )
    return (
        flagged.select(F.explode(groups_of).alias("source_group"), "month_index", "passes")
        .groupBy("source_group", "month_index")
        .agg(F.bool_and("passes").alias("passes"))
        .groupBy("source_group")
        .agg(F.max(F.when(F.col("passes"), F.col("month_index"))).alias("resolved_index"))
        .select(
            "source_group",
            F.when(F.col("resolved_index").isNotNull(), period_of_index("resolved_index")).alias("resolved_period"),
        )
    )


def resolve_partition(
    sources: Sources,
    ideal: Month,
    threshold: float = 0.9,
    max_steps_back: int = 2,
    groups: Mapping[str, Sequence[str]] = SOURCE_GROUPS,
) -> dict[str, Month]:
    """Resolved month per source group; fails when a group has no complete month in reach."""
    rows = resolve_partition_frame(sources, ideal, threshold, max_steps_back, groups).collect()
    resolved: dict[str, Month] = {}
    missing = []
    for row in rows:
        if row["resolved_period"] is None:
            missing.append(row["source_group"])
        else:
            resolved[row["source_group"]] = Month.parse(row["resolved_period"])
    if missing:
        raise UnresolvedMonthError(
            f"no complete load within {max_steps_back} months before {ideal.period} for {sorted(missing)}"
        )
    return resolved


def first_row_per_member(
    df: DataFrame, key: str = "member_id", tie_columns: Sequence[str] | None = None
) -> DataFrame:
    """Keep one whole row per key: the survivor.

    The survivor has the latest ``loaded_at`` (if the table has it), then the
    latest ``period`` (if it has one); remaining ties go to the row first in
    ascending order of its other columns in table order, nulls first. Values
    are never mixed from different rows, and exact repeats collapse.

    ``row_number() == 1`` is planned as a window group limit, which keeps only
    the top row per key in each task before the shuffle, so a key with very
    many rows does not pile up in one task.
    """
    order: list[Column] = []
    if "loaded_at" in df.columns:
        order.append(F.col("loaded_at").desc_nulls_last())
    if "period" in df.columns:
        order.append(F.col("period").desc_nulls_last())
    rest = tie_columns if tie_columns is not None else [
        c for c in df.columns if c not in (key, "loaded_at", "period")
    ]
    order.extend(F.col(c).asc_nulls_first() for c in rest)
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
