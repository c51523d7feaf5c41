"""The inactive population of a period and restriction of sources to it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dormant.functions.dates import Month, month_index, month_window, period_of_index
from dormant.functions.ids import normalize_member_id, with_normalized_id
from dormant.sources.tables import Sources, month_snapshot

# The population: current rows of the core system whose primary status is "Inactive".
CORE_SYSTEM = "CORE"
PRIMARY_STATUS_TYPE = 1
INACTIVE_STATUS = "Inactive"


class EmptyPopulationError(RuntimeError):
    """The period has no inactive member: nothing can be scored."""


def population_month(as_of: dt.date) -> Month:
    """The membership load read for ``as_of``: its month, or the previous one on the 1st."""
    month = Month.of(as_of)
    return month - 1 if as_of.day == 1 else month


def _qualifying(membership: DataFrame) -> DataFrame:
    return membership.where(
        (F.col("is_current") == 1)
        & (F.col("source_system") == CORE_SYSTEM)
        & (F.col("status_type") == PRIMARY_STATUS_TYPE)
        & (F.col("status_name") == INACTIVE_STATUS)
    ).transform(with_normalized_id).where(F.col("member_id").isNotNull())


def inactive_population(sources: Sources, as_of: dt.date) -> DataFrame:
    """Distinct (member, status code, status name) of the inactive members, stamped with period P.

    Status text is matched exactly: the legacy ``'Inactive '`` with a trailing
    space is a different status.
    """
    period = Month.of(as_of).period
    snapshot = month_snapshot(sources.membership, population_month(as_of))
    return (
        _qualifying(snapshot)
        .select("member_id", "status_code", "status_name")
        .distinct()
        .select(F.lit(period).alias("period"), "member_id", "status_code", "status_name")
    )


def population_keys(population: DataFrame) -> DataFrame:
    """Distinct (period, member): the left side of every feature join."""
    return population.select("period", "member_id").distinct()


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail when ``df`` has no row (one cheap ``isEmpty`` action)."""
    if df.isEmpty():
        raise EmptyPopulationError(f"{what} is empty")
    return df


def restrict_to_population(
    df: DataFrame, members: DataFrame, id_column: str = "member_id", normalized: bool = False
) -> DataFrame:
    """Rows of ``df`` whose normalised id is a population member; rows keep their raw columns.

    A semi join on shuffled keys: the member list grows with the membership, so
    it is never gathered on the driver for a broadcast. Null ids never match.
    Pass ``normalized=True`` when ``id_column`` already holds normalised ids.
    """
    keys = members.select(F.col("member_id").alias("_member")).hint("shuffle_hash")
    key = df[id_column] if normalized else normalize_member_id(df[id_column])
    return df.join(keys, key == keys["_member"], "left_semi")


def inactive_months(sources: Sources, first: Month, last: Month) -> DataFrame:
    """Each member's months ``m`` (indexes) in the inactive population, from ``first`` to ``last``."""
    snap = sources.membership.where(month_window("loaded_at", first, last))
    return _qualifying(snap).select("member_id", month_index("loaded_at").alias("m")).distinct()


def inactivity_spells(sources: Sources, first: Month, last: Month) -> DataFrame:
    """Each member's unbroken runs of inactive months from ``first`` to ``last``.

    Within a run the month minus its place in the member's list stays the same.
    A run that starts in the first month may have begun earlier; one that
    reaches the last month goes on.
    """
    place = F.row_number().over(Window.partitionBy("member_id").orderBy("m"))
    runs = (
        inactive_months(sources, first, last)
        .withColumn("run", F.col("m") - place)
        .groupBy("member_id", "run")
        .agg(F.min("m").alias("start"), F.max("m").alias("end"))
    )
    return runs.select(
        "member_id",
        period_of_index("start").alias("start_period"),
        period_of_index("end").alias("end_period"),
        (F.col("end") - F.col("start") + 1).alias("months"),
        (F.col("start") == first.index).alias("began_earlier"),
        (F.col("end") == last.index).alias("ongoing"),
    )


def population_trend(sources: Sources, first: Month, last: Month) -> DataFrame:
    """Population per month from ``first`` to ``last``, with members entering and leaving it.

    A month's population is the inactive population of the 15th. Each
    (member, month) presence also marks the member as "present last month" in
    the next month, so entries and exits come from one aggregate, with no join
    between consecutive months.
    """
    present = inactive_months(sources, first, last)
    marks = present.select(
        "member_id",
        F.explode(
            F.array(
                F.struct(F.col("m").alias("m"), F.lit(1).alias("now"), F.lit(0).alias("before")),
                F.struct((F.col("m") + 1).alias("m"), F.lit(0).alias("now"), F.lit(1).alias("before")),
            )
        ).alias("x"),
    ).select("member_id", "x.m", "x.now", "x.before")
    marks = marks.where(F.col("m").between(first.index, last.index))
    flags = marks.groupBy("member_id", "m").agg(
        F.max("now").alias("now"),
        F.max(F.when(F.col("m") > first.index, F.col("before")).otherwise(0)).alias("before"),
    )
    per_month = flags.groupBy("m").agg(
        F.sum("now").cast("long").alias("population"),
        F.sum(((F.col("now") == 1) & (F.col("before") == 0)).cast("int")).cast("long").alias("entered"),
        F.sum(((F.col("now") == 0) & (F.col("before") == 1)).cast("int")).cast("long").alias("exited"),
    )
    months = (
        sources.membership.sparkSession.range(first.index, last.index + 1)
        .select(F.col("id").cast("int").alias("m"))
    )
    return (
        months.join(per_month, "m", "left")
        .select(
            period_of_index("m").alias("period"),
            F.coalesce("population", F.lit(0)).cast("long").alias("population"),
            F.coalesce("entered", F.lit(0)).cast("long").alias("entered"),
            F.coalesce("exited", F.lit(0)).cast("long").alias("exited"),
        )
    )
