"""What each monthly holdings load says of each member, a few rows instead of one per product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormant.functions.dates import Month, month_index, month_window
from dormant.sources.tables import Sources

#: Product groups that one row's mask can hold.
MASK_BITS = 63


def held_groups(holdings: DataFrame) -> DataFrame:
    """The product groups held per (load month, row period, raw member id), as bits of ``mask``.

    The groups are numbered in alphabetical order; ``part`` tells which
    ``MASK_BITS`` of them a mask stands for. Held rows without a group leave an
    empty mask. The bits are combined in each task before anything is shuffled.
    """
    held = holdings.where((F.col("is_held") == 1) & F.col("member_id").isNotNull())
    # The names of the product groups are few, however many members hold them.
    found = held.where(F.col("product_group").isNotNull()).select("product_group").distinct().collect()
    names = F.array(*[F.lit(name) for name in sorted(row["product_group"] for row in found)]).cast("array<string>")
    number = (F.array_position(names, F.col("product_group")) - 1).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), number % MASK_BITS)
    return held.groupBy(
        month_index("loaded_at").alias("load_index"),
        "period",
        "member_id",
        F.coalesce(F.floor(number / MASK_BITS).cast("int"), F.lit(0)).alias("part"),
    ).agg(F.bit_or(F.coalesce(bit, F.lit(0).cast("long"))).alias("mask"))


def held_groups_of_loads(sources: Sources, first: Month | None, last: Month | None) -> DataFrame:
    """``held_groups`` of the loads ``first``..``last`` (all without them), from the sources' summary if they keep one."""
    bounded = first is not None and last is not None
    if sources.summary_root:
        stored = sources.summary("held_groups", lambda: held_groups(sources.holdings))
        return stored.where(F.col("load_index").between(first.index, last.index)) if bounded else stored
    return held_groups(sources.holdings.where(month_window("loaded_at", first, last)) if bounded else sources.holdings)
