"""High-segment outreach lists: priority index, priority and a gap-free position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dormant.operators.scoring import HIGH, PRIORITY_VARIABLES, ScoreModel, outreach_order, priority_index, priority_of

PRIORITY_COLUMNS = (
    "member_id",
    "product_count",
    "paid_ratio",
    "contribution_balance",
    "capitalized_value",
    "priority_index",
    "priority",
)


def high_segment_features(scores: DataFrame, features: DataFrame) -> DataFrame:
    """High members of a run with the four raw priority variables (null without a feature row)."""
    high = scores.where(F.col("segment") == HIGH).select("period", "member_id")
    feats = features.select("period", "member_id", *PRIORITY_VARIABLES)
    # A row per member: a broadcast would gather the features on the driver.
    return high.join(feats.hint("merge"), ["period", "member_id"], "left").select("member_id", *PRIORITY_VARIABLES)


def with_priority_index(high: DataFrame, model: ScoreModel) -> DataFrame:
    """Adds the priority index on the model's bounds; product count is read as 0 when null."""
    filled = high.withColumn("product_count", F.coalesce("product_count", F.lit(0)).cast("long"))
    return filled.withColumn("priority_index", priority_index(model))


def with_priority(indexed: DataFrame, cuts: tuple[float, float]) -> DataFrame:
    return indexed.withColumn("priority", priority_of(F.col("priority_index"), cuts))


def ranked(df: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Rows sorted for outreach, with a 1-based ``position`` that has no gaps.

    A distributed sort: rows are range-partitioned and sorted, each row gets
    its partition id and index within the partition, the sorted rows are
    checkpointed (so the numbering cannot change if a task is recomputed), and
    each partition's offset is the count of rows in the partitions before it.
    No window runs over all rows in one task.
    """
    order = order or outreach_order()
    sorted_rows = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    from dormant.session import checkpoint_dir

    checkpoint_dir(sorted_rows.sparkSession)
    sorted_rows = sorted_rows.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition of the sorted data.
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(w), F.lit(0)))
    positioned = sorted_rows.withColumn("_part", part).join(F.broadcast(offsets.select("_part", "_offset")), "_part")
    return positioned.withColumn("position", (F.col("_offset") + local + 1).cast("int")).drop(
        "_part", "_offset", "_mid"
    )


def prioritize(scores: DataFrame, features: DataFrame, model: ScoreModel) -> DataFrame:
    """Rank every High member of a run by priority on the version's frozen terciles."""
    if model.priority_cuts is None:
        raise ValueError(f"model version {model.version} has no priority cuts")
    high = with_priority_index(high_segment_features(scores, features), model)
    return with_priority(high, model.priority_cuts).orderBy(*outreach_order()).select(*PRIORITY_COLUMNS)
