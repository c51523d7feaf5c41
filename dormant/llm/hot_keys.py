"""Joins of many rows with one row per key, where a few keys hold much of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than one in this many rows is hot, so there are fewer hot keys than this.
SHARE = 1000


def join_keys(rows: DataFrame, per_key: DataFrame, keys: list[str], total: int) -> DataFrame:
    """``rows`` joined with ``per_key``, which has one row per key.

    ``n`` of ``per_key`` says how many of the ``total`` rows have the key
    (``total`` may be higher than that). Hot keys are broadcast, so their
    rows stay where they are; only the others are shuffled. ``n`` is left out.
    """
    hot = per_key.where(F.col("n") > total / SHARE).drop("n")
    others = per_key.where(F.col("n") <= total / SHARE).drop("n")
    spread = rows.join(F.broadcast(hot.select(*keys)), keys, "left_anti")
    return rows.join(F.broadcast(hot), keys).unionByName(spread.join(others, keys))
