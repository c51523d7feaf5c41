"""The ledger of first scores: each member's score row from the first period it was scored in.

A run of period P is new for members with no ledger row before P; rows of P
or later never count as "seen". Upserting replaces the ledger's P folder with
the run's new members, so rerunning a period gives the same ledger and a rerun
with no new members clears that period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dormant.operators.scoring import DIMENSIONS
from dormant.sources.stage import read_stage_table, write_period

LEDGER_STAGE = "ledger"

RUN_SCORE_SCHEMA = T.StructType(
    [
        T.StructField("period", T.StringType()),
        T.StructField("member_id", T.StringType()),
        *[T.StructField(d, T.DoubleType()) for d in DIMENSIONS],
        T.StructField("score", T.DoubleType()),
        T.StructField("segment", T.StringType()),
        T.StructField("version", T.StringType()),
    ]
)
RUN_SCORE_COLUMNS = tuple(RUN_SCORE_SCHEMA.fieldNames())


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The stored ledger; a missing ledger is empty."""
    return read_stage_table(spark, root, LEDGER_STAGE, RUN_SCORE_SCHEMA)


def new_members(scores: DataFrame, ledger: DataFrame, period: str) -> DataFrame:
    """Scored rows whose member has no ledger row from an earlier period (an anti join on member)."""
    # The ledger grows with every run, so it is never gathered on the driver for a broadcast.
    seen = ledger.where(F.col("period") < F.lit(period)).select("member_id").hint("merge")
    return scores.join(seen, "member_id", "left_anti").select(*scores.columns)


def upsert_ledger(new_rows: DataFrame, root: str, period: str) -> str:
    """Replace the ledger's ``period`` folder with this run's new members."""
    return write_period(new_rows.select(*RUN_SCORE_COLUMNS), root, LEDGER_STAGE, period)


def run_counts(scores: DataFrame, new_rows: DataFrame, period: str) -> DataFrame:
    """Members scored, already seen and new in one run."""
    marks = scores.select(F.lit(1).alias("_s"), F.lit(0).alias("_n")).unionByName(
        new_rows.select(F.lit(0).alias("_s"), F.lit(1).alias("_n"))
    )
    totals = marks.agg(F.sum("_s").alias("scored"), F.sum("_n").alias("new_members")).select(
        F.coalesce("scored", F.lit(0)).alias("scored"), F.coalesce("new_members", F.lit(0)).alias("new_members")
    )
    return totals.select(
        F.lit(period).alias("period"),
        F.col("scored").cast("long"),
        (F.col("scored") - F.col("new_members")).cast("long").alias("seen"),
        F.col("new_members").cast("long"),
    )
