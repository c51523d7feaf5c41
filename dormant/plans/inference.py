"""Inference: score one month on a frozen model version, keep the ledger, rank High, export.

Each output is written to its stage and read back before the next step uses
it, so a lost executor only recomputes from the last stored table, and a rerun
of the same month replaces exactly that month's outputs. The ledger is
upserted last, after every other output of the run is stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dormant.functions.dates import Month, as_date
from dormant.operators.context import PeriodContext
from dormant.operators.extracts import Extracts
from dormant.operators.ledger import (
    RUN_SCORE_COLUMNS,
    RUN_SCORE_SCHEMA,
    new_members,
    read_ledger,
    run_counts,
    upsert_ledger,
)
from dormant.operators.scoring import ScoreModel, assign_segment, outreach_order, score_features
from dormant.plans.extract import build_and_store_features, extract_raw_snapshot
from dormant.plans.outreach import PRIORITY_COLUMNS, prioritize
from dormant.session import path_exists
from dormant.sources.model_store import load_model
from dormant.sources.stage import read_period, write_period
from dormant.sources.tables import Sources

RUN_SCORES_STAGE = "run_scores"
NEW_MEMBERS_STAGE = "new_members"
PRIORITIES_STAGE = "priorities"
RUN_COUNTS_STAGE = "run_counts"
PROGRESS_STAGE = "backfill_progress"


def apply_model(features: DataFrame, model: ScoreModel) -> DataFrame:
    """Scores, segment from the version's cuts, and the version name: one projection."""
    if model.segment_cuts is None:
        raise ValueError(f"model version {model.version} has no segment cuts")
    scored = assign_segment(score_features(features, model), model.segment_cuts)
    return scored.withColumn("version", F.lit(model.version)).select(*RUN_SCORE_COLUMNS)


def _store(df: DataFrame, root: str, stage: str, period: str) -> DataFrame:
    write_period(df, root, stage, period)
    fields = list(df.schema.fields)
    if "period" not in df.columns:
        fields.append(T.StructField("period", T.StringType()))
    return read_period(df.sparkSession, root, stage, period, T.StructType(fields)).select(*df.columns)


def store_run(
    features: DataFrame, model: ScoreModel, root: str, period: str, ledger_root: str
) -> tuple[DataFrame, DataFrame]:
    """Score a period's features and write scores, new members, priorities and counts.

    Returns the stored scores and new members; the ledger is read, not written.
    """
    spark = features.sparkSession
    scores = _store(apply_model(features, model), root, RUN_SCORES_STAGE, period)
    ledger = read_ledger(spark, ledger_root)
    fresh = _store(new_members(scores, ledger, period), root, NEW_MEMBERS_STAGE, period)
    _store(prioritize(scores, features, model), root, PRIORITIES_STAGE, period)
    _store(run_counts(scores, fresh, period), root, RUN_COUNTS_STAGE, period)
    return scores, fresh


def score_month(
    features: DataFrame, model: ScoreModel, root: str, period: str, ledger_root: str | None = None
) -> DataFrame:
    """Score a period's features and write every output of the run, the ledger last.

    The ledger lives under ``ledger_root`` (by default the run's own root).
    """
    scores, fresh = store_run(features, model, root, period, ledger_root or root)
    upsert_ledger(fresh, ledger_root or root, period)
    return scores


def ranked_priorities(spark: SparkSession, root: str, period: str) -> DataFrame:
    """A run's stored priority list in the order in which members are contacted."""
    return read_period(spark, root, PRIORITIES_STAGE, period, PRIORITY_SCHEMA).orderBy(*outreach_order())


def export_reports(
    reports: Mapping[str, DataFrame],
    out_root: str,
    period: str,
    share_root: str | None = None,
) -> DataFrame:
    """Write each report as CSV with a header under ``<out_root>/reports/<name>/period=P``.

    With ``share_root`` set, the same rows are also written there; without
    one nothing is written there. Returns ``(report, data_rows)`` counted on
    the written files.
    """
    counts = []
    for name, df in reports.items():
        targets = [out_root] + ([share_root] if share_root else [])
        for target in targets:
            path = f"{target.rstrip('/')}/reports/{name}/period={period}"
            df.write.mode("overwrite").option("header", True).csv(path)
        spark = df.sparkSession
        path = f"{out_root.rstrip('/')}/reports/{name}/period={period}"
        written = spark.read.option("header", True).schema(df.schema).csv(path)
        counts.append(written.agg(F.count(F.lit(1)).cast("long").alias("data_rows")).select(
            F.lit(name).alias("report"), "data_rows"
        ))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def monthly_scoring_run(
    spark: SparkSession,
    sources: Sources,
    as_of: dt.date | str,
    version: str,
    models_root: str,
    run_root: str,
    share_root: str | None = None,
) -> DataFrame:
    """Sources to one month's scores on a frozen version, with every stage, report and the ledger written.

    With ``share_root`` the reports are also written there. The ledger comes
    last, so an interrupted run is repeated with the same new members.
    """
    model = load_model(spark, models_root, version)
    ctx = PeriodContext(sources, as_of)
    ex = Extracts(ctx)
    extract_raw_snapshot(ex, run_root).collect()
    features = build_and_store_features(ex, run_root)
    scores, fresh = store_run(features, model, run_root, ctx.period, run_root)
    priorities = ranked_priorities(spark, run_root, ctx.period)
    counts = read_period(spark, run_root, RUN_COUNTS_STAGE, ctx.period, RUN_COUNT_SCHEMA)
    reports = {"priorities": priorities, "new_members": fresh, "run_counts": counts}
    export_reports(reports, run_root, ctx.period, share_root)
    upsert_ledger(fresh, run_root, ctx.period)
    ctx.release()
    return scores


RUN_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("period", T.StringType()),
        T.StructField("scored", T.LongType()),
        T.StructField("seen", T.LongType()),
        T.StructField("new_members", T.LongType()),
    ]
)


def _priority_schema() -> T.StructType:
    types = {
        "member_id": T.StringType(),
        "product_count": T.LongType(),
        "paid_ratio": T.DoubleType(),
        "contribution_balance": T.DoubleType(),
        "capitalized_value": T.DoubleType(),
        "priority_index": T.DoubleType(),
        "priority": T.IntegerType(),
    }
    return T.StructType([T.StructField("period", T.StringType())] + [T.StructField(c, types[c]) for c in PRIORITY_COLUMNS])


PRIORITY_SCHEMA = _priority_schema()


def backfill_scores(
    spark: SparkSession,
    sources: Sources,
    as_ofs: Sequence[dt.date | str],
    version: str,
    models_root: str,
    run_root: str,
) -> DataFrame:
    """Score months in ascending order into one ledger, resuming after the last completed month.

    A month is marked complete only after its ledger upsert, and a restarted
    backfill skips the marked months at its start. Every month after one that
    has to run is run again: a member who is new in the earlier month isn't
    new in the later one any more.
    """
    days = sorted(as_date(d) for d in as_ofs)
    resumed = True
    for day in days:
        period = Month.of(day).period
        marker = f"{run_root.rstrip('/')}/{PROGRESS_STAGE}/period={period}"
        resumed = resumed and path_exists(spark, f"{marker}/_SUCCESS")
        if resumed:
            continue
        monthly_scoring_run(spark, sources, day, version, models_root, run_root)
        spark.createDataFrame([(period,)], "done string").write.mode("overwrite").parquet(marker)
    return read_ledger(spark, run_root)
