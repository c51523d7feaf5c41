"""Training: raw sources to a new, write-once model version.

Everything a version produces (raw extracts, features, training scores,
segment profiles, histogram, ranked High list) is written to a folder of its
own. The model is stored last and names that folder, so a version never lacks
its outputs, and a run that stops earlier leaves no version behind and can
simply be run again.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from dormant.operators.context import PeriodContext
from dormant.operators.extracts import Extracts
from dormant.operators.profiling import (
    representative_value,
    score_histogram,
    scores_with_features,
    segment_profile,
    segment_profile_wide,
)
from dormant.operators.scoring import DEFAULT_SPEC, ScoreModel, ScoreSpec, fit_model, fit_priority_cuts
from dormant.plans.extract import build_and_store_features, extract_raw_snapshot
from dormant.plans.outreach import high_segment_features, ranked, with_priority, with_priority_index
from dormant.session import unique_name
from dormant.sources.model_store import VersionExistsError, save_model, training_outputs, version_exists
from dormant.sources.stage import read_period, write_period
from dormant.sources.tables import Sources

SCORES_STAGE = "scores"


def fit_score_model(features: DataFrame, spec: ScoreSpec, version: str, root: str) -> tuple[ScoreModel, DataFrame]:
    """Fit scalers and segment cuts, write the labelled training scores, return model and stored scores."""
    model, labelled = fit_model(features, spec, version)
    period = features.select("period").first()
    p = period["period"] if period else "000000"
    write_period(labelled, root, SCORES_STAGE, p)
    stored = read_period(features.sparkSession, root, SCORES_STAGE, p, labelled.schema).select(*labelled.columns)
    return model, stored


def characterize(scores: DataFrame, features: DataFrame, cuts: tuple[float, float], root: str, period: str) -> DataFrame:
    """Write the score histogram, the long and the wide segment profile; return the long profile."""
    spark = scores.sparkSession
    swf = scores_with_features(scores, features)
    write_period(score_histogram(scores, cuts), root, "score_histogram", period)
    profile = segment_profile(swf)
    rep = representative_value(profile, swf)
    write_period(rep, root, "segment_profile", period)
    stored = read_period(spark, root, "segment_profile", period, rep.schema).select(*rep.columns)
    write_period(segment_profile_wide(stored), root, "segment_profile_wide", period)
    return stored


def train_priority(scores: DataFrame, features: DataFrame, model: ScoreModel, root: str, period: str) -> tuple[tuple[float, float], DataFrame]:
    """Priority index of the training High members, its terciles, and the ranked list (written)."""
    high = with_priority_index(high_segment_features(scores, features), model)
    cuts = fit_priority_cuts(high)
    listed = ranked(with_priority(high, cuts))
    write_period(listed, root, "priorities", period)
    return cuts, listed


def train_model_version(
    spark: SparkSession,
    sources: Sources,
    as_of: dt.date | str,
    version: str,
    models_root: str,
    spec: ScoreSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Train and store a new version; returns the labelled training scores.

    An existing version is refused before anything is written; weights that
    do not sum to 1 fail before any work.
    """
    spec.validate()
    if version_exists(spark, models_root, version):
        raise VersionExistsError(f"model version {version} already exists")
    outputs = f"training/{version}/{unique_name('run')}"
    root = f"{models_root.rstrip('/')}/{outputs}"
    ctx = PeriodContext(sources, as_of)
    ex = Extracts(ctx)
    extract_raw_snapshot(ex, root).collect()
    features = build_and_store_features(ex, root)
    model, scores = fit_score_model(features, spec, version, root)
    # The segment reports and the priority terciles read the same stored
    # tables and do not depend on each other: run them as concurrent jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        reports = pool.submit(characterize, scores, features, model.segment_cuts, root, ctx.period)
        priority = pool.submit(train_priority, scores, features, model, root, ctx.period)
        reports.result()
        cuts, _ = priority.result()
    model = replace(model, priority_cuts=cuts)
    save_model(spark, models_root, model, outputs)
    ctx.release()
    return read_period(spark, root, SCORES_STAGE, ctx.period, scores.schema).select(*scores.columns)


def training_scores(spark: SparkSession, models_root: str, version: str, period: str) -> DataFrame:
    from dormant.operators.ledger import RUN_SCORE_SCHEMA

    schema = RUN_SCORE_SCHEMA
    cols = [c for c in schema.fieldNames() if c != "version"]
    return read_period(spark, training_outputs(spark, models_root, version), SCORES_STAGE, period, schema, cols)


def training_features(spark: SparkSession, models_root: str, version: str, period: str) -> DataFrame:
    from dormant.operators.features import FEATURE_SCHEMA

    return read_period(spark, training_outputs(spark, models_root, version), "features", period, FEATURE_SCHEMA)
