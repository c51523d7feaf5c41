"""Training that stops half-way, and month resolution that reads no unrelated table."""

from __future__ import annotations

import datetime as dt

import pytest

from dormant.operators.context import PeriodContext
from dormant.plans import training
from dormant.sources.model_store import VersionExistsError, load_model
from dormant.sources.tables import SCHEMAS, Sources, load_sources


def test_resolving_a_group_reads_only_its_tables(spark):
    schema = SCHEMAS["profiles"]
    rows = [{"member_id": str(member), "period": "x", "loaded_at": dt.datetime(2026, month, 2)} for month in (6, 7, 8) for member in range(month)]
    profiles = spark.createDataFrame([tuple(row.get(column) for column in schema.fieldNames()) for row in rows], schema)
    context = PeriodContext(Sources({"profiles": profiles}), "2026-09-15")  # reading another table would fail
    assert context.resolved("profiles").period == "202608"


def test_a_training_that_stops_can_be_repeated(spark, sf0001, tmp_path, monkeypatch):
    def stop(*_):
        raise InterruptedError

    sources, root = load_sources(spark, sf0001), str(tmp_path)
    with monkeypatch.context() as patched:
        patched.setattr(training, "save_model", stop)  # everything else is written by then
        with pytest.raises(InterruptedError):
            training.train_model_version(spark, sources, "2026-08-15", "v1", root)
    scores = training.train_model_version(spark, sources, "2026-08-15", "v1", root)
    assert load_model(spark, root, "v1").priority_cuts and scores.count() == training.training_scores(spark, root, "v1", "202608").count() > 0
    with pytest.raises(VersionExistsError):
        training.train_model_version(spark, sources, "2026-08-15", "v1", root)
