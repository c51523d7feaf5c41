"""Results that must not depend on what ran before, on how files are laid out or on how an id is written."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dormant import jobs
from dormant.functions.ids import normalize_member_id, with_normalized_id
from dormant.plans.inference import backfill_scores, monthly_scoring_run
from dormant.sources.tables import load_sources
from dormant.streaming.counts import population_stream


@pytest.mark.parametrize(
    "text,expected",
    [
        ("1e-30", None), ("7.0000000000000000001", None), ("75e-1", None), ("7.5e1", "75"), ("700e-2", "7"), ("0e-5", "0"),
        ("0.000", "0"), ("-12.0", "-12"), ("007", "7"), ("1.5", None), ("1e99999999999", None), (".", None), (None, None),
    ],
)
def test_only_whole_numbers_are_ids(spark, text, expected):
    rows = spark.createDataFrame([(text,)], "member_id string")
    assert rows.select(normalize_member_id("member_id")).first()[0] == expected
    assert with_normalized_id(rows).first()[0] == expected


def test_unseeded_runs_leave_the_seeded_ledger(spark, sf0001):
    jobs.compare_model_versions(spark, sf0001).collect()
    counts = jobs.run_counts(spark, sf0001).first()
    assert counts.seen > 0 and counts.scored == counts.seen + counts.new_members


def test_backfill_extended_backwards_keeps_members_once(spark, sf0001, tmp_path):
    model, models = jobs.trained_version(spark, sf0001)
    sources = load_sources(spark, sf0001)
    late, early = dt.date(2026, 8, 15), dt.date(2026, 7, 15)
    backfill_scores(spark, sources, [late], model.version, models, str(tmp_path))
    ledger = backfill_scores(spark, sources, [early, late], model.version, models, str(tmp_path)).collect()
    members = [row.member_id for row in ledger]
    assert len(members) == len(set(members)) and "202607" in {row.period for row in ledger}


def test_reports_are_shared_and_ranked(spark, sf0001, tmp_path):
    model, models = jobs.trained_version(spark, sf0001)
    own, shared = tmp_path / "own", tmp_path / "shared"
    monthly_scoring_run(spark, load_sources(spark, sf0001), "2026-08-15", model.version, models, str(own), str(shared))
    for report in ("priorities", "new_members", "run_counts"):
        rows = [spark.read.csv(f"{root}/reports/{report}", header=True).collect() for root in (own, shared)]
        assert sorted(map(str, rows[0])) == sorted(map(str, rows[1]))
    parts = sorted((own / "reports/priorities/period=202608").glob("part-*.csv"))
    ranks = [line.rsplit(",", 1)[1] for part in parts for line in part.read_text().splitlines()[1:]]
    assert ranks == sorted(ranks)


@pytest.mark.parametrize("folder", [True, False])
def test_streams_read_files_and_folders_and_resume(spark, sf0001, tmp_path, folder):
    rows = spark.read.parquet(f"{sf0001}/membership.parquet")
    data = tmp_path / "data"
    half = F.pmod(F.xxhash64("member_id"), F.lit(2))

    def add(part: int) -> None:
        some = rows.where(half == part)
        if folder:
            some.write.mode("append").parquet(str(data / "membership.parquet"))
        else:
            data.mkdir(exist_ok=True)
            pq.write_table(some.toArrow(), data / f"membership-{part}.parquet")

    def counted() -> int:
        return population_stream(spark, str(data), str(tmp_path / "state")).agg(F.sum("population")).first()[0]

    add(0)
    first = counted()
    add(1)
    assert 0 < first < counted()
    whole = population_stream(spark, sf0001, str(tmp_path / "whole")).agg(F.sum("population")).first()[0]
    assert abs(counted() - whole) <= 24  # an id written in two ways may fall into both halves, but is counted once
