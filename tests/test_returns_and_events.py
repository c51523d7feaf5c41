"""Contacts, returns, product reach and event streams, on small tables worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.ml.regression import IsotonicRegressionModel

from dormant.functions.dates import Month
from dormant.operators.returns import fit_return_probability, return_probability, score_before_return, time_to_return
from dormant.sources.tables import SCHEMAS


def _table(spark, name, rows):
    """Rows given as dictionaries; columns not named are null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(column) for column in schema.fieldNames()) for row in rows], schema)


def _status(member, at, status="Inactive", **other):
    core = {"is_current": 1, "source_system": "CORE", "status_type": 1}
    return {"member_id": member, "loaded_at": at, "status_name": status, **core, **other}


@pytest.fixture(scope="module")
def runs(spark):
    def scored(*rows):
        return spark.createDataFrame(rows, "member_id string, score double, segment string")

    return {
        dt.date(2026, 3, 15): scored(("1", 10.0, "Low"), ("2", 20.0, "High"), ("3", None, None), ("5", 1.0, "Low")),
        dt.date(2026, 4, 15): scored(("1", 11.0, "High"), ("2", None, None), ("4", 5.0, "Low")),
    }


def _returns(spark, *dates):
    return _table(spark, "reactivations", [{"member_id": member, "reactivated_on": day and dt.date(*day)} for member, day in dates])


def test_a_return_shows_the_score_before_it(spark, runs):
    returns = _returns(
        spark, ("1", (2026, 4, 15)), ("1.0", (2026, 4, 16)), (" 01", (2026, 4, 16)), ("2", (2026, 5, 1)), ("3", (2026, 5, 1)),
        ("4", (2026, 4, 1)), ("5", (2026, 3, 15)), ("9", (2026, 6, 1)), ("-", (2026, 6, 1)), ("1", None),
    )
    assert sorted(map(tuple, score_before_return(runs, returns).collect())) == [
        ("1", dt.date(2026, 4, 15), "202603", 10.0, "Low", 31),  # the run of the same day comes too late
        ("1", dt.date(2026, 4, 16), "202604", 11.0, "High", 1),
        ("2", dt.date(2026, 5, 1), "202603", 20.0, "High", 47),  # the later run has no score
        ("3", dt.date(2026, 5, 1), None, None, None, None),
        ("4", dt.date(2026, 4, 1), None, None, None, None),
        ("9", dt.date(2026, 6, 1), None, None, None, None),
    ]


def test_members_watched_for_a_short_time_count_while_they_are_watched(spark, runs):
    returns = _returns(spark, ("1", (2026, 3, 31)), ("1", (2026, 5, 1)), ("1", (2026, 4, 2)), ("2", (2026, 7, 1)), ("4", (2026, 6, 30)))
    rows = sorted(map(tuple, time_to_return(runs, returns, Month.parse("202606")).collect()))
    # Low: 1 and 5 enter in March and 4 in April; 1 returns in month 1, 4 in month 2. High: 2 returns after the end.
    assert rows == [
        ("High", 1, 1, 0, 1.0), ("High", 2, 1, 0, 1.0), ("High", 3, 1, 0, 1.0),
        ("Low", 1, 3, 1, pytest.approx(2 / 3)), ("Low", 2, 2, 1, pytest.approx(1 / 3)), ("Low", 3, 1, 0, pytest.approx(1 / 3)),
        ("unscored", 1, 1, 0, 1.0), ("unscored", 2, 1, 0, 1.0), ("unscored", 3, 1, 0, 1.0),
    ]


def test_probability_never_falls_with_the_score(spark, tmp_path):
    pairs = [(1.0, False), (2.0, True), (2.0, False), (3.0, False), (5.0, True), (None, True)]
    fit_return_probability(spark.createDataFrame(pairs, "score double, reactivated boolean")).save(str(tmp_path / "fit"))
    model = IsotonicRegressionModel.load(str(tmp_path / "fit"))
    scores = spark.createDataFrame([("p", str(n), n) for n in (0.0, 1.0, 1.5, 2.0, 3.0, 4.0, 5.0, 9.0)] + [("p", "x", None)], "period string, member_id string, score double")
    # 2 and 3 are pooled, since the share falls between them: one return among three members.
    expected = {0.0: 0, 1.0: 0, 1.5: 1 / 6, 2.0: 1 / 3, 3.0: 1 / 3, 4.0: 2 / 3, 5.0: 1, 9.0: 1, None: None}
    found = {row.score: row.probability for row in return_probability(scores, model).collect()}
    assert {score: value and round(value, 9) for score, value in found.items()} == {s: v and round(v, 9) for s, v in expected.items()}


def _arrive(spark, folder, name, number, rows):
    folder.mkdir(exist_ok=True)
    pq.write_table(_table(spark, name, rows).toArrow(), folder / f"{name}-{number}.parquet")
