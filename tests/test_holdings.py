"""Product groups held, counted from one summary of the monthly loads."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from dormant.functions.dates import Month
from dormant.operators.extracts import Extracts
from dormant.operators.snapshots import partition_counts
from dormant.sources.tables import SCHEMAS, SCORED_SOURCES, Sources


def _holdings(spark):
    def row(member, group, load, period=None, held=1):
        return (period or f"{load:%Y%m}", member, 1, group, held, load)

    june, july = dt.datetime(2026, 6, 3), dt.datetime(2026, 7, 3)
    rows = [row("1", f"group {n:02d}", june) for n in range(70)]  # more groups than one mask holds
    rows += [row("1.0", "group 00", june), row("1", "group 69", july, "202606"), row("1", "late", july, "202606")]
    rows += [row("2", "group 01", july), row("2", "group 01", july), row("2", None, july), row("2", "group 02", july, held=0)]
    rows += [row("3", "group 01", july), row("4", None, july), row(None, "group 01", july)]
    return spark.createDataFrame(rows, SCHEMAS["holdings"])


def _counts(spark, sources, last):
    keys = spark.createDataFrame([("202609", m) for m in ("1", "2", "4")], "period string, member_id string")
    ex = Extracts(SimpleNamespace(sources=sources, keys=keys, resolved=lambda group: Month.parse(last)))
    return [sorted(map(tuple, df.collect())) for df in (ex.product_history, ex.product_counts)]


EXPECTED = {
    "202606": [[("202606", "1", 70)], [("202606", "1", 70)]],
    "202607": [[("202606", "1", 71), ("202607", "2", 1)], [("202606", "1", 2), ("202607", "2", 1)]],
}


def test_product_counts_without_a_summary(spark):
    sources = Sources({"holdings": _holdings(spark)})
    assert {last: _counts(spark, sources, last) for last in EXPECTED} == EXPECTED


def test_periods_share_one_summary_of_the_holdings(spark, tmp_path):
    root = str(tmp_path / "summaries")
    holdings = _holdings(spark)
    assert _counts(spark, Sources({"holdings": holdings}, root), "202606") == EXPECTED["202606"]
    # Without rows of its own, the second period can only count what the summary holds.
    assert _counts(spark, Sources({"holdings": holdings.limit(0)}, root), "202607") == EXPECTED["202607"]


def test_loads_are_counted_alike_with_and_without_a_summary(spark, tmp_path):
    tables = {name: spark.createDataFrame([], SCHEMAS[name]) for name in SCORED_SOURCES} | {"holdings": _holdings(spark)}
    plain, summed = (
        sorted(map(tuple, partition_counts(Sources(tables, root)).collect())) for root in (None, str(tmp_path / "summaries"))
    )
    assert plain == summed == [("holdings", "202606", 24317, 2), ("holdings", "202607", 24318, 4)]
