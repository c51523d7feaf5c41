"""Stored periods, kept results and quarantined rows on small tables."""

from __future__ import annotations

from dormant.operators.profiling import _mode
from dormant.operators.quality import quarantine_invalid_ids
from dormant.session import source_key
from dormant.sources.stage import stage_counts, write_period
from dormant.sources.tables import SCHEMAS, Sources


def test_a_period_stored_without_rows_counts_zero(spark, tmp_path):
    root = str(tmp_path)
    rows = spark.createDataFrame([("202607", "1"), ("202607", "2")], "period string, member_id string")
    write_period(rows, root, "scores", "202607")
    write_period(rows.limit(0), root, "scores", "202608")
    counts = stage_counts(spark, root, ["scores", "never_written"])
    assert sorted(map(tuple, counts.collect())) == [("scores", "202607", 2), ("scores", "202608", 0)]
    assert stage_counts(spark, root, ["never_written"]).collect() == []


def test_kept_results_end_with_their_sources(spark, tmp_path):
    table = str(tmp_path / "tenure.parquet")
    spark.range(3).write.parquet(table)
    before = source_key(spark, str(tmp_path))
    assert source_key(spark, f"{tmp_path}/") == before
    spark.range(5).write.mode("append").parquet(table)
    assert source_key(spark, str(tmp_path)) != before


def test_invalid_ids_are_counted_and_set_aside(spark, tmp_path):
    tables = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    schema = SCHEMAS["tickets"]
    ids = ["1", "02.0", "N/A", "N/A", "", None]
    tables["tickets"] = spark.createDataFrame([tuple(i if c == "member_id" else None for c in schema.fieldNames()) for i in ids], schema)
    rows = {r.table_name: tuple(r)[1:] for r in quarantine_invalid_ids(Sources(tables), str(tmp_path)).collect()}
    assert rows.pop("tickets") == (6, 4, 2)
    assert len(rows) == 11 and set(rows.values()) == {(0, 0, 0)}
    assert spark.read.parquet(str(tmp_path / "tickets")).count() == 4


def test_the_smallest_of_equally_frequent_values_is_the_mode(spark):
    values = [("x", "Low", v) for v in (3.0, 3.0, 2.0, 2.0, 1.0, None, None, None)]
    assert [r["mode"] for r in _mode(spark.createDataFrame(values, "variable string, segment string, value double"), "value").collect()] == [2.0]
