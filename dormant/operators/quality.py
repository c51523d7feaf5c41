"""Member-id validation: set aside rows whose id cannot be normalised."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from dormant.functions.ids import normalize_member_id
from dormant.sources.tables import TABLE_NAMES, Sources


def valid_rows(df: DataFrame, id_column: str = "member_id") -> DataFrame:
    """Rows whose id normalises, every column unchanged."""
    return df.where(normalize_member_id(id_column).isNotNull())


def invalid_rows(df: DataFrame, id_column: str = "member_id") -> DataFrame:
    """Rows whose id does not normalise (null ids included), every column unchanged."""
    return df.where(normalize_member_id(id_column).isNull())


def quarantine_invalid_ids(sources: Sources, quarantine_root: str) -> DataFrame:
    """Write each table's invalid rows to ``<root>/<table>`` and count them per table.

    Returns ``table_name, total_rows, invalid_rows, invalid_ids`` (distinct raw
    invalid values); valid rows pass on unchanged through ``valid_rows``. Each
    table is read once: its rows are counted while the invalid ones are written.
    """
    summaries = []
    for name in TABLE_NAMES:
        path = f"{quarantine_root.rstrip('/')}/{name}"
        seen = Observation()
        table = sources[name].observe(seen, F.count(F.lit(1)).alias("rows"))
        invalid_rows(table).withColumn("table_name", F.lit(name)).write.mode("overwrite").parquet(path)
        summaries.append(
            table.sparkSession.read.schema("member_id string").parquet(path).agg(
                F.count(F.lit(1)).alias("invalid_rows"), F.count_distinct("member_id").alias("invalid_ids")
            ).select(F.lit(name).alias("table_name"), F.lit(seen.get["rows"]).cast("long").alias("total_rows"), "invalid_rows", "invalid_ids")
        )
    return reduce(DataFrame.unionByName, summaries)
