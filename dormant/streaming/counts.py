"""Load counts maintained as monthly load files arrive.

Each source folder is read as a file stream. The file source records which
files it has processed in the query's checkpoint, so a restart resumes
without re-reading them; distinct members are kept in the state store by
``dropDuplicates`` and counted per month, so repeated rows or a file seen
again never change a count. Every micro-batch publishes the full, updated
count table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormant.functions.dates import load_month
from dormant.functions.ids import normalize_member_id
from dormant.operators.population import CORE_SYSTEM, INACTIVE_STATUS, PRIMARY_STATUS_TYPE
from dormant.sources.tables import SCHEMAS, SCORED_SOURCES


#: Keeps state on disk, where it may outgrow an executor's memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"


def table_stream(spark: SparkSession, folder: str, table: str, files_per_trigger: int = 1000) -> DataFrame:
    """A stream of one table's Parquet files: ``<table>*.parquet`` in ``folder``, or the part files of such folders."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(f"{folder.rstrip('/')}/{table}*.parquet")
    )


def _publish(output: str):
    def write(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    return write


def _run(counts: DataFrame, state_root: str, name: str) -> str:
    output = f"{state_root.rstrip('/')}/{name}"
    conf = counts.sparkSession.conf
    before = conf.get(STATE_STORE_SETTING, None)
    conf.set(STATE_STORE_SETTING, STATE_STORE)
    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_publish(output))
        .option("checkpointLocation", f"{state_root.rstrip('/')}/_checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        conf.set(STATE_STORE_SETTING, before) if before else conf.unset(STATE_STORE_SETTING)
    return output


def partition_count_stream(spark: SparkSession, folder: str, state_root: str) -> DataFrame:
    """Distinct raw member ids per scored source and load month, kept up to date; returns the published table."""
    parts = []
    for name in SCORED_SOURCES:
        rows = table_stream(spark, folder, name)
        if name == "holdings":
            rows = rows.where(F.col("is_held") == 1)
        parts.append(
            rows.where(F.col("member_id").isNotNull()).select(
                F.lit(name).alias("source"), load_month("loaded_at").alias("load_month"), "member_id"
            )
        )
    members = reduce(DataFrame.unionByName, parts).dropDuplicates(["source", "load_month", "member_id"])
    counts = members.groupBy("source", "load_month").agg(F.count(F.lit(1)).alias("n_members"))
    output = _run(counts, state_root, "partition_counts")
    return spark.read.parquet(output).select("source", "load_month", F.col("n_members").cast("long"))


def population_stream(spark: SparkSession, folder: str, state_root: str) -> DataFrame:
    """Inactive population size per load month, kept up to date; returns the published table."""
    rows = table_stream(spark, folder, "membership").where(
        (F.col("is_current") == 1)
        & (F.col("source_system") == CORE_SYSTEM)
        & (F.col("status_type") == PRIMARY_STATUS_TYPE)
        & (F.col("status_name") == INACTIVE_STATUS)
    )
    members = rows.select(
        load_month("loaded_at").alias("load_month"), normalize_member_id("member_id").alias("member_id")
    ).where(F.col("member_id").isNotNull()).dropDuplicates(["load_month", "member_id"])
    counts = members.groupBy("load_month").agg(F.count(F.lit(1)).alias("population"))
    output = _run(counts, state_root, "population")
    return spark.read.parquet(output).select("load_month", F.col("population").cast("long"))
