"""Stage tables stored per period: ``<root>/<stage>/period=YYYYMM/``.

Writing a period overwrites exactly that period's folder, so a rerun replaces
the earlier run's rows (an empty rerun leaves the period empty) and every
other period is left alone. Reading passes the schema, so the partition column
stays text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dormant.session import entries, path_exists


class MissingPeriodError(FileNotFoundError):
    """The requested period was never written to the stage."""


class EmptyStageError(FileNotFoundError):
    """The stage holds no period at all."""


def stage_path(root: str, stage: str) -> str:
    return f"{root.rstrip('/')}/{stage}"


def period_path(root: str, stage: str, period: str, key: str = "period") -> str:
    return f"{stage_path(root, stage)}/{key}={period}"


def write_period(df: DataFrame, root: str, stage: str, period: str, key: str = "period") -> str:
    """Replace one period of a stage with ``df``.

    The folder is named ``<key>=<period>``. With the default key the rows'
    ``period`` column is implied by the folder and not stored again; tables
    whose rows carry periods of their own (raw extracts) use another key, such
    as ``run_period``, and keep every column.
    """
    path = period_path(root, stage, period, key)
    out = df.drop(key) if key in df.columns else df
    out.write.mode("overwrite").parquet(path)
    return path


def _schema_with_period(schema: T.StructType, key: str = "period") -> T.StructType:
    fields = [f for f in schema.fields if f.name != key]
    return T.StructType([T.StructField(key, T.StringType(), True), *fields])


def read_stage_table(
    spark: SparkSession, root: str, stage: str, schema: T.StructType, key: str = "period"
) -> DataFrame:
    """All stored periods of a stage, the folder period as column ``key``; an absent stage reads as empty."""
    full = _schema_with_period(schema, key)
    base = stage_path(root, stage)
    if not path_exists(spark, base):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).option("basePath", base).parquet(base)
    return df.select(*[F.col(f.name) for f in full.fields])


def read_period(
    spark: SparkSession,
    root: str,
    stage: str,
    period: str,
    schema: T.StructType,
    columns: Sequence[str] | None = None,
    key: str = "period",
) -> DataFrame:
    """One stored period of a stage, optionally projected to ``columns``; an absent period fails."""
    path = period_path(root, stage, period, key)
    if not path_exists(spark, path):
        raise MissingPeriodError(f"stage {stage} has no period {period}")
    body = T.StructType([f for f in schema.fields if f.name != key])
    df = spark.read.schema(body).parquet(path)
    if key in schema.fieldNames():
        df = df.withColumn(key, F.lit(period))
    names = list(columns) if columns is not None else schema.fieldNames()
    return df.select(*names)


def latest_period(spark: SparkSession, root: str, stage: str, schema: T.StructType) -> str:
    """The newest period with stored rows, compared as ``YYYYMM`` text; none is an error."""
    table = read_stage_table(spark, root, stage, schema)
    row = table.agg(F.max("period").alias("p")).first()
    if row is None or row["p"] is None:
        raise EmptyStageError(f"stage {stage} holds no period")
    return row["p"]


def stage_counts(
    spark: SparkSession, root: str, stages: Sequence[str], label: str = "stage", key: str = "period"
) -> DataFrame:
    """Stored rows per (stage, period) over several stages; a period stored without rows counts 0."""
    stored = [
        (stage, name.removeprefix(f"{key}="))
        for stage in stages
        if path_exists(spark, stage_path(root, stage))
        for name, _, _ in entries(spark, stage_path(root, stage))
        if name.startswith(f"{key}=")
    ]

    def counted(stage: str, period: str) -> DataFrame:
        # Without columns, Parquet counts rows from the footers.
        rows = spark.read.schema(T.StructType()).parquet(period_path(root, stage, period, key))
        return rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(stage).alias(label), F.lit(period).alias("period"), "rows")

    if not stored:
        return spark.createDataFrame([], f"{label} string, period string, rows long")
    return reduce(DataFrame.unionByName, [counted(*which) for which in stored])
