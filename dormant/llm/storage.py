"""Tables written to the cluster's shared folder between the steps of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dormant.session import checkpoint_dir, unique_name


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh path below the folder that ``spark.checkpoint.dir`` names."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{unique_name(label)}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that outlive a lost executor, and the
    work behind them runs once.
    """
    path = new_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
