"""Source tables: declared schemas, loading and month snapshots.

Every source is read with its declared schema (no inference) and checked at
the boundary. A monthly snapshot table holds one load per calendar month; "the
snapshot of month M" is the rows whose ``loaded_at`` falls in M, whatever
period the row itself carries.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dormant.functions.dates import Month, month_window
from dormant.session import path_exists

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "membership": _schema(
        ("member_id", _S), ("status_key", _I), ("status_code", _S), ("status_type", _I),
        ("status_name", _S), ("source_system", _S), ("is_current", _I), ("loaded_at", _TS),
    ),
    "holdings": _schema(
        ("period", _S), ("member_id", _S), ("product_key", _L), ("product_group", _S),
        ("is_held", _I), ("loaded_at", _TS),
    ),
    "profiles": _schema(
        ("period", _S), ("member_id", _S), ("is_bank", _S), ("is_health", _S),
        ("is_insurance", _S), ("is_other", _S), ("benefit_value", _D), ("branch_visits", _D),
        ("events_education", _L), ("events_recreation", _L), ("events_foundation", _L),
        ("alert_payment_habit", _S), ("alert_credit_status", _S), ("alert_payment_capacity", _S),
        ("clv_range", _S), ("loaded_at", _TS),
    ),
    "demographics": _schema(
        ("period", _S), ("member_id", _S), ("income", _D), ("instalments_paid", _D),
        ("contribution_balance", _D), ("loaded_at", _TS),
    ),
    "tenure": _schema(("period", _S), ("member_id", _S), ("tenure_years", _D), ("loaded_at", _TS)),
    "withdrawals": _schema(("member_id", _S), ("period", _I)),
    "invoices": _schema(
        ("period", _S), ("member_id", _S), ("concept", _S), ("overdue", _MONEY),
        ("billed", _MONEY), ("loaded_at", _TS),
    ),
    "payments": _schema(
        ("period", _S), ("member_id", _S), ("concept", _S), ("overdue_paid", _MONEY),
        ("paid", _MONEY), ("loaded_at", _TS),
    ),
    "plans": _schema(
        ("member_id", _S), ("capitalized_value", _MONEY), ("matures_at", _TS), ("loaded_at", _TS),
    ),
    "tickets": _schema(("ticket_id", _L), ("member_id", _S), ("category", _S), ("created_at", _TS)),
    "status_history": _schema(
        ("row_id", _L), ("member_id", _S), ("status_changed_at", _TS), ("created_at", _TS),
    ),
    "reactivations": _schema(("member_id", _S), ("reactivated_on", T.DateType())),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Monthly snapshot tables whose completeness decides which month a job reads.
SCORED_SOURCES: tuple[str, ...] = ("holdings", "profiles", "demographics", "invoices", "payments")


def _clean_doubles(df: DataFrame) -> DataFrame:
    """NaN is missing: turn it into null on entry, since Spark orders NaN above every number."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def _check_schema(name: str, df: DataFrame, schema: T.StructType) -> DataFrame:
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one source table from Parquet with its declared schema."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(path)
    return _clean_doubles(_check_schema(name, df, schema))


@dataclass(frozen=True)
class Sources:
    """The twelve source tables of one source folder, lazily read.

    ``summary_root`` names a folder for summaries of whole tables, which are
    then made once and read by every period. It may only be shared by sources
    with the same rows.
    """

    tables: Mapping[str, DataFrame]
    summary_root: str | None = None

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        try:
            return self.tables[name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    def summary(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The summary stored as ``name`` below ``summary_root``, built first if it isn't there yet."""
        path = f"{self.summary_root}/{name}"
        spark = next(iter(self.tables.values())).sparkSession
        with _SUMMARIES:  # periods built at the same time wait for the first one's summary
            if not path_exists(spark, f"{path}/_SUCCESS"):
                build().write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)


# A summary may itself be made from another one.
_SUMMARIES = RLock()


def load_sources(spark: SparkSession, source_dir: str, summary_root: str | None = None) -> Sources:
    """Read ``<source_dir>/<table>.parquet`` for every source table."""
    base = source_dir.rstrip("/")
    return Sources({name: read_table(spark, f"{base}/{name}.parquet", name) for name in TABLE_NAMES}, summary_root)


def month_snapshot(df: DataFrame, month: Month, last: Month | None = None) -> DataFrame:
    """Rows loaded in ``month`` (through ``last`` inclusive when given), all columns unchanged."""
    return df.where(month_window("loaded_at", month, last or month))


_READERS = {".csv", ".parquet"}


def read_files(
    spark: SparkSession,
    paths: Mapping[str, str],
    schemas: Mapping[str, T.StructType],
) -> dict[str, DataFrame]:
    """Read named tables from files, choosing the reader by extension.

    ``.csv`` files have a header line; an empty unquoted field is null and a
    quoted empty field is the empty string, and edge spaces are kept. Text
    stays text: the declared
    schema is applied without inference. A missing file or any other extension
    is an error.
    """
    out: dict[str, DataFrame] = {}
    for name, path in paths.items():
        ext = os.path.splitext(path.rstrip("/"))[1].lower()
        if ext not in _READERS:
            raise ValueError(f"unknown file format for table {name}: {path}")
        if not path_exists(spark, path):
            raise FileNotFoundError(f"input file for table {name} does not exist: {path}")
        schema = schemas[name]
        if ext == ".csv":
            df = (
                spark.read.schema(schema)
                .option("header", True)
                .option("mode", "FAILFAST")
                .option("dateFormat", "yyyy-MM-dd")
                # Unquoted empty fields are null; a quoted "" is the empty string.
                # The null marker is set to a control character no field holds,
                # so the parser's own empty-field rule decides.
                .option("nullValue", "\u0001")
                .option("emptyValue", "")
                .option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False)
                .csv(path)
            )
        else:
            df = spark.read.schema(schema).parquet(path)
        out[name] = _check_schema(name, df, schema)
    return out
