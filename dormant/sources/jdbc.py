"""Relational sources read through Spark's JDBC data source.

A query is sent with its parameters bound, its result columns typed by a
declared schema (``customSchema``), and the member ids it is restricted to
split into batches: each batch becomes one ``predicates`` entry, so Spark reads
the batches as parallel partitions instead of one long ``IN`` list.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SQL_TYPES = {
    T.StringType: "STRING",
    T.IntegerType: "INT",
    T.LongType: "BIGINT",
    T.DoubleType: "DOUBLE",
    T.DateType: "DATE",
    T.TimestampType: "TIMESTAMP",
    T.TimestampNTZType: "TIMESTAMP",
    T.BooleanType: "BOOLEAN",
}


def custom_schema(schema: T.StructType) -> str:
    """The ``customSchema`` option text for a declared schema."""
    parts = []
    for field in schema.fields:
        dtype = field.dataType
        if isinstance(dtype, T.DecimalType):
            sql = f"DECIMAL({dtype.precision},{dtype.scale})"
        else:
            sql = _SQL_TYPES[type(dtype)]
        parts.append(f"{field.name} {sql}")
    return ", ".join(parts)


def _quote(value: object) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("'", "''") + "'"


def bind_parameters(sql: str, params: Sequence[object]) -> str:
    """Bind ``?`` placeholders in order, quoting text; JDBC predicates take text only."""
    pieces = sql.split("?")
    if len(pieces) - 1 != len(params):
        raise ValueError(f"query has {len(pieces) - 1} placeholders, {len(params)} parameters given")
    out = [pieces[0]]
    for value, rest in zip(params, pieces[1:]):
        out.append(_quote(value))
        out.append(rest)
    return "".join(out)


def id_batch_predicates(id_column: str, ids: Sequence[str], batch_size: int = 2000) -> list[str]:
    """One ``id IN (...)`` predicate per batch of ids; each becomes one read partition."""
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    unique = sorted(set(ids))
    return [
        f"{id_column} IN ({', '.join(_quote(i) for i in unique[i:i + batch_size])})"
        for i in range(0, len(unique), batch_size)
    ]


def read_jdbc(
    spark: SparkSession,
    url: str,
    sql: str,
    schema: T.StructType,
    params: Sequence[object] = (),
    id_column: str | None = None,
    ids: Sequence[str] | None = None,
    batch_size: int = 2000,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the result of ``sql`` with bound parameters and declared column types.

    With ``id_column`` and ``ids``, the read is split into id batches. The id
    list is a driver-side parameter, so it suits a population of bounded size;
    for a population held in Spark, read the whole source partitioned by a
    numeric column and semi-join instead.
    """
    props = {"customSchema": custom_schema(schema), **(properties or {})}
    table = f"({bind_parameters(sql, params)}) src"
    if id_column and ids is not None:
        predicates = id_batch_predicates(id_column, ids, batch_size)
        if not predicates:
            return spark.createDataFrame([], schema)
        df = spark.read.jdbc(url, table, predicates=predicates, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
