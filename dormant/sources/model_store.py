"""Write-once model versions: ``<root>/models/version=V/``.

A version stores every variable's scaler and bounds, the dimension weights,
the segment and priority cuts and the whole specification (including the CLV
order), so applying a version never depends on live configuration. Saving an
existing version fails and leaves it untouched; loading a missing one fails.
A version also names the folder that holds the outputs of its training.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dormant.operators.scaling import Bounds
from dormant.operators.scoring import ScoreModel, ScoreSpec, Variable
from dormant.session import path_exists


class VersionExistsError(FileExistsError):
    """A model version is written once and never overwritten."""


class MissingVersionError(FileNotFoundError):
    """The requested model version was never stored."""


MODEL_SCHEMA = T.StructType(
    [
        T.StructField("item", T.StringType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("scaler", T.StringType()),
        T.StructField("inverted", T.BooleanType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("lo", T.DoubleType()),
        T.StructField("hi", T.DoubleType()),
        T.StructField("n", T.LongType()),
        T.StructField("null_as_zero", T.BooleanType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("spec_json", T.StringType()),
    ]
)

#: The item whose text names the training's outputs.
OUTPUTS = "training_outputs"

REGISTRY_COLUMNS = ("version", "item", "dimension", "scaler", "inverted", "weight", "lo", "hi")


def version_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/models/version={version}"


def version_exists(spark: SparkSession, root: str, version: str) -> bool:
    return path_exists(spark, version_path(root, version))


def spec_to_json(spec: ScoreSpec) -> str:
    return json.dumps(
        {
            "variables": [v.__dict__ for v in spec.variables],
            "weights": [[d, w] for d, w in spec.weights],
            "clv_order": list(spec.clv_order),
        }
    )


def spec_from_json(text: str) -> ScoreSpec:
    data = json.loads(text)
    return ScoreSpec(
        variables=tuple(Variable(**v) for v in data["variables"]),
        weights=tuple((d, float(w)) for d, w in data["weights"]),
        clv_order=tuple(data["clv_order"]),
    )


def model_rows(model: ScoreModel) -> list[tuple]:
    spec = model.spec
    rows: list[tuple] = []
    for pos, v in enumerate(spec.variables):
        b = model.bounds.get(v.name, Bounds(None, None, 0))
        rows.append(
            (v.name, v.dimension, v.scaler, v.inverted, spec.weight(v.dimension), b.lo, b.hi, int(b.n),
             v.null_as_zero, pos, None)
        )
    if model.segment_cuts is not None:
        rows.append(("segment_cuts", None, None, None, None, *map(float, model.segment_cuts), None, None, None, None))
    if model.priority_cuts is not None:
        rows.append(("priority_cuts", None, None, None, None, *map(float, model.priority_cuts), None, None, None, None))
    rows.append(("specification", None, None, None, None, None, None, None, None, None, spec_to_json(spec)))
    return rows


def save_model(spark: SparkSession, root: str, model: ScoreModel, outputs: str | None = None) -> str:
    """Store a version once; an existing version is refused before anything is written.

    ``outputs`` is the folder of the training's outputs, relative to ``root``.
    """
    path = version_path(root, model.version)
    if path_exists(spark, path):
        raise VersionExistsError(f"model version {model.version} already exists")
    model.spec.validate()
    rows = model_rows(model)
    if outputs is not None:
        rows.append((OUTPUTS, *[None] * 9, outputs))
    df = spark.createDataFrame(rows, MODEL_SCHEMA)
    df.coalesce(1).write.mode("errorifexists").parquet(path)
    return path


def model_table(spark: SparkSession, root: str, version: str) -> DataFrame:
    """The stored rows of one version."""
    path = version_path(root, version)
    if not path_exists(spark, path):
        raise MissingVersionError(f"model version {version} does not exist")
    return spark.read.schema(MODEL_SCHEMA).parquet(path).withColumn("version", F.lit(version))


def training_outputs(spark: SparkSession, root: str, version: str) -> str:
    """The folder of a version's training outputs."""
    row = model_table(spark, root, version).where(F.col("item") == OUTPUTS).first()
    if row is None:
        raise MissingVersionError(f"model version {version} was stored without training outputs")
    return f"{root.rstrip('/')}/{row['spec_json']}"


def load_model(spark: SparkSession, root: str, version: str) -> ScoreModel:
    """Read a version back into parameters (a few dozen rows)."""
    rows = model_table(spark, root, version).collect()
    spec_row = next(r for r in rows if r["item"] == "specification")
    spec = spec_from_json(spec_row["spec_json"])
    bounds = {}
    seg = pri = None
    for r in rows:
        if r["item"] == "segment_cuts":
            seg = (r["lo"], r["hi"])
        elif r["item"] == "priority_cuts":
            pri = (r["lo"], r["hi"])
        elif r["scaler"] is not None:
            bounds[r["item"]] = Bounds(r["lo"], r["hi"], int(r["n"] or 0))
    return ScoreModel(version, spec, bounds, seg, pri)


def registry_view(spark: SparkSession, root: str, version: str) -> DataFrame:
    """The version as a table: one row per variable, plus segment and priority cuts."""
    table = model_table(spark, root, version).where(~F.col("item").isin("specification", OUTPUTS))
    return table.orderBy(F.coalesce("position", F.lit(10_000)), "item").select(*REGISTRY_COLUMNS)
