"""Build and store the raw extracts of one period."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormant.operators.extracts import Extracts
from dormant.operators.features import build_feature_table
from dormant.operators.population import population_keys
from dormant.operators.snapshots import SOURCE_GROUPS
from dormant.sources.stage import read_period, write_period

RAW_STAGE = "raw"
RUN_KEY = "run_period"
CONCURRENT_WRITES = 4
FEATURE_STAGE = "features"

EXTRACT_NAMES = (
    "population",
    "product_counts",
    "product_history",
    "profile",
    "demographics",
    "reactivations",
    "billing",
    "plans",
    "tickets",
    "inactivity",
    "clv",
)


def _stage(name: str) -> str:
    return f"{RAW_STAGE}/{name}"


def extract_raw_snapshot(ex: Extracts, root: str) -> DataFrame:
    """Resolve source months, check the population, write every extract under period P.

    Each extract is read back from storage afterwards and the ``Extracts``
    object is pointed at the stored copy, so features built next start from
    the written tables instead of recomputing the extracts' lineage.
    Returns ``(extract, rows)`` counted on the stored tables.
    """
    ctx = ex.ctx
    ctx.resolve(*SOURCE_GROUPS)  # before anything is written
    ctx.population  # fails on an empty population
    spark = ctx.population.sparkSession
    period = ctx.period

    def store(item: tuple[str, DataFrame]) -> tuple[str, DataFrame]:
        name, df = item
        # Extract rows carry their own periods (late loads, history), so the
        # run's period names the folder and every column is kept.
        write_period(df, root, _stage(name), period, key=RUN_KEY)
        return name, read_period(spark, root, _stage(name), period, df.schema, key=RUN_KEY).select(*df.columns)

    # The other extracts are restricted to the stored population, a few files
    # instead of a cached table with a small part for every shuffle partition.
    _, population = store(("population", ctx.population))
    ctx.release()
    ctx.__dict__ |= {"population": population, "keys": population_keys(population)}
    frames = ex.named()
    # The writes are independent jobs; submitting them together lets the
    # scheduler overlap small jobs instead of running them one after another.
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        written = dict(pool.map(store, [(name, df) for name, df in frames.items() if name != "population"]))
    written = {"population": population} | written
    for name, stored in written.items():
        if name != "population":
            ex.__dict__[name] = stored
    for name in ("profile_survivors", "demographics_survivors"):
        ex.__dict__.pop(name, None)
    if (held := ex.__dict__.pop("held_counts", None)) is not None:
        held.unpersist()
    ex.stored = True
    counts = [
        stored.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("extract"), F.col("rows").cast("long"))
        for name, stored in written.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def build_and_store_features(ex: Extracts, root: str) -> DataFrame:
    """Build the feature table of P, replace the stored period, and return the stored copy.

    Features are always built from stored extracts: if the extracts of this
    period are not written yet, they are written first, so the feature plan
    reads eleven small tables instead of re-deriving every extract inside one
    very large plan.
    """
    if not getattr(ex, "stored", False):
        extract_raw_snapshot(ex, root).collect()
    features = build_feature_table(ex)
    write_period(features, root, FEATURE_STAGE, ex.ctx.period)
    spark = features.sparkSession
    return read_period(spark, root, FEATURE_STAGE, ex.ctx.period, features.schema).select(*features.columns)
