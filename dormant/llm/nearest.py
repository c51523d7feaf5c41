"""Nearest neighbours of unit-like vectors by cross-polytope hashing.

Each table turns the vectors by fast pseudo-rotations (random signs and a
Hadamard transform, three times) and files a vector under the signed axis it
is nearest to, together with the nearest of some signed axes of a second
rotation. The more vectors there are, the more of these are used, so buckets
get finer and a query compares a smaller share of the table. A query probes, in
every table, the buckets nearest to it until they hold enough candidates, and
the candidates are ranked by their exact inner product.

How many candidates are enough depends on the vectors and grows with their
number. It is measured: the true neighbours of some queries are found by
comparing them with every vector, and all queries look as deep as it takes to
meet the wanted share of those neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dormant.llm.batches import key_runs
from dormant.llm.storage import stored

#: Hash tables, and entries that a query looks at in all of them together, or more if its neighbours lie deeper.
TABLES, ENTRIES = 8, 20_000
#: Share of the true neighbours to find, and queries on which the depth for it is measured.
RECALL, MEASURED = 0.95, 256
#: Vectors of a bucket that meet its queries in one task; larger buckets are split.
BLOCK = 4096
#: Queries multiplied at a time.
QUERIES = 128

#: ``seconds`` has a bit for each axis of the second rotation: a vector's own, and those that a query looks at.
LOCATED = "table long, axis long, block long, seconds binary, vec_id long, vector binary"


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """A table's pseudo-rotation of the rows of ``vectors``, padded to a power of two."""
    rows, width = vectors.shape
    size = 1 << max(0, width - 1).bit_length()
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, size))
    turned = np.zeros((rows, size))
    turned[:, :width] = vectors
    for flips in signs:
        turned *= flips
        step = 1
        while step < size:  # fast Hadamard transform
            halves = turned.reshape(rows, -1, 2, step)
            turned = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2).reshape(rows, size)
            step *= 2
        turned /= np.sqrt(size)
    return turned


def axes(turned: np.ndarray) -> np.ndarray:
    """Closeness to each signed axis."""
    return np.concatenate([turned, -turned], axis=1)


def second_axes(rows: int, width: int) -> int:
    """How many signed axes of the second rotation tell vectors apart: a power of two that grows with the root of the table.

    >>> [second_axes(rows, 64) for rows in (10, 1000, 40_000, 200_000, 10**9)]
    [1, 4, 32, 64, 128]
    """
    return min(2 << max(0, width - 1).bit_length(), 1 << int(np.log2(max(1.0, rows**0.5 / 6))))


def closeness(vectors: np.ndarray, table: int, second: int) -> list[np.ndarray]:
    """Closeness of the rows of ``vectors`` to the signed axes of a table's two rotations."""
    first = axes(rotated(vectors, table))
    return [first, axes(rotated(vectors, TABLES + table)[:, : second // 2]) if second > 1 else np.zeros((len(vectors), 1))]


def bucket_of(vectors: np.ndarray, table: int, second: int) -> np.ndarray:
    """The bucket of each row of ``vectors``, which all have one length."""
    one, other = (near.argmax(axis=1) for near in closeness(vectors, table, second))
    return one * second + other


def usable(vector: str) -> str:
    """SQL condition: the vector isn't null or zero and holds finite numbers only."""
    finite = f"forall({vector}, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    return f"{vector} IS NOT NULL AND {finite} AND exists({vector}, x -> x != 0)"


def matrix(column: pa.Array) -> np.ndarray:
    """A column of vectors packed as little-endian doubles."""
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(len(column), -1)


def located(table: int, axis: np.ndarray, block: np.ndarray, seconds: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Rows of ``batch`` under their places in a table."""
    places = [pa.array(np.full(len(axis), table)), pa.array(axis), pa.array(block)]
    places.append(pa.array([bits.tobytes() for bits in np.packbits(seconds, axis=1)], pa.binary()))
    names = ["table", "axis", "block", "seconds", "vec_id", "vector"]
    return pa.RecordBatch.from_arrays([*places, batch.column("vec_id"), batch.column("vector")], names)


def second_bits(batch: pa.RecordBatch) -> np.ndarray:
    """``seconds`` of rows as a table of 0 and 1."""
    packed = np.frombuffer(b"".join(batch.column("seconds").to_pylist()), np.uint8)
    return np.unpackbits(packed.reshape(batch.num_rows, -1), axis=1)


def entries_ahead(values: np.ndarray, table: int, second: int, held: np.ndarray) -> np.ndarray:
    """By query and bucket of a table: the entries that the query looks at before those of that bucket."""
    one, other = closeness(values, table, second)
    order = np.argsort(-(one[:, :, None] + other[:, None, :]).reshape(len(values), -1), axis=1, kind="stable")
    found = held[order]
    ahead = np.empty_like(found)
    np.put_along_axis(ahead, order, np.cumsum(found, axis=1) - found, axis=1)
    return ahead


def probing_depth(rows: DataFrame, sizes: np.ndarray, second: int, k: int) -> int:
    """Entries to look at in each table so that ``RECALL`` of the ``k`` true neighbours are met.

    ``rows`` has ``vec_id``, ``is_query`` and ``vector``; ``sizes`` holds the
    entries in each bucket of each table.
    """
    some = rows.where("is_query").orderBy(F.xxhash64("vec_id"), "vec_id").limit(MEASURED).select("vec_id", "vector").toArrow()
    if not some.num_rows:
        return 0
    asked, values = some.column("vec_id").to_numpy(), matrix(some.column("vector"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ahead = [entries_ahead(values, table, second, held).astype(np.int32) for table, held in enumerate(sizes)]
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, others = batch.column("vec_id").to_numpy(), matrix(batch.column("vector"))
            scores = values @ others.T
            scores[asked[:, None] == ids] = -np.inf
            best = np.argpartition(-scores, min(k, len(ids)) - 1, axis=1)[:, :k]
            depth = np.full(best.shape, np.iinfo(int).max)
            unit = others / np.linalg.norm(others, axis=1, keepdims=True)
            for table in range(TABLES):
                axis = bucket_of(unit, table, second)
                depth = np.minimum(depth, np.take_along_axis(ahead[table], axis[best], axis=1))
            score = np.take_along_axis(scores, best, axis=1).ravel()
            other = score > -np.inf
            found = [np.repeat(np.arange(len(asked)), best.shape[1])[other], ids[best].ravel()[other], score[other], depth.ravel()[other]]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["query", "vec_id", "score", "depth"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    true = (
        rows.select("vec_id", "vector")
        .mapInArrow(compare, "query long, vec_id long, score double, depth long")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("depth")
        .toArrow()  # at most MEASURED * k rows
    )
    return 1 + int(np.quantile(true.column("depth").to_numpy(), RECALL, method="higher")) if true.num_rows else 0


def nearest(vectors: DataFrame, queries: str, k: int = 20) -> DataFrame:
    """The ``k`` nearest other rows of each row for which the SQL condition ``queries`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``; all embeddings have one
    length. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``,
    the inner product in double precision; ties go to the smaller ``vec_id``.
    Vectors that are null, zero or hold null or non-finite numbers take no
    part, nor do rows without an id. Ids are taken as unique: of rows that
    share one, the nearest counts.

    The result is approximate: queries look as deep as it takes to find about
    ``RECALL`` of the neighbours, whatever the number of vectors, and at
    ``ENTRIES`` table entries at least, which may be all of a small table.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [np.array(vector, "<f8").tobytes() for vector in batch.column("vector").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("is_query"), pa.array(values, pa.binary())], ["vec_id", "is_query", "vector"]
            )

    rows = stored(
        vectors.select(
            F.col("vec_id").cast("long"),
            F.coalesce(F.expr(queries), F.lit(False)).alias("is_query"),
            F.col("embedding").cast("array<double>").alias("vector"),
        )
        .where("vec_id IS NOT NULL")
        .where(usable("vector"))
        .mapInArrow(pack, "vec_id long, is_query boolean, vector binary"),
        "vectors",
    )

    def filed(blocks: np.ndarray) -> DataFrame:
        def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                values = matrix(batch.column("vector"))
                values = values / np.linalg.norm(values, axis=1, keepdims=True)
                mixed = batch.column("vec_id").to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
                for table in range(TABLES):
                    axis, other = np.divmod(bucket_of(values, table, second), second)
                    yield located(table, axis, mixed.astype(np.int64) % blocks[table, axis], other[:, None] == np.arange(second), batch)

        return rows.mapInArrow(file, LOCATED)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros_like(sizes)
        for batch in batches:
            if batch.num_rows:
                values = matrix(batch.column("vector"))
                values = values / np.linalg.norm(values, axis=1, keepdims=True)
                for table in range(TABLES):
                    found[table] += np.bincount(bucket_of(values, table, second), minlength=sizes.shape[1])
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found.ravel()[used])], ["bucket", "held"])

    width = (rows.select((F.length("vector") / 8).cast("int")).first() or [1])[0]
    second = second_axes(rows.count(), width)
    sizes = np.zeros((TABLES, (2 << max(0, width - 1).bit_length()) * second), int)
    # At most as many rows as two rotations have pairs of axes.
    counted = rows.select("vector").mapInArrow(count, "bucket long, held long").groupBy("bucket").agg(F.sum("held").alias("held")).toArrow()
    sizes.ravel()[counted.column("bucket").to_numpy()] = counted.column("held").to_numpy()
    blocks = -(-sizes.reshape(TABLES, -1, second).sum(axis=2) // BLOCK)
    depth = max(ENTRIES / TABLES, probing_depth(rows, sizes, second, k))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, QUERIES):
                some = batch.slice(start, QUERIES)
                values = matrix(some.column("vector"))
                for table, held in enumerate(sizes):
                    probed = ((entries_ahead(values, table, second, held) < depth) & (held > 0)).reshape(len(values), -1, second)
                    query, axis = np.nonzero(probed.any(axis=2))
                    times = blocks[table, axis]
                    block = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                    query, axis = np.repeat(query, times), np.repeat(axis, times)
                    yield located(table, axis, block, probed[query, axis], some.take(pa.array(query)))

    keys = ["table", "axis", "block", "is_query"]
    met = (
        filed(blocks)
        .withColumn("is_query", F.lit(False))
        .unionByName(rows.where("is_query").mapInArrow(probe, LOCATED).withColumn("is_query", F.lit(True)))
        .repartition(*keys[:3])
        .sortWithinPartitions(*keys, "vec_id")
    )

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held = None, []
        for (*place, is_query), run in key_runs(batches, keys):
            if place != bucket:
                bucket, held = place, []
            if not is_query:
                held.append(run)
                continue
            if not held:
                continue
            ids = np.concatenate([one.column("vec_id").to_numpy() for one in held])
            values = np.concatenate([matrix(one.column("vector")) for one in held])
            own = np.concatenate([second_bits(one) for one in held]).argmax(axis=1)
            for start in range(0, run.num_rows, QUERIES):
                some = run.slice(start, QUERIES)
                asked = some.column("vec_id").to_numpy()
                probes, looked_at = matrix(some.column("vector")), second_bits(some)
                scores = np.full((len(asked), len(ids)), -np.inf)
                for one in np.unique(own):
                    query, vector = np.flatnonzero(looked_at[:, one]), np.flatnonzero(own == one)
                    scores[np.ix_(query, vector)] = np.einsum("qd,vd->qv", probes[query], values[vector])
                scores[asked[:, None] == ids] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]  # ids ascend, so ties stay in their order
                score = np.take_along_axis(scores, best, axis=1).ravel()
                other = score > -np.inf
                found = [np.repeat(asked, best.shape[1])[other], ids[best].ravel()[other], score[other]]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        met.mapInArrow(rank, "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
