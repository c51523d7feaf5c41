"""Documents whose word 5-grams have a Jaccard similarity of at least 0.8.

1. Texts with the same words become one class, so copies are never compared.
2. Each class gets MinHash values; classes that share a band of them are
   linked, and the connected groups hold every candidate pair.
3. Within a group, blocks of documents meet each other in one task. MinHash
   values are compared a few at a time, and a pair is dropped as soon as the
   posterior probability that it reaches the threshold falls below a tolerance
   (Bayesian candidate pruning). What is left is verified on the shingle sets.

Tasks return counts and a spanning forest of the links they find, never the
pairs, so a group of thousands of variants yields thousands of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormant.llm.batches import key_groups, text_slices, texts
from dormant.llm.components import components
from dormant.llm.hot_keys import join_keys
from dormant.llm.storage import stored

WORDS, THRESHOLD = 5, 0.8
#: 25 bands of 5 values miss a pair at the threshold with probability 5e-5.
BANDS, ROWS = 25, 5
#: Values compared at a time, and the posterior probability below which a pair is dropped.
STEP, TOLERANCE = 25, 1e-5
#: Documents of a group that meet in one task are two blocks of about this size.
BLOCK = 256

_RANDOM = np.random.default_rng(7)
FACTORS = _RANDOM.integers(0, 1 << 32, BANDS * ROWS, np.uint32) | np.uint32(1)
OFFSETS = _RANDOM.integers(0, 1 << 32, BANDS * ROWS, np.uint32)
BAND_FACTORS = _RANDOM.integers(0, 1 << 63, (BANDS, ROWS), np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE ** i`` and its inverse modulo 2 ** 64, for i below 2 ** bits."""
    tables = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        table = np.full(1 << bits, base, np.uint64)
        table[0] = 1
        tables.append(np.cumprod(table, dtype=np.uint64))
    return tables[0], tables[1]


def shingles(text: str) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of five lower-cased words; shorter texts are one run."""
    words = " ".join(text.lower().split()).encode()
    if not words:
        return np.zeros(0, np.uint64)
    letters = np.frombuffer(words, np.uint8)
    power, inverse = powers(max(17, len(letters).bit_length()))
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum((letters + np.uint64(1)) * power[: len(letters)], out=sums[1:])
    gaps = np.flatnonzero(letters == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(letters))
    if len(starts) > WORDS:
        starts, ends = starts[: 1 - WORDS], ends[WORDS - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    hashes = (sums[ends] - sums[starts]) * inverse[starts]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return np.unique(hashes ^ hashes >> np.uint64(32))


def minhashes(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of a set of shingles under each random permutation."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    best = np.full(len(FACTORS), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(low), 4096):
        values = FACTORS[:, None] * low[start : start + 4096]
        values += OFFSETS[:, None]
        np.minimum(best, values.min(axis=1), out=best)
    return best


def posterior(matches: int, compared: int, threshold: float = THRESHOLD) -> float:
    """Probability that the similarity reaches the threshold, after ``matches`` of ``compared`` equal values.

    The prior is uniform, so the posterior is a Beta distribution, and its
    upper tail is a sum over binomial terms.
    """
    n = compared + 1
    return sum(comb(n, i) * threshold**i * (1 - threshold) ** (n - i) for i in range(matches + 1))


@lru_cache
def fewest_matches(compared: int) -> int:
    """Equal values that a pair needs after ``compared`` to stay a candidate."""
    return next(m for m in range(compared + 1) if posterior(m, compared) >= TOLERANCE)


def similar_pairs(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the pairs (left[i], right[i]) of ``sets``, those whose similarity reaches the threshold."""
    values = np.array([minhashes(one) for one in sets])
    equal = np.zeros(len(left), np.int64)
    for start in range(0, values.shape[1], STEP):
        some = values[:, start : start + STEP]
        equal += (some[left] == some[right]).sum(axis=1)
        likely = equal >= fewest_matches(start + STEP)
        left, right, equal = left[likely], right[likely], equal[likely]
    sizes = np.array([len(one) for one in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    codes = np.split(codes, np.cumsum(sizes)[:-1])
    order = np.argsort(left, kind="stable")
    left, right = left[order], right[order]
    shared = np.zeros(len(left), np.int64)
    marked = np.zeros(sizes.sum(), bool)
    for start, end in zip(*_runs(left)):
        own = codes[left[start]]
        marked[own] = True
        others = [codes[other] for other in right[start:end]]
        ends = np.cumsum([len(other) for other in others])
        hits = np.append(0, np.cumsum(marked[np.concatenate(others)]))
        shared[start:end] = np.diff(hits[ends], prepend=0)
        marked[own] = False
    similar = shared >= THRESHOLD * (sizes[left] + sizes[right] - shared) - 1e-9
    return left[similar], right[similar]


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.diff(values, prepend=-1))
    return starts, np.append(starts[1:], len(values))


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the words and band values of each document; null without words or id."""
    for batch in text_slices(batches, "text"):
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch)):
            if doc_id is None or not len(found := shingles(text)):
                rows.append((doc_id, None, None))
                continue
            digest = hashlib.blake2b(" ".join(text.lower().split()).encode(), digest_size=16).digest()
            bands = (minhashes(found).reshape(BANDS, ROWS) * BAND_FACTORS).sum(axis=1, dtype=np.uint64)
            rows.append((doc_id, digest, bands.view(np.int64)))
        ids, digests, bands = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "words", "bands"],
        )


def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document of two blocks: its links to the other block, and a linked document that stands for its group."""
    for group in key_groups(batches, ["component", "first", "second"]):
        ids, place = np.unique(group.column("doc_id").to_numpy(), return_index=True)
        if len(ids) < 2:
            continue
        group = group.take(place)
        first, second = group.column("first")[0].as_py(), group.column("second")[0].as_py()
        block, copies = group.column("block").to_numpy(), group.column("copies").to_numpy()
        if first == second:
            left, right = np.triu_indices(len(ids), 1)
        else:
            left, right = (side.ravel() for side in np.meshgrid(np.flatnonzero(block == first), np.flatnonzero(block == second)))
        left, right = similar_pairs([shingles(text) for text in group.column("text").to_pylist()], left, right)
        links = np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))
        root, before = np.arange(len(ids)), None
        while before is None or (root != before).any():
            before = root.copy()
            lower = np.minimum(root[left], root[right])
            np.minimum.at(root, left, lower)
            np.minimum.at(root, right, lower)
        linked = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[linked]), pa.array(ids[root[linked]]), pa.array(links[linked].astype(np.int64))],
            ["doc_id", "linked_to", "links"],
        )


def near_copies(docs: DataFrame) -> DataFrame:
    """For each document: ``doc_id``, ``class_id`` and ``n_links``.

    Two documents are linked if the sets of their word 5-grams (lower-cased,
    split at white space) have a Jaccard similarity of 0.8 or more. A class
    holds the documents that links connect; its id is its smallest ``doc_id``.
    ``n_links`` counts all documents linked to this one, copies included.

    Texts with fewer than five words are one shingle. A null or empty text has
    no shingles and no links, and neither has a document without an id. Ids
    are taken as unique: of rows that share one, a single text is compared.
    Only ``doc_id`` and ``text`` are read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(docs.mapInArrow(sign, "doc_id long, words binary, bands array<long>"), "signatures")
    classes = stored(
        signed.where("words IS NOT NULL").groupBy("words").agg(
            F.min("doc_id").alias("head"), F.count("doc_id").alias("copies"), F.first("bands").alias("bands")
        ),
        "word_classes",
    )
    values = classes.select("head", F.posexplode("bands").alias("band", "value"))
    shared = stored(
        values.groupBy("band", "value").agg(F.min("head").alias("b"), F.count("head").alias("n")).where("n > 1"), "shared_bands"
    )
    sharing = join_keys(values, shared, ["band", "value"], BANDS * classes.count())
    groups = components(sharing.select(F.col("head").alias("a"), "b"))
    blocks = groups.groupBy("component").agg(F.ceil(F.count("node") / BLOCK).cast("int").alias("blocks"))
    members = (
        groups.join(blocks, "component")
        .join(classes.select(F.col("head").alias("node"), "copies"), "node")
        .select("component", F.col("node").alias("doc_id"), "copies", "blocks", F.expr("pmod(xxhash64(node), blocks)").alias("block"))
    )
    meetings = (
        docs.join(members, "doc_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "component",
            F.least("block", "other").alias("first"),
            F.greatest("block", "other").alias("second"),
            "block",
            "doc_id",
            "copies",
            "text",
        )
    )
    keys = ["component", "first", "second"]
    links = stored(
        meetings.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link, "doc_id long, linked_to long, links long"),
        "links",
    )
    linked = components(links.select(F.col("doc_id").alias("a"), F.col("linked_to").alias("b")))
    counted = links.groupBy(F.col("doc_id").alias("head")).agg(F.sum("links").alias("links"))
    found = stored(
        classes.select("words", "head", "copies")
        .join(counted, "head", "left")
        .join(linked.withColumnRenamed("node", "head"), "head", "left")
        .select(
            "words",
            F.coalesce("component", "head").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.col("copies").alias("n"),
        ),
        "classes",
    )
    alone = signed.where("words IS NULL").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return join_keys(signed, found, ["words"], signed.count()).select("doc_id", "class_id", "n_links").unionByName(alone)


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those whose class has a document with a smaller id."""
    return docs.join(near_copies(docs).where("doc_id != class_id").select("doc_id"), "doc_id", "left_anti").select(
        *[F.col(f"`{name}`") for name in docs.columns]
    )
