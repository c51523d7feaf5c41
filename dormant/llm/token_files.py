"""Token files: a corpus as frequency-ranked ids in variable-length bytes.

Each id is replaced by its rank by frequency (0 for the most frequent), so
frequent tokens take one byte. A rank takes one to four little-endian bytes;
two-bit lengths of four ranks share a control byte, and control bytes are kept
apart from data bytes. Reading looks up each control byte in a table of byte
masks, so numpy decodes a document without a loop over its tokens.

A folder of token files holds two Parquet tables:

``ranks``   ``rank``, ``token_id``
``tokens``  one row per document in ascending order of ``doc_id``: ``shard``,
            ``shard_start`` (tokens before it in its shard), ``doc_id``,
            ``n_tokens``, ``control``, ``data``
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormant.llm.batches import text_slices, texts
from dormant.llm.storage import stored
from dormant.llm.tokenizing import word_encoder

#: For each control byte, which of the 16 bytes of four ranks are stored.
MASKS = np.array(
    [[place < (control >> 2 * rank & 3) + 1 for rank in range(4) for place in range(4)] for control in range(256)]
)


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of an array of ranks.

    >>> pack_ranks(np.array([1, 300]))
    (b'\\x04', b'\\x01,\\x01')
    """
    filled = np.zeros(-(-len(ranks) // 4) * 4, "<u4")
    filled[: len(ranks)] = ranks
    codes = (filled > 0xFF).astype(np.uint8) + (filled > 0xFFFF) + (filled > 0xFFFFFF)
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = filled.view(np.uint8).reshape(-1, 16)[MASKS[control]]
    return control.tobytes(), data[: len(data) - (len(filled) - len(ranks))].tobytes()


def unpack_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ranks that ``pack_ranks`` packed."""
    masks = MASKS[np.frombuffer(control, np.uint8)].reshape(-1, 4)[:count]
    ranks = np.zeros((count, 4), np.uint8)
    ranks[masks] = np.frombuffer(data, np.uint8)
    return ranks.view("<u4").ravel()


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids`` (in the encoder's own integer type) of each whole text, ``end_id`` last."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in text_slices(batches, "text"):
            end = np.array([end_id], encoder.dtype).tobytes()
            ids = [one.tobytes() + end for one in map(encoder.encode, texts(batch))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids binary"
    )


def count_tokens(tokens: DataFrame, kind: np.dtype) -> DataFrame:
    """``token_id`` and its number of uses; each task sums its own before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in text_slices(batches, "ids"):
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind)
            found = np.bincount(ids, minlength=len(total))
            found[: len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token_id", "uses"])

    return tokens.select("ids").mapInArrow(count, "token_id long, uses long").groupBy("token_id").agg(
        F.sum("uses").alias("uses")
    )


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every text of ``docs`` and write token files to the new folder ``path``.

    Null texts count as empty and hold the end id alone. Documents with a null
    id come first; documents that share an id follow each other. Only
    ``doc_id`` and ``text`` are read, so further columns don't matter.
    """
    spark = docs.sparkSession
    kind = word_encoder(tokenizer_path).dtype
    tokens = stored(tokenized(docs, tokenizer_path, end_id), "tokens")
    # One row per vocabulary entry, so the driver can hold them at any corpus size.
    by_use = [row.token_id for row in count_tokens(tokens, kind).orderBy(F.desc("uses"), "token_id").collect()]
    spark.createDataFrame(list(enumerate(by_use)), "rank int, token_id int").coalesce(1).write.parquet(f"{path}/ranks")
    rank_of = np.zeros(max(by_use, default=0) + 1, "<u4")
    rank_of[by_use] = np.arange(len(by_use))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        for batch in text_slices(batches, "ids"):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                ranks = rank_of[np.frombuffer(ids, kind)]
                rows.append((shard, start, doc_id, len(ranks), *pack_ranks(ranks)))
                start += len(ranks)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*rows), TOKEN_SCHEMA.types)], schema=TOKEN_SCHEMA
            )

    (
        tokens.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "ids")
        .mapInArrow(pack, "shard int, shard_start long, doc_id long, n_tokens long, control binary, data binary")
        .write.option("compression", "zstd")
        .parquet(f"{path}/tokens")
    )


TOKEN_SCHEMA = pa.schema(
    [
        ("shard", pa.int32()),
        ("shard_start", pa.int64()),
        ("doc_id", pa.int64()),
        ("n_tokens", pa.int64()),
        ("control", pa.binary()),
        ("data", pa.binary()),
    ]
)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit)."""
    tokens = spark.read.parquet(f"{path}/tokens")
    ranks = spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()
    token_of = np.array([row.token_id for row in ranks], "<u4")
    # One row per file.
    shards = tokens.groupBy("shard").agg(F.sum("n_tokens").alias("n")).orderBy("shard").collect()
    before = dict(zip([row.shard for row in shards], np.cumsum([0, *(row.n for row in shards)]).tolist()))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "data"):
            shard, start, doc_id, counts, control, data = (column.to_pylist() for column in batch.columns)
            ids = [token_of[unpack_ranks(*one)].tobytes() for one in zip(control, data, counts)]
            starts = [before[one] + at for one, at in zip(shard, start)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(starts, pa.int64()), batch.column("n_tokens"), pa.array(ids, pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"],
            )

    return tokens.select(*TOKEN_SCHEMA.names).mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")
