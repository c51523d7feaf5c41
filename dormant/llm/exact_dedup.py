"""Exact copies by an extendible-hash index.

Texts are hashed to 64 bits. A directory over the leading bits points to
buckets; while a bucket is overfull, the directory doubles and the bucket is
split by the next bit. The rows are written to the shared folder by bucket.
There each owner task reads the files of its buckets, which are ranges of
hashes, chains the rows whose hashes collide and compares their bytes, so texts
count as copies only if they are identical. A lost owner task reads its files
again; nothing is shuffled a second time.

A bucket filled by a single hash can't be split by more bits. Its rows are
combined before the shuffle instead, so a text that makes up a third of the
corpus reaches its owner as a few rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dormant.llm.storage import new_folder, stored
from dormant.session import unique_name

#: Rows a bucket holds before it is split, and the bits a directory may use. With more rows than
#: 2 ** (BITS - 1) such buckets hold, each bucket holds more, and the directory stays as large.
BUCKET_ROWS, BITS = 1024, 16
#: Bytes of text that an owner task reads, and the most owner tasks that a bucketed table can have.
OWNER_BYTES, MOST_OWNERS = 32 << 20, 100_000


def directory(counts: dict[int, int], capacity: int) -> list[int]:
    """The bucket of each directory entry, for the number of rows under each value of the leading ``BITS`` bits.

    >>> len(directory({}, 10)), sorted(set(directory({0: 8, 1 << 15: 8}, 10)))
    (1, [0, 1])
    """
    entries, buckets, depth = [0], 1, 0
    while depth < BITS:
        rows = [0] * buckets
        for prefix, count in counts.items():
            rows[entries[prefix >> BITS - depth]] += count
        if max(rows) <= capacity:
            break
        depth += 1
        doubled = [bucket for bucket in entries for _ in range(2)]
        for entry in range(1, len(doubled), 2):
            if rows[doubled[entry]] > capacity:
                doubled[entry] = buckets
                buckets += 1
        entries = doubled
    order = {bucket: place for place, bucket in enumerate(dict.fromkeys(entries))}  # neighbours share a range
    return [order[bucket] for bucket in entries]


@dataclass(frozen=True)
class HashIndex:
    """The rows of a table: those in the files of ordinary buckets, and those under overfull single hashes."""

    spread: DataFrame
    hot: DataFrame
    hash: str
    bucket: str

    def chain(self) -> Window:
        """Rows with the same text, largest ``doc_id`` first; the owner task compares bytes."""
        return Window.partitionBy(self.bucket, self.hash, _text()).orderBy(F.desc_nulls_last("doc_id"))


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _leading_bits(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - BITS).cast("int")


def bucket_files(rows: DataFrame, bucket: str, owners: int) -> DataFrame:
    """Write ``rows`` to the shared folder, each bucket in the files of one of ``owners`` tasks.

    Spark reads such files without a shuffle only by way of its catalog. The
    entry goes as soon as the table is read; the files stay.
    """
    spark, name = rows.sparkSession, unique_name("hash_index")
    files = rows.repartition(owners, bucket).write.bucketBy(owners, bucket).option("compression", "zstd")
    files.format("parquet").option("path", new_folder(spark, "hash_index")).saveAsTable(name)
    index = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return index


def hash_index(docs: DataFrame) -> HashIndex:
    """Hash the texts of ``docs`` and write the index to the shared folder."""
    hashed, bucket = unique_name("hash"), unique_name("bucket")
    rows = docs.withColumn(hashed, F.xxhash64(_text()))
    capacity = max(BUCKET_ROWS, docs.count() >> BITS - 1)
    by_hash = rows.groupBy(F.col(hashed).alias("hash")).agg(
        F.count(F.lit(1)).alias("count"), F.sum(F.octet_length(_text()).cast("long")).alias("bytes")
    )
    # At most 2 ** BITS rows of leading bits and as many overfull hashes.
    found = (
        by_hash.groupBy(
            _leading_bits(F.col("hash")).alias("prefix"),
            F.when(F.col("count") > capacity, F.col("hash")).alias("overfull"),
        )
        .agg(F.sum("count").alias("rows"), F.sum("bytes").alias("bytes"))
        .collect()
    )
    entries = directory({row.prefix: row.rows for row in found if row.overfull is None}, capacity)
    depth = len(entries).bit_length() - 1
    of_entry = F.split(F.lit(",".join(map(str, entries))), ",").cast("array<int>")
    entry = F.shiftright(_leading_bits(F.col(hashed)), BITS - depth)
    is_hot = F.col(hashed).isin([row.overfull for row in found if row.overfull is not None])
    owners = 1 + sum(row.bytes for row in found if row.overfull is None) // OWNER_BYTES
    spread = bucket_files(rows.where(~is_hot).withColumn(bucket, F.get(of_entry, entry)), bucket, min(owners, MOST_OWNERS))
    return HashIndex(spread, rows.where(is_hot), hashed, bucket)


def exact_copies(docs: DataFrame) -> DataFrame:
    """For each row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of the rows with equal texts the one with the largest ``doc_id`` stays;
    ``keep_id`` is its id and ``group_size`` the number of such rows. A null
    text equals an empty one. A null id is smaller than any other; of rows
    that share text and id, one stays. Only ``doc_id`` and ``text`` are read.
    The result is kept as a table in the shared folder.
    """
    index = hash_index(docs.select("doc_id", "text"))
    digest = F.sha2(_text(), 256).alias("text_sha256")
    chain = index.chain()
    group = chain.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spread = index.spread.select(
        "doc_id",
        F.max("doc_id").over(group).alias("keep_id"),
        F.count(F.lit(1)).over(group).alias("group_size"),
        (F.row_number().over(chain) == 1).alias("kept"),
        digest,
    )
    groups = (
        index.hot.groupBy(_text().alias("text"))
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("keep_id", "group_size", digest)
    )
    same = Window.partitionBy("doc_id", "text_sha256").orderBy("doc_id")
    hot = index.hot.select("doc_id", digest).join(groups, "text_sha256").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.row_number().over(same) == 1)).alias("kept"),
        "text_sha256",
    )
    return stored(spread.unionByName(hot), "exact_copies")


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``exact_copies`` keeps, with all their columns."""
    index = hash_index(docs)
    place = unique_name("place")
    spread = index.spread.withColumn(place, F.row_number().over(index.chain())).where(F.col(place) == 1)
    newest = F.max_by(F.struct(*[F.col(f"`{name}`") for name in docs.columns]), F.struct("doc_id"))
    hot = index.hot.groupBy(_text().alias(place)).agg(newest.alias("row")).select("row.*")
    return spread.select(*[F.col(f"`{name}`") for name in docs.columns]).unionByName(hot)
