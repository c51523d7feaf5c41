"""Drawing documents that resemble a target corpus, by importance over hashed word n-grams.

Features are runs of words, hashed into buckets. A bucket's gain is the log
ratio of its frequency in the target to that in the corpus, and documents are
drawn without replacement in proportion to their mean gain (Gumbel top-k).

Words never go on across a line break, so texts are cut into lines there.
Corpora repeat lines such as menus and licences many times: each distinct line
is counted once and its counts are multiplied by its occurrences. N-grams that
run over a line break are counted in the texts and added.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dormant.llm.batches import text_slices
from dormant.llm.storage import stored

#: Digits, letters and all characters beyond ASCII form words; A-Z are lower-cased, all else parts words.
LETTERS = bytes(
    byte + 32 if chr(byte).isupper() and byte < 128 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)
)
#: Words or lines that a worker remembers, and the longest line.
REMEMBERED, LONGEST_LINE = 1_000_000, 400


@dataclass(frozen=True)
class Features:
    """All runs of one to ``longest`` words, hashed into ``buckets``."""

    longest: int = 1
    buckets: int = 10_000

    def of_words(self, words: list[bytes]) -> list[int]:
        """The bucket of each run of words.

        >>> len(Features(longest=2).of_words([b"a", b"b", b"c"]))
        5
        """
        runs = [b" ".join(words[at : at + size]) for size in range(2, self.longest + 1) for at in range(len(words) - size + 1)]
        return [crc32(run) % self.buckets for run in [*words, *runs]]

    def across(self, lines: list[list[bytes]]) -> list[int]:
        """The bucket of each run that begins in one line and ends in a later one.

        >>> len(Features(longest=3).across([[b"a", b"b"], [], [b"c"]]))
        2
        """
        if self.longest == 1 or len(lines) < 2:
            return []
        words = [word for line in lines for word in line]
        found, before = [], 0
        for end in dict.fromkeys(accumulate(map(len, lines))):
            for start in range(max(before, end - self.longest + 1), end):
                for stop in range(end + 1, min(start + self.longest, len(words)) + 1):
                    found.append(crc32(b" ".join(words[start:stop])) % self.buckets)
            before = end
        return found


def words_of(line: bytes) -> list[bytes]:
    """The words of a line.

    >>> words_of("It's Über-1\\t".encode()) == ["it", "s", "Über".encode(), "1"] or words_of(b"It's 1")
    [b'it', b's', b'1']
    """
    return line.translate(LETTERS).split()


def bucket_counts(texts: DataFrame, features: Features) -> np.ndarray:
    """How many features all of ``texts`` hold in each bucket."""

    def add_up(slices: Iterator[tuple[list[list[int]], list[int]]]) -> pa.RecordBatch:
        found = np.zeros(features.buckets, np.int64)
        for buckets, times in slices:
            each = np.repeat(times, list(map(len, buckets)))
            found += np.bincount(np.fromiter(chain.from_iterable(buckets), int), each, features.buckets).astype(np.int64)
        used = np.flatnonzero(found)
        return pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["bucket", "n"])

    def in_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some = text_slices(batches, "line")
        yield add_up(([features.of_words(words_of(line)) for line in one.column("line").to_pylist()], one.column("times").to_pylist()) for one in some)

    def over_breaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some = text_slices(batches, "text")
        texts = ([[words_of(line) for line in text.split(b"\n")] for text in one.column("text").to_pylist()] for one in some)
        yield add_up(([features.across(lines) for lines in one], [1] * len(one)) for one in texts)

    texts = texts.select(F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count("line").alias("times"))
    counts = lines.select(F.col("line").cast("binary"), "times").mapInArrow(in_lines, "bucket long, n long")
    if features.longest > 1:
        counts = counts.unionByName(texts.select(F.col("text").cast("binary")).mapInArrow(over_breaks, "bucket long, n long"))
    summed = counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()  # a row per bucket
    found = np.zeros(features.buckets, np.int64)
    found[summed.column("bucket").to_numpy()] = summed.column("n").to_numpy()
    return found


def gains(corpus: np.ndarray, target: np.ndarray) -> list[int]:
    """Thousandths of each bucket's log ratio of target to corpus frequency, with add-one smoothing, rounded down."""
    in_corpus, in_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return [math.floor(1000 * math.log((t + 1.0) * in_corpus / ((s + 1.0) * in_target))) for s, t in zip(corpus.tolist(), target.tolist())]


class LineGains(dict[bytes, tuple[int, int, int]]):
    """By line: its words, its features and the sum of their gains, worked out once."""

    def __init__(self, features: Features, gain: list[int]):
        super().__init__()
        self.features, self.gain, self.of_word = features, gain, {}

    def __missing__(self, line: bytes) -> tuple[int, int, int]:
        words = words_of(line)
        if self.features.longest == 1:
            total = 0
            for word in words:
                known = self.of_word.get(word)
                if known is None:
                    known = self.of_word[word] = self.gain[crc32(word) % self.features.buckets]
                total += known
            found = len(words), len(words), total
        else:
            buckets = self.features.of_words(words)
            found = len(words), len(buckets), sum(self.gain[bucket] for bucket in buckets)
        if len(line) <= LONGEST_LINE:
            self[line] = found
        return found

    def of_text(self, text: bytes) -> tuple[int, int, int]:
        """Words, features and gains of a whole text."""
        lines = text.split(b"\n")
        across = self.features.across([words_of(line) for line in lines]) if self.features.longest > 1 else []
        words, features, gain = map(sum, zip(*[self[line] for line in lines]))
        for held in (self, self.of_word):
            if len(held) > REMEMBERED:
                held.clear()
        return words, features + len(across), gain + sum(self.gain[bucket] for bucket in across)


def gumbel(seed: int) -> Column:
    """Thousandths of a Gumbel variate that depends on the seed and ``doc_id`` alone, rounded down."""
    digits = F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, features: Features = Features(), seed: int = 2024
) -> DataFrame:
    """Draw ``percent`` per cent of the documents with at least ``least_words`` words, like the texts of ``target``.

    Returns a row per document: ``doc_id``, ``n_features``, ``weight`` (the
    mean gain of its features, in thousandths), ``score`` (the weight with its
    random part) and ``rank``, from 1 for the highest score; null if the
    document isn't drawn. Equal scores are ranked by ascending ``doc_id``.

    A null or empty text has no features and the weight 0. Rows that share an
    id are drawn each, and a null id comes last among equal scores. With an
    empty target all documents still get a weight. Only ``doc_id`` and
    ``text`` are read.
    """
    gain = gains(bucket_counts(docs, features), bucket_counts(target, features))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LineGains(features, gain)
        for batch in text_slices(batches, "text"):
            found = [known.of_text(text or b"") for text in batch.column("text").to_pylist()]
            rows = [(words, n, total // n if n else 0) for words, n, total in found]
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_features", "weight"])

    weighed = stored(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
        .mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
        .withColumn("score", F.col("weight") + gumbel(seed))
        .withColumn("enough", F.col("n_words") >= least_words),
        "weighed_documents",
    )
    # A row's number holds its partition and its place there, so the rows before it are known from the sizes of partitions.
    order = [F.desc("enough"), F.desc("score"), F.asc_nulls_last("doc_id")]
    ordered = stored(weighed.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), "ordered_documents")
    part = F.shiftright("place", 33).cast("int")
    sizes = Counter({row.part: row["count"] for row in ordered.groupBy(part.alias("part")).count().collect()})
    before = list(accumulate((sizes[number] for number in range(max(sizes, default=0) + 1)), initial=0))
    drawn = ordered.where("enough").count() * percent // 100
    rank = F.get(F.split(F.lit(",".join(map(str, before))), ",").cast("array<long>"), part) + F.col("place") % (1 << 33) + 1
    return ordered.select("doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))
