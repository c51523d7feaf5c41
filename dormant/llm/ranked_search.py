"""Ranked search for texts by term-at-a-time scoring with a limited set of accumulators.

Documents are indexed in blocks, each by the task that reads it. A query's
terms are taken rarest first, and every document that holds one gets an
accumulator for its score. Once the terms that remain can't lift a new document
to the kth partial score, no accumulators are added; those that exist are
still updated by every term, so the scores of the best are exact. The best
documents of the blocks are then merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dormant.llm.batches import text_slices
from dormant.llm.storage import stored

#: Digits, letters and all characters beyond ASCII form terms; A-Z are lower-cased, all else parts terms.
LETTERS = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)
)
#: Bytes of query texts that one pass over the documents answers; more queries take more passes.
QUERY_BYTES = 16 << 20
#: Postings of a block that are scored together.
POSTINGS = 2_000_000
#: A term's effect levels off with its uses: twice as fast in short texts, by this share of a text's relative length.
DAMPING, LENGTH_SHARE = 8, 90


def terms(text: bytes) -> list[bytes]:
    """The terms of a text.

    >>> terms(b"It's 1,000")
    [b'it', b's', b'1', b'000']
    """
    return text.translate(LETTERS).split()


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


@dataclass(frozen=True)
class Query:
    """An item's terms, by number and rarest first, with their weights."""

    item_id: int | None
    terms: np.ndarray
    weights: np.ndarray


class Block:
    """The postings of a block of documents by term: places of documents and uses of the term, damped by length."""

    def __init__(self, doc_ids: np.ndarray, damping: np.ndarray, found: np.ndarray, document: np.ndarray, uses: np.ndarray):
        order = np.argsort(found, kind="stable")
        self.doc_ids, self.documents = doc_ids, document[order]
        self.effect = 1_000_000_000 * uses[order] // (1000 * uses[order] + DAMPING * damping[self.documents])
        numbers, starts = np.unique(found[order], return_index=True)
        ends = np.append(starts[1:], len(found))
        self.postings = {int(number): slice(start, end) for number, start, end in zip(numbers, starts, ends)}
        self.largest = {number: int(self.effect[some].max()) for number, some in self.postings.items()}

    def best(self, query: Query, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents, fewer if fewer have a score above 0."""
        held = [(int(term), int(weight)) for term, weight in zip(query.terms, query.weights) if int(term) in self.postings]
        left = sum(weight * self.largest[term] for term, weight in held)
        scores, open_to_all = np.zeros(len(self.doc_ids), np.int64), True
        for term, weight in held:
            some = self.postings[term]
            documents, gained = self.documents[some], weight * self.effect[some]
            if open_to_all and np.count_nonzero(scores) >= k:
                open_to_all = left >= np.partition(scores, -k)[-k]  # a tie may still win by its id
            if not open_to_all:
                old = scores[documents] > 0
                documents, gained = documents[old], gained[old]
            scores[documents] += gained
            left -= weight * self.largest[term]
        some = np.flatnonzero(scores)
        if len(some) > k:
            some = some[scores[some] >= np.partition(scores[some], -k)[-k]]
        some = some[np.lexsort((self.doc_ids[some], -scores[some]))][:k]
        return self.doc_ids[some], scores[some]


def find_postings(docs: DataFrame, number_of: dict[bytes, int]) -> DataFrame:
    """Per document: ``doc_id``, its ``length`` in terms, and number and uses of each query term that it holds."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            lengths, found, uses = [], [], []
            for text in batch.column("text").to_pylist():
                words = terms(text or b"")
                known = Counter(map(number_of.get, words))
                known.pop(None, None)
                lengths.append(len(words))
                found.append(list(known))
                uses.append(list(known.values()))
            kinds = [pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]
            columns = map(pa.array, (lengths, found, uses), kinds)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "length", "terms", "uses"])

    return docs.mapInArrow(index, "doc_id long, length long, terms array<int>, uses array<int>")


def answer(docs: DataFrame, items: list[tuple[int | None, list[bytes]]], k: int) -> DataFrame:
    """The best ``k`` documents of each block for every item."""
    number_of = {word: number for number, word in enumerate(dict.fromkeys(word for _, words in items for word in words))}
    indexed = stored(find_postings(docs, number_of), "postings")
    totals = indexed.agg(F.count(F.when(F.col("length") > 0, 1)).alias("documents"), F.sum("length").alias("terms")).first()
    # A row per query term.
    holding = indexed.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    weights = np.zeros(len(number_of), np.int64)
    for term, count in zip(*(column.to_pylist() for column in holding.columns)):
        weights[term] = term_weight(totals.documents, count)
    queries = []
    for item_id, words in items:
        numbers = np.array([number_of[word] for word in words], int)
        order = np.argsort(-weights[numbers], kind="stable")
        queries.append(Query(item_id, numbers[order], weights[numbers][order]))
    documents, total = totals.documents, totals.terms or 1

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in blocks(batches):
            found, uses = (some.column(name).combine_chunks() for name in ("terms", "uses"))
            length = some.column("length").to_numpy()
            damping = 100 - LENGTH_SHARE + LENGTH_SHARE * length * documents // total
            document = np.repeat(np.arange(len(length)), found.value_lengths().to_numpy())
            held = [column.flatten().to_numpy().astype(np.int64) for column in (found, uses)]
            block = Block(some.column("doc_id").to_numpy(), damping, held[0], document, held[1])
            best = [block.best(query, k) for query in queries]
            counts = [len(ids) for ids, _ in best]
            item_ids = pa.array([query.item_id for query in queries], pa.int64()).take(pa.array(np.repeat(np.arange(len(queries)), counts)))
            columns = [pa.array(np.concatenate(column), pa.int64()) for column in zip(*best)]
            yield pa.RecordBatch.from_arrays([item_ids, *columns], ["item_id", "doc_id", "score"])

    return indexed.where("size(terms) > 0").mapInArrow(rank, "item_id long, doc_id long, score long")


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in tables of about ``POSTINGS`` postings."""
    held, postings = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            some = batch.slice(start, 1000)
            held.append(some)
            postings += len(some.column("terms").flatten())
            if postings >= POSTINGS:
                yield pa.Table.from_batches(held)
                held, postings = [], 0
    if held:
        yield pa.Table.from_batches(held)


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each row of ``queries`` best: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    A document's score is the sum, over the item's different terms, of the
    term's weight times its damped uses in the document. Only documents with a
    score above 0 are returned, the highest first and equal ones by ascending
    ``doc_id``.

    Null and empty texts have no terms: such documents are never found, and
    such items find nothing. Rows that share a ``doc_id`` are documents of
    their own; items that share an ``item_id`` are asked as one text. Rows without an
    id are left out. Only ``doc_id``, ``item_id`` and ``text`` are read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text")).where("doc_id IS NOT NULL")
    asked = stored(queries.select(F.col("item_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text")).where("item_id IS NOT NULL"), "queries")
    passes = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_BYTES
    found = None
    for number in range(passes):
        items: dict[int, dict[bytes, None]] = {}
        for row in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect():
            items.setdefault(row.item_id, {}).update(dict.fromkeys(terms(bytes(row.text or b""))))
        best = answer(docs, [(item_id, list(words)) for item_id, words in items.items()], k)
        found = found.unionByName(best) if found else best
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
