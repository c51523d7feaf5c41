"""Packing training examples into sequences under several limits at once.

A sequence may hold so many tokens, so many segments (pieces of examples) and
so many tokens that bear loss. Examples are placed by the dot-product
heuristic of vector bin packing: of the examples that fit, the open sequence
takes the one whose needs point most in the direction of what is left of the
three limits. A gap that no example fits is closed with a piece cut from one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormant.llm.batches import text_slices, texts
from dormant.llm.tokenizing import word_encoder

#: Examples a task chooses among; it is no limit on what is packed.
POOL = 512

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 512
    loss_tokens: int = 4096


@dataclass
class Example:
    """What is left of an example: its ids from ``start`` on; those before ``prompt`` bear no loss."""

    doc_id: int | None
    ids: np.ndarray
    start: int
    prompt: int

    def needs(self) -> tuple[int, int, int]:
        left = len(self.ids) - self.start
        return left, 1, len(self.ids) - max(self.start, min(self.prompt, len(self.ids)))

    def longest(self, tokens: int, loss_tokens: int) -> int:
        """Tokens of the longest piece from ``start`` on that keeps within both."""
        free = max(0, self.prompt - self.start)
        return min(len(self.ids) - self.start, tokens, free + loss_tokens)


class Packer:
    """Packs a stream of examples; ``place`` fills one sequence at a time."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self.pool: list[Example] = []
        self.needs = np.zeros((0, 3))
        self.sequences = 0

    def add(self, examples: list[Example]) -> None:
        self.pool += examples
        self.needs = np.array([one.needs() for one in self.pool], float).reshape(-1, 3)

    def waiting(self) -> int:
        return int(self.needs[:, 0].sum())

    def place(self) -> list[tuple[Example, int, int, int]]:
        """Fill a sequence: (example, start, length, offset) of its pieces.

        If the longest examples that one sequence may hold don't fill it, it is
        filled to a power of two, a length at which sequences need no padding.
        """
        most = int(np.sort(self.needs[:, 0])[-self.limits.segments :].sum())
        size = min(self.limits.tokens, 1 << most.bit_length() - 1)
        full = np.array([size, self.limits.segments, self.limits.loss_tokens], float)
        room, pieces = full.copy(), []
        while self.pool and (room > 0).all():
            fits = (self.needs <= room).all(axis=1)
            if room[1] == 1:  # the last segment has to fill the sequence
                fits &= self.needs[:, 0] == room[0]
            if fits.any():
                chosen = int(np.argmax(np.where(fits, self.needs / full @ (room / full), -1)))
            else:
                chosen = int(np.argmax(self.needs[:, 0]))
            example = self.pool[chosen]
            length = example.longest(int(room[0]), int(room[2]))
            loss = max(0, example.start + length - max(example.start, example.prompt))
            pieces.append((example, example.start, length, int(size - room[0])))
            room -= (length, 1, loss)
            example.start += length
            if example.start == len(example.ids):
                self.pool[chosen] = self.pool[-1]
                self.needs[chosen] = self.needs[-1]
                self.pool.pop()
                self.needs = self.needs[:-1]
            else:
                self.needs[chosen] = example.needs()
        self.sequences += 1
        return pieces


def packed(examples: Iterable[list[Example]], limits: Limits, first_id: int) -> Iterator[pa.RecordBatch]:
    """Pieces of all examples; sequences are numbered from ``first_id``."""
    packer = Packer(limits)

    def fill(least: int) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        while packer.pool and (len(packer.pool) > least or packer.waiting() > (least and POOL * limits.tokens)):
            number = first_id + packer.sequences
            for example, start, length, offset in packer.place():
                piece = example.ids[start : start + length].astype("<u4").tobytes()
                rows.append((example.doc_id, start, length, len(example.ids), number, offset, piece))
            if len(rows) > 1000:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    for some in examples:
        packer.add(some)
        yield from fill(POOL)
    yield from fill(0)


def batch_of(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 6 + [pa.binary()]
    names = [part.split()[0] for part in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, limits: Limits = Limits(), prompt: str | None = None
) -> DataFrame:
    """Encode each whole text, add ``end_id`` and pack all tokens into sequences.

    ``prompt`` names an optional column with the part of the text, at its
    start, that bears no loss; without it every token bears loss. Returns one
    row per piece: ``doc_id``, ``start`` (in its document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (in its sequence) and ``ids``
    (little-endian unsigned 32-bit).

    Null texts count as empty and consist of the end id. Rows that share an id
    are packed as examples of their own. Every task packs the documents it
    reads, so nothing is shuffled. Its last few sequences are shorter, at
    powers of two, and so are those of examples too short to fill a sequence
    within the limit on segments. Only ``doc_id``, ``text`` and ``prompt`` are read.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)

        def examples() -> Iterator[list[Example]]:
            for batch in text_slices(batches, "text"):
                ids = [np.append(one, end_id) for one in map(encoder.encode, texts(batch))]
                free = [len(encoder.encode(one)) for one in texts(batch, "prompt")] if prompt else [0] * len(ids)
                yield [Example(*one) for one in zip(batch.column("doc_id").to_pylist(), ids, [0] * len(ids), free)]

        yield from packed(examples(), limits, TaskContext.get().partitionId() << 32)

    columns = [F.col("doc_id").cast("long"), F.col("text").cast("string")]
    columns += [F.col(prompt).cast("string").alias("prompt")] if prompt else []
    return docs.select(*columns).mapInArrow(pack, PIECES)
