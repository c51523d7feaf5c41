"""Secrets in texts: assignments, access keys and hexadecimal keys by pattern, other random strings by token efficiency.

A tokenizer's vocabulary holds what people write, so words, names and paths
need few tokens for their length. Random strings match nothing in it: their
characters per token stay low. Strings that only look random because they
identify something public, such as digests, UUIDs or numbers, are left out.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormant.llm.batches import text_slices, texts

#: Kinds of spans in the order in which they are listed.
ASSIGN, ACCESS, HEX, RANDOM = KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_VALUE = 6

#: Strings that may be random: long enough, and of the letters of common encodings.
_STRING = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Digests of common lengths (MD5 to SHA-512), UUIDs, and identifiers without letters.
_PUBLIC = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9+/_=-]+)",
    re.IGNORECASE,
)
#: A random string has fewer characters per token; base64 has about 1.4, invented words 2.2 or more.
MOST_EFFICIENT = 1.9
#: Characters encoded at a time, since merging takes longer than in proportion to a string's length.
PIECE = 1000

#: How the tokenizer's vocabulary expects texts to be split.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Span = tuple[int, int, str]


@lru_cache(maxsize=1)
def vocabulary(path: str) -> tiktoken.Encoding:
    """The tokenizer of a file of ranks, once per worker."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def efficiency(text: str, encoding: tiktoken.Encoding) -> float:
    """Characters per token."""
    return len(text) / sum(len(encoding.encode_ordinary(text[start : start + PIECE])) for start in range(0, len(text), PIECE))


def known_spans(text: str) -> list[Span]:
    """Start, end and kind of what the patterns find; matches of one kind don't overlap.

    >>> known_spans("Token: 'abc.def', token=short")
    [(0, 15, 'assign')]
    """
    found = [(*one.span(), ASSIGN) for one in _ASSIGN.finditer(text) if len(one[2]) >= LEAST_VALUE]
    found += [(*one.span(), ACCESS) for one in _ACCESS.finditer(text)]
    found += [(*one.span(), HEX) for one in _HEX.finditer(text)]
    return found


def random_spans(text: str, known: list[Span], encoding: tiktoken.Encoding) -> list[Span]:
    """Strings that no vocabulary explains and that no known span touches."""
    found, covered = [], bytearray(len(text) if known else 0)
    for start, end, _ in known:
        covered[start:end] = b"\1" * (end - start)
    for one in _STRING.finditer(text):
        start, end = one.span()
        if _PUBLIC.fullmatch(one[0]) or any(covered[start:end]):
            continue
        if efficiency(one[0], encoding) < MOST_EFFICIENT:
            found.append((start, end, RANDOM))
    return found


def find_secrets(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``spans`` of every row: structs of ``kind``, ``start`` and ``end``, in the order of the text.

    Places are code points, ends exclusive; spans with equal starts are in the
    order of ``KINDS``. Whole texts are searched, however long. A null or
    empty text has no spans, and repeated rows are searched each. Only
    ``doc_id`` and ``text`` are read. ``ranks_path`` is a file of a
    vocabulary's tokens and ranks.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary(ranks_path)
        for batch in text_slices(batches, "text"):
            rows = []
            for text in texts(batch):
                known = known_spans(text)
                spans = sorted(known + random_spans(text, known, encoding), key=lambda span: (span[0], KINDS.index(span[2])))
                rows.append([{"kind": kind, "start": start, "end": end} for start, end, kind in spans])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        search, "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    )
