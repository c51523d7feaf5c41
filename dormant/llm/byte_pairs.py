"""Byte-pair encoding with certain cuts, and decoding.

A pair of bytes that occurs inside no vocabulary token can't be joined by any
merge. So a text can be cut between the two bytes, and the fragments can be
encoded apart from each other and joined. Fragments recur, so each is merged
once per worker.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormant.llm.batches import text_slices, texts
from dormant.llm.tokenizing import LONGEST_WORD, WORD_GAP

#: How byte-level tokenizers split a text before merging: contractions, words, numbers, signs, white space.
PATTERN = regex.compile(r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Fragments and words that a worker remembers.
MOST_HELD = 1_000_000
#: Fragments up to this length are merged by looking through all neighbours.
SHORT = 24
#: A rank after that of every merge.
NO_MERGE = 1 << 60


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + place): byte for place, byte in enumerate(hidden)}


class Remembered(dict):
    """What ``work`` gives for each key, kept for short keys."""

    def __init__(self, work: Callable[[str | bytes], bytes]):
        super().__init__()
        self.work = work

    def __missing__(self, key: str | bytes) -> bytes:
        result = self.work(key)
        if len(key) <= LONGEST_WORD:
            self[key] = result
        return result


class BytePairs:
    """A byte-level vocabulary with its merges, read from a ``tokenizers`` file."""

    def __init__(self, path: str):
        file = json.loads(Path(path).read_text(encoding="utf-8"))
        letters = byte_letters()
        self.special = {token["content"]: token["id"] for token in file["added_tokens"]}
        self.ids = {
            bytes(letters[letter] for letter in token): number
            for token, number in file["model"]["vocab"].items()
            if token not in self.special
        }
        self.tokens = {number: token for token, number in self.ids.items()}
        self.tokens |= {number: token.encode() for token, number in self.special.items()}
        #: The rank of each merge, and the token that the merge of each rank gives.
        self.merges: dict[tuple[int, int], int] = {}
        self.joined: list[int] = []
        for rank, merge in enumerate(file["model"]["merges"]):
            left, right = (bytes(letters[x] for x in part) for part in (merge.split(" ") if isinstance(merge, str) else merge))
            self.merges[self.ids[left], self.ids[right]] = rank
            self.joined.append(self.ids[left + right])
        self.letters = [self.ids[bytes([byte])] for byte in range(256)]
        self.inside = {pair for token in self.ids for pair in zip(token, token[1:])}
        self.special_text = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.words = Remembered(lambda word: self.encode_part(" " + word))
        self.fragments = Remembered(self.fragment_ids)

    def merge(self, fragment: bytes) -> list[int]:
        """Join neighbours by the earliest merge, leftmost first, until none is left."""
        if len(fragment) > SHORT:
            return self.merge_long(fragment)
        ids = [self.letters[byte] for byte in fragment]
        rank_of = self.merges.get
        # The rank of the merge of each token with the next one; the last token has none.
        ranks = [*(rank_of(pair, NO_MERGE) for pair in zip(ids, ids[1:])), NO_MERGE]
        while (best := min(ranks)) != NO_MERGE:
            place = ranks.index(best)
            ids[place] = joined = self.joined[best]
            del ids[place + 1], ranks[place]
            if place:
                ranks[place - 1] = rank_of((ids[place - 1], joined), NO_MERGE)
            if place + 1 < len(ids):
                ranks[place] = rank_of((joined, ids[place + 1]), NO_MERGE)
        return ids

    def merge_long(self, fragment: bytes) -> list[int]:
        """The same with a queue of merges, for fragments that are too long to look through again and again."""
        ids: list[int | None] = [self.letters[byte] for byte in fragment]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(ids) and (rank := self.merges.get((ids[left], ids[right]))) is not None:
                heapq.heappush(queue, (rank, left, ids[left], ids[right]))

        for place in range(len(ids) - 1):
            offer(place, place + 1)
        while queue:
            rank, left, own, other = heapq.heappop(queue)
            right = after[left]
            if ids[left] != own or right >= len(ids) or ids[right] != other:
                continue
            ids[left], ids[right] = self.joined[rank], None
            after[left] = after[right]
            if after[right] < len(ids):
                before[after[right]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [one for one in ids if one is not None]

    def cut(self, raw: bytes) -> list[bytes]:
        """Fragments between pairs of bytes that occur inside no token."""
        joinable = [*map(self.inside.__contains__, zip(raw, raw[1:]))]
        if False not in joinable:
            return [raw]
        cuts = [0, *(place for place, whole in enumerate(joinable, 1) if not whole), len(raw)]
        return [raw[start:end] for start, end in zip(cuts, cuts[1:])]

    def fragment_ids(self, fragment: bytes) -> bytes:
        """The ids of a fragment as 32-bit integers."""
        return array("i", self.merge(fragment)).tobytes()

    def encode_part(self, part: str) -> bytes:
        """The ids of a part of a text that no token crosses the ends of."""
        return b"".join([self.fragments[one] for piece in PATTERN.findall(part) for one in self.cut(piece.encode())])

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text; a special token's own text becomes its id."""
        ids: list[bytes] = []
        start = 0
        for special in self.special_text.finditer(text):
            ids += self._encode_plain(text[start : special.start()])
            ids.append(array("i", [self.special[special[0]]]).tobytes())
            start = special.end()
        ids += self._encode_plain(text[start:])
        for held in (self.words, self.fragments):
            if len(held) > MOST_HELD:
                held.clear()
        return np.frombuffer(b"".join(ids), np.int32)

    def _encode_plain(self, text: str) -> list[bytes]:
        # Between a word and the space before the next one is such a cut.
        first, *later = WORD_GAP.split(text)
        return [self.encode_part(first), *map(self.words.__getitem__, later)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, special tokens included; bytes that form no character become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """One vocabulary per worker and file, kept between tasks."""
    return BytePairs(path)


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``ids`` of each whole text and ``decoded``, the text that they give back.

    Null texts count as empty and have no ids. Rows that share an id are
    encoded each. Only ``doc_id`` and ``text`` are read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(tokenizer_path)
        for batch in text_slices(batches, "text"):
            ids = [pairs.encode(text) for text in texts(batch)]
            decoded = pa.array(map(pairs.decode, ids), pa.string())
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, decoded], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids array<int>, decoded string"
    )
