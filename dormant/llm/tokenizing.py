"""Encoding whole texts with a ``tokenizers`` file, word by word.

Words recur, and the tokenizers used here never join a token across a space
that precedes a visible character. So each distinct word is encoded once per
worker and its ids are looked up afterwards, which gives the ids that the
library gives for the whole text in a fraction of the time.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Words a worker remembers, and the longest word it remembers.
MOST_WORDS, LONGEST_WORD = 1_500_000, 40

#: A space before a visible character, where a word ends.
WORD_GAP = re.compile(r" (?=\S)")
#: Between a letter or digit and a comma, full stop or line break, and after a single line break, no token goes on.
#: Excepted are letters that tokenizers may take apart into a letter and a mark: the dotted capital I, and Indic and later scripts.
SIGN_GAP = re.compile(r"(?<=[^\W_\u0130\u0900-\U0010FFFF])(?=[.,\n])|(?<=\S\n)(?=[^\W_])")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WideGap(Exception):
    """A text has white space after a space, so it can't be cut at every space."""


class Words(dict[str, bytes]):
    """The ids of words; a word is encoded when it is first looked up.

    ``space`` tells whether a space belongs before the words.
    """

    def __init__(self, encoder: WordEncoder, space: bool):
        super().__init__()
        self.encoder, self.space = encoder, space

    def __missing__(self, word: str) -> bytes:
        if self.space and not word[:1].strip():
            raise WideGap
        first, *later = [word] if word.isalpha() else SIGN_GAP.split(word)
        if later:
            ids = self[first] + b"".join([self.encoder.bare[part] for part in later])
        else:
            ids = self.encoder.word_ids(word, self.space)
        if len(word) <= LONGEST_WORD:
            self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts as the tokenizer does without added special tokens, truncation and padding."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.bare, self.spaced = Words(self, space=False), Words(self, space=True)
        self.merge = self.tokenizer.model.tokenize
        self.leads = [self._pieces("a")[0][:-1], self._pieces(" a")[0][:-1]]
        #: Whether capitals stay as they are, in one piece with small letters.
        self.keeps_capitals = self._pieces("aBCd") == [self.leads[0] + "aBCd"]

    def _pieces(self, text: str) -> list[str]:
        """What the tokenizer splits a text into before it merges letters."""
        normalizer = self.tokenizer.normalizer
        normal = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def word_ids(self, word: str, space: bool) -> bytes:
        """The ids of a word, after a space or not."""
        plain = word.isascii() and word.isalpha() and (self.keeps_capitals or word.islower())  # stays one piece
        pieces = [self.leads[space] + word] if plain else self._pieces(" " + word if space else word)
        return array(self.dtype.char, [token.id for piece in pieces for token in self.merge(piece)]).tobytes()

    def ids(self, text: str) -> bytes:
        """The ids that the library gives for ``text``."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        if any(token in text for token in self.special):
            return np.frombuffer(self.ids(text), self.dtype)
        try:
            first, *later = text.split(" ")
            ids = self.bare[first] + b"".join(map(self.spaced.__getitem__, later))
        except WideGap:
            first, *later = WORD_GAP.split(text)
            ids = self.bare[first] + b"".join(map(self.spaced.__getitem__, later))
        for words in (self.bare, self.spaced):
            if len(words) > MOST_WORDS:
                words.clear()
        return np.frombuffer(ids, self.dtype)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker and file, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)
