"""Fast exact encoding with a byte-level tokenizer file."""

from __future__ import annotations

import os
import re
from array import array
from functools import cache
from string import punctuation

import numpy as np
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"

#: A blank between two other white-space characters, where tokens may reach across.
_WIDE_GAP = re.compile(r"\s \s")


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or else the default tokenizer in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_characters() -> list[str]:
    """The character that a byte-level vocabulary writes for each byte: itself if it is visible, else one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


_CHARACTERS = _byte_characters()


class _Pieces(dict):
    """Token ids of pieces of text, as packed integers, encoded when first met."""

    def __init__(self, tokenizer: Tokenizer, before: str, limit: int, line_starts: "_Pieces | None" = None):
        self.tokenizer, self.model, self.before, self.limit = tokenizer, tokenizer.model, before, limit
        self._before = "".join(_CHARACTERS[b] for b in before.encode())
        self._line_starts = self if line_starts is None else line_starts
        self._marks: dict[str, bytes] = {}
        #: What was known before the table was last full: pieces still in use return from here.
        self._earlier: dict[str, bytes] = {}

    def _mark_ids(self, marks: str) -> bytes:
        if marks not in self._marks:
            found = array("I", self.tokenizer.encode(marks, add_special_tokens=False).ids).tobytes()
            if len(marks) > 8:
                return found
            self._marks[marks] = found
        return self._marks[marks]

    def __missing__(self, piece: str) -> bytes:
        if (ids := self._earlier.pop(piece, None)) is not None:
            self[piece] = ids
            return ids
        if piece.isalpha():  # one word, which the tokenizer would not split further
            word = piece if piece.isascii() else "".join(map(_CHARACTERS.__getitem__, piece.encode()))
            ids = array("I", [token.id for token in self.model.tokenize(self._before + word)]).tobytes()
        elif (word := piece.rstrip(punctuation)).isalpha() and piece[len(word)] != "'":  # a word and the marks after it are split
            ids = self[word] + self._mark_ids(piece[len(word) :])
        elif "\n" in piece and len(parts := piece.split()) == 2 and len(piece) == len(parts[0]) + len(parts[1]) + 1:
            # a single line break between two words is a token of its own
            return self[parts[0]] + self._mark_ids("\n") + self._line_starts[parts[1]]
        else:
            ids = array("I", self.tokenizer.encode(self.before + piece, add_special_tokens=False).ids).tobytes()
        if len(piece) < 40:
            if len(self) >= self.limit:
                self._earlier = dict(self)
                self.clear()
            self[piece] = ids
        return ids


class Encoder:
    """Encodes texts as the tokenizer does, but each distinct piece only once.

    The tokenizer splits text before the last blank in front of a word and
    merges bytes only within the parts, so a text may be cut at such blanks
    and encoded piece by piece.  Texts with a blank between other white
    space, where this doesn't hold, are encoded in one piece.
    """

    def __init__(self, path: str, limit: int = 600_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.first = _Pieces(self.tokenizer, "", limit // 4)
        self.later = _Pieces(self.tokenizer, " ", limit, self.first)

    def encode(self, text: str) -> np.ndarray:
        if _WIDE_GAP.search(text) or "<|" in text:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        first, *later = text.split(" ")
        return np.frombuffer(self.first[first] + b"".join(map(self.later.__getitem__, later)), np.uint32)

    def byte_lengths(self) -> np.ndarray:
        """Bytes of text that each token id stands for: a byte-level vocabulary writes one character per byte."""
        n = self.tokenizer.get_vocab_size(with_added_tokens=True)
        return np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(n)])


@cache
def encoder(path: str) -> Encoder:
    """One encoder for each file and Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    return Encoder(path)
