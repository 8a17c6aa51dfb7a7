"""Encoding whole texts with a byte-level BPE tokenizer file.

Natural text repeats its words, so a worker encodes each distinct piece once with the
``tokenizers`` library and joins the stored ids. Pieces end only where the tokenizer's own
pre-tokenizer ends a piece too (before white space, and between letters and punctuation),
so the joined ids equal those of the whole text. Texts that contain a special token's
string are encoded whole, since the library cuts those out before it splits.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np

#: White space as the tokenizer's split pattern knows it.
_S = (
    "\t-\r \x85\xa0"
    "\N{OGHAM SPACE MARK}\N{EN QUAD}-\N{HAIR SPACE}"
    "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)
_PIECE = re.compile(
    rf" ?[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[.,;:!?{_S}]|\Z)| ?[^{_S}]+|[{_S}]+(?![^{_S}])|[{_S}]+"
)
#: The same without white space, for tokenizers that drop it.
WORD_PIECE = re.compile(rf"[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[.,;:!?{_S}]|\Z)|[^{_S}]+")

ID = np.dtype("<u4")


class PieceEncoder(dict):
    """Ids of whole texts as little-endian unsigned 32-bit integers; a mapping of the known pieces."""

    #: Pieces remembered by one worker; past it the memory starts afresh.
    MAX_PIECES = 600_000

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, ID).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if piece.isascii() and piece.lstrip(" ").isalpha():
            # One word of plain letters: only its space has another sign in the vocabulary.
            ids = self[piece] = np.array([t.id for t in self.model.tokenize(piece.replace(" ", "Ġ"))], ID).tobytes()
        else:
            ids = self[piece] = self._whole(piece)
        return ids

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return self._whole(text)
        if len(self) > self.MAX_PIECES:
            self.clear()
        return b"".join(map(self.__getitem__, _PIECE.findall(text)))


@functools.lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file; kept between tasks."""
    return PieceEncoder(path)


def tokenizer_file(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
