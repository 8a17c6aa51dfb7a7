"""BPE encoding and decoding with an automaton compiled from the merge list.

The automaton reads tokens and accepts exactly those sequences that BPE gives. It starts with
one state in which every base symbol has an arc, and each merge u + v -> uv is built in turn:
the state after u is copied without its arc v, all arcs u now lead to the copy, and every
state that could read u then v gets an arc uv to the state after v. A copy is stored as what
it lost and when, so the automaton is as small as the merge list. An arc is worked out when a
word first needs it and then kept in the transition table.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.arrow import text_chunks
from fundlens.llm.tokens import WORD_PIECE

NEVER = 1 << 60


class MergeAutomaton:
    """Encodes words of base symbols by walking from token to token."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], word_end: str = ""):
        self.vocab, self.word_end = vocab, word_end
        self.lost: dict[tuple[int, int], int] = {}  # when the state after u lost its arc v
        self.parts: dict[int, tuple[int, int, int]] = {}  # of a merged token: u, v, and when it was made
        for time, (u, v) in enumerate(merges):
            left, right = vocab[u], vocab[v]
            self.lost.setdefault((left, right), time)
            self.parts.setdefault(vocab[u + v], (left, right, time))
        self.longest = max(map(len, vocab), default=1)
        self.table: dict[tuple[int, int], bool] = {}

    def _lost_at(self, token: int, arc: int) -> int:
        """When the state after ``token`` lost ``arc``: by merges of the token itself, or before
        it was made, when its state was still that of its right part."""
        until = NEVER
        while True:
            time = self.lost.get((token, arc), NEVER)
            if time < until:
                return time
            if token not in self.parts:
                return NEVER
            _, token, made = self.parts[token]
            until = min(until, made)

    def has_arc(self, token: int, arc: int) -> bool:
        """Whether the state after ``token`` can read ``arc``."""
        known = self.table.get((token, arc))
        if known is None:
            # The arc must never be lost, and its left part must have been there when it was made.
            until, part = NEVER, arc
            while known := self._lost_at(token, part) >= until:
                if part not in self.parts:
                    break
                part, _, made = self.parts[part]
                until = made + 1
            self.table[token, arc] = known
        return known

    def encode(self, word: str) -> list[int]:
        """The word's tokens: the one path through the automaton that spells the word.

        The longest arc is tried first. Each prefix has one accepted path, so a position
        from which nothing leads on is dead however it is reached.
        """
        size, get, table = len(word), self.vocab.get, self.table
        tokens, ends, dead, at = [], [0], set(), 0
        while at < size:
            for end in range(min(size, at + self.longest), at, -1):
                token = None if end in dead else get(word[at:end] if end < size else word[at:] + self.word_end)
                if token is not None and (not at or table.get((tokens[-1], token)) or self.has_arc(tokens[-1], token)):
                    tokens.append(token)
                    ends.append(end)
                    break
            else:
                dead.add(ends.pop())
                tokens.pop()
            at = ends[-1]
        return tokens


class AutomatonTokenizer:
    """Whole texts to ids and back, for tokenizer files whose words end in a marked symbol."""

    #: Pieces and arcs remembered by one worker; past it the memory starts afresh.
    MAX_PIECES = 600_000

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        tokenizer = Tokenizer.from_file(path)
        self.normalize, self.split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self.labels = {i: s for s, i in tokenizer.get_vocab(with_added_tokens=True).items()}
        self.added = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.cuts = re.compile("|".join(map(re.escape, self.added)) or r"(?!)")
        self.known: dict[str, list[int]] = {}

    def _piece(self, piece: str) -> list[int]:
        if piece.isascii() and piece.isalpha():
            return self.automaton.encode(piece.lower())
        return [i for word, _ in self.split(self.normalize(piece)) for i in self.automaton.encode(word)]

    def encode(self, text: str) -> list[int]:
        known, out, at = self.known, [], 0
        if len(known) + len(self.automaton.table) > self.MAX_PIECES:
            known.clear()
            self.automaton.table.clear()
        for cut in [*self.cuts.finditer(text), None]:
            for piece in WORD_PIECE.findall(text, at, cut.start() if cut else len(text)):
                ids = known.get(piece)
                if ids is None:
                    ids = known[piece] = self._piece(piece)
                out += ids
            if cut:
                out.append(self.added[cut[0]])
                at = cut.end()
        return out

    def decode(self, ids: list[int]) -> str:
        """The labels of the arcs, joined by spaces, as files without a decoder of their own ask."""
        return " ".join(map(self.labels.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def automaton_tokenizer(path: str) -> AutomatonTokenizer:
    """The worker's tokenizer for a file; kept between tasks."""
    return AutomatonTokenizer(path)


def encoded(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Every whole text encoded and decoded again: doc_id, ids (array of int), decoded.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and empty texts
    give no ids and an empty string. Rows are treated one by one, so repeated rows and null
    ids come out as they are, and an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = automaton_tokenizer(tokenizer_path)
        for batch in batches:
            for first, texts in text_chunks(batch.column(1).to_pylist()):
                ids = [t.encode(x) for x in texts]
                ends = np.cumsum([0, *map(len, ids)])
                values = np.fromiter((i for x in ids for i in x), np.int32, ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first : first + len(texts)], pa.ListArray.from_arrays(ends.astype(np.int32), values), pa.array(map(t.decode, ids), pa.string())],
                    names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")
