"""Scoring documents by cross-entropy difference between a target and a background model.

The target model counts the documents of the target, the background model all others. Both are
bigram models over one vocabulary, all lower-cased words of the corpus, and smooth alike for
their size. A document is never scored by its own text: its counts are first taken out of the
model that holds them. Its score is its mean loss per token under the target model less that
under the background model: the lower, the more it reads like the target.

The counts grow with the corpus and no machine holds them all. Documents are dealt into chunks
of about ``CHUNK`` bytes. A chunk adds up its own n-grams and sends them, by ranges of their
keys, to tasks that total each n-gram over all chunks and reply to those that asked. With more than
``FAN`` chunks, this takes several levels: at each, up to ``FAN`` tasks merge what they hold and
part it into as many narrower ranges. So no task talks to more than ``FAN`` others, and messages
grow with the corpus, not with its square. An n-gram's key is a 63-bit hash, and one more bit
tells words from pairs: among a billion n-grams, the chance that even two share a key is about
one in twenty.
"""

from __future__ import annotations

from collections import defaultdict
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.arrow import checkpointed

#: Bytes of text whose n-grams are counted together.
CHUNK = 6_000_000
#: Weight of single words against pairs, in a model of the whole corpus; a smaller model has its share of it.
#: Chosen on labelled documents that no model had counted: the smallest of the weights tried (20, 100, 500
#: and on to 312,500) that orders good and bad ones as well as the best, within one standard error.
SMOOTHING = 12_500.0
#: Most tasks that one task sends n-grams to. Each level writes the n-grams once more, so few levels are best,
#: as long as a message still holds over a thousand n-grams.
FAN = 1024

_REQUEST = "asker long, node long, keys binary, target binary, others binary"
_REPLY = "asker long, node long, vocabulary long, target binary, target_tokens long, others binary, others_tokens long"


class Ngrams:
    """Words and pairs of neighbours in some texts.

    ``keys`` has the distinct ones in order, even for words and odd for pairs. ``words`` and
    ``pairs`` give the place in ``keys`` of each token and of each pair, ``text`` each token's
    text, and ``inner`` the tokens that follow another one of their text.
    """

    def __init__(self, texts: list[str | None]):
        known: defaultdict[bytes, int] = defaultdict()
        known.default_factory = known.__len__
        runs = [np.fromiter(map(known.__getitem__, (t or "").lower().encode("utf-8", "surrogatepass").split()), np.int64) for t in texts]
        self.lengths = np.fromiter(map(len, runs), np.int64, len(runs))
        self.text = np.repeat(np.arange(len(runs)), self.lengths)
        hashes = np.frombuffer(b"".join(blake2b(w, digest_size=8).digest() for w in known), "<u8")
        each = hashes[np.concatenate([np.zeros(0, np.int64), *runs])]
        self.inner = np.flatnonzero(self.text[1:] == self.text[:-1]) + 1
        pairs = each[self.inner - 1] * np.uint64(0x9E3779B97F4A7C15) + each[self.inner]
        self.keys, places = np.unique(np.concatenate([each & ~np.uint64(1), pairs | np.uint64(1)]), return_inverse=True)
        self.words, self.pairs = places[: len(each)], places[len(each) :]

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """How often each n-gram occurs in the texts that ``chosen`` marks."""
        marked = chosen[self.text]
        return np.bincount(np.concatenate([self.words[marked], self.pairs[marked[self.inner]]]), minlength=len(self.keys))

    def own(self, places: np.ndarray, text: np.ndarray) -> np.ndarray:
        """For each occurrence of an n-gram, how often its own text has that n-gram."""
        _, which, counts = np.unique(text * len(self.keys) + places, return_inverse=True, return_counts=True)
        return counts[which]


def _packed(values: np.ndarray) -> bytes:
    """Numbers as bytes: all lowest bytes first, since the higher ones are mostly zero and compress away."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


def _joined(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *map(_unpacked, column.to_pylist())])


def _documents(chunk: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """A chunk's documents, and which of them belong to the target."""
    docs, named = chunk.filter(pc.invert(chunk["names_target"])), chunk.filter(chunk["names_target"])
    return docs, pc.is_in(docs["doc_id"], value_set=named["doc_id"].combine_chunks()).to_numpy()


def _merged(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys of some requests in order, the place in them of each key sent, and where each request's keys end."""
    keys = [np.cumsum(_unpacked(k).view(np.uint64), dtype=np.uint64) for k in requests["keys"].to_pylist()]
    return *np.unique(np.concatenate(keys), return_inverse=True), np.cumsum([len(k) for k in keys])[:-1]


def _added(requests: pa.Table, places: np.ndarray, size: int) -> dict[str, np.ndarray]:
    return {name: np.bincount(places, _joined(requests[name]), size).astype(np.int64) for name in ("target", "others")}


def _replies(requests: pa.Table, places: np.ndarray, cuts: np.ndarray, totals: dict[str, np.ndarray], sizes: dict[str, int]) -> pa.Table:
    """To each asker the totals of the n-grams it sent, in its order, and the sizes of the models."""
    out = {"asker": requests["asker"], "node": requests["node"]} | {name: np.full(len(requests), size) for name, size in sizes.items()}
    out |= {name: [_packed(x) for x in np.split(total[places], cuts)] for name, total in totals.items()}
    return pa.table(out).select(["asker", "node", "vocabulary", "target", "target_tokens", "others", "others_tokens"])


def _sizes(replies: pa.Table) -> dict[str, int]:
    return {name: pc.sum(replies[name]).as_py() for name in ("vocabulary", "target_tokens", "others_tokens")}


def _totalled(requests: pa.Table) -> pa.Table:
    """Replies of the last level, where an n-gram's counts from all chunks have met."""
    keys, places, cuts = _merged(requests)
    totals, is_word = _added(requests, places, len(keys)), keys % np.uint64(2) == 0
    sizes = {"vocabulary": is_word.sum()} | {f"{name}_tokens": total[is_word].sum() for name, total in totals.items()}
    return _replies(requests, places, cuts, totals, sizes)


def _handed_back(requests: pa.Table, replies: pa.Table) -> pa.Table:
    """Replies of a level in between, from those that it got itself."""
    _, places, cuts = _merged(requests)
    replies = replies.sort_by("node")
    return _replies(requests, places, cuts, {name: _joined(replies[name]) for name in ("target", "others")}, _sizes(replies))


class Levels:
    """Which task adds up what. A task of level k serves the chunks that share all but their k lowest
    digits, in base ``fan``, and one of ``fan ** k`` ranges of keys; chunks are the tasks of level 0."""

    def __init__(self, chunks: int, most: int):
        self.count = next(n for n in range(1, 64) if most**n >= chunks)
        self.fan = next(f for f in range(1, most + 1) if f**self.count >= chunks)

    def requests(self, level: int, asker: int, keys: np.ndarray, counts: dict[str, np.ndarray]) -> pa.Table:
        """What a task of ``level`` sends on: its sorted n-grams, parted into ``fan`` narrower ranges.

        Each of those hears from it, even of no n-gram, so that each asker learns the sizes of the models.
        """
        wide, narrow = self.fan**level, self.fan ** (level + 1)
        nodes = asker % wide * self.fan + np.arange(self.fan)
        finest = (keys >> np.uint64(32)) * np.uint64(self.fan**self.count) >> np.uint64(32)
        cuts = np.searchsorted(finest // np.uint64(self.fan**self.count // narrow), nodes[1:].astype(np.uint64))
        parts = {"keys": [_packed(np.diff(k, prepend=np.uint64(0)).view(np.int64)) for k in np.split(keys, cuts)]}
        parts |= {name: [_packed(x) for x in np.split(c, cuts)] for name, c in counts.items()}
        return pa.table({"asker": np.full(self.fan, asker), "node": asker // narrow * narrow + nodes, **parts})


def _loss(ngrams: Ngrams, counts: np.ndarray, tokens: int, all_tokens: int, vocabulary: int, member: np.ndarray, smoothing: float) -> np.ndarray:
    """Each text's summed loss under the model with these counts; a text's first word is scored alone.

    ``member`` marks the texts that the model has counted. They are scored as if it had not.
    """
    text, inner = ngrams.text, ngrams.inner
    word = counts[ngrams.words] - member[text] * ngrams.own(ngrams.words, text)
    pair = counts[ngrams.pairs] - member[text[inner]] * ngrams.own(ngrams.pairs, text[inner])
    size = tokens - member * ngrams.lengths
    # Smoothing in proportion to size gives a word that neither model knows the same chance in both.
    share = np.maximum(size, 1) / np.maximum(all_tokens - ngrams.lengths, 1)
    weight = smoothing * share[text[inner]]
    alone = (word + share[text]) / (size + share * vocabulary)[text]
    chance = alone.copy()
    chance[inner] = (pair + weight * alone[inner]) / (word[inner - 1] + weight)
    return np.bincount(text, -np.log(chance), len(ngrams.lengths))


def _scored(chunk: pa.Table, replies: pa.Table, smoothing: float) -> pa.Table:
    docs, chosen = _documents(chunk)
    ngrams, replies = Ngrams(docs["text"].to_pylist()), replies.sort_by("node")
    sizes, none, lengths = _sizes(replies), ngrams.lengths == 0, np.maximum(ngrams.lengths, 1)
    all_tokens, losses = sizes["target_tokens"] + sizes["others_tokens"], {}
    for loss, name, member in (("target_loss", "target", chosen), ("background_loss", "others", ~chosen)):
        summed = _loss(ngrams, _joined(replies[name]), sizes[f"{name}_tokens"], all_tokens, sizes["vocabulary"], member, smoothing)
        losses[loss] = pa.array(summed / lengths, mask=none)
    return pa.table({"doc_id": docs["doc_id"], "n_tokens": ngrams.lengths, **losses})


def domain_scores(docs: DataFrame, target: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Scores every document by how much it reads like the documents named in ``target``.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` a column ``doc_id``; other columns are
    ignored. The background is every document not named. Returns doc_id, n_tokens, target_loss,
    background_loss and score (their difference).

    Null, empty and blank texts have no tokens and null losses. Repeated rows count and are
    scored each, and a row's copies stay in the model that scores it; ids repeated in ``target``
    count once and null ids never match. A model without documents gives every word the same chance.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.lit(False).alias("names_target"))
    chunks = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // CHUNK
    named = target.select(F.col("doc_id").cast("long"), F.lit(None).cast("string").alias("text"), F.lit(True).alias("names_target")).filter("doc_id is not null")
    # Documents and the target's ids meet by id, whatever the size of either.
    dealt = F.pmod(F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id")), F.lit(chunks))
    grouped = rows.unionAll(named).withColumn("chunk", dealt).groupBy("chunk")

    levels = Levels(chunks, FAN)

    def counted(key: tuple[pa.Scalar, ...], chunk: pa.Table) -> pa.Table:
        docs, chosen = _documents(chunk)
        ngrams = Ngrams(docs["text"].to_pylist())
        return levels.requests(0, key[0].as_py(), ngrams.keys, {"target": ngrams.counts(chosen), "others": ngrams.counts(~chosen)})

    def sent_on(level: int):
        def merged(key: tuple[pa.Scalar, ...], requests: pa.Table) -> pa.Table:
            keys, places, _ = _merged(requests)
            return levels.requests(level, key[0].as_py(), keys, _added(requests, places, len(keys)))

        return merged

    requests, asked = grouped.applyInArrow(counted, _REQUEST), []
    for level in range(1, levels.count):
        asked.append(checkpointed(requests))
        requests = asked[-1].groupBy("node").applyInArrow(sent_on(level), _REQUEST)
    replies = requests.groupBy("node").applyInArrow(_totalled, _REPLY)
    for requests in reversed(asked):
        replies = requests.groupBy("node").cogroup(replies.groupBy("asker")).applyInArrow(_handed_back, _REPLY)
    out = grouped.cogroup(replies.groupBy("asker")).applyInArrow(
        lambda chunk, replies: _scored(chunk, replies, smoothing), "doc_id long, n_tokens long, target_loss double, background_loss double")
    return out.withColumn("score", F.col("target_loss") - F.col("background_loss"))
