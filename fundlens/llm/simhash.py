"""Near-duplicate documents: SimHash fingerprints joined through vantage-point trees.

Equal fingerprints are brought together first, so copies cost nothing further. A tree of
vantage points, fitted on a bounded sample, then splits the distinct fingerprints by their
Hamming distance to a chosen fingerprint. By the triangle inequality, two fingerprints within
the tree's reach can only be parted at a node when the nearer one lies within that reach of
the node's radius; such fingerprints are copied to the far side as well. There is a tree for
each half of the bits: a linked pair differs by at most half the link distance in one of the
halves, and the smaller reach copies far fewer fingerprints. Every linked pair therefore meets
in some leaf, where all pairs are compared exactly on all bits. Leaves hold links only as
spanning trees, which are joined into components over all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.arrow import checkpointed, text_chunks
from fundlens.llm.components import labels_of_links, smallest_members

_WORDS = re.compile("[^ \t-\r]+")
_UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

#: Most distinct fingerprints that the tree is fitted on; all of them are then put through it.
SAMPLE = 50_000
#: Fingerprints that a leaf should hold, and that one task compares with each other.
LEAF = 16_000
#: The bits that each tree measures distances on.
HALVES = (0x00000000FFFFFFFF, 0xFFFFFFFF00000000)


def fingerprint(text: str, words: int = 3) -> int:
    """64 bits, each set when over half of the text's shingle hashes have it; 0 without words."""
    w = _WORDS.findall(text.translate(_UPPER))
    if not w:
        return 0
    shingles = map(" ".join, zip(*(w[i:] for i in range(words)), strict=False)) if len(w) >= words else [" ".join(w)]
    hashes = np.array([xxhash.xxh64_intdigest(s.encode("utf-8", "surrogatepass"), 42) for s in shingles], "<u8")
    # Bits are counted in blocks of 255 rows at most, so that byte sums can't overflow.
    counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def with_fingerprint(docs: DataFrame, words: int = 3) -> DataFrame:
    """Each whole row of ``docs`` as a struct ``row``, and its text's fingerprint as a signed long ``print``."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("row").field("text").to_pylist()
            prints = [fingerprint(t, words) for _, run in text_chunks(texts) for t in run]
            column = pa.array(np.array(prints, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("row"), column], names=["row", "print"])

    return rows.mapInArrow(added, rows.withColumn("print", F.lit(0).cast("long")).schema)


class VantageTree:
    """Routes fingerprints to leaves so that any two within ``reach`` bits, among ``bits``, meet in one."""

    def __init__(self, sample: np.ndarray, total: int, reach: int, leaf: int, bits: int = 2**64 - 1):
        self.reach, self.leaves, self.bits = reach, 0, np.uint64(bits)
        self.root = self._grown(sample & self.bits, max(1.0, total / max(1, len(sample))), leaf, np.random.default_rng(0))

    def _grown(self, points: np.ndarray, weight: float, leaf: int, rng: np.random.Generator):
        if len(points) * weight > leaf and len(points) >= 16:
            best = None
            for vantage in rng.choice(points, 32):
                far = np.bitwise_count(points ^ vantage).astype(np.int64)
                inner = np.cumsum(np.bincount(far, minlength=65))
                outer = len(points) - np.append(np.zeros(self.reach, np.int64), inner)[:65]
                cost = inner.astype(float) ** 2 + outer.astype(float) ** 2  # pairs left to compare
                radius = int(np.argmin(cost))
                if best is None or cost[radius] < best[0]:
                    best = cost[radius], vantage, radius, far
            cost, vantage, radius, far = best
            if cost < 0.95 * len(points) ** 2:
                sides = points[far <= radius], points[far > radius - self.reach]
                return vantage, radius, *(self._grown(s, weight, leaf, rng) for s in sides)
        self.leaves += 1
        return self.leaves - 1

    def routed(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes of points and the leaves that each goes to; a point may go to several."""
        points = points & self.bits
        at, leaves, todo = [], [], [(self.root, np.arange(len(points)))]
        while todo:
            node, i = todo.pop()
            if isinstance(node, int):
                at.append(i)
                leaves.append(np.full(len(i), node))
            elif len(i):
                vantage, radius, inner, outer = node
                far = np.bitwise_count(points[i] ^ vantage).astype(np.int64)
                todo += [(inner, i[far <= radius]), (outer, i[far > radius - self.reach])]
        return np.concatenate(at), np.concatenate(leaves)


def linked(left: np.ndarray, right: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints within ``reach`` bits, a block of rows at a time."""
    step = max(1, 2_000_000 // max(1, len(right)))
    for first in range(0, len(left), step):
        a, b = np.nonzero(np.bitwise_count(left[first : first + step, None] ^ right[None, :]) <= reach)
        yield a + first, b


def _leaf_links(table: pa.Table, reach: int) -> pa.Table:
    """A spanning tree of each group of linked fingerprints in one cell of a leaf."""
    table = table.sort_by("print")
    points, block = table.column("print").to_numpy().view(np.uint64), table.column("block").to_numpy()
    one, other = np.flatnonzero(block == table.column("row")[0].as_py()), np.flatnonzero(block == table.column("col")[0].as_py())
    labels = np.arange(len(points))
    for a, b in linked(points[one], points[other], reach):
        labels = labels_of_links(labels, one[a], other[b])
    tied = np.flatnonzero(labels != np.arange(len(points)))
    return pa.table({"a": points[tied].view(np.int64), "b": points[labels[tied]].view(np.int64)})


def fingerprint_links(prints: DataFrame, reach: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``reach`` bits of each other.

    ``prints`` has distinct fingerprints in a column ``print``. Where two are joined by a
    chain of near ones, so they are by the links; not every near pair gets a link of its own.
    """
    total = prints.count()
    share = min(1.0, SAMPLE / max(1, total))
    hashed = F.pmod(F.xxhash64("print"), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = prints.filter(hashed).limit(2 * SAMPLE).toArrow().column("print").to_numpy().view(np.uint64)
    trees = [VantageTree(np.sort(sample), total, reach // len(HALVES), LEAF, half) for half in HALVES]

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column("print").to_numpy().view(np.uint64)
            first = 0
            for tree in trees:
                at, leaves = tree.routed(points)
                yield pa.RecordBatch.from_pydict({"print": points[at].view(np.int64), "leaf": leaves + first})
                first += tree.leaves

    placed = prints.select("print").mapInArrow(routed, "print long, leaf long")
    # A leaf that the tree could not make small enough is cut into blocks, and each pair of
    # blocks is compared by a task of its own. The leaves are bounded by the sample.
    sizes = placed.groupBy("leaf").agg(F.ceil(F.count("*") / F.lit(2 * LEAF)).alias("blocks"))
    cells = placed.join(F.broadcast(sizes), "leaf").withColumn("block", F.pmod(F.xxhash64("print"), F.col("blocks")))
    cells = cells.select("print", "leaf", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("with"))
    cells = cells.withColumns({"row": F.least("block", "with"), "col": F.greatest("block", "with")})
    return cells.groupBy("leaf", "row", "col").applyInArrow(lambda t: _leaf_links(t, reach), "a long, b long")


def _groups(docs: DataFrame, words: int, reach: int) -> tuple[DataFrame, DataFrame]:
    """Fingerprints of the rows, and each distinct fingerprint's smallest ids: own and group's."""
    rows = checkpointed(with_fingerprint(docs.select("doc_id", "text"), words).select(F.col("row.doc_id").cast("long").alias("doc_id"), "print"))
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("own"))
    groups = smallest_members(checkpointed(fingerprint_links(prints.select("print"), reach)))
    members = prints.join(groups, prints["print"] == groups["node"], "left").select(
        "print", "own", F.coalesce("group", "print").alias("group"))
    least = members.groupBy("group").agg(F.min(F.struct(F.col("own").isNull().alias("no"), "own", "print")).alias("first"))
    return rows, members.join(least, "group").select("print", "group", "first")


def near_duplicates(docs: DataFrame, words: int = 3, reach: int = 3) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id of its group of near-duplicates.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts are lower-cased
    (A to Z only) and cut into shingles of ``words`` words, repeats included; fingerprints link
    at ``reach`` differing bits or fewer, and linked documents form a group. Returns doc_id,
    fingerprint (16 hexadecimal digits) and component_id.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Repeated
    rows are returned each; a null doc_id never names a group unless all its ids are null.
    """
    rows, members = _groups(docs, words, reach)
    return rows.join(members, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("first.own").alias("component_id"))


def one_of_each(docs: DataFrame, words: int = 3, reach: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that with the smallest doc_id.

    All columns stay as they are. Of rows that share that id, the one with the smallest hash
    over all columns stays. A row without an id stays only where its group has no id at all.
    """
    _, members = _groups(docs, words, reach)
    kept = members.filter(F.col("first.print") == F.col("print")).select("print")
    order = F.struct(F.col("row.doc_id").isNull(), "row.doc_id", F.xxhash64("row"))
    firsts = with_fingerprint(docs, words).groupBy("print").agg(F.min_by("row", order).alias("row"))
    return firsts.join(kept, "print", "left_semi").select("row.*")
