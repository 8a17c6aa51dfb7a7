"""Document fingerprints from closed syncmers, and their likeness by matched positions.

A stretch of ``K`` characters is an anchor when the smallest hash among its inner substrings of
``S`` characters lies at its first or last place. This depends on the stretch alone, so an edit
elsewhere never moves an anchor, and no gap between anchors is longer than ``K - S`` places. A
fingerprint is the sequence of a text's anchors; two texts are alike as far as their anchors
match in the same order.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.arrow import record_batches

S = 6
K = 25
#: Hexadecimal digits of an anchor in a fingerprint.
DIGITS = 6

_LOWEST = -(2**63)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, in a logarithmic number of steps."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = np.minimum(values[: len(values) - step], values[step:]), done + step
    return values


def _whole(text: str) -> np.ndarray:
    digest = hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
    return np.array([int(digest[:DIGITS], 16)] if text else [], np.uint32)


def anchors(text: str) -> np.ndarray:
    """Hashes of the text's closed syncmers, in order; of the whole text when it is too short for any."""
    if len(text) < K:
        return _whole(text)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    inner = np.zeros(len(codes) - S + 1, np.uint64)
    for i in range(S):
        inner = inner * np.uint64(0x100000001B3) + codes[i : i + len(inner)]
    inner = (inner ^ (inner >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    inner ^= inner >> np.uint64(32)
    width = K - S + 1
    least = _least(inner, width)
    places = np.flatnonzero((inner[: len(least)] == least) | (inner[width - 1 :] == least))
    if not len(places):
        return _whole(text)
    whole = np.zeros(len(places), np.uint64)
    for i in range(0, width, S):
        whole = (whole ^ inner[places + i]) * np.uint64(0x9E3779B97F4A7C15)
        whole ^= whole >> np.uint64(31)
    whole = (whole ^ inner[places + width - 1]) * np.uint64(0x94D049BB133111EB)
    # One character over and over makes every place an anchor; such a run counts as one.
    new = np.append(True, (whole[1:] != whole[:-1]) | (np.diff(places) > 1))
    return (whole[new] >> np.uint64(64 - 4 * DIGITS)).astype(np.uint32)


def written(fingerprint: np.ndarray) -> str:
    """A fingerprint as text: ``DIGITS`` hexadecimal digits for each anchor."""
    return "".join([f"{x:0{DIGITS}x}" for x in fingerprint.tolist()])


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """The share of anchors that match in order, from 0 to 1; 1 for equal fingerprints.

    The n-th place of an anchor in one text is matched with its n-th place in the other, and
    the longest run of matches that rises in both texts counts.
    """
    if np.array_equal(one, other):
        return 1.0
    if not len(one) or not len(other) or not np.isin(one, other).any():
        return 0.0
    places = defaultdict(deque)
    for i, x in enumerate(one.tolist()):
        places[x].append(i)
    rising: list[int] = []
    for x in other.tolist():
        if places.get(x):
            i = places[x].popleft()
            at = bisect_left(rising, i)
            rising[at : at + 1] = [i]
    return 2 * len(rising) / (len(one) + len(other))


def with_next_text(docs: DataFrame) -> DataFrame:
    """Documents dealt out so that each meets the next one by descending id, the last the first.

    Ranges of ids, cut at quantiles, are sorted by one task each; the first document of a range
    is also sent, as a guest, to the range before. Returns doc_id, text, range and guest, sorted
    within partitions. Only the quantiles and the first id of each range pass through the driver.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.coalesce("doc_id", F.lit(_LOWEST)))
    cuts = rows.agg(F.percentile_approx("key", [i / parts for i in range(1, parts)], 100 * parts)).first()[0] or []
    above = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))), lambda cut: cut > F.col("key"))) if cuts else F.lit(0)
    rows = rows.withColumn("range", above)
    firsts = [(r["range"], r["first"]) for r in rows.groupBy("range").agg(F.max("key").alias("first")).orderBy("range").collect()]
    guests = [x for i, (_, first) in enumerate(firsts) for x in (F.lit(first), F.lit(firsts[i - 1][0]))]
    guest = F.create_map(*guests)[F.col("key")] if guests else F.lit(None).cast("int")
    placed = F.filter(F.array(F.struct("range", F.lit(False).alias("guest")), F.struct(guest.alias("range"), F.lit(True).alias("guest"))), lambda p: p["range"].isNotNull())
    out = rows.select("doc_id", "text", "key", F.explode(placed).alias("at")).select("doc_id", "text", "key", "at.*")
    return out.repartition("range").sortWithinPartitions("range", "guest", F.desc("key"), F.xxhash64("text")).drop("key")


def _compared(rows: Iterator[dict]) -> Iterator[tuple]:
    held, fingerprint, done = None, None, None
    for r in rows:
        if r["range"] == done:
            continue  # more copies of the guest
        new = anchors(r["text"])
        if held:
            text, third = held["text"], len(held["text"]) // 3
            edited = text[: len(text) - third] + r["text"][:third]
            changed = anchors(edited)
            yield (held["doc_id"], len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                   written(fingerprint), written(changed), likeness(fingerprint, changed), likeness(fingerprint, new))
        held, fingerprint, done = (None, None, r["range"]) if r["guest"] else (r, new, done)


_OUT = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                  ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it, and how alike they are.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. In the edited copy, the
    last third of the characters gives way to as many from the start of the next document by
    descending id (the last is followed by the first). Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next (likeness to the edited copy and
    to the next document).

    A null text counts as empty; an empty text has an empty fingerprint, which is like another
    empty one only. Rows that repeat an id follow each other by a hash of their text; null ids
    come last. A single document is its own next one, and an empty table gives no rows.
    """
    return with_next_text(docs).mapInArrow(
        lambda batches: record_batches(_compared(r for b in batches for r in b.to_pylist()), _OUT, 1024),
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
