"""Finding and redacting personal data: fixed patterns, and boosted trees over loose candidates.

E-mail addresses, IP addresses, card numbers and phone numbers in their usual form are found by
fixed patterns. For unusual forms, generators propose every stretch that could be one of them,
often the same stretch as several kinds. Boosted trees score each proposal by its format and
the words around it, and a threshold for each kind, calibrated on rows held back from training,
selects the spans to add. All patterns take time in proportion to the text.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.arrow import text_chunks

KINDS = ["email", "ip", "card", "phone"]
Span = tuple[int, int, int]  # start, place in KINDS, end

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9]([ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = re.compile(r"@| ?[\[({] ?(?:at|@) ?[\])}] ?| at ", re.I)
_AT_NAME = re.compile(r"[\w.%+-]{1,64}\Z")
_AT_HOST = re.compile(r"[\w-]{1,63}(?:(?:\.| ?[\[({] ?(?:dot|\.) ?[\])}] ?| dot )[\w-]{1,63}){1,6}", re.I)
_NUMBER = re.compile(r"[+(]{0,2}[0-9](?:[ ().\[\]/:-]{0,3}[0-9]){6,}")
_GROUPS = re.compile(r"[0-9]+")
#: Digit groups that one number may be written in.
_MOST_GROUPS = 7
_SHAPE = str.maketrans("123456789", "000000000")
#: Traits whose scores a worker remembers; past it the memory starts afresh.
_KNOWN = 200_000

#: Words before a number or address that tell what it is.
_HINTS = {
    "email": "mail contact write e-mail address", "ip": "ip host server address login", "card": "card visa credit pay mastercard debit",
    "phone": "phone call tel mobile fax cell dial telephone", "other": "order invoice isbn version date id ref page total no serial article sum",
}
_HINT = {word: i for i, words in enumerate(_HINTS.values()) for word in words.split()}
_BEFORE = re.compile(r"[A-Za-z-]+")


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_GROUPS.findall(text))


def pattern_spans(text: str) -> list[Span]:
    """Personal data in its usual form; each kind leftmost first, without overlaps of its own."""
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        name = len(text[done:at]) - len(text[done:at].rstrip(_LOCAL))
        host = _DOMAIN.match(text, at) if name else None
        if host:
            out.append((at - name, 0, host.end()))
        done = host.end() if host else at + 1
        at = text.find("@", done)
    for run in _DOTTED.finditer(text):
        parts = list(_GROUPS.finditer(text, *run.span())) if "." in run[0] else []
        for i in range(0, len(parts) - 3, 4):
            if all(len(p[0].lstrip("0")) < 4 and int(p[0]) < 256 for p in parts[i : i + 4]):
                out.append((parts[i].start(), 1, parts[i + 3].end()))
    for kind, pattern, least, most in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = _digits(m[0])
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def _overlaps(taken: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether a stretch touches any of the ``taken`` ones, which are in order and apart from each other."""
    at = bisect_left(taken, (end,))
    return at > 0 and taken[at - 1][1] > start


def candidates(text: str, taken: list[tuple[int, int]] = ()) -> Iterator[tuple[Span, tuple]]:
    """Stretches outside the ``taken`` ones that could be personal data, each with its traits.

    A row of numbers may hold several finds side by side, so every stretch of neighbouring digit
    groups is proposed whose digits fit a kind, also where such stretches overlap.
    """
    for m in _AT.finditer(text):
        name, host = _AT_NAME.search(text[max(0, m.start() - 64) : m.start()]), _AT_HOST.match(text, m.end())
        if name and host and not _overlaps(taken, start := m.start() - len(name[0]), host.end()):
            yield (start, 0, host.end()), _traits(text, start, 0, host.end(), 0, 0, _hints(text, start))
    for run in _NUMBER.finditer(text):
        groups = [g.span() for g in _GROUPS.finditer(text, *run.span())]
        free = [not _overlaps(taken, *g) for g in groups]
        for i, (start, _) in enumerate(groups):
            hints, n_digits = None, 0
            while start > run.start() and text[start - 1] in "+(":
                start -= 1
            for j in range(i, min(i + _MOST_GROUPS, len(groups))):
                end = groups[j][1]
                n_digits += end - groups[j][0]
                if n_digits > 19 or not free[j]:
                    break
                kinds = [k for k, fits in ((1, j - i == 3 and n_digits <= 12), (2, n_digits >= 12), (3, 7 <= n_digits <= 15)) if fits]
                if kinds:
                    hints = hints or _hints(text, start)
                    before, after = (groups[k][1] - groups[k][0] if 0 <= k < len(groups) else 0 for k in (i - 1, j + 1))
                    for kind in kinds:
                        if kind != 2 or luhn(_digits(text[start:end])):
                            yield (start, kind, end), _traits(text, start, kind, end, before, after, hints)


def _hints(text: str, start: int) -> tuple[int, ...]:
    """What the last words before a place say that comes next."""
    words = _BEFORE.findall(text[max(0, start - 40) : start].lower())[-4:]
    return tuple(sorted({_HINT[w] for w in words if w in _HINT}))


def _traits(text: str, start: int, kind: int, end: int, before: int, after: int, hints: tuple[int, ...]) -> tuple:
    """All that a candidate is judged by: few enough that most candidates of a text share theirs with others."""
    found = text[start:end]
    groups = _GROUPS.findall(found) if kind else []
    octets = len(groups) == 4 and all(len(g) < 4 and int(g) < 256 for g in groups)
    glued_before = start > 0 and (text[start - 1].isalnum() or text[start - 1] in "._-$#/")
    glued_after = end < len(text) and (text[end].isalnum() or text[end] in "_%€$")
    shape = found.translate(_SHAPE) if kind else "".join(sorted(set(re.findall(r"(?i)\bdot\b|[\[({@.]| at ", found.lower()))))
    return kind, shape, octets, groups[:1] != [] and len(groups[0]) == 4 and groups[0][:2] in ("19", "20"), glued_before, glued_after, before, after, hints


def _features(traits: tuple) -> list[float]:
    kind, shape, octets, year, glued_before, glued_after, before, after, hints = traits
    sizes = [len(g) for g in _GROUPS.findall(shape)] or [0]
    return [
        float(kind), sum(sizes), len(sizes), max(sizes), min(sizes), sizes[0], sizes[-1], float(octets), float(year), before, after,
        *[float(shape.count(c)) for c in ".- (+[/:)"], float("  " in shape), float("dot" in shape), float("@" in shape or "at" in shape),
        float(glued_before), float(glued_after), *[float(i in hints) for i in range(len(_HINTS))],
    ]


def _made_up(rng: random.Random) -> tuple[str, set[Span]]:
    """A made-up sentence for training, and the personal data in it; often with other numbers beside it."""
    r, pick = rng.randint, rng.choice
    n = lambda size: "".join(str(r(0, 9)) for _ in range(size))
    word = lambda: "".join(pick("bcdfglmnprst") + pick("aeiou") for _ in range(r(1, 3)))

    def value(kind: int | None) -> str:
        if kind == 0:
            dot = pick([" dot ", "[dot]", " [dot] ", "(dot)", "."])
            at = pick([" at ", "[at]", " [at] ", "(at)", " (at) "]) if dot != "." else pick(["[at]", " [at] ", "(at)", " (at) ", "{at}"])
            return word() + pick(["", n(2), "." + word()]) + at + word() + dot + pick(["com", "org", "net", "example" + dot + "com"])
        if kind == 1:
            return pick([".", ".", "[.]", "(.)", " . "]).join(str(r(0, 255)) for _ in range(4))
        if kind == 2:
            size = pick([16, 16, 15])
            body = pick("3456") + n(size - 2)
            card = next(body + c for c in "0123456789" if luhn(body + c))
            return pick(["", "", "", "", " ", " ", "-", ".", "  ", " - ", "/"]).join(card[i : i + 4] for i in range(0, size, 4))
        if kind == 3:
            local = f"{n(3)}-{n(4)}"
            return pick([
                f"({r(200, 989)}) {local}", f"{r(200, 989)}-{local}", f"{r(200, 989)}.{n(3)}.{n(4)}", f"00{r(20, 99)} {r(20, 999)} {n(7)}", f"0{r(20, 999)}/{n(7)}",
                f"0{r(20, 99)} {n(4)} {n(4)}", f"+1 ({r(200, 989)}) {local}", f"+1-{r(200, 989)}-{local}", f"+{r(20, 99)} {r(20, 999)} {n(7)}", f"+{r(20, 99)} {r(1, 9)} {n(2)} {n(2)} {n(2)} {n(2)}",
            ])
        return pick([
            f"20{r(10, 29)}-{r(10, 12)}-{r(10, 28)} {r(10, 23)}:{n(2)}", f"20{r(10, 29)}-{r(10, 12)}-{r(10, 28)}", f"{r(1, 12):02}/{r(24, 32)}", f"{n(3)}", f"{r(1, 12)}:{n(2)}:{n(2)}", f"{n(12)}", f"{n(9)}",
            f"978-{r(1, 9)}-{n(2)}-{n(6)}-{r(0, 9)}", f"{r(1, 9)}.{r(10, 99)}.{r(0, 9)}.{r(300, 9000)}", " ".join(n(2) for _ in range(r(4, 9))), " ".join(f"{n(2)}.{r(0, 9)}" for _ in range(4)),
            f"{r(1, 9)}.{n(3)}.{n(3)}.{n(3)}", f"{n(4)}-{n(4)}-{n(4)}-{n(4)}", f"{word()} at {word()}. {word()}", f"{n(2)}/{n(2)}/20{n(2)}-{n(2)}/{n(2)}/20{n(2)}", f"{word()} at {word()}.{word()}",
            f"{r(1, 99)}.{n(8)}, {r(1, 99)}.{n(8)}", f"20{n(2)}-20{n(2)}", f"{n(16)}",
            f"/{word()}/{n(r(1, 4))} {r(200, 504)} {n(r(2, 5))}", " ".join(n(r(1, 5)) for _ in range(r(3, 6))),
        ])

    text, spans = f"{word()} {word()} ", set()
    for i in range(pick([1, 1, 1, 2, 2, 3])):
        kind = pick([0, 1, 2, 3, None, None, None, None] if i == 0 else [1, 2, 3, None, None])
        if i == 0 or rng.random() < 0.1:
            hint = pick(list(_HINTS.values())[kind if kind is not None else 4].split()) if rng.random() < 0.6 else word()
            text += f"{hint}{pick([' ', ': ', ' '])}"
        found = value(kind)
        while kind is None and (digits := _digits(found)) and luhn(digits):  # or it could be a card after all
            found = value(kind)
        if kind is not None:
            spans.add((len(text), kind, len(text) + len(found)))
        text += found + pick([" ", " ", ". ", ", "] if i == 0 else [" ", ", "])
    return f"{text}{word()} {word()}", spans


def training_rows(rows: int, seed: int) -> list[tuple[float, tuple]]:
    """Traits of candidates in made-up sentences with their labels, ``rows`` at most."""
    rng, out = random.Random(seed), []
    while len(out) < rows:
        text, spans = _made_up(rng)
        out += [(float(span in spans), traits) for span, traits in candidates(text)]
    return out[:rows]


@dataclass
class SpanModel:
    """Boosted trees as plain nodes, and the score from which a candidate of each kind counts."""

    trees: list[tuple[float, tuple]]
    thresholds: list[float]
    known: dict[tuple, float] = field(default_factory=dict)

    def score(self, traits: tuple) -> float:
        """How likely a candidate is personal data; remembered for the next one with the same traits."""
        if traits not in self.known:
            if len(self.known) > _KNOWN:
                self.known.clear()
            self.known[traits] = self._scored(_features(traits))
        return self.known[traits]

    def _scored(self, features: list[float]) -> float:
        total = 0.0
        for weight, node in self.trees:
            while len(node) == 4:
                feature, limit, low, high = node
                node = low if features[feature] <= limit else high
            total += weight * node[0]
        return 1 / (1 + math.exp(-2 * total))


def _node(node) -> tuple:
    if node.getClass().getSimpleName() == "LeafNode":
        return (node.prediction(),)
    return node.split().featureIndex(), node.split().threshold(), _node(node.leftChild()), _node(node.rightChild())


def fit(spark: SparkSession, rows: int = 20_000, precision: float = 0.99, seed: int = 7) -> SpanModel:
    """Trains the trees on ``rows`` made-up candidates and calibrates thresholds on as many others.

    A kind's threshold is the lowest score, at least one half, above which ``precision`` of the
    held-back candidates are personal data; without one, the kind adds no spans.
    """
    table = spark.createDataFrame([(y, Vectors.dense(_features(x))) for y, x in training_rows(rows, seed)], ["label", "features"]).coalesce(1).cache()
    fitted = GBTClassifier(maxIter=12, maxDepth=5, stepSize=0.3, seed=seed).fit(table)
    table.unpersist()
    model = SpanModel([(w, _node(t._java_obj.rootNode())) for w, t in zip(fitted.treeWeights, fitted.trees, strict=True)], [])
    held = [(model.score(x), y, int(x[0])) for y, x in training_rows(rows, seed + 1)]
    for kind in range(len(KINDS)):
        threshold, right, seen = 2.0, 0.0, 0
        for score, label, _ in sorted((h for h in held if h[2] == kind), reverse=True):
            right, seen = right + label, seen + 1
            if right >= precision * seen and score >= 0.5:
                threshold = score
        model.thresholds.append(threshold)
    return model


def all_spans(text: str, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """The spans of the fixed patterns, and these with the ones that the model adds."""
    base, taken, added = pattern_spans(text), [], []
    for start, _, end in base:
        if taken and start < taken[-1][1]:
            taken[-1] = (taken[-1][0], max(end, taken[-1][1]))
        else:
            taken.append((start, end))
    found = [(score, span) for span, traits in candidates(text, taken) if (score := model.score(traits)) >= model.thresholds[span[1]]]
    for _, (start, kind, end) in sorted(found, reverse=True):
        if not _overlaps(taken, start, end):
            added.append((start, kind, end))
            insort(taken, (start, end))
    return base, sorted(base + added)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Personal data in every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns doc_id, base and
    spans: comma-joined ``kind:start:end`` in code points, end exclusive, by start and then kind
    (email, ip, card, phone); base holds those of the fixed patterns alone. Null and empty texts
    have none. Rows are treated one by one, so repeated rows and null ids come out as they are,
    and an empty table gives no rows.
    """
    model = model or fit(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_chunks(batch.column(1).to_pylist()):
                base, spans = zip(*(map(_written, all_spans(t, model)) for t in texts), strict=True)
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0)[first : first + len(texts)], "base": base, "spans": spans})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, base string, spans string")


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind; overlapping spans become one, named by the first."""
    out, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            out += [text[at:start], f"<{KINDS[kind].upper()}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redacted(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; a null text stays null, other columns as they are."""
    model = model or fit(docs.sparkSession)

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: redact(t, all_spans(t, model)[1]), na_action="ignore")

    return docs.withColumn("text", cleaned("text"))
