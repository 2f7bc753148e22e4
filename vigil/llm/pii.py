"""Personal data: patterns, and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card numbers and telephone
numbers. The same number often comes again in a form that no pattern accepts,
such as a telephone number without its country prefix. A conditional random
field over the numbers of a document therefore links neighbours and, over any
distance, numbers that repeat or end alike. Loopy message passing carries the
label of the sure ones to the others, so that a document labels an entity the
same way throughout.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.spans import Span, digest, listed
from vigil.llm.staging import per_row

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", "ip", "card", "phone")

EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

# A number that the field labels: seven digits or more, with single separators.
NUMBER = re.compile(r"(?<![0-9])[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+")
# Numbers are similar when their last seven digits agree.
TAIL = 7
# Share of entities whose form no pattern accepts.
MISSED = 0.1
# The field starts from the belief that similar numbers are the same entity, as
# firm as this many pairs of each label would make it.
AGREEING_PAIRS = 100


def emails(text: str) -> Iterator[Span]:
    """Leftmost addresses: found from their @, so long words cost no more."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_CHARS:
            start -= 1
        domain = EMAIL_DOMAIN.match(text, at) if start < at else None
        if domain:
            yield Span("email", start, domain.end())
            free = domain.end()
        at = text.find("@", max(free, at + 1))


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def base_spans(text: str) -> tuple[list[Span], list[Span]]:
    """What the patterns accept, by kind and start, and the matches that fail
    their kind's test."""
    found, failed = [], []

    def sort_out(kind: str, match: re.Match, good: bool) -> None:
        (found if good else failed).append(Span(kind, *match.span()))

    found.extend(emails(text))
    for m in IP.finditer(text):
        sort_out("ip", m, all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")))
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if len(digits) >= 16:
            sort_out("card", m, len(digits) <= 19 and luhn(digits))
    for m in PHONE.finditer(text) if "+" in text else ():
        sort_out("phone", m, 8 <= len(NOT_DIGIT.sub("", m[0])) <= 15)
    return found, failed


class Numbers:
    """The numbers of a text, their links and what is known of them."""

    def __init__(self, text: str, found: list[Span], failed: list[Span]):
        self.spans = [m.span() for m in NUMBER.finditer(text)]
        self.known = np.full(len(self.spans), -1)  # index into LABELS; -1: open
        for spans, sure in ((failed, False), (found, True)):
            self._mark(spans, sure)
        latest: dict[str, int] = {}
        chain, skip = [], []
        for i, (start, end) in enumerate(self.spans):
            tail = NOT_DIGIT.sub("", text[start:end])[-TAIL:]
            if tail in latest:
                skip.append((latest[tail], i))
            if i and latest.get(tail) != i - 1:
                chain.append((i - 1, i))
            latest[tail] = i
        self.links = [np.array(x, dtype=np.int64).reshape(-1, 2) for x in (chain, skip)]

    def _mark(self, spans: list[Span], sure: bool) -> None:
        """Numbers that a span overlaps get its label, or none."""
        first = 0
        for span in sorted(spans, key=lambda s: s.start):
            while first < len(self.spans) and self.spans[first][1] <= span.start:
                first += 1
            i = first
            while i < len(self.spans) and self.spans[i][0] < span.end:
                self.known[i] = LABELS.index(span.kind) if sure and span.kind in LABELS else 0
                i += 1


def potentials(prior: np.ndarray, chain: np.ndarray, skip: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log potentials from counts of labels, of neighbouring labels and of
    labels of similar numbers: how much likelier a pair is than by chance. Each
    factor is fitted by itself (piecewise), with one pseudo-count per cell."""
    pairs = []
    for counts, agree in ((chain, 0), (skip, AGREEING_PAIRS)):
        joint = counts + counts.T + np.ones_like(counts) + agree * np.eye(len(counts))
        joint = joint / joint.sum()
        pairs.append(np.log(joint / np.outer(joint.sum(1), joint.sum(0))))
    return np.log((prior + 1) / (prior + 1).sum()), *pairs


def beliefs(numbers: Numbers, weights: tuple[np.ndarray, np.ndarray, np.ndarray], rounds: int = 20) -> np.ndarray:
    """Label probabilities of each number by damped loopy message passing."""
    prior, *pairs = weights
    own = np.tile(prior, (len(numbers.spans), 1))
    own[:, 1:] += np.log(MISSED)
    sure = numbers.known >= 0
    own[sure] = -50.0
    own[sure, numbers.known[sure]] = 0.0
    # Every link carries a message each way.
    source = np.concatenate([side for x in numbers.links for side in (x[:, 0], x[:, 1])])
    target = np.concatenate([side for x in numbers.links for side in (x[:, 1], x[:, 0])])
    factor = np.repeat([0, 1], [2 * len(x) for x in numbers.links])
    back = np.concatenate([np.roll(np.arange(2 * len(x)), len(x)) + at for x, at in
                           zip(numbers.links, (0, 2 * len(numbers.links[0])))])
    table = np.stack(pairs)[factor]
    message = np.zeros((len(source), len(LABELS)))
    total = own.copy()
    for _ in range(rounds if len(source) else 0):
        out = total[source] - message[back]
        new = np.logaddexp.reduce(out[:, :, None] + table, axis=1)
        new -= np.logaddexp.reduce(new, axis=1, keepdims=True)
        message = (message + new) / 2
        total = own.copy()
        np.add.at(total, target, message)
    return np.exp(total - np.logaddexp.reduce(total, axis=1, keepdims=True))


def label_counts(docs: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Over all documents: how often numbers have each label, and beside which
    other, where what no pattern accepts has none; and which labels similar
    numbers have where patterns decide both."""
    size = len(LABELS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2 * size + 1, size), dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                numbers = Numbers(text, *base_spans(text))
                labels = np.maximum(numbers.known, 0)
                sums[0] += np.bincount(labels, minlength=size)
                chain, skip = numbers.links
                skip = skip[(numbers.known[skip] >= 0).all(axis=1)]
                for at, links in ((1, chain), (1 + size, skip)):
                    np.add.at(sums, (at + labels[links[:, 0]], labels[links[:, 1]]), 1)
        cells = np.argwhere(sums)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cells[:, 0]), pa.array(cells[:, 1]), pa.array(sums[tuple(cells.T)])], ["r", "c", "n"])

    with_numbers = docs.filter(F.col("text").rlike("[0-9]")).select("text")
    cells = with_numbers.mapInArrow(count, "r long, c long, n long").groupBy("r", "c").agg(F.sum("n").alias("n"))
    sums = np.zeros((2 * size + 1, size))
    for r, c, n in cells.collect():  # at most 36 cells
        sums[r, c] = n
    return sums[0], sums[1 : 1 + size], sums[1 + size :]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; other columns are ignored):
    doc_id, n_email, n_ip, n_card, n_phone, base_sha256 and spans.

    The counts and the digest cover what the patterns find; ``spans`` adds the
    numbers that the field labels. Null counts as empty text, which holds
    nothing. Repeated rows are reported again. An empty table gives an empty
    result.
    """
    weights = potentials(*label_counts(docs))

    def row(doc_id: int | None, text: str | None) -> Iterator[tuple]:
        text = text or ""
        found, failed = base_spans(text)
        spans = list(found)
        numbers = Numbers(text, found, failed)
        if (numbers.known < 0).any() and (numbers.known > 0).any():
            labels = beliefs(numbers, weights).argmax(axis=1)
            spans += [Span(LABELS[labels[i]], *numbers.spans[i]) for i in np.flatnonzero((numbers.known < 0) & (labels > 0))]
        spans.sort(key=lambda s: (KINDS.index(s.kind), s.start))
        counts = [sum(s.kind == kind for s in found) for kind in KINDS]
        yield doc_id, *counts, digest(found), listed(spans)

    fields = [("doc_id", pa.int64()), *((f"n_{kind}", pa.int64()) for kind in KINDS),
              ("base_sha256", pa.string()), ("spans", pa.string())]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        per_row(row, pa.schema(fields)),
        "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
