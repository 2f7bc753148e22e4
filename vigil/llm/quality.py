"""Quality classifier: votes of the nearest labelled texts in a latent space.

A text is described by how often character classes follow each other (letters,
capitals, digits, blanks, punctuation, symbols) and by how much its words
repeat; what it says and in which language doesn't matter. These counts are
weighted like terms of a document, and a singular value decomposition of the
labelled sample turns them into short latent vectors. The sample's vectors are
broadcast; every document is compared with all of them, block by block, and the
closest ones vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Character classes; UTF-8 bytes beyond ASCII are class 9 like small letters of their own.
CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r\t", ".,", "!?;:",
           "'\"()[]{}-", "#$%&*+/<=>@\\^_`|~")
OF_BYTE = np.full(256, len(CLASSES), dtype=np.uint8)
for _number, _class in enumerate(CLASSES):
    OF_BYTE[list(_class.encode())] = _number
TRIPLES = 1000
# Behind the class triples: words that repeat the one before, words seen
# before, other words.
TERMS = TRIPLES + 3

ACCEPT = 0.3


@dataclass(frozen=True)
class Settings:
    sample: int = 4000  # labelled texts that are used as neighbours, at most
    dimensions: int = 48
    neighbours: int = 25
    block: int = 256  # documents compared at a time


@dataclass(frozen=True)
class Model:
    idf: np.ndarray
    axes: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # labelled texts x dimensions, of length 1
    labels: np.ndarray
    settings: Settings


def held_out(doc_id: Column) -> Column:
    """One row in five, by its id: never used for learning."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def term_counts(text: bytes | None) -> np.ndarray:
    """Counts of a whole text's terms; an empty text has none."""
    counts = np.zeros(TERMS, dtype=np.float32)
    data = text or b""
    for start in range(0, len(data), 1 << 20):
        kinds = OF_BYTE[np.frombuffer(data, np.uint8, min((1 << 20) + 2, len(data) - start), start)].astype(np.int64)
        if len(kinds) > 2:
            triples = kinds[:-2] * 100 + kinds[1:-1] * 10 + kinds[2:]
            counts[:TRIPLES] += np.bincount(triples, minlength=TRIPLES)
    words = data.split()
    again, seen = sum(map(eq, words, words[1:])), len(words) - len(set(words))
    counts[TRIPLES:] = again, seen - again, len(words) - seen
    return counts


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Terms by their share of the text, damped, so that length hardly counts:
    one half for the classes, one for the repetition of words."""
    halves = [h / np.maximum(h.sum(axis=1, keepdims=True), 1) for h in (counts[:, :TRIPLES], counts[:, TRIPLES:])]
    return np.sqrt(np.hstack(halves)) * idf


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit(counts: np.ndarray, labels: np.ndarray, settings: Settings) -> Model:
    """The latent space of the sample; an empty sample gives a model that
    scores every text 0.5."""
    if not len(counts):
        counts, labels = np.zeros((0, TERMS), np.float32), np.zeros(0, np.float32)
    idf = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    terms = _weighted(counts, idf)
    # Eigenvectors of the terms' products are the right singular vectors.
    _, axes = np.linalg.eigh((terms.T @ terms).astype(np.float64))
    axes = axes[:, ::-1][:, : settings.dimensions].astype(np.float32)
    return Model(idf, axes, _unit(terms @ axes), labels.astype(np.float32), settings)


def votes(model: Model, counts: np.ndarray) -> np.ndarray:
    """Score of each text: the weighted share of good ones among its closest
    neighbours by cosine."""
    if not len(model.labels):
        return np.full(len(counts), 0.5)
    close = _unit(_weighted(counts, model.idf) @ model.axes) @ model.vectors.T
    most = min(model.settings.neighbours, close.shape[1])
    best = np.argpartition(-close, most - 1, axis=1)[:, :most]
    weight = np.maximum(np.take_along_axis(close, best, axis=1), 0.01) ** 8
    scores = (weight * model.labels[best]).sum(axis=1) / weight.sum(axis=1)
    # Without a word a text is like no labelled one.
    return np.where(counts[:, TRIPLES:].sum(axis=1) > 0, scores, 0.0)


def train(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> Model:
    """Learn from at most ``settings.sample`` labelled rows, drawn by a hash of
    doc_id from those not held out. Only they reach the driver, as counts."""
    known = labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    drawn = (
        known.groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.sample)
    )

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [term_counts(text).tobytes() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary()), batch.column(2)],
                                             ["doc_id", "counts", "quality"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    rows = (
        texts.join(F.broadcast(drawn), "doc_id").mapInArrow(counted, "doc_id long, counts binary, quality int")
        .orderBy("doc_id", "counts").limit(settings.sample).collect()
    )
    counts = np.array([np.frombuffer(r["counts"], np.float32) for r in rows], dtype=np.float32)
    return fit(counts, np.array([r["quality"] for r in rows]), settings)


def _scores(texts: pa.Array, model: Model) -> np.ndarray:
    """Scores of a batch of texts, one block after the other."""
    found = [np.zeros(0)]
    for start in range(0, len(texts), model.settings.block):
        part = texts.slice(start, model.settings.block).cast(pa.binary()).to_pylist()
        found.append(votes(model, np.array([term_counts(text) for text in part])))
    return np.concatenate(found)


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; other columns are ignored):
    doc_id, held_out, score (0 to 1, higher: better) and predicted (1 from a
    score of 0.3).

    Null counts as empty text, and a text without any word scores 0. A null
    doc_id isn't held out. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(_scores(batch.column(1), shared.value))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double").select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPT).cast("int").alias("predicted"),
    )


def accepted(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score 0.3 or more. Rows without
    a word go, repeated rows stay or go together, and an empty table stays empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(place), shared.value) >= ACCEPT))

    return docs.mapInArrow(run, docs.schema)
