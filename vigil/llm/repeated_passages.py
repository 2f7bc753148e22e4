"""Repeated lines and paragraphs inside otherwise different documents.

Texts are cut into units of one or more sentences, every unit is normalised and
hashed, and of equal units anywhere in the corpus the one in the document with
the smallest id is kept, in its first place. Of the others, those that stand together
in a stretch of some length are reported, or cut out, by their offsets in the original
text; a single sentence that recurs by chance stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.staging import per_row, staged

# Lines and sentences end here.
SENTENCE_GAP = re.compile(r"\n+|(?<=[.!?])[^\S\n]+")
# Letters of scripts that put no blanks between words: about two Chinese or
# Japanese ones make a word, and four of Thai, Lao, Burmese or Khmer.
DENSE = "\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
LOOSE = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff"
DENSE_LETTER, LOOSE_LETTER = re.compile(f"[{DENSE}]"), re.compile(f"[{LOOSE}]")
UNSPACED = re.compile(f"[{DENSE}{LOOSE}]")
# Their sentences end without a blank, or at a blank without a stop.
UNSPACED_GAP = re.compile(
    rf"{SENTENCE_GAP.pattern}|(?<=[。！？])(?![。！？」』”’）\n])|(?<=[{LOOSE}])[^\S\n]+(?=[{LOOSE}])")
# A capital letter that begins a word in small letters.
CAPITAL = re.compile(r"(?<=\s)[A-ZÀ-ÖØ-Þ](?![A-ZÀ-ÖØ-Þ])")
# Words of a unit at least.
LEAST_WORDS = 8
# Words of a repeated stretch at least. Passages count from 50 words on; the first or last
# short sentence of one may be joined to what stands around it, and not be found.
LEAST_STRETCH = 40


class Sentence(NamedTuple):
    start: int
    end: int
    words: str  # normalised
    size: int  # in words


def sentences(text: str) -> Iterator[Sentence]:
    """The sentences of every line; blank ones are left out."""
    unspaced = not text.isascii() and UNSPACED.search(text) is not None
    start = 0
    ends = [gap.span() for gap in (UNSPACED_GAP if unspaced else SENTENCE_GAP).finditer(text)]
    for end, following in [*ends, (len(text), len(text))]:
        words = text[start:end].lower().split()
        if words:
            size = len(words)
            if unspaced:
                size += len(DENSE_LETTER.findall(text, start, end)) // 2 + len(LOOSE_LETTER.findall(text, start, end)) // 4
            yield Sentence(start, end, " ".join(words), size)
        start = following


def _tail(text: str, sentence: Sentence) -> Sentence | None:
    """The last part of a sentence that a capital begins and that is long enough."""
    for capital in reversed([m.start() for m in CAPITAL.finditer(text, sentence.start + 1, sentence.end)]):
        words = text[capital : sentence.end].lower().split()
        if len(words) >= LEAST_WORDS:
            return Sentence(capital, sentence.end, " ".join(words), len(words))
    return None


def units(text: str | None) -> Iterator[tuple[int, int, str, int, int]]:
    """(start, end, normalised words) of every unit, by start, and the numbers of its
    first word and of the one behind its last.

    A sentence of LEAST_WORDS words or more is a unit. A shorter one makes a unit
    with as many of the following sentences as it takes, and another with the
    preceding ones, over the ends of lines and paragraphs. So every sentence of
    a repeated passage lies in a unit that is repeated too. A passage pasted
    into the middle of a sentence begins with a capital there, so units also
    begin at the last capital of a long sentence that leaves enough words.
    """
    text = text or ""
    parts = list(sentences(text))
    upto = [0, *accumulate(part.size for part in parts)]
    runs = set()
    for i, part in enumerate(parts):
        for step, border in ((1, len(parts) - 1), (-1, 0)):
            last, size = i, part.size
            while size < LEAST_WORDS and last != border:
                last += step
                size += parts[last].size
            if size >= LEAST_WORDS:
                runs.add((min(i, last), max(i, last)))
    for first, last in sorted(runs):
        others = [part.words for part in parts[first + 1 : last + 1]]
        yield parts[first].start, parts[last].end, " ".join([parts[first].words, *others]), upto[first], upto[last + 1]
        tail = _tail(text, parts[first]) if parts[first].size > LEAST_WORDS else None
        if tail:
            yield tail.start, parts[last].end, " ".join([tail.words, *others]), upto[first + 1] - tail.size, upto[last + 1]


def _hashed_units(doc_id: int | None, text: str | None) -> Iterator[tuple]:
    first_end: dict[int, int] = {}
    for start, end, words, first_word, next_word in units(text):
        digest = xxhash.xxh3_128_intdigest(words.encode("utf-8", "surrogatepass"))
        again = digest in first_end
        # Where short sentences repeat at once, a unit may overlap its first place, which stays.
        start = max(start, first_end.get(digest, 0))
        first_end.setdefault(digest, end)
        yield doc_id, start, end, (digest >> 64) - (1 << 63), (digest & (1 << 64) - 1) - (1 << 63), again, first_word, next_word


def _in_stretches(removable: DataFrame, least: int) -> DataFrame:
    """The units that follow each other without a gap over ``least`` words or more."""
    place = Window.partitionBy("doc_id").orderBy("first_word", "next_word", "start")
    before = F.max("next_word").over(place.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first_word") <= before, 0).otherwise(1)
    stretch = Window.partitionBy("doc_id", "stretch")
    return (
        removable.withColumn("begins", begins).withColumn("stretch", F.sum("begins").over(place))
        .withColumn("length", F.max("next_word").over(stretch) - F.min("first_word").over(stretch))
        .filter(F.col("length") >= least)
    )


def repeated_units(docs: DataFrame, least: int = LEAST_STRETCH) -> DataFrame:
    """One row per unit to remove from ``docs`` (doc_id, text; other columns
    are ignored): doc_id, start, end (code points, end exclusive), kept_doc_id
    (where the same unit stays) and copies (documents that hold it). Spans of
    one document may lie within each other. Units are left alone unless they join to a
    repeated stretch of ``least`` words.

    Within a document the first of equal units counts. Rows that repeat a
    doc_id are one document. A null doc_id ranks last. Null, empty and short
    texts have no units, and an empty table gives an empty result.
    """
    fields = [("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()),
              ("high", pa.int64()), ("low", pa.int64()), ("again", pa.bool_()), ("first_word", pa.int32()), ("next_word", pa.int32())]
    found = staged(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            per_row(_hashed_units, pa.schema(fields)),
            "doc_id long, start long, end long, high long, low long, again boolean, first_word int, next_word int"),
        "units",
    )
    # Counted in every task first, so a unit that half the corpus repeats
    # reaches its group as a few partial counts.
    groups = staged(
        found.groupBy("high", "low")
        .agg(F.min("doc_id").alias("kept_doc_id"), F.count(F.when(~F.col("again"), 1)).alias("copies"),
             F.count(F.lit(1)).alias("places"))
        .filter("places > 1").drop("places"),
        "repeated-units",
    )
    elsewhere = ~F.col("doc_id").eqNullSafe(F.col("kept_doc_id"))
    removable = found.join(groups, ["high", "low"]).filter(F.col("again") | elsewhere)
    return _in_stretches(removable, least).select("doc_id", "start", "end", "kept_doc_id", "copies")


def without_units(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` with the stretches of ``removed`` (doc_id, start, end) cut out
    of text; other columns stay. Spans are gathered per document only."""
    spans = removed.groupBy(F.col("doc_id").alias("_cut_id")).agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_cut"))
    kept = F.aggregate(
        "_cut",
        F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.concat(acc["text"], F.substring(F.col("text"), (acc["at"] + 1).cast("int"),
                                              (s["start"] - acc["at"]).cast("int"))).alias("text")),
        lambda acc: F.concat(acc["text"], F.substring(F.col("text"), (acc["at"] + 1).cast("int"), F.lit(2**31 - 1))),
    )
    joined = docs.join(spans, F.col("doc_id") == F.col("_cut_id"), "left")
    return joined.withColumn("text", F.when(F.col("_cut").isNull(), F.col("text")).otherwise(kept)).drop("_cut", "_cut_id")
