"""Benchmark decontamination by pigeonhole edit matching.

A benchmark item is cut into one piece more than the edits it may have
suffered, so at least one piece of every altered copy is unaltered. All pieces
are searched in one pass over each text (Aho-Corasick), and each hit is
verified with Myers' bit-parallel edit distance around the place it points to.
This is done twice: with characters as symbols, which finds misspelt and reformatted
copies, and with words as symbols, which finds copies with a word replaced,
however long the word is.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.staging import per_row

# Edits allowed per character of an item: pieces are about 16 characters long.
EDIT_RATE = 0.06
# An item may also have one word in so many replaced, added or left out, up to WORD_EDITS.
WORDS_PER_EDIT = 8
WORD_EDITS = 2
# Items are sent to the executors in blocks of about this many characters.
BLOCK_CHARS = 4_000_000


def plain(text: str | None) -> str:
    """Lower case, with every run of white space as one blank."""
    return " ".join((text or "").split()).lower()


@dataclass(frozen=True)
class Item:
    item_id: int
    text: Sequence[str]  # characters, or words
    budget: int
    masks: dict[str, int]  # for each symbol, the places where it stands

    @classmethod
    def within(cls, item_id: int, text: Sequence[str], budget: int) -> Item:
        masks: dict[str, int] = {}
        for place, symbol in enumerate(text):
            masks[symbol] = masks.get(symbol, 0) | 1 << place
        return cls(item_id, text, budget, masks)

    @classmethod
    def of(cls, item_id: int, text: str, rate: float) -> Item:
        return cls.within(item_id, text, int(rate * len(text)))

    @classmethod
    def of_words(cls, item_id: int, text: str) -> Item:
        words = text.split()
        return cls.within(item_id, words, min(WORD_EDITS, len(words) // WORDS_PER_EDIT))

    def pieces(self) -> Iterator[tuple[int, Sequence[str]]]:
        n, parts = len(self.text), self.budget + 1
        for i in range(parts):
            start = i * n // parts
            yield start, self.text[start : (i + 1) * n // parts]

    def around(self, text: Sequence[str], at: int) -> Sequence[str]:
        """The part of ``text`` that a copy beginning near ``at`` can cover."""
        return text[max(0, at - self.budget) : max(0, at + len(self.text) + self.budget)]


def distance_within(item: Item, text: Sequence[str]) -> int:
    """Smallest number of edits between the item and any stretch of ``text``."""
    size = len(item.text)
    full, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, score, best = full, 0, size, size
    for symbol in text:
        same = item.masks.get(symbol, 0)
        across = same | minus
        down = (((same & plus) + plus) ^ plus) | same
        up = minus | (full & ~(down | plus))
        less = plus & down
        if up & top:
            score += 1
        elif less & top:
            score -= 1
            best = min(best, score)
        up, less = (up << 1) & full, (less << 1) & full
        plus = less | (full & ~(across | up))
        minus = up & across
    return best


def _search(items: list[Item], blank: str) -> ahocorasick.Automaton:
    """Automaton that finds the pieces of all items: for each its length, and the number
    of every item that has it with its place there."""
    pieces: dict[str, list[tuple[int, int]]] = {}
    for number, item in enumerate(items):
        for start, piece in item.pieces():
            pieces.setdefault(blank.join(piece), []).append((number, start))
    search = ahocorasick.Automaton()
    for piece, places in pieces.items():
        search.add_word(piece, (len(piece), places))
    search.make_automaton()
    return search


def _matcher(rows: list[tuple[int, str]], rate: float):
    """Function that yields (item_id, edits) of the items found in a text."""
    items = [Item.of(item_id, text, rate) for item_id, text in rows]
    worded = [Item.of_words(item_id, text) for item_id, text in rows]
    # Without an edit to spare, words find no more than characters do.
    search, word_search = _search(items, ""), _search([w for w in worded if w.budget], " ")
    numbers = [number for number, w in enumerate(worded) if w.budget]

    def misspelt(text: str) -> dict[int, int]:
        best: dict[int, int] = {}
        tried: dict[int, int] = {}
        for end, (length, places) in search.iter(text):
            for number, start in places:
                item, at = items[number], end + 1 - length - start
                # Pieces of one copy point to the same place: look there once.
                if best.get(number) == 0 or tried.get(number) == at:
                    continue
                tried[number] = at
                around = item.around(text, at)
                edits = 0 if item.text in around else distance_within(item, around)
                if edits <= min(item.budget, best.get(number, item.budget)):
                    best[number] = edits
        return best

    def reworded(text: str, known: dict[int, int]) -> dict[int, int]:
        """Edits, in characters, of the items that aren't ``known`` and have words changed."""
        best: dict[int, int] = {}
        tried: dict[int, int] = {}
        words, starts = [], []
        for end, (length, places) in word_search.iter(text):
            if not words:
                words = text.split(" ")
                starts = list(accumulate((len(w) + 1 for w in words), initial=0))
            first = bisect_right(starts, end + 1 - length) - 1
            for place, start in places:
                number = numbers[place]
                if number in known or tried.get(number) == first - start:
                    continue
                tried[number] = first - start
                around = worded[number].around(words, first - start)
                if distance_within(worded[number], around) <= worded[number].budget:
                    edits = distance_within(items[number], " ".join(around))
                    best[number] = min(edits, best.get(number, edits))
        return best

    def find(text: str | None) -> Iterator[tuple[int, int]]:
        text = plain(text)
        best = misspelt(text) if len(search) else {}
        if len(word_search):
            best |= reworded(text, best)
        for number, edits in best.items():
            yield items[number].item_id, edits

    return find


def item_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The distinct items in blocks of about ``block_chars`` characters; only
    one block at a time is held."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").filter(F.length(F.trim("text")) > 0).distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // block_chars + 1
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = [(r[0], plain(r[1])) for r in part.collect()]
        yield sorted(((i, t) for i, t in rows if t), key=lambda r: (r[0] is None, r))


def contaminated(
    docs: DataFrame, benchmark: DataFrame, rate: float = EDIT_RATE, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """One row per text of ``docs`` (doc_id, text) and item of ``benchmark``
    (item_id, text) that it holds: doc_id, item_id, edits. Other columns are
    ignored; clean documents have no row.

    An item is held when some stretch of the text differs from it in at most
    ``rate`` edits per character, or in one word of eight and two at most, case and
    white space aside. Items too short for an edit must occur exactly; null or blank
    items and texts match nothing. ``edits`` counts characters. A repeated row is reported again. Each block of items takes one
    pass over the documents, so a benchmark of any size fits in memory.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("edits", pa.int32())])
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    result = None
    for rows in item_blocks(benchmark, block_chars):

        def run(batches: Iterator[pa.RecordBatch], rows=rows) -> Iterator[pa.RecordBatch]:
            find = _matcher(rows, rate) if rows else lambda text: ()
            return per_row(lambda doc_id, text: [(doc_id, *hit) for hit in find(text)], schema)(batches)

        found = texts.mapInArrow(run, "doc_id long, item_id long, edits int")
        result = found if result is None else result.unionByName(found)
    return result


def uncontaminated(
    docs: DataFrame, benchmark: DataFrame, rate: float = EDIT_RATE, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text holds no item of
    ``benchmark``; see ``contaminated``."""
    place = docs.columns.index("text")
    for rows in item_blocks(benchmark, block_chars):
        if not rows:
            continue

        def run(batches: Iterator[pa.RecordBatch], rows=rows) -> Iterator[pa.RecordBatch]:
            find = _matcher(rows, rate)
            for batch in batches:
                texts = batch.column(place)
                clean = [next(find(text.as_py()), None) is None for text in texts]
                yield batch.filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
