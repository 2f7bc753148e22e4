"""Language identification by compression.

Text compresses best behind text of its own language. Every language gets a raw
zstandard dictionary: passages of texts that are labelled with it. A text is then
encoded with each dictionary, and the one that leaves the fewest bytes names its
language. When the runner-up needs hardly more, the answer is marked unsure.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"


@dataclass(frozen=True)
class Settings:
    texts: int = 48  # labelled texts per language that a dictionary quotes, at most
    passage: int = 1500  # characters quoted from each
    segment: int = 1024  # characters encoded at a time, so that a long text can't become its own dictionary
    level: int = 6
    margin: float = 0.02  # the runner-up's extra size, as a share of the best, from which an answer is sure


@dataclass(frozen=True)
class Model:
    dictionaries: Mapping[str, bytes]  # by language, the most frequent one first
    settings: Settings


def held_out(doc_id: Column) -> Column:
    """One row in five, by its id: never used for learning."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def train(docs: DataFrame, settings: Settings = Settings()) -> Model:
    """Quote at most ``settings.texts`` texts of each language in its dictionary,
    drawn by a hash of doc_id from the labelled rows that aren't held out.

    Rows without text, language or doc_id teach nothing. Only the quoted passages
    reach the driver: about 75 KB for each language, however large the corpus is.
    """
    draw = F.xxhash64("doc_id")
    known = docs.select("doc_id", "lang").filter(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    first = Window.partitionBy("lang").orderBy(draw, "doc_id")
    drawn = known.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= settings.texts)
    # A text is quoted from a place that its id decides, not always its beginning.
    room = F.greatest(F.length("text") - settings.passage, F.lit(0)) + 1
    passage = F.substring("text", (F.pmod(draw, room) + 1).cast("int"), F.lit(settings.passage))
    passages = (
        docs.select("doc_id", "lang", "text").join(F.broadcast(drawn.select("doc_id", "lang").distinct()), ["doc_id", "lang"])
        .filter(F.length("text") > 0)
        .select("lang", passage.alias("passage")).distinct()
    )
    best = Window.partitionBy("lang").orderBy(F.xxhash64("passage"), "passage")
    quoted: dict[str, list[str]] = {}
    for row in passages.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= settings.texts).collect():
        quoted.setdefault(row["lang"], []).append(row["passage"])
    frequent = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    order = sorted(quoted, key=lambda lang: (-frequent[lang], lang))
    return Model({lang: "\n".join(sorted(quoted[lang])).lower().encode() for lang in order}, settings)


class Encoders:
    """One compressor for each language of a model."""

    def __init__(self, model: Model):
        self.settings = model.settings
        self.by_lang = {}
        for lang, text in model.dictionaries.items():
            dictionary = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=model.settings.level)
            self.by_lang[lang] = zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False)

    def sizes(self, text: str) -> dict[str, int]:
        """Bytes that the whole text takes behind each dictionary."""
        step = self.settings.segment
        segments = [text[at : at + step].lower().encode() for at in range(0, len(text), step)]
        return {lang: sum(len(c.compress(s)) for s in segments) for lang, c in self.by_lang.items()}

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score and whether the answer is sure; ties go to the more
        frequent language."""
        if not self.by_lang or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0, False
        sizes = self.sizes(text)
        best, *others = sorted(sizes, key=sizes.get)
        # A byte more halves a language's chance.
        score = 1 / sum(2.0 ** (sizes[best] - size) for size in sizes.values())
        return best, score, not others or sizes[others[0]] >= sizes[best] * (1 + self.settings.margin)


def identified(docs: DataFrame, model: Model) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; other columns are ignored):
    doc_id, held_out, lang_pred, score (0 to 1) and sure.

    A text that is null or has no letter is "und" with score 0, and so is every
    text when the model has learned no language. A null doc_id isn't held out. Equal
    texts get equal answers. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["doc_id", "lang_pred", "score", "sure"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = Encoders(shared.value)
        for batch in batches:
            found = [encoders.identify(text.as_py()) for text in batch.column(1)]
            columns = zip(*found) if found else ([], [], [])
            types = (pa.string(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, types)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, sure boolean"
    ).select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "lang_pred", "score", "sure")
