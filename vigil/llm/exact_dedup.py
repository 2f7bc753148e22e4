"""Exact duplicates by content-defined chunk recipes.

Each text is cut into chunks at places its own content decides, every distinct
chunk gets a verified identifier, and texts are equal when their ordered lists
of identifiers (their recipes) are. After the one scan that cuts the texts,
only recipes move between machines, never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.staging import staged

# ASCII white space: runs of it count as one space.
BLANK_RUN = r"[\x20\x09-\x0D]+"

# A chunk ends behind a vowel, one of n, r, s, t, and a space, but holds 1 000
# characters at least and 8 000 at most, so equal stretches of long texts are
# cut alike whatever stands before them.
CHUNK = r"(?s).{1000,8000}?(?<=[aeiou][nrst] )|.{1,8000}"


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANK_RUN, " ")


def chunk_id(chunk: Column, salt: int) -> Column:
    return F.unhex(F.md5(F.concat(F.lit(f"{salt}:"), chunk)))


def recipes(docs: DataFrame, salt: int, identify=chunk_id) -> DataFrame:
    """doc_id, text_sha256 and the text's chunks as (id, proof): a short
    identifier and the SHA-256 that it stands for."""
    text = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    chunks = F.transform(
        F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)),
        lambda c: F.struct(identify(c, salt).alias("id"), F.unhex(F.sha2(c, 256)).alias("proof")),
    )
    return text.select("doc_id", F.sha2("text", 256).alias("text_sha256"), chunks.alias("chunks"))


def one_to_one(table: DataFrame) -> bool:
    """True when no identifier stands for two different chunks."""
    known = table.select(F.explode("chunks").alias("c")).select("c.id", "c.proof").distinct()
    return known.groupBy("id").count().filter("count > 1").isEmpty()


def exact_duplicates(docs: DataFrame, identify=chunk_id) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; other columns are ignored):
    doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after every run of ASCII white space became
    one space; null counts as empty, and empty texts are equal. Of equal texts
    the row with the smallest doc_id is kept. A null doc_id ranks last. Rows
    that repeat both doc_id and text share one decision. An empty table gives
    an empty result.

    ``identify(chunk, salt)`` makes the chunk identifiers. They are checked
    against SHA-256; if one stood for two chunks, all are drawn anew.
    """
    salt = 0
    table = staged(recipes(docs, salt, identify), "recipes")
    while not one_to_one(table):
        salt += 1
        table = staged(recipes(docs, salt, identify), "recipes")
    table = table.select("doc_id", "text_sha256", F.col("chunks.id").alias("recipe"))
    shared = staged(
        table.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .filter("group_size > 1"),
        "equal-recipes",
    )
    alone = F.col("group_size").isNull()
    return table.join(shared, "recipe", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (alone | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )
