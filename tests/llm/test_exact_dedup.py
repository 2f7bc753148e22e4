import hashlib
import re

from pyspark.sql import functions as F

from tests.llm.conftest import odd_rows
from vigil.llm import exact_dedup


def expected(rows):
    plain = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t, *_ in rows]
    out = []
    for i, text in plain:
        ids = [j for j, other in plain if other == text]
        first = min((j for j in ids if j is not None), default=None)
        out.append((i, first, len(ids), i == first, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=str)


def test_equals_brute_force_on_odd_rows(odd_docs):
    found = exact_dedup.exact_duplicates(odd_docs)
    assert sorted(map(tuple, found.collect()), key=str) == expected(odd_rows())


def test_clashing_identifiers_are_drawn_anew(odd_docs):
    # The first identifiers are the same for all chunks, so every text of one
    # chunk would look equal.
    def identify(chunk, salt):
        return F.unhex(F.lit("00")) if salt == 0 else exact_dedup.chunk_id(chunk, salt)

    found = exact_dedup.exact_duplicates(odd_docs, identify)
    assert sorted(map(tuple, found.collect()), key=str) == expected(odd_rows())


def test_chunks_join_to_the_text_and_survive_an_insertion(spark):
    text = odd_rows()[4][1]
    df = spark.createDataFrame([(text,), ("Inserted. " + text,), ("x" * 20_001,)], "text string")
    a, b, plain = [r[0] for r in df.select(F.regexp_extract_all("text", F.lit(exact_dedup.CHUNK), F.lit(0))).collect()]
    assert "".join(a) == text and "".join(plain) == "x" * 20_001
    assert len(set(a) & set(b)) > 0.9 * len(a)


def test_empty_table(no_docs):
    assert exact_dedup.exact_duplicates(no_docs).collect() == []
