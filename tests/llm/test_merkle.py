import hashlib

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import odd_rows
from vigil.llm import merkle

DOCS = "doc_id long, source string, lang string, n_chars long, text string, tree string, place string, digest string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def grown(digests):
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def expected(rows, received):
    """Proofs by brute force; ``received`` changes a row on its way."""
    first = lambda row: (row[0] is not None, row[0] or 0, leaf(row), leaf(received(row)))
    groups = {}
    for row in sorted(rows, key=first):
        groups.setdefault(row[2], []).append(row)
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [grown([leaf(row) for row in groups[lang]]) for lang in langs]
    top = grown([tree[-1][0] for tree in trees])
    root, out = top[-1][0], []
    for at, (lang, tree) in enumerate(zip(langs, trees)):
        for place, row in enumerate(groups[lang]):
            folded, siblings = leaf(received(row)), ""
            for levels, slot in ((tree, place), (top, at)):
                for level in levels[:-1]:
                    start = slot // 8 * 8
                    left, right = level[start:slot], level[slot + 1 : start + 8]
                    siblings += "".join(left + right)
                    folded, slot = digest("".join([*left, folded, *right])), slot // 8
            out.append((row[0], leaf(row), tree[-1][0], root, digest(siblings), folded, folded == root))
    return sorted(out, key=str)


def check(spark, rows):
    docs = spark.createDataFrame([(*row, "x", "y", "z") for row in rows], DOCS).repartition(5)
    arrived = {"text": F.when(F.col("doc_id") % 3 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))}
    change = lambda r: (*r[:4], r[4] + "!") if r[0] is not None and r[0] % 3 == 0 and r[4] is not None else r
    found = sorted(map(tuple, merkle.document_manifest(docs, arrived).proofs().collect()), key=str)
    assert found == expected(rows, change)
    return found


def test_equals_brute_force(spark):
    # Trees of 1, 8, 9 and 100 documents, and more languages than one run holds.
    sizes = {"a": 1, "b": 8, "c": 9, "d": 100, "o'": 2, None: 3, "ä": 1, "z": 1, "zz": 65, "": 1}
    rows, number = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            rows.append((number, "s", lang, number * 2, f"Text {number}"))
            number += 1
    found = check(spark, rows)
    assert 0 < sum(row[-1] for row in found) < len(found)


def test_one_language_and_one_document(spark):
    check(spark, [(i, None, "en", None, "t") for i in range(20)])
    check(spark, [(4, None, "en", None, "t")])


def test_odd_rows_and_empty_table(spark):
    rows = [(i, source, lang, None, text) for i, text, lang, source in odd_rows()]
    check(spark, rows)
    assert merkle.document_manifest(spark.createDataFrame([], DOCS)).proofs().collect() == []


@pytest.mark.parametrize("field", ["source", "n_chars", "lang"])
def test_any_changed_field_is_noticed(spark, field):
    docs = spark.createDataFrame([(i, "s", "en", 1, "t", "x", "y", "z") for i in range(9)], DOCS)
    proofs = merkle.document_manifest(docs, {field: F.when(F.col("doc_id") == 5, F.col(field))}).proofs()
    assert [r.doc_id for r in proofs.filter("verified").collect()] == [5]
