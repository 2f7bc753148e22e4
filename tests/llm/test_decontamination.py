import random

import pytest

from vigil.llm import decontamination
from vigil.llm.decontamination import Item, distance_within

ITEM = "Which of the four lighthouses on the northern coast was built after the great flood of the previous century?"


def plain_distance(pattern, text):
    """Fewest edits to any substring, by the full table."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        above, row[0] = row[:], i
        for j, t in enumerate(text, 1):
            row[j] = min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (p != t))
    return min(row)


def edited(rng, text, edits):
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(len(chars))
        chars[at : at + 1] = rng.choice([[], [chars[at], "q"], ["q"]])
    return "".join(chars)


def test_distance_equals_the_full_table():
    rng = random.Random(2)
    for _ in range(300):
        pattern = "".join(rng.choice("abc ") for _ in range(rng.randint(1, 40)))
        text = "".join(rng.choice("abc ") for _ in range(rng.randint(0, 60)))
        assert distance_within(Item.of(1, pattern, 0.1), text) == plain_distance(pattern, text)


def test_every_copy_within_the_budget_is_found(spark, make_docs):
    rng = random.Random(4)
    budget = int(decontamination.EDIT_RATE * len(ITEM))
    rows = [(i, f"Some words before. {edited(rng, ITEM, i % (budget + 1))} And after.", "en", "a") for i in range(60)]
    rows += [(100, "Which of the four boats sailed after the flood?", "en", "a"), (101, ITEM.upper().replace(" ", "\n "), "en", "a")]
    docs = make_docs(rows)
    benchmark = spark.createDataFrame([(7, ITEM), (8, "An unrelated question about the price of bread?")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.contaminated(docs, benchmark).collect()}
    assert set(found) == {*range(60), 101} and found[101].edits == 0
    assert all(r.item_id == 7 and r.edits <= max(0, i % (budget + 1)) for i, r in found.items() if i < 60)
    clean = decontamination.uncontaminated(docs, benchmark)
    assert clean.columns == docs.columns and [r.doc_id for r in clean.collect()] == [100]


def reworded(text, places):
    return " ".join("extraordinarily" if i in places else w for i, w in enumerate(text.split()))


def test_copies_with_words_replaced_are_found(spark, make_docs):
    count = len(ITEM.split())
    changes = [{i} for i in range(count)] + [{i, (i + 7) % count} for i in range(count)]
    rows = [(i, f"Some words before. {reworded(ITEM, places)} And after.", "en", "a") for i, places in enumerate(changes)]
    # Three words replaced are one too many, and so is one in a short item.
    rows += [(100, reworded(ITEM, {2, 9, 16}), "en", "a"), (101, "Who built the last boat?", "en", "a")]
    benchmark = spark.createDataFrame([(7, ITEM), (8, "Who built the first boat?")], "item_id long, text string")
    found = decontamination.contaminated(make_docs(rows), benchmark).collect()
    assert {r.doc_id for r in found} == set(range(len(changes)))
    for r in found:
        assert r.item_id == 7 and r.edits == plain_distance(ITEM.lower(), rows[r.doc_id][1].lower())


@pytest.mark.parametrize("block_chars", [4_000_000, 30])
def test_odd_rows_and_small_blocks(spark, odd_docs, no_docs, block_chars):
    items = [(1, "one two three"), (1, "one two three"), (2, None), (3, " "), (None, "no ID at all"), (4, "word"), (5, "absent item")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contaminated(odd_docs, benchmark, block_chars=block_chars).collect()
    want = [(1, 1, 0), (2, 1, 0), (8, 1, 0), (8, 1, 0), (None, None, 0), (7, 4, 0)]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
    assert decontamination.uncontaminated(odd_docs, benchmark, block_chars=block_chars).count() == odd_docs.count() - 6
    assert decontamination.contaminated(no_docs, benchmark).collect() == []
    nothing = benchmark.limit(0)
    assert decontamination.contaminated(odd_docs, nothing).collect() == []
    assert decontamination.uncontaminated(odd_docs, nothing).count() == odd_docs.count()
