import pytest

# Invented prose; "wide" is long enough to be cut into many chunks.
SENTENCE = "Every autumn the harbour town repairs its nets, counts the boats and waits for the first heavy storm. "
DOCS = "doc_id long, text string, lang string, source string, shard string, score string, component_id string"


def odd_rows():
    """Nulls in any column, empty and very long texts, ties and repeated rows."""
    wide = "".join(f"{SENTENCE[:-2]} {i}. " for i in range(4000))
    return [
        (1, "one two three four", "en", "a"), (2, "one  two\tthree\nfour", "en", "a"), (3, None, None, None),
        (4, "", "en", None), (5, wide, "de", "b"), (6, wide, "de", "b"), (7, "word", None, "a"),
        (8, "one two three four", "en", "a"), (8, "one two three four", "en", "a"), (None, "no id at all here", "fr", "c"),
        (None, None, None, None), (9, "äöü \U0001f600 " * 5, "de", "b"),
    ]


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table with extra columns whose names the operators use too."""
    return lambda rows: spark.createDataFrame([(*r, "x", "y", "z") for r in rows], DOCS)


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    return make_docs(odd_rows()).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(make_docs):
    return make_docs([])
