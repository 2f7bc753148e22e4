from pyspark.sql import functions as F

from tests.llm.conftest import odd_rows
from vigil.llm import language

# Invented sentences from everyday words of three languages.
WORDS = {
    "en": "the harbour and with its old boats was quiet this morning because nobody would sail through such heavy weather",
    "de": "der hafen und die alten boote lagen heute morgen still weil niemand durch das schwere wetter fahren wollte",
    "fr": "le port et ses vieux bateaux restaient calmes ce matin parce que personne ne voulait sortir dans la tempête",
}


def prose(lang, number, length=60):
    words = WORDS[lang].split()
    return " ".join(words[(number * 7 + i * (3 + number % 5)) % len(words)] for i in range(length))


def corpus(make_docs):
    langs = sorted(WORDS)
    return make_docs([(i, prose(langs[i % 3], i).capitalize(), langs[i % 3], "a") for i in range(240)])


def test_held_out_texts_are_identified(make_docs):
    docs = corpus(make_docs)
    found = language.identified(docs, language.train(docs)).join(docs.select("doc_id", "lang"), "doc_id")
    right = found.filter("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right[0] == 1.0 and right[1] > 20
    assert found.filter("score < 0 or score > 1 or not sure").count() == 0


def test_labels_of_held_out_rows_are_never_used(make_docs):
    docs = corpus(make_docs)
    wrong = docs.withColumn("lang", F.when(language.held_out(F.col("doc_id")), F.lit("xx")).otherwise(F.col("lang")))
    assert language.train(wrong).dictionaries == language.train(docs).dictionaries


def test_short_or_mixed_texts_are_unsure(make_docs):
    model = language.train(corpus(make_docs))
    encoders = language.Encoders(model)
    assert not encoders.identify("zz")[2]
    assert not encoders.identify(" ".join(prose(lang, 3, 40) for lang in WORDS))[2]
    assert encoders.identify(prose("fr", 3) * 500)[::2] == ("fr", True)


def test_odd_rows_and_empty_table(make_docs, odd_docs, no_docs):
    found = language.identified(odd_docs, language.train(odd_docs)).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r[0]) for r in odd_rows())
    assert {(r.lang_pred, r.score) for r in found if r.doc_id in (3, 4)} == {("und", 0.0)}
    assert {r.lang_pred for r in found} <= {"und", "en", "de", "fr"}
    # A model that learned nothing answers so for every text.
    untaught = language.identified(odd_docs, language.train(no_docs)).collect()
    assert {r.lang_pred for r in untaught} == {"und"}
    assert language.identified(no_docs, language.train(odd_docs)).collect() == []
