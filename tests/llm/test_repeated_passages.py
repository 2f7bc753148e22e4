import random

from tests.llm.conftest import SENTENCE, odd_rows
from vigil.llm import repeated_passages as passages

OTHER = "Nobody in the village remembers who planted the old pear tree behind the mill."


def test_passages_go_from_all_but_the_first_document(make_docs):
    passage = f"{SENTENCE}{OTHER}"
    docs = make_docs([
        (1, f"My own opening line.\n{passage}\nMy own end.", "en", "a"),
        (2, f"pasted into the middle {passage} of another sentence", "en", "a"),
        (3, "A text of its own that shares nothing with any of the others here.", "en", "a"),
        (4, f"{OTHER}\nBetween.\n{OTHER.upper()}", "en", "a"),
    ])
    removed = passages.repeated_units(docs, least=8)
    rows = removed.collect()
    assert {r.doc_id for r in rows} == {2, 4} and {r.kept_doc_id for r in rows} == {1}
    text = {r.doc_id: r.text for r in docs.collect()}
    assert {text[2][r.start : r.end].strip() for r in rows if r.doc_id == 2} == {SENTENCE.strip(), OTHER}
    cut = {r.doc_id: r.text for r in passages.without_units(docs, removed).collect()}
    assert cut[1] == text[1] and cut[3] == text[3]
    assert cut[2].split() == "pasted into the middle of another sentence".split()
    assert cut[4] == "\nBetween.\n"


def test_short_sentences_go_with_their_passage(make_docs):
    talk = "Who is there?\nOnly me.\n\nCome in, then. It is cold. Shut the door!\nI will."
    mixed = f"{OTHER} Yes. {SENTENCE}So it goes."
    docs = make_docs([
        (1, f"{talk}\n{mixed}", "en", "a"),
        (2, f"First of all.\n{talk}\nThe second text ends here.", "en", "a"),
        (3, f"It began like this: {mixed} Not so here.", "en", "a"),
        (4, "Only me. Yes. I will.", "en", "a"),
    ])
    cut = {r.doc_id: r.text for r in passages.without_units(docs, passages.repeated_units(docs, least=8)).collect()}
    assert cut[1] == f"{talk}\n{mixed}" and cut[4] == "Only me. Yes. I will."
    assert cut[2].split("\n") == ["First of all.", "", "The second text ends here."]
    assert cut[3].split() == "It began like this: Not so here.".split()


def test_text_without_blanks_between_words(make_docs):
    chinese = "港口的小镇每年秋天都要修补渔网。人们清点船只，等待第一场大风暴。"
    thai = "ทุกฤดูใบไม้ร่วงเมืองท่าแห่งนี้จะซ่อมแซมอวนและนับจำนวนเรือ"
    docs = make_docs([(1, f"{chinese}\n{thai}", "zh", "a"), (2, f"你好。{chinese}再见。\n{thai}", "zh", "a"), (3, "你好。再见。", "zh", "a")])
    cut = {r.doc_id: r.text for r in passages.without_units(docs, passages.repeated_units(docs, least=8)).collect()}
    assert cut == {1: f"{chinese}\n{thai}", 2: "你好。再见。\n", 3: "你好。再见。"}


def test_a_repeat_leaves_its_first_place_whole(make_docs):
    docs = make_docs([(1, " ".join(["Row the boat."] * 9), "en", "a")])
    cut = passages.without_units(docs, passages.repeated_units(docs, least=8)).first().text
    assert cut.split() == ["Row", "the", "boat."] * 3


def covered(spans):
    return {place for start, end in spans for place in range(start, end)}


def test_equals_brute_force(make_docs):
    # Made-up sentences of nine words; single ones recur by chance, runs of them don't.
    draw = random.Random(11)
    new = lambda: " ".join(draw.choice("abcdefghij") * draw.randrange(2, 9) for _ in range(9)) + "."
    common, passage = [new() for _ in range(6)], [new() for _ in range(7)]
    texts = []
    for i in range(40):
        lines = [draw.choice(common) if draw.random() < 0.3 else new() for _ in range(12)]
        if i % 4 == 0:
            first = draw.randrange(3)
            lines[5:5] = passage[first : first + draw.randrange(3, 7)]
        texts.append(lines)
    seen, expected = set(), {}
    for i, lines in enumerate(texts):
        at, run = 0, []
        for line in [*lines, None]:
            if line and line in seen:
                run.append((at, at + len(line)))
            else:
                if 9 * len(run) >= passages.LEAST_STRETCH:
                    expected.setdefault(i, []).extend(run)
                run = []
            seen.add(line)
            at += len(line or "") + 1
    docs = make_docs([(i, "\n".join(lines), "en", "a") for i, lines in enumerate(texts)])
    found = {}
    for r in passages.repeated_units(docs).collect():
        found.setdefault(r.doc_id, []).append((r.start, r.end))
    assert {i: covered(spans) for i, spans in found.items()} == {i: covered(spans) for i, spans in expected.items()}
    assert 3 <= len(expected) < 15


def test_odd_rows_and_empty_table(odd_docs, no_docs):
    rows = passages.repeated_units(odd_docs).collect()
    wide = odd_rows()[4][1]
    whole = [r for r in rows if r.doc_id == 6]
    assert {r.doc_id for r in rows} <= {5, 6} and all(r.kept_doc_id == 5 for r in whole)
    assert len({r.start for r in whole}) >= 4000
    cut = {r.doc_id: r.text for r in passages.without_units(odd_docs, passages.repeated_units(odd_docs)).collect()}
    assert cut[5] == wide and cut[6].strip() == "" and cut[3] is None
    assert passages.repeated_units(no_docs).collect() == []
