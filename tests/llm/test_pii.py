import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from vigil.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                "card": 16 <= len(digits) <= 19 and pii.luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                yield kind, m.start(), m.end()


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet="0123459.@+- ()ab%é\n", max_size=60))
def test_patterns_equal_their_plain_form(text):
    assert [tuple(s) for s in pii.base_spans(text)[0]] == list(plain_spans(text))


def test_check_digit():
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")


def test_labels_reach_similar_numbers_over_a_distance(make_docs):
    # The numbers and addresses are made up for the test.
    words = "and nothing happened for a long while " * 40
    rows = [
        (1, f"Call +49 170 1234567 today. {words} The number was 0170 1234567. {words} Order 99887766.", "en", "a"),
        (2, f"Order 99887766. {words} Part 0170 1234567.", "en", "a"),
        (3, f"From 192.168.10.20 {words} and x.y@mail.example.org", "en", "a"),
    ]
    found = {r.doc_id: r for r in pii.find_personal_data(make_docs(rows)).collect()}
    text = rows[0][1]
    spans = [s.split(":") for s in found[1].spans.split(",")]
    assert [(k, text[int(a) : int(b)]) for k, a, b in spans] == [("phone", "+49 170 1234567"), ("phone", "0170 1234567")]
    assert found[1].n_phone == 1 and found[2].spans == "" and found[3].n_ip == found[3].n_email == 1


def test_messages_equal_exact_marginals_on_a_chain():
    rng = np.random.default_rng(1)
    weights = pii.potentials(rng.integers(1, 50, 4), rng.integers(0, 30, (4, 4)), np.zeros((4, 4)))
    numbers = pii.Numbers("1111111x 2222222x 3333333x", [], [])
    numbers.known[0] = 2
    own = np.exp(weights[0]) * np.array([1, *[pii.MISSED] * 3])
    pair = np.exp(weights[1])
    exact = np.einsum("a,b,c,ab,bc->abc", np.eye(4)[2], own, own, pair, pair)
    exact /= exact.sum()
    found = pii.beliefs(numbers, weights, rounds=60)
    assert found[1] == pytest.approx(exact.sum((0, 2)), abs=1e-6) and found[2] == pytest.approx(exact.sum((0, 1)), abs=1e-6)


def test_odd_rows_and_empty_table(odd_docs, no_docs):
    found = pii.find_personal_data(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert {(r.spans, r.base_sha256) for r in found} == {("", hashlib.sha256(b"").hexdigest())}
    assert pii.find_personal_data(no_docs).collect() == []


def test_long_runs_take_linear_time():
    for text in ("a" * 10**6, "1" * 10**6, "a@" * 10**5, "1." * 10**5, "+1 " * 10**5, "12345678 " * 10**4):
        pii.Numbers(text, *pii.base_spans(text))
