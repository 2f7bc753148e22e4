import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.conftest import odd_rows
from vigil.llm import secret_scan
from vigil.llm.secret_scan import Ledger

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def plain_spans(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGN, text, re.I | re.A) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(secret_scan.KINDS[k], a, b) for a, k, b in sorted(found)]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(
    ["token", "API_key", "Secret", "=", ": ", " ", '"', "AKIA", "0123456789ab", "cdef", "ABCDEFGHIJKLMN", "ſ", "é", "x"]), max_size=14))
def test_patterns_equal_their_plain_form(parts):
    text = "".join(parts)
    assert [tuple(s) for s in secret_scan.base_spans(text)] == plain_spans(text)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(
    ["token", "API_key", "=", ": ", " ", "AKIA", "0123456789ab", "cdef", "ABCDEFGHIJKLMN", "ghp_", "xoxb-", "sk_live_", "eyJ",
     ".eyJ", "-----BEGIN PRIVATE KEY-----", "a1b2c3d4e5f6g7h8i9j0"]), max_size=8))
def test_no_finding_is_ruled_out_beforehand(parts):
    text = "".join(parts)
    found = secret_scan.base_spans(text) + secret_scan.issued_spans(text)
    assert not found or re.search(secret_scan.MAY_HOLD, text)


def test_only_unseen_blobs_are_scanned(spark, make_docs, tmp_path):
    # The credentials are made up for the test.
    first = make_docs([(1, "token = abcdefghijklmnop", "en", "a"), (2, "token = abcdefghijklmnop", "en", "a"), (3, "calm", "en", "a")])
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    found = secret_scan.scan_secrets(first, ledger).collect()
    assert sorted((r.doc_id, r.n_assign, r.spans) for r in found) == [(1, 1, "assign:0:24"), (2, 1, "assign:0:24"), (3, 0, "")]
    assert ledger.read().count() == 2
    second = make_docs([(4, "calm", "en", "a"), (5, "ghp_" + "a1" * 18, "en", "a")])
    found = {r.doc_id: r.spans for r in secret_scan.scan_secrets(second, ledger).collect()}
    assert ledger.read().count() == 3
    assert found[4] == "" and "github:0:40" in found[5]


def test_new_rules_scan_again(spark, make_docs, tmp_path):
    docs, ledger = make_docs([(1, "calm", "en", "a")]), Ledger(spark, str(tmp_path / "ledger"))
    ledger.scan(docs)
    old = ledger.read().withColumn("rule_version", F.col("rule_version") - 1).collect()
    other = Ledger(spark, str(tmp_path / "older"))
    spark.createDataFrame(old, secret_scan.FINDINGS).write.parquet(other.path)
    assert secret_scan.scan_secrets(docs, other).count() == 1 and other.read().count() == 2


def test_odd_rows_and_empty_table(odd_docs, no_docs):
    found = secret_scan.scan_secrets(odd_docs).collect()
    assert sorted((str(r.doc_id) for r in found)) == sorted(str(r[0]) for r in odd_rows())
    assert {r.spans for r in found} == {""}
    assert secret_scan.scan_secrets(no_docs).collect() == []
