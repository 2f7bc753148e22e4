"""Secret scans with an incremental blob ledger.

Texts are addressed by the SHA-256 of their content. The ledger holds, for
every blob and rule version, what was found in it. A run scans only pairs that
the ledger lacks, each blob once however many rows or historical versions hold
it, and joins the findings back to all of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.spans import Span, digest, listed
from vigil.llm.staging import per_row
from vigil.session import fresh_work_dir

# Raise it whenever a pattern below changes: blobs are then scanned again.
RULE_VERSION = 1

ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex")

# Formats that issuers publish for their tokens, and private keys in PEM text.
ISSUED = {
    "github": re.compile(r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    "slack": re.compile(r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    "google": re.compile(r"\bAIza[A-Za-z0-9_-]{35}"),
    "stripe": re.compile(r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    "jwt": re.compile(r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    "pem": re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
}
ISSUED_HINT = re.compile(r"gh[pousr]_|xox[abprs]-|AIza|k_live_|eyJ|-----BEGIN ")

# Stands in every text in which a pattern above finds something, in Spark's own syntax.
MAY_HOLD = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|AKIA|[0-9a-f]{16}|""" + ISSUED_HINT.pattern
)


def base_spans(text: str) -> list[Span]:
    """Assignments of 12 characters or more, access keys of 18 or more and hex
    runs of 16 or more, by start."""
    found = []
    if ":" in text or "=" in text:
        found += [Span("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [Span("access", *m.span()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 18]
    found += [Span("hex", *m.span()) for m in HEX_RUN.finditer(text)]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def issued_spans(text: str) -> list[Span]:
    if not ISSUED_HINT.search(text):
        return []
    return [Span(kind, *m.span()) for kind, pattern in ISSUED.items() for m in pattern.finditer(text)]


def _findings(blob_id: str, text: str | None) -> Iterator[tuple]:
    text = text or ""
    base = base_spans(text)
    both = sorted(base + issued_spans(text), key=lambda s: (s.start, s.kind in ISSUED))
    counts = [sum(s.kind == kind for s in base) for kind in KINDS]
    yield blob_id, RULE_VERSION, *counts, digest(base), listed(both)


FINDINGS = (
    "blob_id string, rule_version int, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
)


class Ledger:
    """Findings by blob and rule version, as Parquet files below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(FINDINGS).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], FINDINGS)

    def known(self) -> DataFrame:
        """Blobs scanned under the current rules; a blob that two runs added at
        the same time counts once."""
        return self.read().filter(F.col("rule_version") == RULE_VERSION).dropDuplicates(["blob_id"])

    def scan(self, texts: DataFrame) -> None:
        """Scan every text (column text) whose blob the ledger lacks and add
        the findings. A run that stops halfway adds nothing.

        Only texts that may hold a secret are moved between tasks; the others are
        entered by their digest alone."""
        suspect = F.when(F.col("text").rlike(MAY_HOLD), F.col("text"))
        blobs = texts.select(F.sha2("text", 256).alias("blob_id"), suspect.alias("text")).distinct()
        if not self.read().isEmpty():
            blobs = blobs.join(self.known().select("blob_id"), "blob_id", "left_anti")
        types = [pa.string(), pa.int32(), *[pa.int64()] * 3, pa.string(), pa.string()]
        names = [part.split()[0] for part in FINDINGS.split(", ")]
        schema = pa.schema(list(zip(names, types)))
        blobs.mapInArrow(per_row(_findings, schema), FINDINGS).write.mode("append").parquet(self.path)


def scan_secrets(docs: DataFrame, ledger: Ledger | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; other columns are ignored):
    doc_id, n_assign, n_access, n_hex, base_sha256, spans and blob_id.

    Null counts as empty text, which has no secrets. Rows with equal texts,
    repeated ids included, get equal findings. Without a ``ledger`` a new one is
    started in the shared work folder. An empty table gives an empty result.
    """
    ledger = ledger or Ledger(docs.sparkSession, fresh_work_dir(docs.sparkSession, "blob-ledger"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ledger.scan(texts)
    paths = texts.select("doc_id", F.sha2("text", 256).alias("blob_id"))
    return paths.join(ledger.known().drop("rule_version"), "blob_id").select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "blob_id"
    )
