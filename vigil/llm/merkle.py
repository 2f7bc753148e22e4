"""Merkle manifest of a document table.

Every document is a leaf, leaves of one language form a tree in the order of their
ids, and the roots of these trees form one more. A manifest stores them as two
tables: ``runs``, the groups of up to eight documents at the bottom, and ``nodes``,
where every node above links to its parent and holds the digests of its run. To
check documents, a recursive query climbs from the runs to the root: at each step
it appends the siblings to the proof and folds the digest of the document as it was
received. A document is intact when the fold ends in the root of the manifest.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.staging import staged
from vigil.session import fresh_work_dir

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 8
DIGEST_BYTES = 32
# Tree of the languages' roots; the languages' own trees are named by a leading "=",
# or by an empty name where the language is null, which sorts first.
TOP = "/"


def leaf_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 over the fields in order, each with its length ahead of it, so that
    no two rows give the same input; "-" stands for null."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def digest_of(digests: str) -> str:
    """SQL for the digest of joined digests, which are hashed as hexadecimal text."""
    return f"unhex(sha2(lower(hex({digests})), 256))"


def without(run: str, slot: str) -> str:
    """SQL for the digests of a run but the one in ``slot``."""
    return f"concat(substring({run}, 1, {slot} * {DIGEST_BYTES}), substring({run}, ({slot} + 1) * {DIGEST_BYTES} + 1))"


def replaced(run: str, slot: str, digest: str) -> str:
    """SQL for a run's digests with another one in ``slot``."""
    return (f"concat(substring({run}, 1, {slot} * {DIGEST_BYTES}), {digest}, "
            f"substring({run}, ({slot} + 1) * {DIGEST_BYTES} + 1))")


def _numbered(items: DataFrame, order: list[str]) -> DataFrame:
    """``items`` with ``place`` (from 0 in their tree, by ``order``) and ``size``, the
    tree's number of items. Trees are numbered in ranges, so that a language that
    holds most documents is spread over many tasks."""
    ranged = staged(items.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()), "merkle-ranges")
    before = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("tree", "range").count().select(
        "tree", "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"),
        F.sum("count").over(Window.partitionBy("tree")).alias("size"),
    )
    inside = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order)) - 1
    return ranged.withColumn("inside", inside).join(starts, ["tree", "range"]).withColumn(
        "place", (F.col("start") + F.col("inside")).cast("long")).drop("range", "inside", "start")


def _in_runs(level: DataFrame, *kept: str) -> DataFrame:
    """Groups of up to eight consecutive items: their ``members`` in order and the
    joined ``digests``."""
    members = F.sort_array(F.collect_list(F.struct("place", "digest", *kept)))
    runs = level.groupBy("tree", "size", F.expr(f"place div {FAN_OUT}").alias("run")).agg(members.alias("members"))
    return runs.withColumn("digests", F.expr("aggregate(members, X'', (joined, m) -> concat(joined, m.digest))"))


def _parents(runs: DataFrame, digest: str) -> DataFrame:
    return runs.select("tree", F.expr(f"ceil(size / {FAN_OUT})").alias("size"), F.col("run").alias("place"), "node",
                       F.expr(digest).alias("digest"))


def _grown(level: DataFrame, height: int) -> tuple[list[DataFrame], DataFrame]:
    """Grow trees from the items of ``level`` (tree, size, place, node, digest), which
    stand at ``height``: the links of all nodes, and the trees' roots."""
    links, roots = [], []
    most = level.agg(F.max("size")).first()[0] or 0
    while most > 1:
        height += 1
        name = F.concat_ws(":", "tree", F.lit(height), "run")
        runs = staged(_in_runs(level.filter("size > 1"), "node").withColumn("node", name), "merkle-level")
        roots.append(level.filter("size = 1"))
        links.append(runs.select(F.explode("members").alias("m"), "node", "digests").select(
            F.col("m.node").alias("node"), F.col("node").alias("parent"),
            F.expr(f"int(m.place % {FAN_OUT})").alias("slot"), "digests"))
        level, most = _parents(runs, digest_of("digests")), -(-most // FAN_OUT)
    roots.append(level)
    all_roots = roots[0]
    for part in roots[1:]:
        all_roots = all_roots.unionByName(part)
    return links, all_roots


CLIMB = f"""
WITH RECURSIVE climb AS (
  SELECT node, tree, digests AS run, transform(members, m -> m.doc_id) AS ids, X'' AS above,
    transform(members, (m, slot) -> CASE WHEN size = 1 THEN m.received
      ELSE {digest_of(replaced("digests", "slot", "m.received"))} END) AS folded
  FROM runs
  UNION ALL
  SELECT n.parent, c.tree, c.run, c.ids, concat(c.above, {without("n.digests", "n.slot")}),
    transform(c.folded, f -> {digest_of(replaced("n.digests", "n.slot", "f"))})
  FROM climb c JOIN nodes n ON n.node = c.node
)
SELECT tree, run, above, posexplode(arrays_zip(ids, folded)) AS (slot, m) FROM climb WHERE node = '{{root}}'
"""


class Manifest:
    """A stored manifest: the tables ``runs``, ``nodes`` and ``roots`` below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    def root(self) -> tuple[str, bytes] | None:
        """Node name and digest of the root; None for an empty table."""
        top = self.table("roots").filter(F.col("tree") == TOP).first()
        return None if top is None else (top["node"], bytes(top["digest"]))

    def proofs(self) -> DataFrame:
        """One row per document: doc_id, leaf, subroot, root, proof_sha256,
        folded_root and verified (see ``document_manifest``)."""
        names = "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
        if self.root() is None:
            return self.spark.createDataFrame([], names)
        node, digest = self.root()
        # In a session of its own: the limit on recursive rows must not cut the climb
        # of a large table, and the caller's settings stay as they are.
        apart = self.spark.newSession()
        apart.conf.set("spark.sql.cteRecursionRowLimit", "-1")
        for name in ("runs", "nodes"):
            apart.read.parquet(f"{self.path}/{name}").createOrReplaceTempView(name)
        climbed = fresh_work_dir(self.spark, "merkle-climb")
        apart.sql(CLIMB.format(root=node.replace("\\", "\\\\").replace("'", "\\'"))).write.parquet(climbed)
        subroots = self.table("roots").filter(F.col("tree") != TOP).select("tree", F.col("digest").alias("subroot"))
        text = lambda value: F.lower(F.hex(value))
        own = F.expr(f"substring(run, slot * {DIGEST_BYTES} + 1, {DIGEST_BYTES})")
        siblings = F.concat(F.expr(without("run", "slot")), "above")
        return self.spark.read.parquet(climbed).join(subroots, "tree").select(
            F.col("m.ids").alias("doc_id"), text(own).alias("leaf"), text("subroot").alias("subroot"),
            F.lit(digest.hex()).alias("root"), F.sha2(text(siblings), 256).alias("proof_sha256"),
            text("m.folded").alias("folded_root"), (F.col("m.folded") == F.lit(digest)).alias("verified"),
        )


def document_manifest(docs: DataFrame, received: Mapping[str, Column] | None = None, path: str | None = None) -> Manifest:
    """Build the manifest of ``docs`` (doc_id, source, lang, n_chars, text; other
    columns are ignored) below ``path``, by default in the shared work folder.

    ``received`` gives, by name, fields as they arrived elsewhere; the proofs then
    tell for each document whether it is still the one of the manifest. Nulls are
    hashed as such and differ from empty texts. Documents of a null language form
    the first tree; a null doc_id sorts first, and rows that share a doc_id stand in
    the order of their digests. An empty table has no root and no proofs.
    """
    path = path or fresh_work_dir(docs.sparkSession, "manifest")
    arrived = received or {}
    leaves = staged(docs.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
        leaf_digest([F.col(name) for name in FIELDS]).alias("digest"),
        leaf_digest([arrived.get(name, F.col(name)) for name in FIELDS]).alias("received"),
    ), "merkle-leaves")
    numbered = _numbered(leaves, ["doc_id", "digest", "received"])
    runs = _in_runs(numbered, "doc_id", "received").withColumn("node", F.concat_ws(":", "tree", F.lit(1), "run"))
    runs.write.parquet(f"{path}/runs")
    manifest = Manifest(docs.sparkSession, path)
    # A lone document is its tree's root as it is.
    bottom = _parents(manifest.table("runs"), f"CASE WHEN size = 1 THEN digests ELSE {digest_of('digests')} END")
    links, roots = _grown(bottom, 1)
    roots = staged(roots, "merkle-roots")
    languages = _numbered(roots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("name"), "node", "digest"), ["name"])
    more, top = _grown(languages.drop("name"), 0)
    top.unionByName(roots).select("tree", "node", "digest").write.parquet(f"{path}/roots")
    links = links + more or [manifest.spark.createDataFrame([], "node string, parent string, slot int, digests binary")]
    for part in links:
        part.write.mode("append").parquet(f"{path}/nodes")
    return manifest
