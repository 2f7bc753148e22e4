import zlib

from pyspark.sql import functions as F

from tests.llm.conftest import odd_rows
from vigil.llm import sharding


def jump(key, shards):
    """The published algorithm, step by step."""
    key, b, j = key % 2**64, -1, 0
    while j < shards:
        b = j
        key = (key * 2862933555777941757 + 1) % 2**64
        j = int((b + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return b


def test_equals_the_published_algorithm(spark):
    keys = [*range(300), 2**63 - 1, -(2**63), -1, 10**12]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    for shards in (1, 8, 9, 100):
        found = df.select("k", sharding.jump_shard(F.col("k"), shards)).collect()
        assert all(s == jump(k, shards) for k, s in found)


def test_plan_of_odd_rows(odd_docs):
    plan = sharding.shard_plan(odd_docs, 4).collect()
    want = sorted((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), "key", jump(i or 0, 4), jump(i or 0, 5))
                  for i, t, *_ in odd_rows() if i is not None)
    got = sorted((r.doc_id, r.size, r.text_crc32, r.law, r.shard, r.grown_shard) for r in plan if r.doc_id is not None)
    assert got == want and len(plan) == len(odd_rows())
    for shard in range(4):
        slots = sorted(r.slot for r in plan if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 4) for r in plan)


def test_slots_have_no_gaps_over_many_blocks(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    slots = sharding.shard_plan(docs, 3).groupBy("shard").agg(
        F.count("slot").alias("n"), F.countDistinct("slot").alias("d"), F.max("slot").alias("m")).collect()
    assert len(slots) == 3 and all(r.n == r.d == r.m + 1 for r in slots)


def test_rows_keep_their_columns_and_empty_table(odd_docs, no_docs):
    assert sharding.with_shards(odd_docs, 4).columns == odd_docs.columns
    assert sharding.shard_plan(no_docs, 4).collect() == []
