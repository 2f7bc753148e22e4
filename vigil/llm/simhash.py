"""Near duplicates by SimHash fingerprints and Golay-code fuzzy hashing.

A fingerprint has 64 bits. Fingerprints that differ in at most three bits are
linked, and linked fingerprints form components.

Links are found without comparing everything. The 64 bits are cut into three
segments. Three errors can fall on them in two ways only: either one segment
is untouched and another has at most one error, or each has exactly one. The
binary Golay code tells segments with at most one error apart from others: every
23-bit word is within three bits of exactly one codeword, so two words one bit
apart share a codeword when one of them is filed under all codewords within
four bits (one or six). Fingerprints filed under a common key are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.components import components
from vigil.llm.staging import per_row, staged

# First bit and length of the three segments; each fits a 23-bit codeword.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the binary Golay code.
GENERATOR = 0b110001110101
MAX_BITS = 3

# Words hashed at a time, so that memory doesn't grow with a text's length.
WORD_BLOCK = 1 << 16

BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, words: int = 3, seed: int = 42) -> int:
    """SimHash of the word shingles of a UTF-8 text, as an unsigned integer:
    A-Z count as a-z, and words lie between ASCII white space."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    width = min(words, len(tokens))
    ones, count = np.zeros(64, dtype=np.int64), len(tokens) - width + 1
    for start in range(0, count, WORD_BLOCK):
        part = tokens[start : min(start + WORD_BLOCK, count) + width - 1]
        shingles = zip(*(part[i:] for i in range(width)))
        hashes = np.array([xxhash.xxh64_intdigest(s, seed) for s in map(b" ".join, shingles)], dtype=np.uint64)
        octets = hashes.view(np.uint8).reshape(-1, 8)
        ones += np.concatenate([np.bincount(octets[:, i], minlength=256) @ BYTE_BITS for i in range(8)])
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """``high``: remainder of a word's upper 12 bits by the generator.
    ``errors``: for each remainder, what to flip to reach the codewords within
    four bits, the nearest first; -1 where there are no more."""
    unit, rest = [], 1
    for _ in range(23):
        unit.append(rest)
        rest <<= 1
        if rest >> 11:
            rest ^= GENERATOR
    high = np.zeros(4096, dtype=np.int64)
    for bit in range(12):
        high[1 << bit : 2 << bit] = high[: 1 << bit] ^ unit[11 + bit]
    errors = np.full((2048, 6), -1, dtype=np.int64)
    errors[0, 0] = 0
    for weight in range(1, 5):
        for places in combinations(range(23), weight):
            rest = 0
            for p in places:
                rest ^= unit[p]
            errors[rest, np.argmin(errors[rest])] = sum(1 << p for p in places)
    return high, errors


def near_codewords(words: np.ndarray) -> np.ndarray:
    """Indices (0 to 4095) of the codewords within four bits of each 23-bit
    word, the nearest first, padded with -1 to six columns."""
    high, errors = _TABLES
    flips = errors[(words & 2047) ^ high[words >> 11]]
    return np.where(flips < 0, -1, (words[:, None] ^ flips) >> 11)


_TABLES = _golay_tables()


def bucket_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(keys, prints): every key under which each fingerprint is filed. Two
    fingerprints at most three bits apart have a key in common."""
    parts = [((prints >> np.uint64(at)) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    near = [near_codewords(p) for p in parts]
    keys, owners = [], []

    def file(kind: int, key: np.ndarray, valid: np.ndarray) -> None:
        keys.append(((kind << 36) | key)[valid])
        owners.append(np.broadcast_to(prints.reshape(-1, *[1] * (key.ndim - 1)), key.shape)[valid])

    for kind, (same, close) in enumerate(permutations(range(3), 2)):
        file(kind, (parts[same] << 12)[:, None] | near[close], near[close] >= 0)
    a, b, c = near
    two = (a[:, :, None] << 24) | (b[:, None, :] << 12) | c[:, 0][:, None, None]
    file(6, two, (a[:, :, None] >= 0) & (b[:, None, :] >= 0))
    one = (a[:, 0] << 24 | b[:, 0] << 12)[:, None] | c[:, 1:]
    file(6, one, c[:, 1:] >= 0)
    return np.concatenate(keys), np.concatenate(owners)


def _filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        for start in range(0, len(prints), 2000):
            keys, owners = bucket_keys(prints[start : start + 2000])
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(owners.view(np.int64))], ["key", "print"])


def spanning_links(prints: np.ndarray, bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect what the links within ``bits`` connect: one per
    fingerprint at most, however many pairs are close."""
    left = prints
    while left.size > 1:
        reached, left = [left[0]], left[1:]
        while reached and left.size:
            here = reached.pop()
            close = np.bitwise_count(left ^ here) <= bits
            for other in left[close]:
                yield int(here), int(other)
            reached.extend(left[close])
            left = left[~close]


def _links_in_buckets(bits: int):
    """Reads (key, print) sorted by key, one bucket after the other."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def of(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(starts, len(keys)))
        pairs = starts[sizes == 2]
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= bits]
        found = [(prints[pairs], prints[pairs + 1])]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            links = list(spanning_links(prints[start : start + size], bits))
            if links:
                found.append(tuple(np.array(links, dtype=np.uint64).T))
        ends = [np.ascontiguousarray(np.concatenate(side)).view(np.int64) for side in zip(*found)]
        return pa.RecordBatch.from_arrays([pa.array(e) for e in ends], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in chain(batches, [None]):
            if batch is None:
                cut = len(keys)
            elif batch.num_rows:
                keys = np.concatenate([keys, batch.column(0).to_numpy()])
                prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
                cut = int(np.searchsorted(keys, keys[-1]))  # the last bucket may go on
            else:
                continue
            if cut:
                yield of(keys[:cut], prints[:cut])
                keys, prints = keys[cut:], prints[cut:]

    return run


def print_links(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints in column ``print``
    wherever two differ in at most ``bits`` bits."""
    if not 0 <= bits <= MAX_BITS:
        raise ValueError(f"the segments find up to {MAX_BITS} differing bits, not {bits}")
    filed = prints.select("print").mapInArrow(_filed, "key long, print long")
    return filed.repartition("key").sortWithinPartitions("key").mapInArrow(_links_in_buckets(bits), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; other columns are ignored):
    doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest
    doc_id that links lead to, its own included.

    Texts with fewer words than a shingle are hashed whole; texts without any
    word, null included, have fingerprint zero and are linked like others. A
    null doc_id never names a component unless all its ids are null. An empty
    table gives an empty result.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("print", pa.int64())])

    def signed(doc_id: int | None, text: bytes | None) -> list[tuple]:
        value = fingerprint(text, words)
        return [(doc_id, value - (1 << 64) if value >> 63 else value)]

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    rows = staged(source.mapInArrow(per_row(signed, schema), "doc_id long, print long"), "fingerprints")
    prints = staged(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    linked = components(print_links(prints, bits)).withColumnRenamed("node", "print")
    # Only linked fingerprints take part: each with its root, and each root.
    members = staged(linked.unionByName(linked.select(F.col("root").alias("print"), "root").distinct()), "members")
    lowest = members.join(prints, "print").groupBy("root").agg(F.min("first_id").alias("lowest_id"))
    names = staged(
        prints.join(members.join(lowest, "root").select("print", "lowest_id"), "print", "left")
        .select("print", F.coalesce("lowest_id", "first_id").alias("component_id")),
        "components",
    )
    return rows.join(names, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, words: int = 3, bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs``, with all their columns, that stand for their group
    of near duplicates: those with the smallest doc_id. A row without a doc_id
    stays, and of rows that repeat a doc_id one does."""
    groups = near_duplicates(docs, words, bits)
    kept = F.max(F.col("doc_id") == F.col("component_id"))
    ids = groups.filter("doc_id is not null").groupBy("doc_id").agg(kept.alias("kept"), F.count(F.lit(1)).alias("rows"))
    ids = staged(ids.filter("not kept or rows > 1"), "group-decisions")
    result = docs.join(ids.filter("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    repeated = ids.filter("kept").select("doc_id")
    if repeated.isEmpty():
        return result
    once = result.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
    return result.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once)
