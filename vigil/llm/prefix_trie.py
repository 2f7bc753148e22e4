"""Prefix trie of conversations: which beginnings are shared, and what a cache of
them would save.

The trie is a z-fast trie (Belazzougui, Boldi, Pagh and Vigna, 2009) over turns. A
compacted node stands for the depths (above, extent] on which nothing branches or
ends; a hash table finds it by its handle, the prefix whose length is the two-fattest
number of that range. Conversations are inserted in batches. Each one of a batch finds
the place where it leaves the trie by fat binary search, a few joins with the table
whatever the number of turns. Of those that leave at the same place with the same turn,
one is inserted as a path of its own and the others go on from it. At the end the
compacted edges are expanded to one node per turn.

A path therefore is what one conversation added: its turns from ``start`` on, where it
left the path ``on``. As the one to insert is drawn by a hash, the number of rounds
grows with the logarithm of the number of conversations, not with their length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
DIGEST_BYTES = 16
ROOT = "X''"  # path and prefix digest of the textless root
IDS_PER_PIECE = 10_000
# One conversation in so many is inserted first, for the others to search.
FIRST_BATCH = 16


def conversations_of(turns: DataFrame) -> DataFrame:
    """conv_id and turns (role, text) from a table with a row for each turn, by turn;
    a null turn comes first, and equal ones stand in the order of role and text.
    Rows without conv_id belong to no conversation."""
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.filter(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(
        F.transform(F.sort_array(F.collect_list(said)), lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of every prefix and the words up to its end."""
    for batch in batches:
        digests, counts = [], []
        for turns, words in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            so_far, total, chain, sums = b"", 0, [], []
            for turn, count in zip(turns, words):
                so_far = hashlib.sha256(so_far + turn).digest()[:DIGEST_BYTES]
                total += count
                chain.append(so_far)
                sums.append(total)
            digests.append(chain)
            counts.append(sums)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([d[-1] if d else b"" for d in digests], pa.binary()),
             pa.array(digests, pa.list_(pa.binary())), pa.array(counts, pa.list_(pa.int64()))],
            ["conv_id", "id", "prefixes", "words"])


def _id_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by sequence and conversation: the joined conv_ids of each
    sequence, in pieces."""
    current, ids = None, []

    def piece() -> pa.RecordBatch:
        rows = [[current], [ids[0]], [len(ids)], [",".join(map(str, ids))]]
        types = (pa.binary(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays(list(map(pa.array, rows, types)), ["id", "first", "n", "ids"])

    done: list[pa.RecordBatch] = []
    for batch in batches:
        for sequence, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if ids and (sequence != current or len(ids) == IDS_PER_PIECE):
                done.append(piece())
                ids = []
            current = sequence
            ids.append(conv_id)
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
            done = []
    if ids:
        yield piece()


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of pieces sorted by sequence and first id: one row per sequence. The ids are
    hashed as they pass, never held together."""
    names, types = ["id", "first", "n", "ends"], (pa.binary(), pa.int64(), pa.int64(), pa.string())
    current = None
    for batch in batches:
        done = []
        for sequence, first, n, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if current and current[0] == sequence:
                current[2] += n
                current[3].update(b"," + ids.encode())
                continue
            if current:
                done.append((*current[:3], current[3].hexdigest()))
            current = [sequence, first, n, hashlib.sha256(ids.encode())]
        if done:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done), types)), names)
    if current:
        last = (*current[:3], current[3].hexdigest())
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(last, types)], names)


def distinct_sequences(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of turns: id, prefixes, words, size, and of the
    conversations that consist of it their number n, the smallest conv_id (first) and
    the digest of all (ends)."""
    turn = lambda t: F.substring(F.unhex(F.sha2(F.concat(
        F.octet_length(F.coalesce(t["role"], F.lit(""))).cast("string"), F.lit(":"), F.coalesce(t["role"], F.lit("")),
        F.coalesce(t["text"], F.lit(""))), 256)), 1, DIGEST_BYTES)
    words = lambda t: F.regexp_count(F.coalesce(t["text"], F.lit("")), F.lit(WORD)).cast("long")
    chains = staged(
        conversations.select("conv_id", F.transform("turns", turn).alias("digests"), F.transform("turns", words).alias("words"))
        .mapInArrow(_prefixes, "conv_id long, id binary, prefixes array<binary>, words array<long>"), "turn-chains")
    pieces = (
        chains.select("id", "conv_id").repartitionByRange("id", "conv_id").sortWithinPartitions("id", "conv_id")
        .mapInArrow(_id_pieces, "id binary, first long, n long, ids string")
    )
    ends = pieces.repartition("id").sortWithinPartitions("id", "first").mapInArrow(
        _id_digests, "id binary, first long, n long, ends string")
    return staged(
        chains.join(ends.withColumn("conv_id", F.col("first")), ["id", "conv_id"])
        .select("id", "prefixes", "words", F.size("prefixes").alias("size"), "n", "first", "ends"), "turn-sequences")


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def two_fattest(above: str, upto: str) -> str:
    """SQL for the number in (above, upto] that the highest power of two divides."""
    bits = f"int(log2({above} ^ {upto}))"
    return f"shiftleft(shiftright({upto}, {bits}), {bits})"


def _shared(label: str, above: str) -> str:
    """SQL for the depth to which the row's own prefixes follow a label that begins
    below ``above``."""
    both = f"least(size({label}), size - {above})"
    return f"{above} + size(filter(slice({label}, 1, {both}), (p, i) -> p = prefixes[{above} + i]))"


def compacted_nodes(paths: DataFrame) -> DataFrame:
    """The trie as it stands: every path cut where others leave it or end, each piece
    with its handle, its first and its last digest."""
    cuts = paths.groupBy(F.col("on").alias("path")).agg(F.collect_set("start").alias("cuts"))
    bounds = "array_sort(array_distinct(concat(array(start, size), coalesce(cuts, array()))))"
    pieces = paths.filter("size > start").join(cuts, "path", "left").selectExpr(
        "path", "level", "prefixes", f"{bounds} AS bounds"
    ).selectExpr(
        "path", "level", "prefixes",
        "inline(transform(slice(bounds, 2, size(bounds)), (b, i) -> struct(bounds[i] AS above, b AS extent)))")
    return pieces.withColumn("fat", F.expr(two_fattest("above", "extent"))).selectExpr(
        "path AS node_path", "level AS node_level", "above", "extent", "fat", "prefixes[fat - 1] AS handle",
        "prefixes[extent - 1] AS last", "slice(prefixes, above + 1, extent - above) AS label")


def located(batch: DataFrame, nodes: DataFrame, longest: int) -> DataFrame:
    """Where each sequence of the batch leaves the trie: path ``on`` of ``on_level`` at
    depth ``leaves``."""
    handles = nodes.select("node_path", "node_level", "above", "extent", "fat", "handle", "last")
    # Depths (low, high] may still hold the end of the last node that the sequence passes.
    rows = batch.selectExpr("*", f"{ROOT} AS on", "0 AS on_level", "0 AS low", "size AS high")
    for _ in range(longest.bit_length()):
        # A search that is over looks for its own id, so that its rows stay spread out.
        probe = rows.withColumn("probe", F.expr(f"if(low < high, {two_fattest('low', 'high')}, 0)")).withColumn(
            "key", F.expr("if(probe > 0, prefixes[probe - 1], id)"))
        hit = probe.join(handles, (F.col("key") == F.col("handle")) & (F.col("probe") == F.col("fat")), "left")
        passed = hit.withColumn("passes", F.expr("coalesce(extent <= size AND prefixes[extent - 1] = last, false)"))
        rows = passed.selectExpr(
            *batch.columns, "if(passes, node_path, on) AS on", "if(passes, node_level, on_level) AS on_level",
            "CASE WHEN passes THEN extent WHEN fat IS NOT NULL THEN above ELSE low END AS low",
            "CASE WHEN passes OR probe = 0 THEN high WHEN fat IS NOT NULL THEN above ELSE probe - 1 END AS high")
    edges = nodes.selectExpr("node_path", "node_level", "above", "label", "label[0] AS first_digest", "above + 1 AS first_depth")
    ahead = rows.withColumn("key", F.expr("if(low < size, prefixes[low], id)")).withColumn(
        "probe", F.expr("if(low < size, low + 1, 0)"))
    return ahead.join(
        edges, (F.col("key") == F.col("first_digest")) & (F.col("probe") == F.col("first_depth")), "left"
    ).selectExpr(
        *batch.columns, "coalesce(node_path, on) AS on", "coalesce(node_level, on_level) AS on_level",
        f"if(label IS NULL, low, {_shared('label', 'above')}) AS leaves")


PATH = ("id AS path", "on", "on_level + 1 AS level", "leaves AS start", "size", "prefixes", "words", "n", "first", "ends")


def inserted(batch: DataFrame) -> list[DataFrame]:
    """The paths that a located batch adds, in the order of the rounds."""
    added, waiting = [], staged(batch, "trie-batch")
    while not waiting.isEmpty():
        # What ends inside the trie adds no turn.
        added.append(waiting.filter("leaves = size").selectExpr(*PATH))
        going = waiting.filter("leaves < size").withColumn("turn", F.expr("prefixes[leaves]"))
        drawn = going.groupBy("turn").agg(F.min(F.struct(F.xxhash64("id").alias("draw"), "id")).alias("best"))
        new = staged(going.join(drawn.select("turn", F.col("best.id").alias("id")), ["turn", "id"])
                     .selectExpr(*PATH, "turn"), "trie-paths")
        added.append(new.drop("turn"))
        ahead = new.selectExpr("turn", "path AS new_path", "level AS new_level", "start AS above",
                               "slice(prefixes, start + 1, size) AS label")
        waiting = staged(going.join(ahead, "turn").filter("id != new_path").selectExpr(
            *[c for c in batch.columns if c not in ("on", "on_level", "leaves")],
            "new_path AS on", "new_level AS on_level", f"{_shared('label', 'above')} AS leaves"), "trie-batch")
    return added


def build_paths(sequences: DataFrame) -> DataFrame:
    """All paths of the trie over distinct sequences of at least one turn."""
    longest = sequences.agg(F.max("size")).first()[0] or 0
    first = F.pmod(F.xxhash64(F.lit("batch"), "id"), F.lit(FIRST_BATCH)) == 0
    start = sequences.filter(first).selectExpr("*", f"{ROOT} AS on", "0 AS on_level", "0 AS leaves")
    paths = staged(_union(inserted(start) or [start.selectExpr(*PATH)]), "trie-first")
    rest = located(sequences.filter(~first), staged(compacted_nodes(paths), "trie-nodes"), longest)
    return staged(_union([paths, *inserted(rest)]), "trie")


def _with_totals(paths: DataFrame) -> DataFrame:
    """Of each path, what its subtree adds to the node where it leaves ``on``:
    members, the smallest conv_id, leaves and saved words. Summed level by level, the
    deepest first."""
    paths = paths.withColumn("words_above", F.expr("if(start = 0, 0, words[start - 1])")).withColumn(
        "words_all", F.expr("words[size - 1]"))
    done, below = [], None
    for level in range(paths.agg(F.max("level")).first()[0] or 0, 0, -1):
        own = paths.filter(F.col("level") == level)
        if below is None:
            sums = own.sparkSession.createDataFrame(
                [], "path binary, k_members long, k_first long, k_leaves long, k_saved long, k_words long, k_deepest int")
        else:
            sums = below.groupBy(F.col("on").alias("path")).agg(
                F.sum("members").alias("k_members"), F.min("smallest").alias("k_first"), F.sum("leaves").alias("k_leaves"),
                F.sum("saved").alias("k_saved"), F.sum(F.col("members") * F.col("words_above")).alias("k_words"),
                F.max("start").alias("k_deepest"))
        below = staged(own.join(sums, "path", "left").selectExpr(
            "path", "on", "start", "size", "prefixes", "words", "n", "first", "ends", "words_above",
            "n + coalesce(k_members, 0) AS members", "least(first, k_first) AS smallest",
            "int(size > start AND coalesce(k_deepest < size, true)) AS own_leaf",
            "int(size > start AND coalesce(k_deepest < size, true)) + coalesce(k_leaves, 0) AS leaves",
            "(n - 1) * (words_all - words_above) + coalesce(k_words - words_above * k_members + k_saved, 0) AS saved",
        ), "trie-totals")
        done.append(below)
    return _union(done)


NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the ``conversations`` (conv_id, turns as an
    array of role and text; other columns are ignored), the textless root included:

    conv_id (the smallest that begins so), depth in turns, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens (words that needn't be read again if every node
    below and at this one is read once) and ends_sha256 (of the conv_ids that end here).

    A null role or text counts as empty, and no turns at all, or null, as a conversation
    that ends at the root. A null conv_id is left out. Equal conversations share all their
    nodes. An empty table gives an empty result. A conversation's turns must fit into one
    row; nothing else is held together.
    """
    known = conversations.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.coalesce("turns", F.array()).alias("turns"))
    sequences = distinct_sequences(known)
    if sequences.isEmpty():
        return sequences.sparkSession.createDataFrame([], ", ".join(
            f"{c} {'string' if c == 'ends_sha256' else 'long'}" for c in NODE_COLUMNS))
    silent = sequences.filter("size = 0").select("n", "first", "ends").first()
    paths = build_paths(sequences.filter("size > 0"))
    if paths.isEmpty():
        root = (silent["first"], 0, None, silent["n"], 0, 1, 0, silent["ends"])
        return _rooted(sequences, root)
    paths = staged(_with_totals(paths), "trie-sums")
    extends = F.col("size") > F.col("start")
    leaving = staged(paths.groupBy(F.col("on").alias("path"), F.col("start").alias("depth")).agg(
        F.sum("members").alias("k_members"), F.min("smallest").alias("k_first"), F.sum("leaves").alias("k_leaves"),
        F.sum("saved").alias("k_saved"), F.count(F.when(extends, 1)).alias("k_children"),
        F.max(F.when(~extends, F.col("ends"))).alias("k_ends")), "trie-leaving")
    turns = paths.filter(extends).selectExpr(
        "path", "on", "start", "size", "n", "first", "ends", "own_leaf",
        "posexplode(transform(slice(words, start + 1, size), (w, i) -> w - if(i = 0, words_above, words[start + i - 1])))"
        " AS (place, own_words)").withColumn("depth", F.col("start") + F.col("place") + 1)
    # From the end of a path upwards, everything that left it further down is below.
    upwards = Window.partitionBy("path").orderBy(F.col("depth").desc())
    below = upwards.rowsBetween(Window.unboundedPreceding, 0)
    nodes = (
        turns.join(leaving, ["path", "depth"], "left")
        .withColumn("n_convs", F.col("n") + F.coalesce(F.sum("k_members").over(below), F.lit(0)))
        .withColumn("conv_id", F.least("first", F.min("k_first").over(below)))
        .withColumn("n_leaves", F.col("own_leaf") + F.coalesce(F.sum("k_leaves").over(below), F.lit(0)))
        .withColumn("saved", (F.col("n_convs") - 1) * F.col("own_words") + F.coalesce("k_saved", F.lit(0)))
        .withColumn("saved_tokens", F.sum("saved").over(below))
        .withColumn("parent_conv_id", F.lead("conv_id").over(upwards))
        .withColumn("n_children", (F.col("depth") < F.col("size")).cast("long") + F.coalesce("k_children", F.lit(0)))
        .withColumn("ends_sha256", F.when(F.col("depth") == F.col("size"), F.col("ends")).otherwise(
            F.coalesce("k_ends", F.sha2(F.lit(""), 256))))
    )
    nodes = staged(nodes.select("path", "on", "start", *NODE_COLUMNS), "trie-turns")
    top = leaving.filter(F.expr(f"path = {ROOT}")).first()
    smallest = min(x for x in (top["k_first"], silent and silent["first"]) if x is not None)
    # The first node of a path hangs on the path that it leaves; other rows look for
    # themselves, so that they stay spread out.
    begins = (F.col("depth") == F.col("start") + 1) & F.expr(f"on != {ROOT}")
    parents = nodes.select(F.col("path").alias("up"), F.col("depth").alias("up_depth"), F.col("conv_id").alias("up_conv_id"))
    linked = nodes.withColumn("up", F.when(begins, F.col("on")).otherwise(F.col("path"))).withColumn(
        "up_depth", F.when(begins, F.col("start")).otherwise(-1)).join(parents, ["up", "up_depth"], "left")
    hung = F.when(begins, F.col("up_conv_id")).when(F.col("depth") == 1, F.lit(smallest)).otherwise(F.col("parent_conv_id"))
    root = (smallest, 0, None, top["k_members"] + (silent["n"] if silent else 0), top["k_children"], top["k_leaves"],
            top["k_saved"], silent["ends"] if silent else hashlib.sha256(b"").hexdigest())
    below_root = linked.withColumn("parent_conv_id", hung).select(
        *[F.col(c).cast("string" if c == "ends_sha256" else "long").alias(c) for c in NODE_COLUMNS])
    return below_root.unionByName(_rooted(sequences, root))


def _rooted(like: DataFrame, root: tuple) -> DataFrame:
    return like.sparkSession.createDataFrame(
        [root], ", ".join(f"{c} {'string' if c == 'ends_sha256' else 'long'}" for c in NODE_COLUMNS))
