import hashlib
import random
import re

import pytest

from vigil.llm import prefix_trie as trie

CONVERSATIONS = "conv_id long, turns array<struct<role:string,text:string>>, id string, depth string, path string"


def expected(conversations):
    members, ends, children = {}, {}, {}
    for conv_id, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or ())
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
        ends.setdefault(turns, []).append(conv_id)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[b] for b in below) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[b] for b in below)
        ids = ",".join(map(str, sorted(ends.get(node, []))))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                    len(below), leaves[node], saved[node], hashlib.sha256(ids.encode()).hexdigest()))
    return sorted(out, key=str)


def check(spark, conversations):
    table = spark.createDataFrame([(*c, "x", "y", "z") for c in conversations], CONVERSATIONS).repartition(4)
    assert sorted(map(tuple, trie.prefix_trie(table).collect()), key=str) == expected(conversations)


def test_equals_brute_force(spark):
    # Made-up chats over few different turns, so that they share beginnings of any
    # length; some are copies, some end where others go on, one is long.
    draw = random.Random(5)
    chats = [(i, [("user" if t % 2 else "assistant", f"turn {draw.randrange(3)}") for t in range(draw.randrange(9))])
             for i in range(150)]
    long = [("user", f"step {i}") for i in range(130)]
    chats += [(200, long), (201, long[:64]), (202, long[:65] + [("user", "else")]), (203, long[:3])]
    check(spark, chats)


def test_odd_conversations(spark):
    # The made-up chats hold nulls, no turns at all, and no words.
    check(spark, [(1, []), (2, None), (3, [(None, None)]), (4, [("", "")]), (5, [("user", " \n ")]), (6, [("a", "b")]), (7, [("", "ab")])])
    check(spark, [(5, []), (3, None)])
    check(spark, [(5, [("user", "only")])])
    assert trie.prefix_trie(spark.createDataFrame([], CONVERSATIONS)).collect() == []


def test_turns_are_put_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, None), (1, 0, "user", "a"), (1, 0, None, "b"), (None, 0, "user", "x")]
    found = trie.conversations_of(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(c.conv_id, [tuple(t) for t in c.turns]) for c in found] == [(1, [("", ""), ("", "b"), ("user", "a"), ("user", "c")])]


@pytest.mark.parametrize("above, upto, number", [(0, 1, 1), (0, 5, 4), (4, 5, 5), (4, 7, 6), (3, 9, 8), (8, 15, 12), (0, 399, 256)])
def test_two_fattest_number(spark, above, upto, number):
    assert spark.range(1).selectExpr(trie.two_fattest(str(above), str(upto))).first()[0] == number
    bits = lambda n: (n & -n).bit_length()
    assert number == max(range(above + 1, upto + 1), key=bits)
