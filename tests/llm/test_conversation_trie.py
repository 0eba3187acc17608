"""The tree of shared beginnings against a brute-force count, on made-up chat turns."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from trendlens.llm import conversation_trie

SCHEMA = "extra string, conv_id long, turns array<struct<role:string,text:string>>"


def brute_force(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations:
        path = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(path) + 1):
            members[path[:depth]].append((conv_id, len(path) == depth))
    rows = set()
    for node, found in members.items():
        below = [m for m in members if m[:len(node)] == node]
        words = lambda m: len(re.findall(r"[^\x20\x09-\x0D]+", m[-1][1])) if m else 0
        ends = ",".join(map(str, sorted(c for c, last in found if last)))
        rows.add((min(c for c, _ in found), len(node), min(c for c, _ in members[node[:-1]]) if node else None, len(found),
                  sum(len(m) == len(node) + 1 for m in below), sum(not any(o[:-1] == m and o for o in members) for m in below),
                  sum((len(members[m]) - 1) * words(m) for m in below), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def found_nodes(spark, conversations):
    rows = spark.createDataFrame([("x", *c) for c in conversations], SCHEMA).repartition(3)
    got = [tuple(r) for r in conversation_trie.prefix_trie(rows).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.mark.parametrize("block", [1, 3, 4096])
def test_nodes_equal_a_count_of_all_beginnings(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_trie, "BLOCK_ROWS", block)
    pick = random.Random(block)
    said = [("user", "a b"), ("user", "a  b c"), ("assistant", "a b"), (None, None), ("", "x y z")]
    many = [(i, [pick.choice(said) for _ in range(pick.randrange(6))]) for i in range(120)]
    copies = [(i, [("user", "hi there"), ("assistant", "yes")]) for i in range(200, 260)]
    odd = [(-5, None), (300, []), (301, [("user", "long " * 5000)] * 40)]
    assert found_nodes(spark, many + copies + odd) == brute_force(many + copies + odd)


def test_small_tables(spark):
    assert found_nodes(spark, []) == set()
    only_root = [(4, []), (3, None)]
    assert found_nodes(spark, only_root) == brute_force(only_root)
    assert found_nodes(spark, [(None, [("user", "a")]), (1, [("user", "a")]), (1, [("user", "a")])]) == brute_force([(1, [("user", "a")])] * 2)
