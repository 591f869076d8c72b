"""The prefix trie against sets of plain tuples. All chats are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from boletim.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth string"


def expected(chats: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = set()
    for node, held in members.items():
        below = {n: m for n, m in members.items() if n[: len(node)] == node}
        ends = sorted(c for c in held if len(chats[c]) == len(node))
        saved = sum((len(m) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n, m in below.items() if n)
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(o) == len(n) + 1 and o[:-1] == n for o in below)]
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        out.add((min(held), len(node), parent, len(held), len(children), len(leaves), saved, digest))
    return out


def chats() -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(4)
    texts = ["hi", "two words", "", "a b  c\n", "tell me more"]
    found = {i - 5: [(rng.choice(["user", "assistant"]), rng.choice(texts)) for _ in range(rng.randint(0, 5))] for i in range(120)}
    found |= {i: [("user", "the same"), ("assistant", "chat")] for i in range(5000, 9000, 3)}
    found[10**15] = [("user", "x")] * 300
    return found


@pytest.mark.parametrize("shares", [1000, 3])
def test_trie_matches_plain_sets(spark, monkeypatch, shares):
    monkeypatch.setattr("boletim.llm.lookups.SHARES", shares)
    rows = [(c, i, role or None, text or None, "x") for c, turns in chats().items() for i, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "lost", None)]
    ids = spark.createDataFrame([(c,) for c in chats()] + [(None,)], "conv_id long")
    found = prefix_trie.build_trie(spark.createDataFrame(rows, TURNS).repartition(5), ids).collect()
    assert len(found) == len(set(map(tuple, found))) and set(map(tuple, found)) == expected(chats())


def test_turns_without_number_come_first(spark):
    rows = [(1, None, "user", "a", None), (1, 0, "user", "b", None), (2, None, "user", "a", None), (2, None, "user", "a", None)]
    found = {(r.conv_id, r.depth, r.n_convs) for r in prefix_trie.build_trie(spark.createDataFrame(rows, TURNS)).collect()}
    assert found == {(1, 0, 2), (1, 1, 2), (1, 2, 1), (2, 2, 1)}
    assert prefix_trie.build_trie(spark.createDataFrame([], TURNS)).count() == 0
