"""The prefix trie of conversations against a plain one."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from chatlens.llm import prefix_trie as P

SCHEMA = "conv_id bigint, turns array<struct<role:string,text:string>>"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1]))
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return {
        (
            min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), children[n], leaves[n], saved[n],
            hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest(),
        )
        for n in members
    }


def made_up(n: int, seed: int) -> dict[int, list[tuple[str, str]]]:
    # Invented turns: few different ones, so that openings are often shared.
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "bot", ""]), rng.choice(["hello there", "a\tb  c", "", "x", "früh los"]))
    rows = {i: [turn() for _ in range(rng.randrange(6))] for i in rng.sample(range(5000), n)}
    hot = [("user", "the same again")] * 3
    return rows | {6000 + 7 * i: hot[: 3 - (i % 50 == 0)] for i in range(n // 2)}


@pytest.mark.parametrize("part_keys", [1, 3, 17, 20_000])
def test_trie_equals_a_plain_one(spark, monkeypatch, part_keys):
    monkeypatch.setattr(P, "PART_KEYS", part_keys)
    conversations = made_up(60 if part_keys < 17 else 400, part_keys)
    got = P.prefix_trie(spark.createDataFrame(list(conversations.items()), SCHEMA)).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == plain_trie(conversations)


def test_trie_of_nothing_of_no_turns_and_of_a_very_long_conversation(spark):
    assert P.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
    long = [("user", f"turn {i}") for i in range(3000)]
    conversations = {5: [], 3: [], 9: long, 10: [*long[:2999], ("user", "another end")]}
    got = {tuple(r) for r in P.prefix_trie(spark.createDataFrame(list(conversations.items()), SCHEMA)).collect()}
    expected = plain_trie({5: [], 3: [], 9: long[:1], 10: long[:1]})
    assert len(got) == 3002
    assert {r[:3] for r in got if r[1] == 0} == {r[:3] for r in expected if r[1] == 0} == {(3, 0, None)}
    assert {r[1:7] for r in got if r[1] == 2999} == {(2999, 9, 2, 2, 2, 2)}


def test_order_of_turns(spark):
    rows = [(1, 2, "b", "later"), (1, None, None, None), (1, 1, "a", "x"), (1, 1, "a", "w"), (None, 1, "a", "lost"), (1, 1, "a", "w")]
    got = P.ordered_turns(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()
    assert [tuple(t) for t in got[0]["turns"]] == [("", ""), ("a", "w"), ("a", "w"), ("a", "x"), ("b", "later")]
    assert len(got) == 1


def test_node_layouts_keep_their_children():
    node = P.Node(b"")
    for byte in [*range(255, -1, -2), *range(0, 256, 2)]:
        node.put(P.Node(bytes([byte, 1])))
        node.put(P.Node(bytes([byte])))
        assert node.child(byte).label == bytes([byte])
    assert len(list(node.children())) == 256
