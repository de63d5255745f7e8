"""The trie against one built in memory, on made-up conversations."""

import hashlib
import random
from collections import defaultdict

from candlewick.llm import prefix_trie
from candlewick.llm.prefix_trie import trie_report

SCHEMA = "conv_id long, turn int, role string, text string"


def trie_by_search(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows, leaves, saved = set(), {}, {}
    for node in sorted(members, key=len, reverse=True):
        here = members[node]
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (sum(saved[c] for c in children[node])
                       + (len(here) - 1) * (len(node[-1][1]) if node else 0))
        ends = ",".join(str(c) for c in sorted(here) if len(conversations[c]) == len(node))
        rows.add((min(here), len(node), min(members[node[:-1]]) if node else None, len(here),
                  len(children[node]), leaves[node], saved[node],
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_trie_of_long_short_equal_and_branching_conversations(spark, monkeypatch):
    # Small pieces and stretches, so that long conversations and lists are put together.
    monkeypatch.setattr(prefix_trie, "STRETCH", 2)
    monkeypatch.setattr(prefix_trie, "PIECE", 3)
    rnd = random.Random(3)
    said = [("user", "ä"), ("user", "hello there"), ("assistant", ""), ("", "no role"), ("tool", "𝕏")]
    trunk = [rnd.choice(said) for _ in range(60)]
    conversations = {c: trunk[:rnd.choice([0, 3, 8, 16, 17, 60])]
                     + [rnd.choice(said) for _ in range(rnd.choice([0, 0, 1, 2, 9]))] for c in range(50)}
    conversations |= {c: trunk for c in range(100, 111)}
    rows = [(c, i, role or None, text or None) for c, turns in conversations.items()
            for i, (role, text) in enumerate(turns)]
    rnd.shuffle(rows)
    rows.append((None, 0, "user", "of no conversation"))
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = trie_report(spark.createDataFrame(rows, SCHEMA), ids).collect()
    assert {tuple(r) for r in found} == trie_by_search(conversations)
    assert len(found) == len(trie_by_search(conversations))


def test_repeated_rows_count_as_turns_and_null_turns_come_first(spark):
    rows = [(1, None, "user", "first"), (1, 2, "user", "b"), (1, 2, "user", "b"), (2, 0, "user", "first")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", key string")
    b = ("user", "b")
    assert ({tuple(r) for r in trie_report(turns).collect()}
            == trie_by_search({1: [("user", "first"), b, b], 2: [("user", "first")]}))


def test_no_conversations_give_no_nodes(spark):
    assert trie_report(spark.createDataFrame([], SCHEMA)).count() == 0
