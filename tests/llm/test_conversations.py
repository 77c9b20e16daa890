"""The prefix trie against one built in memory. All chat turns here are made up for the tests."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from sightline.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(rows, ids=()):
    turns = defaultdict(list)
    for c, turn, role, text in sorted(
        (r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0, (r[2] or "").encode(), (r[3] or "").encode())
    ):
        turns[c].append((role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted({*turns, *ids}):
        path = tuple(turns.get(c, ()))
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
        ends[path].append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * (len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0)
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted(
        (min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), children[node], leaves[node], saved[node],
         sha256(",".join(map(str, ends[node])).encode()).hexdigest())
        for node, m in members.items()
    )


def built(spark, rows, ids=None):
    more = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    found = conversations.conversation_trie(spark.createDataFrame(rows, SCHEMA), more).fillna(-1, ["parent_conv_id"])
    return sorted(tuple(r) for r in found.collect())


def branching(rng, size):
    rows = []
    for c in range(size):
        rows += [(c, t, "user" if t % 2 == 0 else "assistant", f"say {rng.randint(0, 1)} now") for t in range(rng.randint(1, 7))]
    return rows


@pytest.mark.parametrize("shard_nodes", [3, 500_000])
def test_trie_equals_one_in_memory(spark, shard_nodes, monkeypatch):
    monkeypatch.setattr(conversations.subtree_totals, "__defaults__", (shard_nodes,))
    rows = branching(random.Random(3), 60)
    # Nulls, ties, repeated rows, one long conversation and ids without turns.
    rows += [(100, None, "user", "first"), (100, 0, None, None), (100, 0, "a", "b"), (100, 0, "a", "b"), (None, 1, "x", "y")]
    rows += [(7, 10 + t, "user", f"turn {t}") for t in range(150)]
    assert built(spark, rows, [3, 500, 500, None]) == plain_trie(rows, [3, 500])


def test_growing_copies_of_one_conversation(spark, monkeypatch):
    monkeypatch.setattr(conversations.subtree_totals, "__defaults__", (2,))
    rows = [(c, t, "user", f"t {t}") for c in range(30) for t in range(c + 1)]
    assert built(spark, rows) == plain_trie(rows)


def test_no_conversation_gives_no_node(spark):
    assert built(spark, []) == []
