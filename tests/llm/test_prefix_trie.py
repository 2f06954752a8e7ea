"""The trie of conversation prefixes against one built in plain Python."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from popflow.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple[int, int], tuple]:
    """All nodes of conversations given as lists of turns, by least member and depth."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    children: dict[tuple, int] = {}
    for node in members:
        if node:
            children[node[:-1]] = children.get(node[:-1], 0) + 1
    leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(convs) - 1) * words
    out = {}
    for node, convs in members.items():
        ended = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out[min(convs), len(node)] = (parent, len(convs), children.get(node, 0), leaves[node], saved[node], hashlib.sha256(ended.encode()).hexdigest())
    return out


def found_trie(spark, rows) -> dict[tuple[int, int], tuple]:
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = prefix_trie.prefix_trie(prefix_trie.turn_sequences(turns)).collect()
    assert len({(r.conv_id, r.depth) for r in found}) == len(found)
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in found}


@pytest.mark.parametrize("cells", [1, 12, 1 << 20])
def test_nodes_equal_those_of_a_plain_trie(spark, monkeypatch, cells):
    # Small blocks make most nodes run over several of them.  The turns are made up for the test.
    monkeypatch.setattr(prefix_trie, "BLOCK_CELLS", cells)
    monkeypatch.setattr(prefix_trie, "PIECE_IDS", 2)
    rng = random.Random(cells)
    said = [("user", "a b"), ("user", "a"), ("assistant", "a b"), ("", ""), ("user", " c\td\n")]
    conversations = {c: [rng.choice(said[: rng.choice([1, 2, 5])]) for _ in range(rng.choice([1, 1, 2, 3, 9]))] for c in range(150)}
    rows = [(c, t, role or None, text or None) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    assert found_trie(spark, rows) == plain_trie(conversations)


def test_turnless_and_hot_conversations(spark):
    copies = spark.range(3000).selectExpr("id AS conv_id", "array(named_struct('id', 5L, 'words', 2L)) AS turns")
    turnless = spark.createDataFrame([(9000, []), (9001, [])], copies.schema)
    root, copied = sorted(prefix_trie.prefix_trie(copies.union(turnless)).collect(), key=lambda r: r.depth)
    assert (root.conv_id, root.n_convs, root.n_children, root.n_leaves, root.saved_tokens) == (0, 3002, 1, 1, 2 * 2999)
    assert root.ends_sha256 == hashlib.sha256(b"9000,9001").hexdigest()
    assert copied.ends_sha256 == hashlib.sha256(",".join(map(str, range(3000))).encode()).hexdigest()


def test_order_of_turns_and_missing_values(spark):
    # A null turn comes first; turns with one number go by role and text; extra columns don't matter.
    rows = [(1, 2, "user", "late"), (1, None, "user", "first"), (1, 2, "assistant", "x"), (None, 1, "user", "no id")]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS depth", "2 AS key", "3 AS words")
    [found] = prefix_trie.turn_sequences(turns).collect()
    expected = spark.createDataFrame([(1, 0, "user", "first"), (1, 1, "assistant", "x"), (1, 2, "user", "late")], SCHEMA)
    assert found == prefix_trie.turn_sequences(expected).first()
    assert prefix_trie.prefix_trie(prefix_trie.turn_sequences(turns.limit(0))).count() == 0
