"""The conversation trie against one built with dictionaries."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from emporium.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                children[turns[:d - 1]].add(turns[:d])
    leaves, saved = defaultdict(int), defaultdict(int)
    for turns, convs in members.items():
        words = len(turns[-1][1].split()) if turns else 0
        for d in range(len(turns) + 1):
            leaves[turns[:d]] += not children[turns]
            saved[turns[:d]] += (len(convs) - 1) * words
    return sorted((min(convs), len(turns), min(members[turns[:-1]]) if turns else -1, len(convs), len(children[turns]),
                   leaves[turns], saved[turns], hashlib.sha256(",".join(
                       str(c) for c in sorted(convs) if conversations[c] == turns).encode()).hexdigest())
                  for turns, convs in members.items())


# Made-up turns: few different ones, so that conversations share beginnings and many are copies.
def invent(count, seed):
    rng = random.Random(seed)
    turns = [("user", "a b"), ("bot", "a b"), ("user", ""), ("", "ü  x\ty")]
    found = {c: tuple(rng.choice(turns) for _ in range(rng.randrange(6))) for c in range(-3, count)}
    found.update({c: (turns[0],) * 3 for c in range(count, 2 * count)})
    found[2 * count] = (turns[0],) * 300
    return found


@pytest.mark.parametrize("block", [500_000, 9])
def test_matches_a_plain_trie(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_trie, "TURNS", block)
    conversations = invent(150, block)
    rows = [(c, t, role or None, text or None, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    schema = "conv_id long, turn int, role string, text string, path string"
    turns = spark.createDataFrame(rows + [(None, 0, "user", "no conversation", "")], schema).repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie.shared_beginnings(turns, ids).fillna(-1).select(*COLUMNS).collect()
    assert sorted(map(tuple, got)) == plain_trie(conversations)


def test_null_turns_come_first_and_no_rows_give_none(spark):
    schema = "conv_id long, turn int, role string, text string"
    turns = spark.createDataFrame([(1, 0, "u", "second"), (1, None, "u", "first"), (2, 5, "u", "first")], schema)
    nodes, ends = prefix_trie.build_trie(turns)
    assert {(r.conv_id, r.depth, r.n_convs) for r in nodes.collect()} == {(1, 0, 2), (1, 1, 2), (1, 2, 1)}
    assert {(r.conv_id, r.depth, tuple(r.ends)) for r in ends.collect()} == {(1, 1, (2,)), (1, 2, (1,))}
    assert prefix_trie.shared_beginnings(turns.limit(0)).count() == 0


def test_closing_parentheses_across_many_blocks():
    rng = random.Random(3)
    opens, depth = [True], 1
    while depth:
        up = rng.random() < (0.52 if len(opens) < 20_000 else 0.3)
        opens.append(up)
        depth += 1 if up else -1
    stack, want = [], {}
    for i, up in enumerate(opens):
        if up:
            stack.append(i)
        else:
            want[stack.pop()] = i
    at = np.flatnonzero(opens)
    assert prefix_trie.Parentheses(np.array(opens)).find_close(at).tolist() == [want[i] for i in at.tolist()]
