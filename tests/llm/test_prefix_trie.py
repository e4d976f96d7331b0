"""The prefix trie against a plain walk over all prefixes."""

import hashlib
from collections import defaultdict

import numpy as np

from effortlens.llm import prefix_trie


def brute(conversations):
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    found = set()
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = lambda top: [o for o in members if len(o) == len(top) + 1 and o[:-1] == top]
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(node))
        found.add((
            ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children(node)),
            sum(not children(o) for o in below), sum((len(members[o]) - 1) * len(o[-1][1]) for o in below if o), hashlib.sha256(ends.encode()).hexdigest()))
    return found


def nodes(spark, rows, ids):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, digest string").repartition(3)
    found = prefix_trie.trie_report(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    return [tuple(r[c] for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")) for r in found.collect()]


def test_trie_equals_walking_all_prefixes(spark):
    random = np.random.default_rng(6)
    # Chat turns made up for the test: few different ones, so that openings are shared.
    said = [("user", "hi"), ("user", ""), ("assistant", "hello 😀"), (None, None), ("assistant", "x" * 50), ("", "hi")]
    talks = {int(i): [said[j] for j in random.integers(0, len(said), random.integers(0, 6))] for i in random.permutation(150)}
    talks |= {i: [said[0]] * 3 for i in range(200, 260)} | {300: [said[2], said[0]] * 40, 301: [said[2], said[0]] * 40 + [said[1]]}
    rows = [(i, turn, role, text, "x") for i, turns in talks.items() for turn, (role, text) in enumerate(turns)]
    found = nodes(spark, rows + [(None, 1, "user", "hi", "x")], [*talks, 5, None])
    want = brute({i: tuple((role or "", text or "") for role, text in turns) for i, turns in talks.items()})
    assert len(found) == len(want) and set(found) == want


def test_trie_without_turns_or_conversations(spark):
    assert nodes(spark, [], []) == []
    assert nodes(spark, [], [3, 2]) == [(2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,3").hexdigest())]
