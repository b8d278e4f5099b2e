"""The prefix tree of conversations against a plain version. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from shoplens.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string"


def _plain(conversations):
    """Every node from the list of (role, text) of each conversation."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, said in conversations.items():
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv)
            if depth:
                children[said[:depth - 1]].add(said[:depth])
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = children[path]
        own = (len(members[path]) - 1) * len(path[-1][1].split()) if path else 0
        leaves[path] = sum(leaves[b] for b in below) if below else 1
        saved[path] = own + sum(saved[b] for b in below)
    return Counter((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), leaves[p], saved[p],
                    hashlib.sha256(",".join(str(c) for c in sorted(m) if conversations[c] == p).encode()).hexdigest())
                   for p, m in members.items())


def _turns(conversations):
    return [(conv, k, role, text) for conv, said in conversations.items() for k, (role, text) in enumerate(said)]


def _random(seed):
    rng = random.Random(seed)
    out = {}
    for conv in rng.sample(range(-50, 5000), 400):
        kind = rng.random()
        if kind < 0.3:  # one very common conversation
            said = (("user", "hello there"), ("assistant", "how can I help"), ("user", "bye"))
        else:
            said = tuple((rng.choice(["user", "assistant", ""]), rng.choice(["a", "a b", "", "c  d\te"]))
                         for _ in range(rng.choice([0, 1, 2, 2, 3, 4, 9])))
        out[conv] = said
    return out


@pytest.mark.parametrize("seed, block, most", [(1, 10, 0), (2, 97, 1000), (3, 100_000, 1000)])
def test_matches_a_plain_version(spark, monkeypatch, seed, block, most):
    monkeypatch.setattr(prefixes, "BLOCK_TURNS", block)
    monkeypatch.setattr(prefixes, "BROADCAST_MAX_NODES", most)
    conversations = _random(seed)
    turns = spark.createDataFrame(_turns(conversations), SCHEMA).selectExpr("*", "1 AS block", "'x' AS codes", "2 AS path")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert Counter(tuple(r) for r in prefixes.prefix_tree(turns, ids).collect()) == _plain(conversations)


def test_odd_rows(spark):
    rows = [(1, 1, "user", "second"), (1, None, None, None), (1, None, None, None), (None, 1, "user", "nobody's"),
            (2, 0, "", ""), (2, 5, "", ""), (2, 9, "user", "second"), (3, 1, "user", "word " * 100_000)]
    rows += [(4, k, "user", f"turn {k}") for k in range(3000)]
    said = {1: (("", ""), ("", ""), ("user", "second")), 3: (("user", "word " * 100_000),),
            4: tuple(("user", f"turn {k}") for k in range(50))}
    said[2] = said[1]
    turns = spark.createDataFrame(rows, SCHEMA)
    short = turns.where("conv_id IS NULL OR conv_id <> 4 OR turn < 50")
    assert Counter(tuple(r) for r in prefixes.prefix_tree(short).collect()) == _plain(said)
    assert prefixes.prefix_tree(turns).count() == 3005
    assert prefixes.prefix_tree(turns.limit(0)).count() == 0
