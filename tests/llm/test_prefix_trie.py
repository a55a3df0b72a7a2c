"""The conversation trie against a brute-force one. All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from martkit.llm import prefix_trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "conv_id long, turn long, role string, text string, depth string, node string"


def _brute(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every node by comparing whole sequences of turns."""
    members, ends, children, sums = defaultdict(list), defaultdict(list), defaultdict(list), {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    for k in members:
        if k:
            children[k[:-1]].append(k)
    out = []
    for k in sorted(members, key=len, reverse=True):
        own = (len(members[k]) - 1) * (len(WORD.findall(k[-1][1])) if k else 0)
        sums[k] = sum(sums[x][0] for x in children[k]) or 1, own + sum(sums[x][1] for x in children[k])
        ids = ",".join(map(str, sorted(ends.get(k, []))))
        out.append((min(members[k]), len(k), min(members[k[:-1]]) if k else None, len(members[k]), len(children[k]),
                    *sums[k], hashlib.sha256(ids.encode()).hexdigest()))
    return sorted(out, key=repr)


def _build(spark, conversations, extra=()):
    rows = [(c, i, role, text, "x", "y") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(3).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie.build(spark.createDataFrame([*rows, *extra], SCHEMA).repartition(3), ids)
    return sorted(map(tuple, found.collect()), key=repr)


def test_random_conversations(spark):
    rng = random.Random(1)
    say = lambda: (rng.choice(["user", "assistant"]), rng.choice(["yes", "no thanks", "", "tell me more"]))
    conversations = {i: [say() for _ in range(rng.randint(0, 5))] for i in range(150)}
    conversations |= {1000 + i: [("user", "hello there")] * 3 for i in range(2500)}  # many copies, in several pieces
    assert _build(spark, conversations) == _brute(conversations)


def test_deep_conversations_span_bands_and_tasks(spark):
    rng = random.Random(2)
    trunk = [("user", f"turn {i}") for i in range(600)]
    conversations = {i: trunk[:rng.randint(0, 600)] + [("assistant", f"branch {i % 5}")] * rng.randint(0, 3) for i in range(12)}
    conversations[50] = conversations[51] = trunk
    assert _build(spark, conversations) == _brute(conversations)


def test_nulls_and_equal_turn_numbers(spark):
    extra = [(1, None, None, "first", "", ""), (1, 5, "user", None, "", ""), (1, 5, "user", None, "", ""), (None, 1, "user", "lost", "", "")]
    want = {1: [("", "first"), ("user", ""), ("user", "")], 2: [("", "first")], 3: []}
    assert _build(spark, {2: [(None, "first")], 3: []}, extra) == _brute(want)


def test_no_conversations(spark):
    assert _build(spark, {}) == []
