"""Prefix trie against one built turn by turn.  All conversations are made up for the test."""

import hashlib
import random
import re
from collections import defaultdict

from shopfloor.llm import queries


def plain_trie(rows, conversations):
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(set), defaultdict(list)
    for conv_id in sorted({*turns, *conversations}):
        path = tuple(t[2:] for t in sorted(turns[conv_id]))
        for depth in range(len(path) + 1):
            members[path[:depth]].add(conv_id)
        ends[path].append(conv_id)
    children = defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for path, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs) - 1) * words
    return sorted(
        (
            min(convs), len(path), min(members[path[:-1]]) if path else -1, len(convs), children[path], leaves[path], saved[path],
            hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest(),
        )
        for path, convs in members.items()
    )


def check(spark, rows, conversations):
    schema = "conv_id bigint, turn bigint, role string, text string"
    turns = spark.createDataFrame([(*r, "n", 1) for r in rows], schema + ", name string, depth int")
    found = queries.conversation_prefixes(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id bigint"))
    got = sorted(tuple(-1 if v is None else v for v in r) for r in found.collect())
    assert got == plain_trie(rows, [c for c in conversations if c is not None])


def test_nodes_match_a_trie_built_turn_by_turn(spark):
    rng = random.Random(4)
    rows = []
    for conv_id in range(150):
        for turn in range(rng.choice([1, 2, 3, 4, 5, 8, 9])):
            rows.append((conv_id, turn, rng.choice(["user", "user", None]), rng.choice(["yes", "no  way\n", "yes", None])))
    long = [(conv_id, turn, "user", "a b" if turn < 30 else f"{conv_id % 2}") for conv_id in (200, 201, 202) for turn in range(37)]
    odd = [(300, None, "user", "yes"), (300, None, "user", "yes"), (300, 0, "b", ""), (None, 1, "user", "lost"), (301, 0, "use", "ryes")]
    check(spark, rows + long + odd, [0, 0, 400, 401, None])


def test_single_turns_and_no_conversations(spark):
    check(spark, [(1, 0, "user", "yes"), (2, 5, "user", "yes"), (3, 0, "user", "no")], [])
    check(spark, [], [7, 5])
    check(spark, [], [])
