"""The prefix trie against one built turn by turn in a dictionary."""

import hashlib
import random
import re

import pytest

from sitepulse.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string"
NO_IDS = hashlib.sha256().hexdigest()


def brute_force(turns, others=()):
    talks = {conv: [] for conv in others}
    for conv, turn, role, text, _ in sorted(turns, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        talks.setdefault(conv, []).append((role or "", text or ""))
    members = {}
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members.setdefault(tuple(talk[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        inside = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in members if n}
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^ \t-\r]+", n[-1][1])) for n in inside if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        rows.append(
            (
                min(convs),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(convs),
                sum(len(n) == len(node) + 1 for n in inside),
                sum(n not in parents for n in inside),
                saved,
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return sorted(rows, key=lambda r: (r[1], r[0]))


def nodes_of(spark, turns, others=(), **options):
    conversations = spark.createDataFrame([(c,) for c in others], "conv_id bigint") if others else None
    found = prefix_trie(spark.createDataFrame(turns, SCHEMA), conversations, **options).collect()
    return sorted(map(tuple, found), key=lambda r: (r[1], r[0]))


@pytest.mark.parametrize("chunk_rows", [7, 20_000])
def test_nodes_equal_brute_force(spark, chunk_rows):
    # Made-up turns: few different texts, so that conversations share beginnings of all lengths.
    rng = random.Random(chunk_rows)
    turns = []
    for conv in range(150):
        talk = [rng.choice(["hi", "how are you", "", None]) for _ in range(rng.randrange(1, 7))]
        turns += [(conv, place, "user" if place % 2 == 0 else None, text, "x") for place, text in enumerate(talk)]
    turns += [(1000 + i, place, "user", f"same {place}", "x") for i in range(30) for place in range(60)]
    assert nodes_of(spark, turns, range(145, 160), chunk_rows=chunk_rows) == brute_force(turns, range(145, 160))


def test_odd_rows(spark):
    turns = [(5, None, "user", "first", "x"), (5, 0, "user", "second", "x"), (5, 0, "user", "second", "x"), (7, 3, None, None, None)]
    assert nodes_of(spark, turns) == brute_force(turns)
    unnamed = nodes_of(spark, [(None, 0, "user", "a b", "x"), (4, 0, "user", "a b", "x"), (None, 1, "user", "c", "x")])
    assert [row[:7] for row in unnamed] == [(4, 0, None, 2, 1, 1, 2), (4, 1, 4, 2, 1, 1, 2), (None, 2, 4, 1, 0, 1, 0)]


def test_no_conversations(spark):
    assert nodes_of(spark, []) == []


def test_conversations_without_turns_share_the_root(spark):
    digest = hashlib.sha256(b"3,9").hexdigest()
    assert nodes_of(spark, [], [9, 3]) == [(3, 0, None, 2, 0, 1, 0, digest)]
