"""The prefix trie against one that is built turn by turn."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from pricetide.llm import prefixes

TURNS = "conv_id bigint, turn int, role string, text string, level string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple[int, int], tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    found = {}
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [other for other in below if not any(x[:-1] == other for x in members if x)]
        saved = sum((len(members[x]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", x[-1][1])) for x in below if x)
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        found[convs[0], len(node)] = (parent, len(convs), len(children), len(leaves), saved, digest if ends else None)
    return found


@pytest.mark.parametrize("band", [2, 32])
def test_trie_equals_one_built_turn_by_turn(spark, band):
    rng = random.Random(band)
    # Made-up conversations that often start alike.
    conversations = {c: [(rng.choice("ua"), rng.choice(["a", "a b", ""])) for _ in range(rng.randrange(9))] for c in range(-3, 40)}
    conversations |= {50: conversations[5][:3], 51: [("u", "a")] * 21, 52: [("u", "a")] * 20 + [("a", "b c\x0bd")]}
    rows = [(c, t, r or None, x or None, "x") for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id int")
    nodes, ends = prefixes.prefix_trie(spark.createDataFrame(rows, TURNS), members, band=band, block_turns=4)
    found = nodes.join(prefixes.digest_members(ends, listed=7), ["conv_id", "depth"], "left").collect()
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in found}
    assert len(got) == len(found) and got == expected(conversations)


def test_trie_of_odd_tables(spark):
    assert prefixes.prefix_trie(spark.createDataFrame([], TURNS))[0].count() == 0
    rows = [(1, None, None, None, ""), (1, None, None, None, ""), (None, 1, "u", "a", ""), (2, 7, "", "", "")]
    found = prefixes.prefix_trie(spark.createDataFrame(rows, TURNS))[0].orderBy("depth").collect()
    assert [(r.conv_id, r.depth, r.n_convs) for r in found] == [(1, 0, 2), (1, 1, 2), (1, 2, 1)]
