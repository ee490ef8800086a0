"""The tree of conversation beginnings against one built from a dictionary. All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from partgraph.llm.turns import conversation_tree, with_turns

WORD = re.compile("[^\x20\x09-\x0D]+")
TURNS = "conv_id long, turns array<struct<role:string,text:string>>"


def expected(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns)
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(WORD.findall(node[-1][1])) if node else 0
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = own + sum(saved[child] for child in children[node])
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], digest))
    return sorted(rows, key=str)


@pytest.mark.parametrize(("n_conversations", "n_rows"), [(1, 5), (60, 1000), (300, 7)])
def test_tree_equals_a_dictionary_of_beginnings(spark, n_conversations, n_rows):
    chosen = random.Random(n_conversations)
    conversations = [
        (number * 3 % 1009, [(chosen.choice(["u", "a", None]), chosen.choice(["a", "a b", "", None, " c\td e"])) for _ in range(chosen.choice([0, 1, 2, 3, 4, 9]))])
        for number in range(n_conversations)
    ]
    # A long conversation, and copies of it that end earlier.
    conversations += [(5000 + cut, [("u", f"turn {number % 3}") for number in range(60 - cut % 2)]) for cut in range(4)]
    found = conversation_tree(spark.createDataFrame(conversations, TURNS), n_rows)
    assert sorted(map(tuple, found.collect()), key=str) == expected(conversations)


def test_empty_tables_have_no_nodes(spark):
    assert conversation_tree(spark.createDataFrame([], TURNS)).count() == 0


def test_turns_are_ordered_and_odd_rows_kept(spark):
    rows = [(1, 2, "a", "late"), (1, None, "u", "first"), (1, 1, None, None), (1, 1, None, None), (None, 0, "u", "lost"), (2, 0, "u", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "'x' AS turns", "'x' AS path")
    found = {row.conv_id: [tuple(turn) for turn in row.turns] for row in with_turns(table).collect()}
    assert found == {1: [("u", "first"), ("", ""), ("", ""), ("a", "late")], 2: [("u", "x")]}
