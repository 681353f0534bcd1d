"""The tree of conversation beginnings, against one built turn by turn from made-up chats."""

import hashlib
import random

import pytest

from riskframe.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, n string, depth string"


def by_hand(chats):
    """Every beginning with its figures, found by looking at all conversations for each."""
    beginnings = {chat[:depth] for chat in chats.values() for depth in range(len(chat) + 1)}
    inside = {node: sorted(c for c, chat in chats.items() if chat[: len(node)] == node) for node in beginnings}
    for node, members in inside.items():
        below = [other for other in beginnings if other[: len(node)] == node]
        ends = ",".join(str(c) for c in members if chats[c] == node)
        yield (
            members[0],
            len(node),
            inside[node[:-1]][0] if node else None,
            len(members),
            sum(len(other) == len(node) + 1 for other in below),
            sum(all(more[:-1] != other for more in beginnings if more) for other in below),
            sum((len(inside[other]) - 1) * len(other[-1][1]) for other in below if other),
            hashlib.sha256(ends.encode()).hexdigest(),
        )


@pytest.mark.parametrize(("columns", "span"), [(4, 1 << 18), (2, 3), (1, 1)])
def test_equals_tree_built_by_hand(spark, monkeypatch, columns, span):
    monkeypatch.setattr(prefix_trie, "ID_SPAN", span)
    choose = random.Random(6)
    chats = {c: tuple((choose.choice(["user", ""]), choose.choice(["hi", "né"])) for _ in range(choose.choice([1, 2, 3, 9]))) for c in range(40)}
    chats |= {41: (), 42: (), -7: chats[3], 43: chats[3], 44: (("user", "hi"),) * 4}
    rows = [(c, at or None, role or None, text, "x", "y") for c, chat in chats.items() for at, (role, text) in enumerate(chat)]
    rows.append((None, 1, "user", "hi", "x", "y"))
    ids = spark.createDataFrame([(41,), (42,), (42,), (44,), (None,)], "conv_id long")
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, columns).drop("turn_digest")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(by_hand(chats), key=str)


def test_repeated_rows_are_turns_and_no_rows_make_no_tree(spark):
    rows = [(1, 1, "user", None), (1, 1, "user", None), (2, 5, "user", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = prefix_trie.prefix_trie(turns).select("conv_id", "depth", "n_convs").collect()
    assert sorted(map(tuple, found)) == [(1, 0, 2), (1, 1, 2), (1, 2, 1)]
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
