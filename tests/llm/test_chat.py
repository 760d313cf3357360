"""Reply trees and the chat template, on made-up messages."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from eventhouse.llm import chat

TEXTS = st.lists(st.sampled_from(["<s>", "</s>", "[INST]", "[/INST]", "\\", "<", "[", "/", "s>", "INST]", "a", "\n"]), max_size=12).map("".join)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant"]) | TEXTS, TEXTS), max_size=5))
def test_formatting_can_be_read_back(turns):
    formatted, mask = chat.format_turns(turns)
    assert chat.read_turns(formatted) == turns
    assert [chat.unescape(formatted[a:b]) for a, b in mask] == [t for r, t in turns if r == "assistant"]


def messages(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "tree_id long, node_id long, parent_id long, role string, text string, score double, up string")


def test_each_leaf_gives_one_conversation_and_the_best_are_kept(spark):
    rows = [(1, 1, None, "user", "q", 0.5), (1, 2, 1, "assistant", "a", 0.9), (1, 3, 1, "assistant", "b", 0.1), (1, 4, 2, "user", "c", None),
            (1, 5, 3, None, None, 1.0), (1, 5, 3, None, None, 1.0), (2, 1, 77, "user", "parent is missing", 0.0),
            (3, 1, 2, "user", "circle", 0.0), (3, 2, 1, "user", "circle", 0.0), (3, 3, 1, "user", "hangs from it", 0.0), (None, 1, None, "user", "no tree", 0.0)]
    got = {(r.tree_id, r.leaf): chat.read_turns(r.formatted) for r in chat.conversations(messages(spark, rows)).collect()}
    q = ("user", "q")
    assert got == {(1, 4): [q, ("assistant", "a"), ("user", "c")], (1, 5): [q, ("assistant", "b"), ("", "")], (2, 1): [("user", "parent is missing")]}
    best = chat.conversations(messages(spark, rows), keep=1).collect()
    assert sorted((r.tree_id, r.leaf) for r in best) == [(1, 5), (2, 1)]
    assert chat.conversations(messages(spark, rows).limit(0)).count() == 0


def test_a_long_thread_stays_whole(spark):
    rows = [(1, i, i - 1 or None, "user", str(i), 0.0) for i in range(1, 301)]
    got = chat.conversations(messages(spark, rows)).collect()
    assert [t for _, t in chat.read_turns(got[0].formatted)] == [str(i) for i in range(1, 301)] and len(got) == 1
