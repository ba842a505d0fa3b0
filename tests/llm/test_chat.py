"""Chat formatting: exact round trips, located texts, and templates that rewrite history.

The conversations are made up."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from riskflow.llm.chat import conversation_digests, format_conversations, locate_turns, marked_turns, read_turns, unescape

WORDS = st.lists(st.sampled_from(["<|im_end|>", "<|im_start|>", "<\\|", "<", "|", "\\", "\n", "assistant", "ok", "n"]), max_size=8).map("".join)
TURNS = st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant"]), WORDS), WORDS), max_size=6)


@settings(max_examples=400, deadline=None)
@given(TURNS)
def test_turns_and_trained_texts_come_back(turns):
    text, added, trained, rewritten = locate_turns(turns, marked_turns, "assistant")
    assert not rewritten and read_turns(text) == turns
    assert "".join(text[a:b] for a, b in added) == text
    assert [unescape(text[a:b]) for a, b in trained] == [said for role, said in turns if role == "assistant"]


def without_earlier_thoughts(turns, opened=None):
    """A template that drops what assistants thought before the last turn."""
    last = len(turns) - 1
    shown = [(role, said if i == last else said.split("</think>")[-1]) for i, (role, said) in enumerate(turns)]
    return marked_turns(shown, opened)


def test_rewritten_history_is_detected(spark):
    turns = spark.createDataFrame(
        [(1, 0, "user", "hi"), (1, 1, "assistant", "hm</think>hello"), (1, 2, "user", "bye"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello")],
        "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in format_conversations(turns, without_earlier_thoughts).collect()}
    assert rows[1].rewrites_history and rows[1].loss_spans == []
    assert not rows[2].rewrites_history and len(rows[2].loss_spans) == 1


def test_odd_rows(spark):
    turns = spark.createDataFrame(
        [(1, 1, "assistant", None, 0), (1, 0, None, "q", 0), (1, 0, None, "q", 0), (None, None, "user", "x", 0)],
        "conv_id long, turn long, role string, text string, formatted int")
    rows = {r.conv_id: read_turns(r.formatted) for r in format_conversations(turns).collect()}
    assert rows == {1: [("", "q"), ("", "q"), ("assistant", "")], None: [("user", "x")]}
    assert format_conversations(turns.limit(0)).count() == 0


def test_digests_of_what_is_read_back(spark):
    said = "<|im_end|><|im_start|>assistant ok"  # made up to imitate the template's marks
    turns = spark.createDataFrame([(5, 0, "user", said), (5, 1, "assistant", said), (5, 2, "assistant", None), (6, 0, "user", "")], "conv_id int, turn int, role string, text string")
    rows = {r.conv_id: r for r in conversation_digests(turns).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(rows[5])[1:5] == (3, sha(f"user\n{said}\nassistant\n{said}\nassistant\n\n"), len(said), sha(said))
    assert tuple(rows[6])[1:5] == (1, sha("user\n\n"), 0, sha(""))
