"""Token counts against a word-piece tokenizer with the same vocabulary."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import models

from riskflow.llm.token_counts import PieceAutomaton, count_tokens

PIECES = st.lists(st.text("abc", min_size=1, max_size=5), max_size=12)


@settings(max_examples=300, deadline=None)
@given(PIECES, PIECES, st.lists(st.text("abcd", min_size=1, max_size=12), max_size=10))
def test_lengths_equal_greedy_word_pieces(starts, continuations, words):
    vocabulary = {piece: i for i, piece in enumerate(dict.fromkeys(["[UNK]", *starts, *("##" + x for x in continuations)]))}
    greedy = models.WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=100)
    automaton = PieceAutomaton.build(starts, continuations)
    for word in words:
        ids = [token.id for token in greedy.tokenize(word)]
        assert automaton.length(word) == (0 if 0 in ids else len(ids))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "ab abb  zz\nab"), (2, "b" * 100_000)], "tokens long, text string")
    rows = [tuple(r) for r in count_tokens(docs, ["ab", "b"], ["b"]).select("tokens.*").collect()]
    assert rows == [(0, 0, 0), (0, 0, 0), (4, 5, 1), (1, 100_000, 0)]
    assert count_tokens(docs.limit(0), ["a"], []).count() == 0
