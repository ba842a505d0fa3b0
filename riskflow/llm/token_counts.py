"""Token counts: how many greedy word pieces a text has, without building the pieces.

Greedy tokenizers cut a word into the longest vocabulary piece at its start, then the
longest continuation piece, and so on. Here the vocabulary is a trie whose every node
knows where to go on when the next character has no edge (a failure link) and how many
pieces are finished by going there. A word's length in pieces is then the sum of those
counts along one walk, in time linear in its characters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_START, CONTINUED = 0, 1  # the trie's two roots
NO_WAY = -1
UNKNOWN = 1 << 40  # added to the length of a word that the vocabulary can't spell


def sentencepiece_vocabulary(path: str) -> tuple[list[str], list[str]]:
    """Word-start and continuation pieces of a SentencePiece model file, in which
    word starts carry the mark U+2581. Control and single-byte pieces are left out."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = [model.id_to_piece(i) for i in usable]
    return [p[1:] for p in pieces if p[0] == "▁" and len(p) > 1], [p for p in pieces if p[0] != "▁"]


@dataclass
class PieceAutomaton:
    """``edges`` maps (node << 21 | character) to a node; ``fail`` and ``finished`` hold each
    node's failure link and the pieces finished by following it."""

    edges: dict[int, int] = field(default_factory=dict)
    fail: list[int] = field(default_factory=lambda: [NO_WAY, NO_WAY])
    finished: list[int] = field(default_factory=lambda: [0, 0])

    @classmethod
    def build(cls, starts: Iterable[str], continuations: Iterable[str]) -> PieceAutomaton:
        self, ends = cls(), set()
        for root, pieces in ((WORD_START, starts), (CONTINUED, continuations)):
            for piece in pieces:
                node = root
                for c in piece:
                    key = node << 21 | ord(c)
                    if key not in self.edges:
                        self.edges[key] = len(self.fail)
                        self.fail.append(NO_WAY)
                        self.finished.append(0)
                    node = self.edges[key]
                if piece:
                    ends.add(node)
        children: dict[int, list[tuple[int, int]]] = {}
        for key, node in self.edges.items():
            children.setdefault(key >> 21, []).append((key & 0x1FFFFF, node))
        level = [WORD_START, CONTINUED]
        while level:  # a link leads to a shorter string, so nodes are linked level by level
            below = [(parent, c, node) for parent in level for c, node in children.get(parent, [])]
            for parent, c, node in below:
                if node in ends:
                    self.fail[node], self.finished[node] = CONTINUED, 1
                else:
                    self.fail[node], self.finished[node] = self._follow(self.fail[parent], c, self.finished[parent])
            level = [node for _, _, node in below]
        return self

    def _follow(self, node: int, c: int, pieces: int) -> tuple[int, int]:
        """From ``node``, take failure links until there is an edge for ``c``; take that."""
        while node != NO_WAY:
            if (there := self.edges.get(node << 21 | c)) is not None:
                return there, pieces
            pieces += self.finished[node]
            node = self.fail[node]
        return NO_WAY, 0

    def length(self, word: str) -> int:
        """Pieces of a word; 0 if it can't be spelled with the vocabulary."""
        node, pieces = WORD_START, 0
        for c in word:
            node, pieces = self._follow(node, ord(c), pieces)
            if node == NO_WAY:
                return 0
        while node not in (CONTINUED, NO_WAY):
            pieces += self.finished[node]
            node = self.fail[node]
        return pieces if node == CONTINUED else 0


class WordLengths(dict):
    """Lengths of the words met so far; forgotten when there are too many."""

    def __init__(self, automaton: PieceAutomaton, most: int = 200_000):
        self.automaton, self.most = automaton, most

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most:
            self.clear()
        length = self.automaton.length(word) or UNKNOWN + 1
        if len(word) <= 64:
            self[word] = length
        return length


def count_tokens(
    docs: DataFrame, starts: Iterable[str], continuations: Iterable[str], text_col: str = "text", name: str = "tokens"
) -> DataFrame:
    """Add a struct column ``name`` with ``n_words``, ``n_tokens`` and ``n_unknown``.

    Words are runs without white space. A word that the vocabulary can't spell is one
    unknown token, as in word-piece tokenizers. A null or empty text has none. The
    vocabulary's automaton has a fixed size and travels with the function; rows and
    other columns stay, an existing column called ``name`` is replaced.
    """
    automaton = PieceAutomaton.build(starts, continuations)

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        lengths = WordLengths(automaton)
        for texts in batches:
            rows = []
            for text in texts:
                words = text.split()
                unknown, tokens = divmod(sum(map(lengths.__getitem__, words)), UNKNOWN)
                rows.append((len(words), tokens, unknown))
            yield pd.DataFrame(rows, columns=["n_words", "n_tokens", "n_unknown"], dtype="int64")

    counter = F.pandas_udf(count, "n_words long, n_tokens long, n_unknown long")
    return docs.withColumn(name, counter.asNondeterministic()(F.coalesce(F.col(text_col), F.lit(""))))
