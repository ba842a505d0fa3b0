"""Chat formatting: conversations rendered by any template, with each turn's place in the text.

The template is a black box: a function from turns to text. Rendering one turn more each
time and comparing consecutive outputs gives the span that each turn added. If an output
does not begin with the one before, the template rewrites history (drops earlier
reasoning, say), spans of earlier turns can't be trusted, and the conversation is flagged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]  # role and text
# A template renders turns; with a role as its second argument it also opens that role's next turn.
Template = Callable[[list[Turn], str | None], str]

START, END = "<|im_start|>", "<|im_end|>"
_CONTROL, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + r"\n", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, and one more into those that have some."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def marked_turns(turns: list[Turn], opened: str | None = None) -> str:
    """The built-in template: each turn between start and end marks, its role on the first
    line. Marks inside roles and texts are escaped, so ``read_turns`` gets back the input."""
    whole = "".join(f"{START}{_escape_role(role)}\n{escape(text)}{END}\n" for role, text in turns)
    return whole if opened is None else f"{whole}{START}{_escape_role(opened)}\n"


def read_turns(formatted: str) -> list[Turn]:
    """The turns of a text made by ``marked_turns``."""
    return [(_unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def locate_turns(turns: list[Turn], template: Template, trained_role: str) -> tuple[str, list[tuple[int, int]], list[tuple[int, int]], bool]:
    """The whole rendered text, the span each turn added, the text spans of the trained
    role's turns, and whether the template rewrote history.

    A trained text begins where its turn would be opened, and ends before what the same turn
    ends with when its text is empty, so the marks around it are never trained on. A
    conversation whose history was rewritten has no spans.
    """
    before, added, trained = "", [], []
    for k, (role, _) in enumerate(turns):
        now = template(turns[: k + 1], None)
        if not now.startswith(before):
            return template(turns, None), [], [], True
        added.append((len(before), len(now)))
        if role == trained_role:
            opened = template(turns[:k], role)
            closing = len(template([*turns[:k], (role, "")], None)) - len(opened)
            if not now.startswith(opened) or closing < 0:
                return template(turns, None), [], [], True
            trained.append((len(opened), len(now) - closing))
        before = now
    return before, added, trained, False


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_OUT = pa.struct([("formatted", pa.string()), ("turn_spans", _SPANS), ("loss_spans", _SPANS), ("rewrites_history", pa.bool_())])


def format_conversations(
    turns: DataFrame, template: Template = marked_turns, trained_role: str = "assistant",
    conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """One row per conversation: its id, ``formatted`` text, ``turn_spans``, ``loss_spans`` (both in
    characters of ``formatted``, end exclusive) and ``rewrites_history``.

    Turns go by number, ties by role and text; repeated rows are repeated turns. Null
    roles and texts count as empty, and rows without a conversation id form one. Other
    columns are left out.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    whole = turns.groupBy(F.col(conversation_col).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conversation in batch.column(1):
                own = [(x["role"], x["text"]) for x in conversation.as_py()]
                text, added, trained, rewritten = locate_turns(own, template, trained_role)
                spans = lambda pairs: [{"start": a, "end": b} for a, b in pairs]
                rows.append({"formatted": text, "turn_spans": spans(added), "loss_spans": spans(trained), "rewrites_history": rewritten})
            yield pa.RecordBatch.from_arrays([batch.column(0), *pa.array(rows, _OUT).flatten()], ["conv_id", *(f.name for f in _OUT)])

    span = "array<struct<start: long, end: long>>"
    kind = whole.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(render, f"conv_id {kind}, formatted string, turn_spans {span}, loss_spans {span}, rewrites_history boolean")


_DIGESTS = pa.schema([
    ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations with the built-in template and read them back from the text: their
    turns, and what the trained role says, as counts and digests to compare with the source."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                own = read_turns(text)
                trained = "".join(unescape(text[x["start"] : x["end"]]) for x in spans)
                whole = "".join(f"{role}\n{said}\n" for role, said in own)
                rows.append(dict(zip(_DIGESTS.names, (len(own), sha(whole), len(trained), sha(trained), len(text)))))
            yield pa.RecordBatch.from_arrays([batch.column(0), *pa.RecordBatch.from_pylist(rows, _DIGESTS).columns], ["conv_id", *_DIGESTS.names])

    formatted = format_conversations(turns).select(F.col("conv_id").cast("long"), "formatted", "loss_spans")
    return formatted.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
