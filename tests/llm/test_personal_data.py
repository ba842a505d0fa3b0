"""Personal data against a plain scan by form, and identifiers learned from their context.

All identifiers here are made up or common test numbers."""

from __future__ import annotations

import random
import re

from riskflow.llm.personal_data import find_personal_data, redact_personal_data

FORMS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
]
CARDS = ["4111111111111111", "5555555555554444", "4012888888881881", "378282246310005", "6011111111111117", "30569309025904"]


def is_valid(rank: int, value: str) -> bool:
    digits = [int(c) for c in value if c.isdigit()]
    if rank == 1:
        return all(int(x) <= 255 for x in value.split("."))
    if rank == 2:
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return rank == 0 or 9 <= len(digits) <= 15


def plain_scan(text: str) -> list[tuple[int, int, int]]:
    found = [(m.start(), rank, m.end()) for rank, form in enumerate(FORMS) for m in re.finditer(form, text) if is_valid(rank, m[0])]
    return sorted(found)


def test_known_forms_equal_a_plain_scan(spark):
    rng = random.Random(11)
    pieces = ["1", "4", "25", " ", "-", ".", "@", "a", "_", "+", "(", "5", "\n", "é", "\U0001F600", *CARDS, "10.0.0.1", "x@y.zz", "+1 (076) 555-8046"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 40))) for _ in range(1500)]
    texts += [None, "a" * 3000 + "@" + "b" * 3000, "1" * 3000, "1 " * 3000, "a@b.c_d@e.f"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in find_personal_data(docs).collect():
        assert [(x.start, x["rank"], x.end) for x in r.base] == plain_scan(texts[r.doc_id] or ""), texts[r.doc_id]


def test_contexts_of_known_forms_find_unseen_identifiers(spark):
    texts = [f"Please charge account number: {card} today" for card in CARDS]
    texts += ["please charge account number: KX-77812-Q today", "it was built in 1999, they said", "look at page 12 and 13"]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), confidence=0.8).collect()
    learned = {r.doc_id: [texts[r.doc_id][x.start : x.end] for x in r.learned] for r in rows}
    assert learned == {i: (["KX-77812-Q"] if i == 6 else []) for i in range(9)}


def test_emails_without_digits_are_seeds(spark):
    names = ["jane.doe@example.com", "bob@mail2.com", "ann_lee@example.org", "(carl+x@example.com)", "dora@example.net", "eve@example.com"]
    texts = [f"You can write to {name} any time" for name in names] + ["x@example.com, write to frank@example.com"]
    texts += ["please write to gina77(at)example today", "it was built in 1999, they said"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(texts[r.doc_id][x.start : x.end], x["rank"]) for x in r.learned] for r in find_personal_data(docs, confidence=0.8).collect()}
    assert found == {i: ([("gina77", 0)] if i == 7 else []) for i in range(9)}


def test_redaction_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame(
        [(1, "mail a@b.cc, or 10.0.0.1.", "x"), (1, "mail a@b.cc, or 10.0.0.1.", "x"), (None, None, None), (2, "", "y"), (3, "nothing", "z")],
        "doc_id long, text string, base string")
    redacted = redact_personal_data(docs)
    assert redacted.columns == docs.columns
    rows = sorted((tuple(r) for r in redacted.collect()), key=str)
    assert rows == sorted([(1, "mail [EMAIL], or [IP].", "x")] * 2 + [(None, None, None), (2, "", "y"), (3, "nothing", "z")], key=str)
    assert find_personal_data(docs.limit(0)).count() == redact_personal_data(docs.limit(0)).count() == 0
