"""Personal data: known forms by pattern, further identifiers by the words before them.

Emails, network addresses, payment cards and phone numbers are found by their form. They
then serve as seeds. Every other word with a digit is a possible identifier, and the two
words before a seed or such a word are its context. A context whose identifiers are nearly all of one known kind
("reachable at", say) is a pattern for that kind; identifiers after good patterns gain score
themselves and in turn support other contexts. Once the scores have settled, what
follows the high-confidence patterns is taken as that kind, whatever its form.

Everything is DataFrame functions; texts are never shuffled, and identifiers are compared by
hash only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.llm.tables import cut_lineage
from riskflow.session import materialize

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers keep long texts linear. Lookbehinds skip starts inside a run that has
# failed already; \G allows the one start inside a run that follows a match directly.
_LOCAL = "[A-Za-z0-9._%+-]"
_FORMS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    # Runs of 12 to 19 digits with single separators, neither preceded nor followed by more.
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_IP_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
# One or two words without digits, then a word with one; its outer punctuation doesn't count.
_CONTEXT = r"(?:[^\s0-9]++\s++){1,2}[^\sA-Za-z0-9]*+"
_IDENTIFIER = rf"(?<!\S){_CONTEXT}[A-Za-z._/-]*+[0-9][A-Za-z0-9._/-]*+"


def _passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    backwards = F.split(F.reverse(digits), "")
    doubled = lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    values = F.transform(F.filter(backwards, lambda c: c != ""), lambda c, i: doubled(c.cast("int"), i))
    return F.aggregate(values, F.lit(0), lambda total, d: total + d) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(_IP_PARTS)
    if kind == "card":
        return _passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _running(values: str, merge: Callable[[Column, Column], Column]) -> Column:
    """For each number of an array column, what ``merge`` makes of 0 and all numbers before it.

    An array that grows by one element is copied each time, so this works in blocks of about
    the root of the array's length.
    """
    size = F.size(values)
    width = F.greatest(F.ceil(F.sqrt(size)), F.lit(1)).cast("int")
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("before"))
    scan = lambda part: F.aggregate(part, none, lambda acc, x: F.struct(
        merge(acc.at, x).alias("at"), F.concat(acc.before, F.array(acc.at)).alias("before")))
    starts = F.when(size > 0, F.sequence(F.lit(1), size, width)).otherwise(F.array().cast("array<int>"))
    blocks = F.transform(starts, lambda i: scan(F.slice(values, i, width)))
    earlier = scan(F.transform(blocks, lambda block: block.at)).before
    return F.flatten(F.zip_with(blocks, earlier, lambda block, at: F.transform(block.before, lambda x: merge(at, x))))


def _blocks(spans: str) -> Column:
    """An array of spans, sorted by start, in blocks that tell where they begin and end."""
    size = F.size(spans)
    width = F.greatest(F.ceil(F.sqrt(size)), F.lit(1)).cast("int")
    starts = F.when(size > 0, F.sequence(F.lit(1), size, width)).otherwise(F.array().cast("array<int>"))
    ends = lambda i: F.transform(F.slice(spans, i, width), lambda x: x.end)
    return F.transform(starts, lambda i: F.struct(
        F.get(spans, i - 1).start.alias("start"), F.array_max(ends(i)).alias("end"), F.slice(spans, i, width).alias("spans")))


def _touching(blocks: str, start: Column, end: Column) -> Column:
    """The first span in ``blocks`` that overlaps another one; null if there is none."""
    near = lambda x: (x.start < end) & (x.end > start)
    found = F.flatten(F.transform(F.filter(blocks, near), lambda block: F.filter(block.spans, near)))
    # A column used only once would be worked out anew for every span that is compared.
    return F.when(F.size(blocks) > 0, F.get(found, F.lit(0)))


def _match(df: DataFrame, pattern: str, name: str) -> DataFrame:
    """Add ``name``: every match of ``pattern`` in ``text`` with ``start``, ``end`` (characters, end
    exclusive) and ``value``. Starts are the summed lengths of what lies before."""
    found, gaps, moves, before = f"_{name}_found", f"_{name}_gaps", f"_{name}_moves", f"_{name}_before"
    df = df.withColumn(found, F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    rest = F.when(F.size(found) > 0, F.transform(F.split("text", pattern, -1), F.length)).otherwise(F.array().cast("array<int>"))
    df = df.withColumn(gaps, rest)
    df = df.withColumn(moves, F.zip_with(gaps, found, lambda gap, value: gap + F.coalesce(F.length(value), F.lit(0))))
    df = df.withColumn(before, _running(moves, lambda a, b: a + b))

    def span(value: Column, i: Column) -> Column:
        start = F.get(before, i) + F.get(gaps, i)
        return F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"))

    return df.withColumn(name, F.transform(found, span)).drop(found, gaps, moves, before)


def _valid_spans(rank: int, kind: str) -> Column:
    valid = F.filter(kind, lambda x: _is_valid(kind, x.value))
    return F.transform(valid, lambda x: F.struct(
        x.start.alias("start"), F.lit(rank).alias("rank"), x.end.alias("end"), F.xxhash64(x.value).alias("hash")))


def find_known_forms(df: DataFrame) -> DataFrame:
    """Add ``base``, the valid matches of all known forms in ``text``, by start and then kind:
    structs of ``start``, ``rank`` (the kind's place in ``KINDS``), ``end`` and ``hash``."""
    for kind in KINDS:
        df = _match(df, _FORMS[kind], kind)
    valid = [_valid_spans(rank, kind) for rank, kind in enumerate(KINDS)]
    return df.withColumn("base", F.sort_array(F.concat(*valid))).drop(*KINDS)


def find_identifiers(df: DataFrame) -> DataFrame:
    """Add ``identifiers``: words with a digit and all known forms, each with the ``context``
    before it, its ``hash``, and the ``rank`` of the known form that it belongs to, if any."""
    df = _match(df, _IDENTIFIER, "_raw")
    cut = F.transform("_raw", lambda x: F.struct(
        x.start.alias("start"), F.regexp_extract(x.value, "^" + _CONTEXT, 0).alias("before"),
        F.regexp_replace(x.value, "[._/-]+$", "").alias("value")))
    df = df.withColumn("_cut", cut).withColumn("_forms", _blocks("base"))

    def words(before: Column) -> Column:
        return F.lower(F.trim(F.regexp_replace(F.regexp_replace(before, r"[^\sA-Za-z0-9]+$", ""), r"\s+", " ")))

    def describe(x: Column) -> Column:
        start, end = x.start + F.length(x.before), x.start + F.length(x.value)
        known = _touching("_forms", start, end)
        own = F.xxhash64(F.substr(x.value, F.length(x.before) + 1))
        return F.struct(
            words(x.before).alias("context"), start.alias("start"), end.alias("end"),
            F.coalesce(known["hash"], own).alias("hash"), known["rank"].alias("rank"))

    def describe_known(b: Column, i: Column) -> Column:
        # What lies between the form before and this one; a digit stands for the former.
        since = F.when(i > 0, F.get("base", i - 1).end).otherwise(0)
        gap = F.concat(F.when(i > 0, "0").otherwise(""), F.substr("text", since + 1, F.greatest(b.start - since, F.lit(0))))
        return F.struct(
            words(F.regexp_extract(gap, rf"(?<!\S){_CONTEXT}\z", 0)).alias("context"), b.start.alias("start"), b.end.alias("end"),
            b.hash.alias("hash"), b["rank"].alias("rank"))

    df = df.withColumn("_words", F.transform("_cut", describe)).withColumn("_placed", _blocks("_words"))
    apart = lambda b: _touching("_placed", b.start, b.end).isNull()
    known = F.filter(F.transform("base", describe_known), lambda b: (b.context != "") & apart(b))
    return df.withColumn("identifiers", F.concat("_words", known)).drop("_raw", "_cut", "_words", "_forms", "_placed")


def learn_patterns(
    found: DataFrame, confidence: float = 0.9, least_seeds: int = 5, damping: float = 0.5, tolerance: float = 0.01
) -> DataFrame:
    """High-confidence patterns ``(context, rank)`` from rows of ``context, hash, rank``.

    A context's score for a kind is the mean score of its distinct identifiers. Seeds
    score 1 for their kind; other identifiers score ``damping`` times the mean of their contexts,
    anew in every round. So scores only grow, by less each time, and the rounds end when no
    context gains more than ``tolerance``. Without damping every context linked to a seed would
    end near 1. A pattern needs ``least_seeds`` distinct seeds of its kind.
    """
    seen = cut_lineage(found.groupBy("context", "hash").agg(F.max("rank").alias("rank")))
    seeds = seen.filter("rank IS NOT NULL").groupBy("hash").agg(F.max("rank").alias("rank")).withColumn("score", F.lit(1.0))
    others = seen.filter("rank IS NULL").join(seeds.select("hash"), "hash", "left_anti").select("context", "hash")
    sizes = seen.groupBy("context").agg(F.count(F.lit(1)).alias("size"))
    degrees = others.groupBy("hash").agg(F.count(F.lit(1)).alias("degree"))
    scores, before = seeds, None
    while True:
        sums = seen.select("context", "hash").join(scores, "hash").groupBy("context", "rank").agg(
            F.sum("score").alias("sum"), F.sum(F.when(F.col("score") == 1.0, 1).otherwise(0)).alias("seeds"))
        patterns = cut_lineage(sums.join(sizes, "context").select("context", "rank", (F.col("sum") / F.col("size")).alias("score"), "seeds"))
        if before is not None:
            gain = patterns.join(before.select("context", "rank", F.col("score").alias("before")), ["context", "rank"], "left").agg(
                F.max(F.col("score") - F.coalesce("before", F.lit(0.0)))).first()[0]
            if (gain or 0.0) <= tolerance:
                return patterns.filter((F.col("score") >= confidence) & (F.col("seeds") >= least_seeds)).select("context", "rank")
        gained = others.join(patterns.select("context", "rank", "score"), "context").groupBy("hash", "rank").agg(F.sum("score").alias("sum"))
        gained = gained.join(degrees, "hash").select("hash", "rank", (damping * F.col("sum") / F.col("degree")).alias("score"))
        scores, before = seeds.union(gained), patterns


def _add_learned(found: DataFrame, **learning) -> DataFrame:
    """Add ``learned``, spans after high-confidence patterns that touch no known form, to
    stored rows with a unique ``_row``, ``base`` and ``identifiers``."""
    each = found.select("_row", F.explode("identifiers").alias("x")).select("_row", "x.*")
    patterns = learn_patterns(each.select("context", "hash", "rank"), **learning)
    unseen = each.filter("rank IS NULL").drop("rank").join(patterns, "context")
    spans = unseen.groupBy("_row").agg(F.sort_array(F.collect_set(F.struct("start", "rank", "end", "hash"))).alias("learned"))
    return found.join(spans, "_row", "left").withColumn("learned", F.coalesce("learned", F.array().cast(found.schema["base"].dataType)))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **learning) -> DataFrame:
    """``(doc_id, base, learned)`` for every row: two arrays of spans, from known forms and from
    learned patterns. Positions are in characters, ``rank`` is a kind's place in ``KINDS``.

    Null texts count as empty, repeated rows and null ids stay as they are.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = find_identifiers(find_known_forms(texts)).select("doc_id", "base", "identifiers")
    stored = cut_lineage(found.withColumn("_row", F.monotonically_increasing_id()))
    return _add_learned(stored, **learning).select("doc_id", "base", "learned")


def redact_personal_data(docs: DataFrame, text_col: str = "text", **learning) -> DataFrame:
    """The same rows and columns, with each found span in ``text_col`` replaced by its kind, as
    in ``[EMAIL]``. Overlapping spans become one, named after the first. Null texts stay null."""
    columns = [F.col(c).alias(f"_own_{i}") for i, c in enumerate(docs.columns)]
    own = docs.select(*columns, F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.monotonically_increasing_id().alias("_row"))
    stored = materialize(find_identifiers(find_known_forms(own)).drop("text"), "personal-data")
    text = F.col(f"_own_{docs.columns.index(text_col)}")
    marks = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    cut = _add_learned(stored, **learning).withColumn("_spans", F.sort_array(F.concat("base", "learned")))
    cut = cut.withColumn("_ends", F.transform("_spans", lambda x: x.end)).withColumn("_at", _running("_ends", F.greatest))
    piece = lambda x, at: F.when(x.start >= at, F.concat(F.substr(text, at + 1, x.start - at), F.get(marks, x["rank"]))).otherwise("")
    redacted = F.concat(F.array_join(F.zip_with("_spans", "_at", piece), ""), F.substr(text, F.array_max("_ends") + 1))
    result = F.when(text.isNull() | (F.size("_spans") == 0), text).otherwise(redacted)
    return cut.select(*[(result if c == text_col else F.col(f"_own_{i}")).alias(c) for i, c in enumerate(docs.columns)])


def format_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(kinds, x["rank"]), x.start, x.end)), ",")
