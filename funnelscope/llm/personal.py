"""Taking personal data, and the terms that reveal it, out of texts.

E-mail addresses, IP addresses, card and phone numbers are found by their form. With these
gone, a name or a nickname beside them can still tell whose they were. How strongly a term
reveals one of them is estimated from the corpus: of all uses of the term, the share that
stand within ``NEAR`` characters of that one entity. In bits, this share is what the term
leaves of the entity's information (its surprise without the term, less the mutual
information of both). Terms that leave ``REMOVE_BITS`` or less are removed, those that leave
``GENERALISE_BITS`` or less are generalised, in all places of the texts in which they stand
near the entity.

Terms are runs of three or more letters in any case. Surroundings that repeat word by word
count as one piece of evidence, and ``LEAST_EVIDENCE`` pieces are needed, so copies of a
text prove nothing. A term must also add ``LEAST_GAIN`` bits, which it can't for an entity
that is everywhere, such as a support address.

Everything here is DataFrame functions. Texts are scanned whole, and only texts with
personal data ever move, if any of their terms has to go.

Defined results: NULL and empty texts have no spans; positions count code points from 0,
ends exclusive; repeated rows give repeated results; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.llm import text as tx

NEAR = 80
LEAST_EVIDENCE = 3
REMOVE_BITS, GENERALISE_BITS, LEAST_GAIN = 0.15, 1.0, 3.0
TERM = "term"
# Parts into which the mentions of one entity are dealt for joins.
PARTS = 32

# Matches begin where the one before ended or where a run of their characters begins, and take
# what they can without going back, so that long runs are read once.
WORD = r"(?<![\p{L}\p{N}@._%+-])\p{L}{3,}+(?![\p{N}@_%+-]|\.[\p{L}\p{N}])"
WORD_BEFORE, WORD_AFTER = r"(?<=(?s:.))" + WORD, WORD + r"(?=(?s:.))"


class Form(NamedTuple):
    """How an entity looks, a quick test for texts that may have one, and which matches count."""

    pattern: str
    possible: str
    valid: Callable[[Column], Column]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _is_card(value: Column) -> Column:
    return F.char_length(_digits(value)).between(16, 19) & F.call_function("luhn_check", _digits(value))


FORMS = {
    "email": Form(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda v: F.lit(True)
    ),
    "ip": Form(r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", _is_address),
    "card": Form(r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){15}", _is_card),
    "phone": Form(
        r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", lambda v: F.char_length(_digits(v)).between(8, 15)
    ),
}
ENTITIES = tuple(FORMS)


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def running_sums(numbers: Column) -> Column:
    """The sum of an array's numbers up to each place.

    Each pass adds what stands twice as far back as in the pass before, so an array of n
    numbers takes log2(n) passes.
    """

    def add(back: int) -> Callable[[Column], Column]:
        further = lambda sums: F.transform(sums, lambda n, i: n + F.coalesce(F.get(sums, i - back), F.lit(0)))
        return lambda sums: F.when(F.size(sums) > back, further(sums)).otherwise(sums)

    sums = F.array(numbers)
    for power in range(31):
        sums = F.transform(sums, add(1 << power))
    return sums[0]


def places(text: Column, pattern: str) -> Column:
    """All matches of a pattern: value, start, end, and the text before and after up to the next match."""

    def located(parts: Column) -> Column:
        found, gaps = parts["found"], parts["gaps"]
        steps = F.transform(found, lambda m, i: F.char_length(m) + F.char_length(F.get(gaps, i)))
        return _with(running_sums(steps), lambda ends: F.transform(found, lambda m, i: F.struct(
            m.alias("value"), (F.get(ends, i) - F.char_length(m)).cast("long").alias("start"),
            F.get(ends, i).cast("long").alias("end"), F.get(gaps, i).alias("before"), F.get(gaps, i + 1).alias("after"),
        )))

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return _with(F.struct(matches.alias("found"), F.split(text, pattern, -1).alias("gaps")), located)


def mentions(text: Column) -> Column:
    """Personal data in a text: kind, start, end, the entity, and the terms near it."""

    def of_kind(kind: str, form: Form) -> Column:
        def described(m: Column) -> Column:
            before = F.right(F.concat(F.lit(" "), m["before"]), F.lit(NEAR + 1))
            after = F.left(F.concat(m["after"], F.lit(" ")), F.lit(NEAR + 1))
            terms = lambda part, word: F.regexp_extract_all(F.lower(part), F.lit(word), F.lit(0))
            value = F.lower(m["value"]) if kind == "email" else F.regexp_replace(m["value"], "[^0-9.]", "")
            return F.struct(
                F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
                F.concat(F.lit(f"{kind}:"), value).alias("entity"),
                F.array_distinct(F.concat(terms(before, WORD_BEFORE), terms(after, WORD_AFTER))).alias("terms"),
            )

        found = F.transform(F.filter(places(text, form.pattern), lambda m: form.valid(m["value"])), described)
        return F.when(text.rlike(form.possible), found)

    nothing = F.from_json(F.lit("[]"), "array<struct<kind:string,start:long,end:long,entity:string,terms:array<string>>>")
    return F.concat(*[F.coalesce(of_kind(k, f), nothing) for k, f in FORMS.items()])


def revealing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Terms that reveal an entity: (entity, term, bits), the bits that the term leaves of it.

    ``found`` has the mentions (entity, terms) in the texts of ``docs``.
    """
    near = found.groupBy("entity", "terms").agg(F.count("*").alias("times"))
    pairs = near.select("entity", "times", F.explode("terms").alias("term")).groupBy("entity", "term").agg(
        F.sum("times").alias("near"), F.count("*").alias("evidence")
    ).where(F.col("evidence") >= LEAST_EVIDENCE)
    uses = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))).alias("term"))
    uses = uses.groupBy("term").agg(F.count("*").alias("uses"))
    entities = found.groupBy("entity").agg(F.count("*").alias("mentions"))
    texts = docs.agg(F.count("*").alias("texts"))
    bits = -F.log2(F.least(F.col("near") / F.col("uses"), F.lit(1.0)))
    alone = F.log2(F.greatest(F.col("texts") / F.col("mentions"), F.lit(1.0)))
    return (
        pairs.join(uses, "term").join(entities, "entity").crossJoin(F.broadcast(texts))
        .where((bits <= GENERALISE_BITS) & (alone - bits >= LEAST_GAIN)).select("entity", "term", bits.alias("bits"))
    )


def _term_places(text: Column, terms: Column) -> Column:
    """Where any of ``terms`` stands in a text."""
    span = lambda m: F.struct(F.lit(TERM).alias("kind"), m["start"].alias("start"), m["end"].alias("end"))
    return F.transform(F.filter(places(text, WORD), lambda m: F.array_contains(terms, F.lower(m["value"]))), span)


def _rewritten(text: Column, pattern: str, rewrite: Callable[[Column], Column]) -> Column:
    """``text`` with each match of a pattern rewritten."""
    parts = F.struct(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("gaps")
    )
    written = lambda p: F.array_join(F.transform(p["gaps"], lambda gap, i: F.concat(
        gap, F.when(i < F.size(p["found"]), _with(F.get(p["found"], i), rewrite)).otherwise("")
    )), "")
    return _with(parts, written)


def without_personal_data(text: Column, removed: Column, generalised: Column) -> Column:
    """``text`` with labels for personal data, without the terms ``removed``, and with labels for those ``generalised``."""
    label = lambda word: F.when(word.rlike(r"^\p{Lu}"), "[NAME]").otherwise("[WORD]")
    text = _rewritten(text, WORD, lambda word: F.when(F.array_contains(removed, F.lower(word)), "").when(
        F.array_contains(generalised, F.lower(word)), label(word)
    ).otherwise(word))
    named = lambda kind, form: lambda m: F.when(form.valid(m), f"[{kind.upper()}]").otherwise(m)
    for kind, form in FORMS.items():
        text = _rewritten(text, form.pattern, named(kind, form))
    return text


def personal_spans(docs: DataFrame) -> DataFrame:
    """Personal data and revealing terms in every text of ``docs`` (doc_id, text).

    Returns doc_id, ``spans`` (kind, start, end) by kind and start, and ``sanitised``, the
    text without them, or NULL where the text can stay as it is.
    """
    text = F.coalesce("text", F.lit(""))
    whole = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"))
    whole = whole.withColumn("mentions", mentions(F.col("text")))
    # Texts without personal data stay where they are.
    found = tx.stored(whole.withColumn("text", F.when(F.size("mentions") > 0, F.col("text"))), "mentions")
    each = found.select("row", F.inline("mentions"))
    part = F.pmod("row", F.lit(PARTS)).alias("part")
    parts = F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))
    revealing = revealing_terms(docs, each).withColumn("part", F.explode(parts))
    near = each.select("row", "entity", part, F.explode("terms").alias("term"))
    gone = F.col("bits") <= REMOVE_BITS
    terms = tx.stored(
        near.join(revealing, ["entity", "term", "part"]).groupBy("row").agg(
            F.collect_set(F.when(gone, F.col("term"))).alias("removed"),
            F.collect_set(F.when(~gone, F.col("term"))).alias("generalised"),
        ), "revealing_terms",
    )
    span = lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end"))
    own, none = F.transform("mentions", span), F.array().cast("array<string>")
    removed, generalised = (F.coalesce(c, none) for c in ("removed", "generalised"))
    marked = F.when(F.col("removed").isNotNull(), _term_places(F.col("text"), F.concat("removed", "generalised")))
    return found.join(terms, "row", "left").select(
        "doc_id", F.when(marked.isNull(), own).otherwise(F.concat(own, marked)).alias("spans"),
        without_personal_data(F.col("text"), removed, generalised).alias("sanitised"),
    )
