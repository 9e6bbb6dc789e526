"""Personal data in made-up texts against plain regular expressions."""

import random
import re

from pyspark.sql import functions as F

from funnelscope.llm import personal


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


DIGITS = lambda text: re.sub("[^0-9]", "", text)
FORMS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(DIGITS(m)) <= 19 and luhn(DIGITS(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(DIGITS(m)) <= 15),
}


def by_definition(text):
    return [
        (kind, m.start(), m.end()) for kind, (pattern, valid) in FORMS.items() for m in re.finditer(pattern, text or "", re.A) if valid(m[0])
    ]


def test_spans_equal_plain_patterns(spark):
    rng = random.Random(11)
    pieces = [
        "a.b@c-d.ef", "@", ".", "a@b", "x_y%z+1@mail.example.org", "1.2.3.4", "256.1.1.1", "001.02.3.0000255", "1.2.3", ".4.5.6.7", "4111 1111 1111 1111",
        "4111-1111-1111-1112", "+49 (30) 1234-567", "+1", "+", "(", " ", " ", "\n", "é", "日本", "\U0001f600", "_", "-", "9", "word", "0" * 20,
    ]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 30))) for _ in range(2000)] + [None, ""]
    got = personal.personal_spans(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).select(
        "doc_id", F.filter("spans", lambda s: s["kind"] != personal.TERM).alias("spans")
    )
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in got.collect()}
    assert found == {i: by_definition(t) for i, t in enumerate(texts)}
    assert sum(map(len, found.values())) > 3000


def test_long_texts_take_time_in_proportion(spark):
    # Each would take minutes if runs were read again from every character.
    texts = ["a" * 2_000_000, "1" * 2_000_000, "1." * 1_000_000, "a@b.c " * 200_000, "x." * 100_000 + "@y" + ".z" * 500_000]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.n for r in personal.personal_spans(docs).select("doc_id", F.size("spans").alias("n")).collect()}
    assert got == {0: 0, 1: 0, 2: 250_000, 3: 200_000, 4: 1}


def sanitised(spark, rows):
    done = personal.personal_spans(spark.createDataFrame(rows, "doc_id long, text string, terms string"))
    plan = done._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    return {r.doc_id: r for r in done.collect()}


def test_terms_that_reveal_an_entity_are_taken_out(spark):
    # Made-up names and addresses.
    rng = random.Random(2)
    other = lambda: " ".join(rng.choice(["the", "house", "stands", "near", "river"]) for _ in range(12))
    rows = [(i, f"{other()} Zorvath wrote from zv@example.org {other()}\nAgain: zorvath.", "") for i in range(5)]
    rows += [(10 + i, f"{other()} Quill {other()}" + (" call +49 30 1234567" if i < 4 else ""), "") for i in range(6)]
    rows += [(20 + i, other(), "") for i in range(200)]
    # Copies of one text are one piece of evidence.
    rows += [(300 + i, "Brannock lives at 10.1.2.3 with the others", "") for i in range(40)]
    got = sanitised(spark, rows)
    marked = lambda i: [rows_by_id[i][s["start"] : s["end"]] for s in got[i].spans if s["kind"] == personal.TERM]
    rows_by_id = {r[0]: r[1] for r in rows}
    assert all(set(marked(i)) >= {"Zorvath", "zorvath"} and not set(marked(i)) & {"the", "river"} for i in range(5))
    assert "Zorvath" not in got[0].sanitised and "zv@" not in got[0].sanitised and "[EMAIL]" in got[0].sanitised
    assert all(not got[i].spans and got[i].sanitised is None for i in range(20, 220))
    assert [s["kind"] for s in got[300].spans] == ["ip"]
    assert got[300].sanitised == "Brannock lives at [IP] with the others"


def test_terms_used_elsewhere_too_are_generalised(spark):
    # Made-up names and numbers; Quill stands beside the number in four of six texts.
    rng = random.Random(4)
    other = lambda: " ".join(rng.choice(["the", "house", "stands", "near", "river"]) for _ in range(30))
    rows = [(i, f"{other()} Quill " + ("+49 30 1234567 " if i < 4 else "") + other(), "") for i in range(6)]
    rows += [(10 + i, other(), "") for i in range(100)]
    got = sanitised(spark, rows)
    assert all("[NAME] [PHONE]" in got[i].sanitised for i in range(4)) and not got[4].spans
    assert personal.personal_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0
