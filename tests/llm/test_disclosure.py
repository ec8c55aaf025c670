"""Personal data by form against plain patterns, and terms that reveal it.

All addresses, numbers and names here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from trafficlens.llm import disclosure
from trafficlens.llm.disclosure import personal_data, running, sanitise

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text: str | None) -> list[tuple]:
    found = ((kind, m) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text or ""))
    return [(kind, m.start(), m.end(), m.group()) for kind, m in found if holds(kind, m.group())]


def test_finds_personal_data_by_its_form(spark):
    rng = random.Random(4)
    parts = ["a@b.c", "x_@y.co.uk", "@", ".", "-", " ", "+1 (555) 010-0199", "4111 1111 1111 1111", "1.2.3.4", "999.1.1.1", "日本 ", "\n", "😀", "12", "7", "+4", "é", "_%", "0001.0.0.255"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [None, "", "a" * 900, "1" * 900, "a@" + "b." * 900 + "c", "+1" + "(" * 900, "me@my.net " * 3000]
    rows = [(k, text, "x") for k, text in enumerate(texts)] + [(0, texts[0], "x"), (None, "a@b.cd", "x")]
    # Too few contexts can reveal anything here.
    got = sanitise(spark.createDataFrame(rows, "doc_id long, text string, spans string"), least_contexts=10**6).collect()
    assert len(got) == len(rows)
    for row in got:
        text = "a@b.cd" if row["doc_id"] is None else texts[row["doc_id"]]
        assert [tuple(span)[:4] for span in row["spans"]] == expected(text)


def test_searches_only_texts_that_can_hold_personal_data(spark, monkeypatch):
    shortest = ["a@b.c", "1.2.3.4", "4000000000006", "4-0 0-0 0 0 0 0 0 0 0 0 6", "+12 345678 9"]
    docs = spark.createDataFrame([(text,) for text in shortest], "text string").coalesce(1)
    assert [r[0] for r in docs.select(personal_data(F.col("text"))["value"]).collect()] == [[text] for text in shortest]

    located = disclosure.located
    monkeypatch.setattr(disclosure, "located", lambda text, pattern: located(F.raise_error(text).cast("string"), pattern))
    plain = [("",), (None,), ("Version 1.2.3 of 2024-05-06 costs 1,000,000.50 and 123 456 789 012",)]
    got = spark.createDataFrame(plain, "text string").select(personal_data(F.coalesce("text", F.lit("")))).collect()
    assert [r[0] for r in got] == [[], [], []]


def test_long_runs_of_one_character_take_linear_time(spark):
    texts = ["a" * 300_000, "1" * 300_000, "a@" + "b." * 150_000 + "c", "+1" + "(" * 300_000, "." * 300_000]
    got = sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["sanitised"] for r in got} == dict(enumerate(texts)) | {2: "[email]"}


def test_terms_that_only_stand_by_one_value_are_hidden_everywhere(spark):
    rng = random.Random(6)
    filler = [f"{start}{end}" for start in ("Qui", "riv", "sto", "clo", "und", "tab") for end in "abcdefghijklmnop"]

    def prose(n):
        return " ".join(rng.choices(filler, k=n))

    rows = [(k, f"{prose(9)} Quillon, {prose(2)} q.l@mail.test {prose(9)} Zanth {prose(3)}") for k in range(6)]
    rows += [(10 + k, prose(30)) for k in range(60)]
    rows += [(80, "A letter from (Zanth), to Quillon: walk."), (81, "Quillons and quillon are others; Zanth@x is no term.")]
    rows += [(90 + k, "Copied text by other@mail.test says Wonder") for k in range(8)]
    rows += [(100 + k, f"A copy with edits, no{'x' * k}, by third@mail.test is not proof against Marvel") for k in range(8)]
    got = {r["doc_id"]: r for r in sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    # "Qui*" is common, so it says little; "Zan*" says as much as the name.
    assert got[80]["sanitised"] == "A letter from ([removed]), to Qui*: walk."
    assert [(s["kind"], s["start"], s["end"]) for s in got[80]["spans"]] == [("term", 15, 20), ("term", 26, 33)]
    assert got[81]["spans"] == []
    assert "[email]" in got[0]["sanitised"] and "Zanth" not in got[0]["sanitised"]
    assert all(got[k]["spans"] == [] and got[k]["sanitised"] == text for k, text in rows[6:66])
    # Copies of one text are one context, too few to tell, and near copies are too much alike.
    assert got[90]["sanitised"] == "Copied text by [email] says Wonder"
    assert got[100]["sanitised"] == "A copy with edits, no, by [email] is not proof against Marvel"


def test_overlapping_spans_are_replaced_once(spark):
    docs = spark.createDataFrame([(1, "pay 4111 1111 1111 1111@bank.test now")], "doc_id long, text string")
    assert sanitise(docs).first()["sanitised"] == "pay [card] now"
    assert sanitise(docs.limit(0)).collect() == []


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8, 100])
def test_running_totals(spark, size):
    values = spark.range(1).select(F.expr(f"slice(sequence(1, 200), 1, {size})").alias("v"))
    assert values.select(running(F.col("v"), lambda x, before: x + before)).first()[0] == [k * (k + 1) // 2 for k in range(1, size + 1)]
