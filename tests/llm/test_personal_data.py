"""Personal data: certain spans against the plain patterns, and what the trained classifier adds."""

from __future__ import annotations

import random
import re

import pytest

from sample_texts import ODD_TEXTS, documents, prose
from voltaic.llm.personal_data import luhn, personal_data_report, personal_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def certain(text: str | None) -> list[tuple[str, int, int]]:
    def right(kind: str, found: str) -> bool:
        digits = re.sub("[^0-9]", "", found)
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")), "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    return [(kind, m.start(), m.end()) for kind, p in PATTERNS.items() for m in re.finditer(p, text or "") if right(kind, m[0])]


def spans(df) -> dict:
    return {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["plain"]] for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_certain_spans_on_given_documents(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    assert spans(personal_spans(docs)) == {r["doc_id"]: certain(r["text"]) for r in docs.collect()}
    rows = personal_data_report(spark, f"{data_root}/{folder}").collect()
    assert all(r["n_email"] + r["n_ip"] + r["n_card"] + r["n_phone"] <= len([s for s in r["spans"].split(",") if s]) for r in rows)


def test_certain_spans_on_random_texts(spark):
    chance = random.Random(3)
    pieces = ["a@b.c", "@", ".", "1.2.3.4", "256.1.1.1", "4111 1111 1111 1111", "+44 20 7946 0958", "+", "-", " ", "7", "0", "é@x.de", "x.y%@a-b.co.uk", "(", ")", "漢", "4242-4242"]
    texts = [*ODD_TEXTS, *("".join(chance.choice(pieces) for _ in range(chance.randrange(1, 30))) for _ in range(1500))]
    assert spans(personal_spans(documents(spark, texts))) == {i: certain(t) for i, t in enumerate(texts)}


def test_classifier_adds_likely_spans_only(spark):
    # Numbers made up for the test.
    likely = [f"{prose(9, i)} call me at (2{i % 90 + 10}) 555-{1000 + i} {prose(5, i + 1)}" for i in range(60)]
    unlikely = [f"order serial part 011-{100 + i}-0000 invoice {prose(5, i)}" for i in range(60)]
    rows = personal_spans(documents(spark, likely + unlikely)).orderBy("doc_id").collect()
    found = [bool(r["spans"]) for r in rows]
    assert all(found[:60]) and not any(found[60:])


def test_words_that_no_labeler_knows(spark):
    # Numbers made up for the test.  "dial" and "batch" are in no list, but stand beside listed words in half of the texts.
    def text(i: int, word: str, listed: str) -> str:
        return f"{prose(6, i)} {listed if i % 2 else prose(1, i + 7)} {word} 3{i % 90 + 10}-555-{1000 + i} {prose(6, i + 1)}"

    texts = [text(i, "dial", "phone") for i in range(200)] + [text(i, "batch", "serial") for i in range(200)]
    found = [bool(r["spans"]) for r in personal_spans(documents(spark, texts)).orderBy("doc_id").collect()]
    # The labelers say the same of all texts without a listed word, so votes alone could be right for half of them at most.
    right = sum(found[i] for i in range(0, 200, 2)) + sum(not found[i] for i in range(200, 400, 2))
    assert right >= 190


def test_missing_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a@b.org"), (1, "1.2.3.4"), (1, "none")], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, len(r["spans"])) for r in personal_spans(docs).collect()) == [(0, 1), (1, 0), (1, 1)]


def test_empty_table(spark):
    assert personal_spans(documents(spark, [])).count() == 0
