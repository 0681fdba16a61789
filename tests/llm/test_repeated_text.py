"""Repeated strings: counting every window in plain Python removes the same bytes."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from sample_texts import ODD_TEXTS, documents, prose
from voltaic.llm.repeated_text import LENGTH, repeated_text_report, without_repeats
from voltaic.llm.tables import read_documents


def by_counting(texts: dict[int, str | None], length: int) -> dict[int, tuple]:
    data = {i: (t or "").encode() for i, t in texts.items()}
    counts = Counter(d[i : i + length] for d in data.values() for i in range(len(d) - length + 1))
    out = {}
    for doc, d in data.items():
        gone, reach = bytearray(len(d)), 0
        for i in range(len(d)):
            if i <= len(d) - length and counts[d[i : i + length]] > 1:
                reach = i + length
            gone[i] = i < reach
        spans = sum(1 for i in range(len(d)) if gone[i] and not (i and gone[i - 1]))
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out[doc] = (len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def found(df) -> dict[int, tuple]:
    return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest()) for r in df.collect()}


def test_same_as_counting_on_given_documents(spark, sf001):
    texts = {r["doc_id"]: r["text"] for r in read_documents(spark, sf001).collect()}
    report = {r["doc_id"]: tuple(r[c] for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256")) for r in repeated_text_report(spark, sf001).collect()}
    assert report == by_counting(texts, LENGTH)


@pytest.mark.parametrize("length", [60, 100, 400])
def test_same_as_counting_on_repeats_of_all_sorts(spark, length):
    passage, other = prose(150, 1), "é漢" * 150
    assert len(passage) > 2 * length or length == 400
    texts = [
        *ODD_TEXTS, "ab" * 400, "x" * 1000, passage, f"{prose(40, 2)} {passage} {prose(10, 3)} {passage[:450]}", passage[7 : 7 + length], passage[9 : 8 + length],
        f"{prose(50, 4)}{passage[20 : 20 + length]}", f"!{passage[20 : 20 + length]}{prose(50, 5)}", other, other[3:], prose(300, 6), f"{prose(300, 6)[:700]}{prose(100, 7)}",
    ]
    assert found(without_repeats(documents(spark, texts), length=length)) == by_counting(dict(enumerate(texts)), length)


def test_missing_and_repeated_ids(spark):
    passage = prose(200, 1)
    docs = spark.createDataFrame([(None, passage), (None, prose(200, 2)), (3, f"a{passage}"), (None, None)], "doc_id long, text string")
    rows = [(r["doc_id"], r["n_removed"]) for r in without_repeats(docs).collect()]
    assert Counter(rows) == Counter([(None, len(passage)), (None, 0), (3, len(passage)), (None, 0)])


def test_empty_table(spark):
    assert without_repeats(documents(spark, [])).count() == 0
