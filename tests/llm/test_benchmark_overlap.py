"""Benchmark passages: a plain search for every window gives the same hits."""

from __future__ import annotations

import hashlib
import re

import pytest

from sample_texts import ODD_TEXTS, documents, lower, prose
from voltaic.llm import decontamination
from voltaic.llm.decontamination import benchmark_overlap, drop_contaminated
from voltaic.llm.tables import read_documents
from voltaic.sources.tables import read_table


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def by_search(texts: dict, items: dict) -> dict:
    windows: dict[tuple, set] = {}
    for item, text in items.items():
        words = words_of(text)
        n = min(13, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i : i + n]), set()).add(item)
    out = {}
    for doc, text in texts.items():
        words, hit, found = words_of(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if items_here := windows.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= items_here
        ids = ",".join(sorted(str(i) for i in found if i is not None))
        out[doc] = (len(words), len(hit), len(found - {None}), hashlib.sha256(ids.encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(words))
    return out


def found(df) -> dict:
    return {r[0]: tuple(r)[1:] for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_same_as_plain_search_on_given_tables(spark, data_root, folder):
    docs, items = read_documents(spark, f"{data_root}/{folder}"), read_table(spark, f"{data_root}/{folder}", "benchmark")
    expected = by_search({r["doc_id"]: r["text"] for r in docs.collect()}, {r["item_id"]: r["text"] for r in items.collect()})
    assert found(benchmark_overlap(docs, items)) == expected


@pytest.mark.parametrize("at_once", [2, 20_000])
def test_same_as_plain_search_on_odd_rows(spark, monkeypatch, at_once):
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", at_once)
    passage = prose(40, 5)
    items = {"7": passage, "07": passage.upper(), "short": "one two", "none": None, "blank": "  .. ", "same": "same same same", "b": prose(13, 6), None: prose(14, 8)}
    part = " ".join(passage.split(" ")[10:24])
    texts = [*ODD_TEXTS, passage, f"{prose(300, 1)} {part}, {prose(100, 2)}", f"{prose(30, 3)}-{part}", part.rsplit(" ", 2)[0], "two one two", prose(13, 6), prose(14, 8), "one. TWO"]
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    docs = documents(spark, texts)
    expected = by_search(dict(enumerate(texts)), items)
    assert found(benchmark_overlap(docs, benchmark)) == expected
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, x in expected.items() if not x[-1]}


def test_blocks_are_bounded_by_items_and_length(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 3)
    monkeypatch.setattr(decontamination, "CHARS_AT_ONCE", 10)
    texts = ["a" * 6, "b" * 4, "c", None, "", "d", "e" * 50, "f"]
    items = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "item_id string, text string").coalesce(1)
    assert [ids for ids, _ in decontamination.blocks(items)] == [["0", "1"], ["2", "3", "4"], ["5"], ["6"], ["7"]]
    assert list(decontamination.blocks(items.limit(0))) == [([], [])]


def test_slack_finds_passages_with_words_added(spark):
    words = prose(13, 1).split(" ")
    docs = documents(spark, [" ".join(words[:6] + ["added"] + words[6:]), " ".join(words)])
    benchmark = spark.createDataFrame([("a", " ".join(words))], "item_id string, text string")
    hits = {slack: [r["n_hit"] > 0 for r in benchmark_overlap(docs, benchmark, slack=slack).orderBy("doc_id").collect()] for slack in (0, 1)}
    assert hits == {0: [False, True], 1: [True, True]}


def test_repeated_and_missing_ids_are_judged_by_row(spark):
    passage = prose(20, 1)
    docs = spark.createDataFrame([(1, passage), (1, prose(20, 2)), (None, passage), (None, prose(20, 3))], "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", passage)], "item_id string, text string")
    assert sorted((r["doc_id"] or 0, r["contaminated"]) for r in benchmark_overlap(docs, benchmark).collect()) == [(0, False), (0, True), (1, False), (1, True)]


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "item_id string, text string")
    assert benchmark_overlap(documents(spark, []), nothing).count() == 0
    assert [r["n_hit"] for r in benchmark_overlap(documents(spark, ["a b", None]), nothing).collect()] == [0, 0]
