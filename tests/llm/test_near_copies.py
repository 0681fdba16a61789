"""Near copies: all pairs compared in plain Python give the same groups."""

from __future__ import annotations

import re

import pytest

from sample_texts import ODD_TEXTS, changed, documents, lower, prose
from voltaic.llm.near_dedup import drop_near_copies, near_copies
from voltaic.llm.tables import read_documents


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_by_all_pairs(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}

    def top(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if 100 * small >= 75 * large:
                both = len(sets[a] & sets[b])
                if 100 * both >= 75 * (small + large - both):
                    low, high = sorted((top(a), top(b)))
                    group[high] = low
    return {i: (len(sets[i]), top(i)) for i in sets}


def found(df) -> dict[int, tuple[int, int]]:
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_same_groups_as_all_pairs_on_given_documents(spark, data_root, folder):
    docs = read_documents(spark, f"{data_root}/{folder}")
    assert found(near_copies(docs)) == groups_by_all_pairs({r["doc_id"]: r["text"] for r in docs.collect()})


def test_same_groups_as_all_pairs_around_the_threshold(spark):
    texts = list(ODD_TEXTS)
    for seed in range(12):
        base = prose(60 + 20 * seed, seed)
        texts += [base, base.upper(), *(changed(base, share, seed + n) for n, share in enumerate([0.01, 0.02, 0.025, 0.03, 0.03, 0.035, 0.05]))]
    # A chain whose ends are not alike, and pairs at exactly 75 percent and just below.
    words = prose(300, 99).split(" ")
    texts += [" ".join(words[i : i + 150]) for i in range(0, 150, 10)]
    texts += [" ".join(f"w{i}" for i in range(a, b)) for a, b in ((0, 11), (1, 12), (100, 118), (102, 120), (200, 217), (202, 219))]
    assert found(near_copies(documents(spark, texts))) == groups_by_all_pairs(dict(enumerate(texts)))


def test_filter_keeps_the_smallest_id_of_a_group(spark):
    base = prose(200, 1)
    docs = documents(spark, [None, base, changed(base, 0.01, 2), prose(200, 3), "", base])
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 3, 4]


def test_repeated_and_missing_ids(spark):
    base = prose(200, 1)
    docs = documents(spark, [base, base, changed(base, 0.01, 2), prose(50, 2)])
    docs = docs.unionByName(docs.where("doc_id = 1")).selectExpr("nullif(doc_id, 3) AS doc_id", "text")
    assert sorted((r["doc_id"] or -1, r["component_id"]) for r in near_copies(docs).collect() if r["doc_id"]) == [(1, 0), (1, 0), (2, 0)]
    assert drop_near_copies(docs).count() == 2


def test_empty_table(spark):
    assert near_copies(documents(spark, [])).count() == drop_near_copies(documents(spark, [])).count() == 0
