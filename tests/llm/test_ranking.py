"""Ranked search: against SQL on the given tables, and against plain scoring of small random lists."""

from __future__ import annotations

import numpy as np
import pytest

from helpers import assert_same_as_sql
from sample_texts import ODD_TEXTS, documents, prose
from voltaic.llm import ranking
from voltaic.llm.ranking import RANKING_SQL, Segment, ranking_report, search


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_same_as_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same_as_sql(ranking_report(spark, path), path, RANKING_SQL)


@pytest.mark.parametrize("seed", range(40))
def test_segment_stops_early_without_missing_a_document(seed):
    chance = np.random.default_rng(seed)
    n_docs, n_terms, best = 900, 6, 5
    held = chance.random((n_terms, n_docs)) < chance.random((n_terms, 1))
    # Few different scores give many ties; skewed ones let reading stop early.
    scores = held * (chance.integers(1, 4, held.shape) if seed % 2 else (1000 / (1 + chance.permuted(np.tile(np.arange(n_docs), (n_terms, 1)), axis=1))).astype(int) + 1)
    term, doc = np.nonzero(scores)
    shuffled = chance.permutation(len(term))
    segment = Segment(term[shuffled], doc[shuffled], scores[term, doc][shuffled], n_docs, n_terms)
    terms = np.flatnonzero(chance.random(n_terms) < 0.7)
    total = scores[terms].sum(axis=0)
    expected = [(d, total[d]) for d in np.lexsort((np.arange(n_docs), -total))[:best] if total[d] > 0]
    assert list(zip(*segment.search(terms, best))) == expected
    if expected:
        # A bound that some documents reach still gives those above it.
        least = int(expected[-1][1])
        above = [x for x in expected if x[1] > least]
        assert list(zip(*segment.search(terms, best, least)))[: len(above)] == above


def test_odd_rows_segments_and_blocks(spark, monkeypatch):
    texts = [*ODD_TEXTS, *[prose(30, seed) for seed in range(30)], prose(30, 3), prose(30, 3)]
    docs = documents(spark, texts).orderBy("n_chars").repartition(3)
    items = spark.createDataFrame([(1, prose(30, 3)), (1, "漢字"), (2, None), (3, ""), (None, "WORD"), (4, "unheardofword")], "item_id long, text string")
    found = sorted(map(tuple, search(items, docs).collect()), key=str)
    assert [r[2] for r in found if r[:2] in ((1, 1), (1, 2), (1, 3))] == [12, 39, 40]
    assert [r[:3] for r in found if r[0] is None] == [(None, 1, 3)]
    assert {r[0] for r in found} == {1, None}
    monkeypatch.setattr(ranking, "BLOCK_TERMS", 20)
    assert sorted(map(tuple, search(items, docs).collect()), key=str) == found
    without_id = docs.selectExpr("IF(doc_id = 12, NULL, doc_id) AS doc_id", "text")
    assert [r["doc_id"] for r in search(items, without_id).where("item_id = 1").orderBy("rank").limit(2).collect()] == [39, 40]
    assert search(items, documents(spark, [])).count() == search(items.limit(0), docs).count() == 0
