"""Comparison of sources: against SQL on the given tables, and with digests that several terms share."""

from __future__ import annotations

import pytest

from helpers import assert_same_as_sql
from sample_texts import ODD_TEXTS, documents, prose
from voltaic.llm import divergence
from voltaic.llm.divergence import SOURCE_DIVERGENCE_SQL, divergence_report, source_divergence


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_same_as_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same_as_sql(divergence_report(spark, path), path, SOURCE_DIVERGENCE_SQL)


def test_shared_digests_and_blocks_change_nothing(spark, monkeypatch):
    """Digests of 5 bits are shared by most terms; small blocks split the terms."""
    docs = documents(spark, [f"{prose(40, seed)} all MOST{'' if seed % 3 else ' some'} Één" for seed in range(60)])
    whole = sorted(map(tuple, source_divergence(docs, least_docs=4).collect()))
    assert {r[3] for r in whole if r[2] == "term"} > {"some"}
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 3)
    assert sorted(map(tuple, source_divergence(docs, least_docs=4, digest_bits=5).collect())) == whole


def test_sources_without_kept_terms(spark):
    docs = documents(spark, ODD_TEXTS)
    rows = source_divergence(docs).collect()
    groups = {(r["lang"] or "", r["source"] or "") for r in docs.collect()}
    assert sorted(map(tuple, rows)) == sorted(
        (lang, source, "pair", other, 0, 1 + sum(third < other and third != source for of, third in groups if of == lang))
        for lang, source in groups for of, other in groups if of == lang and other != source)
    assert source_divergence(documents(spark, [])).count() == 0
