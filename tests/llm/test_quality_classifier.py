"""The quality classifier: accuracy on held-out labels, and rows with nothing to learn from."""

from __future__ import annotations

import zlib

from sample_texts import ODD_TEXTS, documents, prose
from voltaic.llm.quality import drop_low_quality, quality_report, scored, train_quality, training_labels


def test_ranks_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = {r["doc_id"]: r for r in quality_report(spark, folder).collect()}
    labels = [r for r in spark.read.parquet(f"{folder}/labels.parquet").collect() if r["quality"] is not None and rows[r["doc_id"]]["held_out"]]
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) and r["predicted"] == (r["score"] >= 0.7) for i, r in rows.items())
    good, bad = ([rows[r["doc_id"]]["score"] for r in labels if r["quality"] == q] for q in (1, 0))
    ranked = sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad))
    right = sum(g >= 0.7 for g in good) / len(good), sum(b < 0.7 for b in bad) / len(bad)
    assert ranked > 0.95 and min(right) > 0.9, (ranked, right)


def test_odd_texts_and_labels(spark):
    texts = [*ODD_TEXTS, *(prose(40, i) if i % 2 else "$$$ buy now 111 !!! " * 9 for i in range(60))]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(9, 69)] + [(9, None, None), (None, 1, 1), (12, 0, 0), (10**9, 1, 0)], "doc_id long, quality int, toxic int")
    labels = labels.selectExpr("doc_id", "CASE WHEN doc_id >= 9 THEN pmod(doc_id - 9, 2) END AS quality", "toxic")
    model = train_quality(docs, labels)
    rows = {r["doc_id"]: r for r in scored(docs, model).collect()}
    assert len(rows) == len(texts) and all(0 <= r["score"] <= 1 for r in rows.values())
    assert all(rows[i]["predicted"] == (i - 9) % 2 for i in range(9, 69))
    kept = drop_low_quality(docs, labels)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {i for i, r in rows.items() if r["predicted"]}


def test_label_ratio_does_not_depend_on_size(spark):
    for rows in (1000, 40_000):
        labels = spark.range(rows).selectExpr("id AS doc_id", "CAST(id % 20 > 2 AS INT) AS quality")
        drawn = [r["label"] for r in training_labels(labels, 3000).collect()]
        assert len(drawn) < 3300 and abs(sum(drawn) / len(drawn) - 0.85) < 0.03


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert drop_low_quality(documents(spark, ["a", None]), none).count() == 2
    assert drop_low_quality(documents(spark, []), none).count() == 0
