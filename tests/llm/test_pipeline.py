"""The corpus pipeline: every stage's decisions take effect, and clean documents pass."""

from __future__ import annotations

import corpus_pipeline
from sample_texts import changed, documents, prose


def test_stages_on_planted_documents(spark, work):
    passage = prose(60, 1)
    clean = [prose(150, seed) for seed in range(100, 180)]
    junk = ["$$$ buy now 111 !!! click here " * 20 + str(i) for i in range(40)]
    near = changed(clean[0], 0.01, 8)
    docs = documents(spark, [*clean, *junk, clean[3].replace("b", "B", 1), near, f"{prose(100, 9)} {passage} {prose(100, 10)}", None, ""], clashing=False)
    labels = spark.createDataFrame([(i, int(i < 80), 0) for i in range(120)], "doc_id long, quality int, toxic int")
    for name, table in (("documents", docs), ("labels", labels), ("benchmark", spark.createDataFrame([("x", passage)], "item_id string, text string"))):
        table.write.parquet(f"{work}/{name}.parquet")

    left = docs
    ids = [set(range(125))]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, left, work)
        assert kept.columns == docs.columns, name
        kept.write.parquet(f"{work}/{name}")
        left = spark.read.parquet(f"{work}/{name}")
        ids.append({r["doc_id"] for r in left.collect()})
    gone = [a - b for a, b in zip(ids, ids[1:])]
    assert gone[0] - {123, 124} == set(range(80, 120))
    assert gone[1] - {123} == {3} and gone[2] == {121} and gone[3] == {122}
    mix = corpus_pipeline.run(spark, work)
    assert {i for r in mix.collect() for i in r["doc_ids"]} <= ids[-1] and mix.count() > 0


def test_given_tables(spark, data_root):
    assert corpus_pipeline.run(spark, f"{data_root}/odd").count() > 0
