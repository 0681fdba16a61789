"""Filters drop the rows that they judged, and no others."""

from __future__ import annotations

from pyspark.sql import functions as F

from sample_texts import prose
from voltaic.llm.decontamination import drop_contaminated
from voltaic.llm.tables import without_rejected


def test_rows_that_share_or_lack_an_id_and_a_clashing_name(spark):
    rows = [(1, "clean", 1), (1, "bad", 2), (2, "bad", 3), (3, "clean", 4), (None, "bad", 5), (None, "clean", 6), (4, None, 7), (4, "bad", 8), (4, None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row_key long")
    left = without_rejected(docs, lambda d: d.where("text = 'bad'"))
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=lambda r: r[2]) == [r for r in rows if r[1] != "bad"]
    assert without_rejected(docs.limit(0), lambda d: d.where(F.lit(True))).count() == 0


def test_a_clean_text_stays_beside_a_contaminated_one(spark):
    passage = prose(40, 1)
    docs = spark.createDataFrame([(1, prose(100, 2)), (1, f"{prose(20, 3)} {passage}"), (2, prose(30, 4))], "doc_id long, text string")
    left = drop_contaminated(docs, spark.createDataFrame([("x", passage)], "item_id string, text string"))
    assert sorted(map(tuple, left.collect())) == sorted([(1, prose(100, 2)), (2, prose(30, 4))])
