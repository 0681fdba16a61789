"""From raw documents to a training mix, in five stages.

Each stage reads what the one before it kept, as Parquet in the cluster's
shared folder, so a stopped run loses one stage at most.  All stages but the
last return rows of ``documents``; the last returns the mix, one row per slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltaic.llm.decontamination import drop_contaminated
from voltaic.llm.exact_dedup import drop_exact_copies
from voltaic.llm.mixing import mixed_blocks
from voltaic.llm.near_dedup import drop_near_copies
from voltaic.llm.quality import drop_low_quality
from voltaic.llm.tables import read_documents, stored
from voltaic.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that the quality classifier rejects."""
    return drop_low_quality(docs, read_table(spark, data_dir, "labels"))


def keep_one_exact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_copies(docs)


def keep_one_near(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that hold benchmark passages."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights, in blocks of words."""
    return mixed_blocks(docs)


STAGES = [
    ("quality classifier", keep_quality),
    ("exact dedup", keep_one_exact),
    ("near-duplicate join", keep_one_near),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
