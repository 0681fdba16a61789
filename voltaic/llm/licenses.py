"""Licence scan: ordered signature rules with a keyword gate and suppression of contained matches."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.license_rules import signatures
from voltaic.llm.tables import read_documents
from voltaic.llm.words import slices

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
FOUND = "array<struct<label: string, priority: int, first: long, last: long, confidence: double>>"


class Rules:
    """Compiled signatures, found by their keywords."""

    def __init__(self) -> None:
        self.all, self.by_keyword = [], defaultdict(list)
        for label, priority, keywords, pattern, confidence in signatures():
            for keyword in keywords.split():
                self.by_keyword[keyword.encode()].append(len(self.all))
            self.all.append((label, priority, re.compile(rb"(?<= )(?:%s)(?= )" % pattern.encode()), confidence))
        self.keywords = frozenset(self.by_keyword)

    def detect(self, words: list[bytes]) -> list[tuple[str, int, int, int, float]]:
        """All matches as ``(label, priority, first word, last word, confidence)``, by place."""
        return self.matches(words, {rule for keyword in self.keywords.intersection(words) for rule in self.by_keyword[keyword]})

    def matches(self, words: list[bytes], rules: Iterable[int]) -> list[tuple[str, int, int, int, float]]:
        """The matches of the rules with the given numbers."""
        if not rules:
            return []
        line, found = b" " + b" ".join(words) + b" ", []
        for label, priority, pattern, confidence in map(self.all.__getitem__, rules):
            place, read = 0, 1
            for match in pattern.finditer(line):
                place += line.count(b" ", read, match.start())
                read = match.start()
                found.append((label, priority, place, place + match[0].count(b" "), confidence))
        return sorted(found, key=lambda d: (d[2], -d[3], -d[1], d[0]))


def standing(found: list[tuple[str, int, int, int, float]]) -> list[tuple[str, int, int, int, float]]:
    """The detections that do not lie within another one of the same or a higher priority."""
    reach, kept = [-1] * 4, []
    for detection in found:
        _, priority, _, last, _ = detection
        if max(reach[priority:]) < last:
            kept.append(detection)
            reach[priority] = last
    return kept


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence detections of every document: ``(doc_id, n_words, phrases, detections)``, one row per input row.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in
    lower case.  ``phrases`` has every place of the fixed phrases,
    ``detections`` what is left of all rules' matches after suppression.  A
    NULL or empty text has no words and no detections.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = Rules()
        names = ("label", "priority", "first", "last", "confidence")
        for batch in slices(batches, "text"):
            counts, phrases, detections = [], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                words = WORD.findall((text or b"").lower())
                found = rules.detect(words)
                counts.append(len(words))
                phrases.append([dict(zip(names, d)) for d in found if d[1] == 0])
                detections.append([dict(zip(names, d)) for d in standing(found)])
            kind = pa.list_(pa.struct([("label", pa.string()), ("priority", pa.int32()), ("first", pa.int64()), ("last", pa.int64()), ("confidence", pa.float64())]))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(counts, pa.int64()),
                                   "phrases": pa.array(phrases, kind), "detections": pa.array(detections, kind)})

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"doc_id long, n_words long, phrases {FOUND}, detections {FOUND}")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of a folder its licence labels, where the fixed phrases stand, and how sure the best detection is."""
    labels = F.array_sort(F.array_distinct(F.concat("phrases.label", "detections.label")))
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first").alias("first_word"), F.array_max("phrases.first").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("phrases.label")), ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)).alias("score"), "detections")
