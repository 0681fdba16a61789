"""Removing long strings that stand more than once in a collection, by sorting a sample of its suffixes.

Sorting every suffix of a large collection is far more work than its long
repeats call for.  As in induced sorting, a sample of positions is named and
sorted first, and only what the sample does not settle is sorted in turn:

1. A window of ``length`` bytes is named after the least, by a hash, of the
   substrings of ``SEED_BYTES`` bytes in it.  Neighbouring windows that owe
   their name to the same place are one run, of about 200 windows.  Equal
   windows lie in runs of equal name, wherever they stand.
2. Runs are sorted by name and content.  Runs with equal content repeat as a
   whole, and a name with one content repeats nowhere.
3. Where runs of one name differ, their windows are named again, by the text
   from the least substring near their start to the one near their end.  That
   is almost all of a window, so few of these shorter runs differ; those are
   compared window by window.

Spark's sorts spill to disk, so neither the collection nor a shard of it has to
fit in memory, and no task has to see all copies of a string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from voltaic.llm.tables import join_few, read_documents, row_key, stored
from voltaic.llm.words import BASE, BYTE_VALUE, Texts, mixed, powers, slices

LENGTH = 400
SEED_BYTES = 32
SHORT_SEEDS = 41
PART_BYTES = 1 << 20
PLACES = (1 << 22) - 1  # of a part and what its last windows reach into
FORWARD, BACKWARD = powers(0), powers(0)


class Rolling:
    """Hashes of any substrings of ``data``."""

    def __init__(self, data: np.ndarray):
        global FORWARD, BACKWARD
        if len(FORWARD) <= len(data):
            FORWARD, BACKWARD = powers(2 * len(data) + 1), powers(2 * len(data) + 1, pow(BASE, -1, 1 << 64))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUE[data] * FORWARD[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * BACKWARD[starts])

    def all(self, size: int) -> np.ndarray:
        """The hash of the substring of ``size`` bytes at every position that has one."""
        n = len(self.sums) - size
        return mixed((self.sums[size:] - self.sums[:n]) * BACKWARD[:n])


def least_within(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def runs_of(docs: DataFrame, length: int, seeds: int) -> DataFrame:
    """The runs ``(name, content, start, windows, doc_id)`` of the windows of ``docs``.

    A window's name is its text from the least of its first ``seeds``
    substrings to the least of its last ``seeds``; with all of them, that is one
    substring, and with 1 the whole window.  With a column ``runs``, only the
    windows of those runs are split further.
    """
    to_tail = length - SEED_BYTES + 1 - seeds

    def split(doc_id: np.ndarray, data: np.ndarray, row: np.ndarray, begin: np.ndarray, end: np.ndarray, origin: np.ndarray) -> pa.RecordBatch:
        rolling = Rolling(data)
        values = rolling.all(SEED_BYTES)
        # The low bits hold the place, so the first of equal substrings gives the name.
        placed = (values & ~np.uint64(PLACES)) | np.arange(len(values), dtype=np.uint64)
        place = (least_within(placed, seeds) & np.uint64(PLACES)).astype(np.int64)
        head, tail = place[: len(place) - to_tail], place[to_tail:]
        changes = np.flatnonzero((head[1:] != head[:-1]) | (tail[1:] != tail[:-1])) + 1
        edges = np.unique(np.concatenate([changes, begin, end]))
        start, stop = edges[:-1], edges[1:]
        of = np.maximum(np.searchsorted(begin, start, side="right") - 1, 0)
        inside = (start >= begin[of]) & (start < end[of])
        start, stop, of = start[inside], stop[inside], of[inside]
        return pa.record_batch({
            "name": rolling.of(head[start], tail[start] + SEED_BYTES).view(np.int64),
            "content": rolling.of(start, stop + length - 1).view(np.int64),
            "start": start - origin[row[of]], "windows": stop - start, "doc_id": doc_id[row[of]]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", PART_BYTES):
            texts, doc_id = Texts(batch.column("text"), lower=False), batch.column("doc_id").to_numpy()
            if "runs" in batch.schema.names:
                runs = batch.column("runs")
                own = runs.flatten()
                row = np.repeat(np.arange(len(batch)), runs.value_lengths().to_numpy())
                begin = own.field("start").to_numpy() + texts.offsets[row]
                end = begin + own.field("windows").to_numpy()
                order = np.argsort(begin)
                row, begin, end = row[order], begin[order], end[order]
            else:
                row, begin, end = np.arange(len(batch)), texts.offsets[:-1], texts.offsets[1:] - length + 1
            # A long text, alone in its slice, is worked on in parts.
            for base in range(0, len(texts.data), PART_BYTES) if len(batch) == 1 else [0]:
                size = PART_BYTES if len(batch) == 1 else len(texts.data)
                a, b = np.maximum(begin - base, 0), np.minimum(end - base, size)
                some = a < b
                if some.any():
                    yield split(doc_id, texts.data[base : base + size + length - 1], row[some], a[some], b[some], texts.offsets - base)

    return docs.mapInArrow(run, "name long, content long, start long, windows long, doc_id long")


def by_document(spans: DataFrame, name: str) -> DataFrame:
    """``spans`` with stretches that touch made one, as one sorted list ``name`` per document."""
    own = Window.partitionBy("doc_id").orderBy("start", "windows")
    end = F.col("start") + F.col("windows")
    return (
        spans.withColumn("new", F.col("start") > F.coalesce(F.max(end).over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1)))
        .withColumn("stretch", F.count_if("new").over(own.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "stretch").agg(F.min("start").alias("start"), (F.max(end) - F.min("start")).alias("windows"))
        .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "windows"))).alias(name))
    )


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Stretches of windows that stand more than once: ``(doc_id, start, windows)``, in no order; they may touch or repeat."""
    found, part = None, docs
    for seeds in (length - SEED_BYTES + 1, min(SHORT_SEEDS, length - SEED_BYTES + 1), 1):
        runs = stored(runs_of(part, length, seeds), "runs")
        content = ["name", "content", "windows"]
        contents = stored(runs.groupBy(*content).agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start")).alias("at")), "contents")
        repeated = runs.join(contents.where("copies > 1").select(*content), content).select("doc_id", "start", "windows")
        found = repeated if found is None else found.unionByName(repeated)
        differing = contents.groupBy("name").agg(F.count("*").alias("contents")).where("contents > 1").select("name")
        if seeds > 1:
            chosen = by_document(contents.join(differing, "name").select("at.doc_id", "at.start", "windows"), "runs")
            part = join_few(docs, stored(chosen, "differing_runs"), "doc_id", values=F.size("runs"))
    return found


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Per document, what is left of its UTF-8 bytes without strings of ``length`` bytes that stand anywhere else too.

    Every byte covered by such a string goes, in all its copies; the other
    copy may be in the same document and may overlap.  Strings do not cross
    documents.  NULL counts as empty; texts shorter than ``length`` stay whole.
    Rows may repeat an id if they repeat its text, and may have none.

    Returns ``(doc_id, n_bytes, n_removed, n_spans, kept)``, ``kept`` being the
    remaining bytes and ``n_spans`` the number of gaps cut.
    """
    docs = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("doc_id"), F.col(text_col).alias("text"))
    spans = by_document(repeated_spans(docs.drop("id"), length), "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", PART_BYTES):
            texts = Texts(batch.column("text"), lower=False)
            removed, gaps, kept = [], [], []
            for i, spans in enumerate(batch.column("spans")):
                data = texts.data[texts.offsets[i] : texts.offsets[i + 1]]
                if spans.is_valid:
                    start, windows = (spans.values.field(c).to_numpy() for c in ("start", "windows"))
                    depth = np.bincount(start, minlength=len(data) + 1) - np.bincount(start + windows + length - 1, minlength=len(data) + 1)
                    gone = np.cumsum(depth)[:-1] > 0
                    removed.append(int(gone.sum()))
                    gaps.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[0]))
                    data = data[~gone]
                else:
                    removed.append(0)
                    gaps.append(0)
                kept.append(data.tobytes())
            yield pa.record_batch({
                "doc_id": batch.column("id"), "n_bytes": np.diff(texts.offsets), "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(gaps, pa.int64()), "kept": pa.array(kept, pa.binary())})

    return join_few(docs, stored(spans, "spans"), "doc_id", "left", values=F.size("spans")).mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated strings leaves of all documents of a folder, with a digest of the rest."""
    return without_repeats(read_documents(spark, data_dir)).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
