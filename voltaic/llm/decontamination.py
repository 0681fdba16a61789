"""Finding benchmark passages in training documents through a positional inverted index.

The index is split by documents: a shard holds some whole documents and, per
term, the sorted places at which it stands.  A query is a window of
consecutive benchmark words.  In each shard it starts from its rarest term
there, turns each place of that term into a place where the phrase would
start, and keeps those that the other terms' lists confirm, next rarest first.
With a ``slack`` above 0 a term may stand up to that many words from where the
phrase has it, which finds passages with words added or left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from voltaic.llm.tables import read_documents, stored, without_rejected
from voltaic.llm.words import ALPHANUMERIC, Texts, slices
from voltaic.sources.tables import read_table

WINDOW_WORDS = 13
SHARD_BYTES = 2 << 20
VOCABULARY_LIMIT = 2_000_000
ITEMS_AT_ONCE = 20_000
CHARS_AT_ONCE = 4_000_000
INDEX = "doc_ids array<long>, first array<long>, terms array<long>, counts array<long>, places binary"


def terms_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The term of every word of some texts, and the index of each text's first word (rows + 1)."""
    texts = Texts(column)
    starts, ends, first = texts.words(ALPHANUMERIC)
    return texts.hashes(starts, ends).view(np.int64), first


def vocabulary(items: DataFrame) -> np.ndarray | None:
    """The benchmark's sorted terms, or None if there are too many to send to every executor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.record_batch({"term": np.unique(terms_of(batch.column("text"))[0])})

    terms = items.mapInArrow(run, "term long").distinct().limit(VOCABULARY_LIMIT + 1).toArrow().column("term").to_numpy()
    return np.sort(terms) if len(terms) <= VOCABULARY_LIMIT else None


def build_index(docs: DataFrame, only: np.ndarray | None = None) -> DataFrame:
    """The index of ``docs`` (``doc_id``, ``text``), one row per shard; with ``only``, of those terms alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SHARD_BYTES):
            terms, first = terms_of(batch.column("text"))
            places = np.arange(len(terms), dtype=np.int32)
            if only is not None:
                at = np.searchsorted(only, terms)
                places = np.flatnonzero(only[np.minimum(at, len(only) - 1)] == terms).astype(np.int32) if len(only) else places[:0]
            found, which, counts = np.unique(terms[places], return_inverse=True, return_counts=True)
            yield pa.record_batch({
                "doc_ids": pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "first": pa.array([first], pa.list_(pa.int64())),
                "terms": pa.array([found], pa.list_(pa.int64())),
                "counts": pa.array([counts], pa.list_(pa.int64())),
                "places": pa.array([places[np.argsort(which, kind="stable")].tobytes()], pa.binary()),
            })

    return docs.mapInArrow(run, INDEX).withColumn("shard", F.monotonically_increasing_id())


def windows_of(texts: list[str | None], length: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By length, the distinct windows of some items: a matrix of terms, and the item of each row."""
    terms, first = terms_of(pa.array(texts, pa.string()))
    out: dict[int, list] = {}
    for item, (a, b) in enumerate(zip(first[:-1], first[1:])):
        if b > a:
            n = min(length, int(b - a))
            rows = np.unique(np.lib.stride_tricks.sliding_window_view(terms[a:b], n), axis=0)
            out.setdefault(n, []).append((rows, np.full(len(rows), item)))
    return {n: (np.concatenate([r for r, _ in x]), np.concatenate([i for _, i in x])) for n, x in out.items()}


def search_shard(terms: np.ndarray, counts: np.ndarray, places: np.ndarray, first: np.ndarray,
                 queries: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the query windows occur in one shard: the row of the query and the place of its first word."""
    nothing = np.zeros(0, np.int64)
    if not len(terms):
        return nothing, nothing
    at = np.minimum(np.searchsorted(terms, queries), len(terms) - 1)
    rows = np.flatnonzero((terms[at] == queries).all(axis=1))
    if not len(rows):
        return nothing, nothing
    at = at[rows]
    begins = np.cumsum(counts) - counts
    order = np.argsort(counts[at], axis=1, kind="stable")
    rarest = np.take_along_axis(at, order[:, :1], axis=1)[:, 0]
    n = counts[rarest]
    one = np.repeat(np.arange(len(rows)), n)
    start = places[np.repeat(begins[rarest] - (np.cumsum(n) - n), n) + np.arange(len(one))] - order[one, 0]
    # A phrase lies in one document.
    doc = np.searchsorted(first, start, side="right")
    inside = (start >= 0) & (start + queries.shape[1] <= first[np.minimum(doc, len(first) - 1)])
    one, start = one[inside], start[inside]
    # Places of all lists in one sorted array, the lists far apart.
    far = int(first[-1]) + queries.shape[1] + 2 * slack + 2
    lists = np.repeat(np.arange(len(terms)), counts) * far + places
    for k in range(1, queries.shape[1]):
        if not len(one):
            break
        offset = order[one, k]
        wanted = at[one, offset] * far + start + offset
        near = np.searchsorted(lists, wanted)
        gap = np.minimum(np.abs(lists[np.minimum(near, len(lists) - 1)] - wanted), np.abs(lists[np.maximum(near - 1, 0)] - wanted))
        one, start = one[gap <= slack], start[gap <= slack]
    return rows[one], start


def matches(index: DataFrame, item_ids: list[str | None], texts: list[str | None], length: int, slack: int) -> DataFrame:
    """Stretches of documents that some items' windows cover: ``(shard, nth, item_id, begin, end)`` in words, ``nth`` being the document's place in its shard."""
    queries = windows_of(texts, length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                first, terms, counts = (batch.column(c)[i].values.to_numpy() for c in ("first", "terms", "counts"))
                places = np.frombuffer(batch.column("places")[i].as_buffer(), dtype=np.int32).astype(np.int64)
                for n, (windows, item) in queries.items():
                    row, start = search_shard(terms, counts, places, first, windows, slack)
                    order = np.lexsort((start, item[row]))
                    item_of, start = item[row][order], start[order]
                    doc = np.searchsorted(first, start, side="right") - 1
                    # Overlapping windows of one item in one document make one stretch.
                    new = np.ones(len(start) + 1, dtype=bool)
                    new[1:-1] = (np.diff(item_of) != 0) | (np.diff(doc) != 0) | (np.diff(start) > n)
                    a, b = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
                    yield pa.record_batch({
                        "shard": np.full(len(a), batch.column("shard")[i].as_py()), "nth": doc[a], "item_id": pa.array([item_ids[x] for x in item_of[a]], pa.string()),
                        "begin": start[a] - first[doc[a]], "end": start[b] + n - first[doc[a]]})

    return index.mapInArrow(run, "shard long, nth long, item_id string, begin long, end long")


def blocks(items: DataFrame) -> Iterator[tuple[list[str | None], list[str | None]]]:
    """Ids and texts of up to ``ITEMS_AT_ONCE`` items or ``CHARS_AT_ONCE`` characters at a time, at least one block.

    A block goes out with the tasks, so its size is bounded however long the
    items are; one longer item is a block of its own.
    """
    ids, texts, size = [], [], 0
    for row in items.toLocalIterator():
        chars = len(row["text"] or "")
        if ids and (len(ids) == ITEMS_AT_ONCE or size + chars > CHARS_AT_ONCE):
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += chars
    yield ids, texts


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", length: int = WINDOW_WORDS, slack: int = 0) -> DataFrame:
    """Per document, how much of it stands in benchmark items.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in
    lower case.  A window is ``length`` consecutive words of an item, or all
    words of a shorter one.  Every document word inside an occurrence of a
    window is hit.  A document is contaminated if a twentieth of its words or
    more are hit.  NULL and empty texts have no words and no windows; an item
    without an id hits words but is not counted or listed.

    Returns ``(doc_id, n_words, n_hit, n_items, items_sha256, contaminated)``,
    one row per input row, whatever its id.  A benchmark of any size is searched,
    in blocks of bounded size against the stored index.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).cast("string").alias("item_id"), F.col(item_text_col).alias("text"))
    index = stored(build_index(docs, vocabulary(items)), "index")
    found = None
    for ids, texts in blocks(items):
        part = stored(matches(index, ids, texts, length, slack), "matches")
        found = part if found is None else found.unionByName(part)

    earlier = Window.partitionBy("shard", "nth").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    hits = (
        found.withColumn("from", F.greatest("begin", F.coalesce(F.max("end").over(earlier), F.lit(0))))
        .groupBy("shard", "nth").agg(
            F.sum(F.greatest(F.lit(0), F.col("end") - F.col("from"))).alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    lengths = index.select("shard", F.posexplode(F.arrays_zip("doc_ids", "first", F.slice("first", F.lit(2), F.size("doc_ids")).alias("next"))).alias("nth", "d")).select(
        "shard", "nth", F.col("d.doc_ids").alias("doc_id"), (F.col("d.next") - F.col("d.first")).alias("n_words")).where("n_words IS NOT NULL")
    n_hit = F.coalesce("n_hit", F.lit(0))
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return lengths.join(hits, ["shard", "nth"], "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items_found).cast("long").alias("n_items"),
        F.sha2(F.array_join(items_found, ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that benchmark passages contaminate."""
    return without_rejected(docs, lambda rows: benchmark_overlap(rows, benchmark).where("contaminated"))


def benchmark_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents of a folder."""
    return benchmark_overlap(read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
