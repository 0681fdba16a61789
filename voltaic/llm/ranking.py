"""Ranked lexical search by best positions in impact lists.

An index holds each document's terms and their occurrences.  A search cuts it
into segments.  In a segment each term has a list of its documents, those with
the greatest score for the term first.  The lists of an item are read from the
top together; every document met is looked up in all of them at once, which
marks its places there as seen.  The best position of a list is the last one
before its first place not seen.  A document never met scores no more than the
sum of the scores at the best positions, so reading stops as soon as that sum
is below the last of the best scores so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.llm.tables import read_documents, stored
from voltaic.llm.words import ALPHANUMERIC, Texts, slices
from voltaic.sources.tables import read_table

BEST = 10
BLOCK_TERMS = 500_000  # about as many terms of items go out with the tasks at once
SEGMENT_TERMS = 4_000_000  # postings of a segment, about
FIRST_READ = 64


def term_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, its number of words, and the hash and occurrences of each distinct one."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts = Texts(part.column("text"))
            starts, ends, first = texts.words(ALPHANUMERIC)
            row, terms = np.repeat(np.arange(len(part)), np.diff(first)), texts.hashes(starts, ends)
            order = np.lexsort((terms, row))
            row, terms = row[order], terms[order]
            new = np.flatnonzero(np.diff(row, prepend=-1).astype(bool) | (terms != np.roll(terms, 1)))
            offsets = pa.array(np.searchsorted(row[new], np.arange(len(part) + 1)).astype(np.int32))
            yield pa.record_batch({
                "id": part.column("id"), "n_words": np.diff(first).astype(np.int64),
                "terms": pa.ListArray.from_arrays(offsets, terms[new].view(np.int64)),
                "times": pa.ListArray.from_arrays(offsets, np.diff(new, append=len(terms)).astype(np.int64))})

    return docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).mapInArrow(
        run, f"id {id_type}, n_words long, terms array<long>, times array<long>")


def documents_with(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many documents each of the given terms stands; ``terms`` is sorted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(len(terms), np.int64)
        for batch in batches:
            found = batch.column("terms").flatten().to_numpy()
            place = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
            count += np.bincount(place[terms[place] == found], minlength=len(terms))
        some = np.flatnonzero(count)
        yield pa.record_batch({"term": some, "docs": count[some]})

    out = np.zeros(len(terms), np.int64)
    for row in index.select("terms").mapInArrow(run, "term long, docs long").groupBy("term").agg(F.sum("docs")).collect():
        out[row[0]] = row[1]
    return out


class Segment:
    """Some documents' places in the impact lists of the searched terms.

    ``term``, ``doc`` and ``score`` hold a posting each, sorted by term and
    document.  ``rank`` is a posting's place in its term's list, and ``listed``
    has the postings in the order of the lists.
    """

    def __init__(self, term: np.ndarray, doc: np.ndarray, score: np.ndarray, n_docs: int, n_terms: int):
        order = np.lexsort((doc, term))
        self.doc, self.score, term = doc[order], score[order], term[order]
        self.key, self.n_docs = term * n_docs + self.doc, n_docs
        self.first = np.searchsorted(term, np.arange(n_terms + 1))
        self.listed = np.lexsort((self.doc, -self.score, term))
        self.rank = np.empty(len(order), np.int64)
        self.rank[self.listed] = np.arange(len(order)) - self.first[term]

    def search(self, terms: np.ndarray, best: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The ``best`` documents for some terms and their scores, of those scoring ``least`` or more."""
        start, size = self.first[terms], self.first[terms + 1] - self.first[terms]
        terms, start, size = terms[size > 0], start[size > 0], size[size > 0]
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(terms):
            return docs, scores
        offset = np.cumsum(size) - size  # where each list starts in ``unseen``
        place = np.arange(size.sum()) - np.repeat(offset, size)
        unseen, met = np.ones(len(place), bool), np.zeros(self.n_docs, bool)
        depth, step = 0, FIRST_READ
        while depth < size.max():
            # Sorted access: the next places of every list.
            wide = np.clip(size - depth, 0, step)
            read = np.repeat(start + depth, wide) + np.arange(wide.sum()) - np.repeat(np.cumsum(wide) - wide, wide)
            new = np.unique(self.doc[self.listed[read]])
            new = new[~met[new]]
            met[new] = True
            depth, step = depth + step, step * 2

            # Direct access: the new documents in all lists.
            total = np.zeros(len(new), np.int64)
            for term, at in zip(terms, offset):
                posting = np.searchsorted(self.key, term * self.n_docs + new)
                posting = np.minimum(posting, len(self.key) - 1)
                held = self.key[posting] == term * self.n_docs + new
                total[held] += self.score[posting[held]]
                unseen[at + self.rank[posting[held]]] = False
            docs, scores = np.concatenate([docs, new]), np.concatenate([scores, total])
            top = np.lexsort((docs, -scores))[:best]
            docs, scores = docs[top], scores[top]

            gap = np.minimum.reduceat(np.where(unseen, place, len(place)), offset)  # a list's first place not seen
            position = start + np.maximum(gap, 1) - 1
            bound = self.score[self.listed[position[gap < size]]].sum()
            if bound < max(least, scores[-1] if len(scores) == best else 0) or bound == 0:
                break
        good = scores > 0
        return docs[good], scores[good]


def best_documents(index: DataFrame, items: list[np.ndarray], best: int = BEST) -> DataFrame:
    """The best documents of an index for some items, each an array of terms: ``(item, id, score)``, at least ``best`` an item if so many score."""
    n_docs, n_words = index.agg(F.count_if(F.col("n_words") > 0), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    known = np.unique(np.concatenate(items))
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in documents_with(index, known).tolist()], np.int64)
    items = [np.searchsorted(known, item) for item in items]

    def segment(parts: list[tuple], ids: list[pa.Array]) -> tuple[pa.Array, Segment]:
        """A segment's documents in the order of their ids, which decides between equal scores."""
        term, doc, score = map(np.concatenate, zip(*parts))
        every = pa.chunked_array(ids).combine_chunks()
        order = pc.sort_indices(every)
        place = np.empty(len(every), np.int64)
        place[order.to_numpy()] = np.arange(len(every))
        return every.take(order), Segment(term, place[doc], score, len(every), len(known))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Segment]]:
        parts, ids, n_ids, held = [], [], 0, 0
        for batch in batches:
            found = batch.column("terms").flatten().to_numpy()
            place = np.minimum(np.searchsorted(known, found), len(known) - 1)
            use = (known[place] == found) & (weight[place] > 0)
            row = np.repeat(np.arange(len(batch)), batch.column("terms").value_lengths().to_numpy())[use]
            times, place = batch.column("times").flatten().to_numpy()[use], place[use]
            length = np.array([100 - 90 + 90 * n * n_docs // max(1, n_words) for n in batch.column("n_words").to_pylist()], np.int64)
            parts.append((place, row + n_ids, weight[place] * (1_000_000_000 * times // (1000 * times + 8 * length[row]))))
            ids.append(batch.column("id"))
            n_ids, held = n_ids + len(batch), held + len(place)
            if held >= SEGMENT_TERMS:
                yield segment(parts, ids)
                parts, ids, n_ids, held = [], [], 0, 0
        if parts:
            yield segment(parts, ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.zeros(len(items), np.int64)  # what a later segment's documents must reach
        for ids, lists in segments(batches):
            for i, terms in enumerate(items):
                docs, scores = lists.search(terms, best, int(least[i]))
                if len(scores) == best:
                    least[i] = max(least[i], scores[-1])
                yield pa.record_batch({"item": np.full(len(docs), i), "id": ids.take(pa.array(docs)), "score": scores})

    return index.where("id IS NOT NULL").mapInArrow(run, f"item long, id {index.schema['id'].dataType.simpleString()}, score long")


def search(items: DataFrame, docs: DataFrame, item_col: str = "item_id", id_col: str = "doc_id", text_col: str = "text", best: int = BEST) -> DataFrame:
    """The ``best`` highest-scoring documents of each item, by the terms they share.

    Terms are runs of letters, digits and non-ASCII characters of the whole
    text, with A-Z in lower case.  A shared term adds its weight (the rarer,
    the greater) times a share that grows with its occurrences and falls with
    the document's length; all but the logarithm is in whole numbers.

    Returns ``(item_id, rank, doc_id, score)``, ranks from 1, equal scores by
    ascending ``doc_id``; documents scoring 0 are left out.  A NULL or empty
    text has no terms.  Items that repeat an id are one item with the terms of
    all; the item without an id is ranked like the others.  Documents that
    repeat an id are ranked each for itself; one without an id counts in the
    statistics and is never returned.
    """
    index = stored(term_index(docs, id_col, text_col), "term_index")
    asked = term_index(items, item_col, text_col).groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).where(F.size("terms") > 0)
    asked = stored(asked, "items")
    blocks = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS)
    item_type, id_type = (index_of.schema["id"].dataType.simpleString() for index_of in (asked, index))
    found = docs.sparkSession.createDataFrame([], f"item_id {item_type}, doc_id {id_type}, score long")
    for block in range(blocks):
        some = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        if not some:
            continue
        ids = docs.sparkSession.createDataFrame([(i, r["id"]) for i, r in enumerate(some)], f"item long, item_id {item_type}")
        ranked = best_documents(index, [np.array(r["terms"], np.int64) for r in some], best)
        found = found.unionByName(ranked.join(F.broadcast(ids), "item").select("item_id", F.col("id").alias("doc_id"), "score"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best documents of a folder for each of its benchmark items."""
    return search(read_table(spark, data_dir, "benchmark"), read_documents(spark, data_dir))


RANKING_SQL = """
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term
  FROM (SELECT row_number() OVER () AS doc_id, text FROM documents)),
asked AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                     '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term
  FROM benchmark),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
sizes AS (SELECT count(*) AS docs, sum(n)::BIGINT AS total FROM lengths),
postings AS (SELECT doc_id, term, count(*) AS tf FROM words SEMI JOIN asked USING (term) GROUP BY ALL),
weights AS (SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM postings, sizes GROUP BY term),
scores AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (100 - 90 + (90 * n * docs) // total)))) AS score
  FROM asked JOIN postings USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), sizes GROUP BY ALL),
named AS (
  SELECT item_id, d.doc_id, score FROM scores s JOIN (SELECT row_number() OVER () AS row_no, doc_id FROM documents) d ON d.row_no = s.doc_id
  WHERE score > 0 AND d.doc_id IS NOT NULL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score::BIGINT AS score
FROM named QUALIFY rank <= 10
"""
