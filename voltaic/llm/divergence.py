"""How far the sources of each language differ in their words, and by which words.

The words of all documents travel as 64-bit digests, never as text.  Once the
digests in enough documents are known, the input is read again for these
alone, and their counts by source are stored with their texts.  Later steps go
by digest as well.  The least and the greatest text of a digest tell whether
terms share it; then their counts are taken anew by text.  Results get their
texts last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.llm.tables import join_few, read_documents, stored
from voltaic.llm.words import CHAIN, Texts, mixed, slices

LEAST_DOCS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000  # shares are whole billionths
PART_BYTES = 8 << 20
BLOCK_TERMS = 512  # terms whose shares in all sources are compared at once
LETTERS = np.array([97 <= b <= 122 or b >= 128 for b in range(256)])


def words_of(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words at the given places, as an Arrow column."""
    if not len(starts):
        return pa.array([], pa.large_string())
    # Words and the gaps between them take turns.
    offsets = np.column_stack([starts, ends]).ravel().astype(np.int64)
    both = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(texts.data)))
    return both.take(pa.array(np.arange(0, len(offsets) - 1, 2)))


def term_counts(docs: DataFrame, digest_bits: int, by_source: bool) -> DataFrame:
    """For each part of the input, the digests of its languages' terms and their documents.

    With ``by_source``, for each source: also language, source, text and occurrences.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", PART_BYTES):
            texts = Texts(part.column("text"))
            starts, ends, first = texts.words(LETTERS)
            if not len(starts):
                continue
            words = words_of(texts, starts, ends).dictionary_encode()
            terms, lang, source = words.dictionary, part.column("lang").dictionary_encode(), part.column("source").dictionary_encode()
            of_lang = lang.indices.to_numpy().astype(np.int64)
            group = of_lang * len(source.dictionary) + source.indices.to_numpy() if by_source else of_lang

            row = np.repeat(np.arange(len(part)), np.diff(first))
            of_doc, times = np.unique(row * len(terms) + words.indices.to_numpy(), return_counts=True)
            row, term = np.divmod(of_doc, len(terms))
            of_group, place, n_docs = np.unique(group[row] * len(terms) + term, return_inverse=True, return_counts=True)
            group, term = np.divmod(of_group, len(terms))
            of_lang = group // len(source.dictionary) if by_source else group

            # The hash takes no empty names.
            names, distinct = Texts(pc.binary_join_element_wise(lang.dictionary, "", ":"), lower=False), Texts(terms, lower=False)
            name, digest = (t.hashes(t.offsets[:-1], t.offsets[1:]) for t in (names, distinct))
            found = {"digest": (mixed(digest[term] + CHAIN * name[of_lang]) >> np.uint64(64 - digest_bits)).view(np.int64), "docs": n_docs}
            if by_source:
                found |= {
                    "lang": lang.dictionary.take(pa.array(of_lang)), "source": source.dictionary.take(pa.array(group % len(source.dictionary))),
                    "term": terms.take(pa.array(term)).cast(pa.string()), "n": np.bincount(place, times).astype(np.int64)}
            yield pa.record_batch(found)

    return docs.mapInArrow(run, "digest long, docs long" + (", lang string, source string, term string, n long" if by_source else ""))


def kept_terms(counts: DataFrame, least_docs: int) -> DataFrame:
    """Terms in enough documents of a language: ``(lang, digest, term, n, sources)``.

    ``sources`` lists the occurrences by source.  ``term`` is NULL unless the
    digest has several texts.
    """

    def kept(rows: DataFrame, *term: str) -> DataFrame:
        by_source = rows.groupBy("lang", "source", "digest", *term).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        return by_source.groupBy("lang", "digest", *term).agg(
            F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("sources")).where(F.col("docs") >= least_docs)

    alike = stored(kept(counts), "kept_digests")
    shared = stored(texts_of(counts, alike).where("least < greatest").select("digest"), "shared_digests")
    split = kept(join_few(counts, shared, "digest", "left_semi"), "term")
    columns = ["lang", "digest", "term", "n", "sources"]
    return join_few(alike, shared, "digest", "left_anti").withColumn("term", F.lit(None).cast("string")).select(*columns).unionByName(split.select(*columns))


def texts_of(counts: DataFrame, digests: DataFrame) -> DataFrame:
    """The least and the greatest text of each of the given digests."""
    wanted = stored(digests.select("digest").distinct(), "wanted_digests")
    return join_few(counts.select("digest", "term"), wanted, "digest", "left_semi").groupBy("digest").agg(
        F.min("term").alias("least"), F.max("term").alias("greatest"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of the words in billionths, rounded down; exact for counts of any size."""
    whole = total + 2 * terms
    large = F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (n + 2).cast("decimal(20,0)"), whole.cast("decimal(20,0)"))
    return 1 + F.when(n < 9_000_000_000, F.call_function("div", SCALE * (n + 2), whole)).otherwise(large)


def pair_sums(terms: DataFrame, groups: DataFrame, blocks: int) -> DataFrame:
    """For every two sources of a language, the sum of the differences of all kept terms.

    ``terms`` has ``(lang, block, sources)`` with a share for each source that
    has the term; ``groups`` has each source's share of a term it lacks.
    """

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        names = right.column("source").combine_chunks()
        shares = np.repeat(right.column("absent").to_numpy()[:, None], max(1, len(left)), axis=1)
        if len(left):
            lists = left.column("sources").combine_chunks()
            lengths, items = pc.list_value_length(lists).to_numpy(), lists.flatten()
            shares[pc.index_in(items.field("source"), names).to_numpy(), np.repeat(np.arange(len(left)), lengths)] = items.field("share").to_numpy()
        one, other, value = [], [], []
        for i in range(len(names) - 1):
            gap, both = shares[i + 1 :] - shares[i], shares[i + 1 :] + shares[i]
            one.append(np.full(len(gap), i))
            other.append(np.arange(i + 1, len(names)))
            value.append((gap * gap // both).sum(axis=1) if len(left) else np.zeros(len(gap), np.int64))
        one, other, value = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (one, other, value))
        lang = right.column("lang").combine_chunks().take(pa.array(np.zeros(len(one), np.int64)))
        return pa.table({"lang": lang, "source": names.take(pa.array(one)), "item": names.take(pa.array(other)), "value": value})

    everywhere = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    halves = terms.groupBy("lang", "block").cogroup(everywhere.groupBy("lang", "block")).applyInArrow(compare, "lang string, source string, item string, value long")
    sums = halves.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    turned = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    return sums.select("lang", "value", F.explode(turned).alias("pair")).select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value")


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top: int = TOP_TERMS, digest_bits: int = 64) -> DataFrame:
    """Compare the sources of each language by the terms in at least ``least_docs`` of its documents.

    Terms are runs of letters and non-ASCII characters of the whole text, with
    A-Z in lower case.  A group is a language and source that occurs; NULL in
    either, or as text, is the empty string.  A term's share in a group or
    language is ``1 + floor(10^9 * (occurrences + 2) / (all occurrences of kept
    terms + 2 * kept terms))``, and two shares differ by ``floor((p - q)^2 / (p + q))``.

    Returns ``(lang, source, part, item, value, rank)``.  Part ``pair`` has the
    other sources of the language, with the sum of differences over all kept
    terms (0 without any).  Part ``term`` has the ``top`` terms that the group
    uses more than the language does.  Ranks start at 1, greatest value first,
    then by item.  Every row counts as a document, also without an id or with
    a repeated one; an empty table gives no rows.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    common = term_counts(texts, digest_bits, by_source=False).groupBy("digest").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    common = stored(common.select("digest"), "common_digests")
    counts = stored(join_few(term_counts(texts, digest_bits, by_source=True), common, "digest", "left_semi"), "term_counts")
    kept = stored(kept_terms(counts, least_docs), "kept_terms")

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    totals = kept.select("lang", F.explode("sources").alias("of")).groupBy("lang", "of.source").agg(F.sum("of.n").alias("total"))
    groups = texts.select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left").fillna(0)
    groups = stored(groups, "groups")

    used = kept.select("lang", "digest", "term", F.col("n").alias("lang_n"), F.explode("sources").alias("of")).select("*", "of.source", "of.n").drop("of")
    used = join_few(used, groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))

    blocks = -(-(groups.agg(F.max("terms")).first()[0] or 1) // BLOCK_TERMS)
    block = F.pmod(F.xxhash64("digest", "term"), F.lit(blocks)).alias("block")
    rows = used.groupBy("lang", "digest", "term").agg(F.collect_list(F.struct("source", F.col("p").alias("share"))).alias("sources")).select("lang", block, "sources")
    absent = F.when(F.col("terms") > 0, share(F.lit(0).cast("long"), F.col("total"), F.col("terms"))).otherwise(0).alias("absent")
    pairs = pair_sums(rows, groups.select("lang", "source", absent), blocks)

    q = share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    gap = F.col("p") - F.col("q")
    more = used.withColumn("q", q).where("p > q").withColumn("value", F.call_function("div", gap * gap, F.col("p") + F.col("q")))
    group = Window.partitionBy("lang", "source")
    # All terms that tie with the last one stay until their texts decide.
    first = stored(more.withColumn("place", F.rank().over(group.orderBy(F.desc("value")))).where(F.col("place") <= top).select(
        "lang", "source", "digest", "term", "value"), "first_terms")
    named = first.join(texts_of(counts, first.where("term IS NULL")), "digest", "left")
    terms = named.select("lang", "source", F.lit("term").alias("part"), F.coalesce("term", "least").alias("item"), "value")

    ranked = pairs.unionByName(terms).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top)).select("lang", "source", "part", "item", "value", "rank")


def divergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sources of all documents of a folder."""
    return source_divergence(read_documents(spark, data_dir))


SOURCE_DIVERGENCE_SQL = """
WITH docs AS (
  SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents),
words AS (
  SELECT row_no, lang, source, unnest(regexp_extract_all(text, '[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term FROM docs),
kept AS (
  SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT row_no) >= 10),
langs AS (SELECT lang, count(*) AS v, sum(n) AS total FROM kept GROUP BY lang),
used AS (
  SELECT w.lang, w.source, w.term, count(*) AS n FROM words w JOIN kept USING (lang, term) GROUP BY ALL),
totals AS (SELECT lang, source, sum(n) AS total FROM used GROUP BY ALL),
sources AS (
  SELECT d.lang, d.source, coalesce(t.total, 0) AS total, coalesce(l.v, 0) AS v
  FROM (SELECT DISTINCT lang, source FROM docs) d LEFT JOIN totals t USING (lang, source) LEFT JOIN langs l USING (lang)),
shares AS (
  SELECT s.lang, s.source, k.term, coalesce(u.n, 0) AS n,
         1 + (1000000000 * (coalesce(u.n, 0) + 2)::HUGEINT) // (s.total + 2 * s.v) AS p,
         1 + (1000000000 * (k.n + 2)::HUGEINT) // (l.total + 2 * l.v) AS q
  FROM sources s JOIN kept k USING (lang) JOIN langs l USING (lang) LEFT JOIN used u ON u.lang = s.lang AND u.source = s.source AND u.term = k.term),
pairs AS (
  SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(p.value, 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM found QUALIFY part = 'pair' OR rank <= 10
"""
