"""Exact n-gram Jaccard join of all documents, and the groups that its links form.

Documents with the same shingles are one set.  Sets meet in tiles: a tile
holds the sets of two neighbouring size bands that share a key.  A key is made
of ``ROWS`` minima of the set under random orders; two sets that must link
share none of their ``BANDS`` keys with a chance below 1e-9.  In a tile, hashed
bitmaps bound the overlap of two sets from above, and only pairs that pass the
bound are compared exactly, as sorted arrays of shingles.

Large groups of near copies never give all their pairs.  Every set is first
compared with one hub, then with its likeliest partner in each tile, and only
sets that are in different groups after that are paired with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.tables import join_few, read_documents, stored, without_rejected
from voltaic.llm.words import SPACED, Texts, chained, mixed, slices
from voltaic.operators.geo import connected_components
from voltaic.session import new_work_dir

SHINGLE_WORDS = 5
SHARE = 75  # links from this percentage of the union on
BANDS, ROWS = 40, 3
BITMAP_WORDS = 32  # 64-bit words of a set's bitmap
TILE_ROWS = 2000
ORDERS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))


def shingle_sets(batch: pa.RecordBatch, k: int) -> Iterator[np.ndarray]:
    """Each row's distinct shingles, as a sorted array of hashes."""
    texts = Texts(batch.column("text"))
    starts, ends, first = texts.words(SPACED)
    words = texts.hashes(starts, ends)
    for a, b in zip(first[:-1], first[1:]):
        yield np.unique(chained(words[a:b], min(k, b - a))) if b > a else words[:0]


def keys_of(shingles: np.ndarray) -> np.ndarray:
    """``BANDS`` keys of a set, each of ``ROWS`` minima."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    salt, odd = ORDERS.astype(np.uint32)[:, None], (ORDERS >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
    least = np.full(len(ORDERS), 0xFFFFFFFF, dtype=np.uint32)
    for part in np.array_split(short, -(-len(short) // 4096)):
        np.minimum(least, ((part ^ salt) * odd).min(axis=1), out=least)
    bands = least.astype(np.uint64).reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for column in bands.T:
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key


def bitmap_of(shingles: np.ndarray) -> bytes:
    bits = np.zeros(BITMAP_WORDS * 64, dtype=np.uint8)
    bits[shingles % np.uint64(BITMAP_WORDS * 64)] = 1
    return np.packbits(bits).tobytes()


SIGNATURES = "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>, bitmap binary"


def signatures(docs: DataFrame, k: int) -> DataFrame:
    """Per document its set's size, 128-bit hash, keys and bitmap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = list(shingle_sets(batch, k))
            names = np.array([[mixed(s).sum(dtype=np.uint64), mixed(s ^ ORDERS[0]).sum(dtype=np.uint64)] for s in sets], dtype=np.uint64).view(np.int64)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_a": names[:, 0], "set_b": names[:, 1],
                "keys": pa.array([keys_of(s).view(np.int64) if len(s) else None for s in sets], pa.list_(pa.int64())),
                "bitmap": pa.array([bitmap_of(s) if len(s) else None for s in sets], pa.binary()),
            })

    return docs.mapInArrow(run, SIGNATURES)


def sets_of(docs: DataFrame, k: int) -> DataFrame:
    """Per document its sorted shingle hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = [s.view(np.int64) for s in shingle_sets(batch, k)]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "shingles": pa.array(sets, pa.list_(pa.int64()))})

    return docs.mapInArrow(run, "doc_id long, shingles array<long>")


def linked(pairs: DataFrame, sets: DataFrame, share: int) -> DataFrame:
    """The pairs ``(a, b)`` whose intersection is at least ``share`` percent of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = batch.column("x"), batch.column("y")
            keep = []
            for i in range(len(batch)):
                one, other = x[i].values.to_numpy().view(np.uint64), y[i].values.to_numpy().view(np.uint64)
                place = np.minimum(np.searchsorted(other, one), len(other) - 1)
                both = int(np.count_nonzero(other[place] == one))
                keep.append(100 * both >= share * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one, other = (sets.select(F.col("doc_id").alias(i), F.col("shingles").alias(s)) for i, s in (("a", "x"), ("b", "y")))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def size_band(n: Column, share: int) -> Column:
    """Sets that can link are in the same band or in neighbouring ones."""
    return F.floor(F.log(n) / F.log(F.lit(100 / share)) + 1e-9)


def tiles(rows: DataFrame, share: int) -> DataFrame:
    """``rows`` copied to the tiles where they meet all sets they could link with.

    A key with more than ``TILE_ROWS`` rows is dealt into blocks, and every two
    blocks meet in a tile of their own.
    """
    blocks = rows.groupBy("key").agg(F.ceil(F.count("*") / TILE_ROWS).alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    band = size_band(F.col("n"), share)
    band = F.explode(F.array(F.struct(band.alias("band"), F.lit(True).alias("own")), F.struct((band + 1).alias("band"), F.lit(False).alias("own"))))
    return (
        rows.join(blocks, "key").withColumn("block", block).withColumn("other", other).withColumn("band", band)
        .select(F.xxhash64("key", "band.band", F.least("block", "other"), F.greatest("block", "other")).alias("tile"), "doc_id", "group", "n", "band.own", "bitmap")
    )


def possible_pairs(tiled: DataFrame, share: int, likeliest: bool) -> DataFrame:
    """Pairs of sets of different groups in one tile whose bitmaps allow a link.

    With ``likeliest``, each set's pair with the greatest possible overlap alone.
    """

    def compare(tile: np.ndarray, doc: np.ndarray, group: np.ndarray, n: np.ndarray, own: np.ndarray, bits: np.ndarray) -> Iterator[pa.RecordBatch]:
        def pairs(i: np.ndarray, j: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch({"a": np.minimum(doc[i], doc[j]), "b": np.maximum(doc[i], doc[j])})

        greatest, partner = np.zeros(len(tile)), np.arange(len(tile))
        shift, left = 1, np.arange(len(tile) - 1)
        while len(left := left[left + shift < len(tile)]) and len(left := left[tile[left] == tile[left + shift]]):
            # Two sets of the band below meet in that band's own tile.
            i = left[(group[left] != group[left + shift]) & (own[left] | own[left + shift])]
            for i in np.array_split(i, -(-max(1, len(i)) // 50_000)):
                j = i + shift
                both = n[i] + n[j]
                most = (both - np.bitwise_count(bits[i] ^ bits[j]).sum(axis=1, dtype=np.int64)) // 2
                ok = 100 * most >= share * (both - most)
                i, j, overlap = i[ok], j[ok], most[ok] / (both - most)[ok]
                if not likeliest:
                    yield pairs(i, j)
                for one, other in ((i, j), (j, i)):
                    better = overlap > greatest[one]
                    greatest[one[better]], partner[one[better]] = overlap[better], other[better]
            shift += 1
        if likeliest:
            one = np.flatnonzero(greatest)
            yield pairs(one, partner[one])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            part = pa.Table.from_batches([batch])
            part = part if rest is None else pa.concat_tables([rest, part])
            tile = part.column("tile").to_numpy()
            whole = int(np.searchsorted(tile, tile[-1])) if len(tile) else 0
            yield from columns(part.slice(0, whole))
            rest = part.slice(whole)
        if rest is not None:
            yield from columns(rest)

    def columns(part: pa.Table) -> Iterator[pa.RecordBatch]:
        if len(part) > 1:
            bits = np.frombuffer(b"".join(part.column("bitmap").to_pylist()), dtype=np.uint64).reshape(len(part), BITMAP_WORDS)
            yield from compare(*(part.column(c).to_numpy() for c in ("tile", "doc_id", "group", "n", "own")), bits)

    return tiled.repartition("tile").sortWithinPartitions("tile").mapInArrow(run, "a long, b long").distinct()


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = SHINGLE_WORDS, share: int = SHARE) -> DataFrame:
    """Per document the size of its shingle set and the group that links put it in.

    Words are runs of characters other than space and ASCII white space, with
    A-Z in lower case.  The set has the distinct sequences of ``k`` words; a
    shorter text is one sequence.  Two documents link when their sets' overlap
    is at least ``share`` percent of the union.  A NULL, empty or blank text
    has no shingles and links with nothing.

    Returns ``(doc_id, n_shingles, component_id)``, one row per input row;
    ``component_id`` is the smallest id reachable by links, the document's own
    included.  Rows may repeat an id if they repeat its text.  A row without an
    id is in the group of its text, or has a NULL group if no other row has it.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    signed = stored(signatures(docs, k), "signatures")
    same_set = signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("set_id"))
    same_set = stored(same_set, "sets")

    # Keys that two or more sets share, each with its smallest set as hub.
    keys = join_few(signed, same_set.select(F.col("set_id").alias("doc_id")), "doc_id", "left_semi").select("doc_id", F.explode("keys").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.count("*").alias("sets")).where("sets > 1").drop("sets")
    shared = stored(keys.join(hubs, "key"), "shared_keys")
    near = stored(shared.select("doc_id").distinct(), "near_ids")
    sets = stored(sets_of(join_few(docs, near, "doc_id", "left_semi"), k).dropDuplicates(["doc_id"]), "shingles")

    star = shared.groupBy("doc_id").agg(F.min("hub").alias("hub")).where("hub < doc_id").select(F.col("hub").alias("a"), F.col("doc_id").alias("b"))
    links = stored(linked(star, sets, share), "hub_links")
    nodes = near.select(F.col("doc_id").alias("id"))

    def groups_of(links: DataFrame, id_col: str) -> DataFrame:
        return stored(connected_components(spark, nodes, links.toDF("src", "dst"), new_work_dir(spark, "components")).toDF(id_col, "group"), "groups")

    bits = signed.select("doc_id", F.col("n_shingles").alias("n"), "bitmap").dropDuplicates(["doc_id"])
    for likeliest in (True, False):
        grouped = shared.select("key", "doc_id").join(groups_of(links, "doc_id"), "doc_id")
        open_keys = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("key")
        tiled = tiles(grouped.join(open_keys, "key").join(bits, "doc_id"), share)
        pairs = stored(possible_pairs(tiled, share, likeliest), "pairs")
        links = links.unionByName(stored(linked(pairs, sets, share), "tile_links"))
    groups = groups_of(links, "set_id")

    members = same_set.join(groups, "set_id", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("group", "set_id").alias("component_id"))
    return signed.select("doc_id", "n_shingles", "set_a", "set_b").join(members, ["set_a", "set_b", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id.

    Documents with a missing or repeated id, or a negative one, stay only if their group has no other.
    """
    def rejected(rows: DataFrame) -> DataFrame:
        groups = stored(near_copies(rows), "groups").select("doc_id", "component_id")
        # A negative id may stand in for a missing or repeated one.
        unsure = groups.where("component_id < 0")
        stays = unsure.groupBy("component_id").agg(F.coalesce(F.min(F.when(F.col("doc_id") >= 0, F.col("doc_id"))), F.min("doc_id")).alias("stays"))
        return groups.where("component_id >= 0 AND component_id != doc_id").select("doc_id").unionByName(
            unsure.join(stays, "component_id").where("doc_id != stays").select("doc_id"))

    return without_rejected(docs, rejected)


def near_copies_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents of a folder."""
    return near_copies(read_documents(spark, data_dir))
