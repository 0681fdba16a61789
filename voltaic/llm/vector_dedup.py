"""Near copies among vectors, by a pivot-permutation index.

A few vectors of the table serve as pivots.  Every vector is described by its
nearest pivots in order, and an inverted list holds the vectors that have two
given pivots among their ``NEAREST``.  Vectors in one list therefore share
``SHARED`` pivots or more; they are compared in full, in tiles of a fixed size.
Two vectors that share several pairs of pivots meet in several lists and count
in the one of their first pair.

Equal vectors are one entry with a number of copies.  A tile returns a count
for each vector and links to one member of its group, never its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.tables import join_few, stored
from voltaic.operators.geo import connected_components
from voltaic.session import new_work_dir
from voltaic.sources.tables import read_table

COSINE = 0.93
SAMPLE = 2048  # vectors that the index is fitted on
PIVOTS = 128
PIVOT_COSINE = 0.6  # no two pivots are closer than that
NEAREST = 6
SHARED = 2
TILE_ROWS = 4096
ROWS_AT_ONCE = 256


def directions(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def spread_out(sample: list[list[float]]) -> np.ndarray:
    """Up to ``PIVOTS`` vectors of a sample, none close to another, as rows filled up with zeros.

    Two pivots in one family of near copies would be ordered by chance there.
    """
    chosen = np.zeros((PIVOTS, max(map(len, sample), default=1)))
    n = 0
    for vector in sample:
        row = np.zeros(chosen.shape[1])
        row[: len(vector)] = directions(pa.array([vector]))[0]
        if n < PIVOTS and (chosen[:n] @ row < PIVOT_COSINE).all():
            chosen[n], n = row, n + 1
    return chosen[: max(1, n)]


def columns_of(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


def digested(vectors: DataFrame) -> DataFrame:
    """Each vector with a 16-byte digest; NULL for one that is missing, empty or zero, or holds a NULL or a number that isn't finite."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = []
            for vector in batch.column("vector"):
                values = vector.values
                usable = values is not None and len(values) and not values.null_count
                numbers = values.to_numpy(zero_copy_only=False) + 0.0 if usable else np.zeros(1)  # -0.0 becomes 0.0
                digests.append(hashlib.blake2b(numbers.tobytes(), digest_size=16).digest() if np.isfinite(numbers).all() and numbers.any() else None)
            yield batch.append_column("digest", pa.array(digests, pa.binary()))

    return vectors.mapInArrow(run, f"{columns_of(vectors)}, digest binary")


def described(entries: DataFrame, pivots: np.ndarray) -> DataFrame:
    """The entries with their inverted lists (pairs of pivots) and their nearest pivots as a bitmap."""
    one, other = np.triu_indices(min(NEAREST, len(pivots)), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array(batch.column("vector").value_lengths())
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                known = pivots[:, :length]
                near = directions(part.column("vector"))[:, : known.shape[1]] @ known.T
                order = np.sort(np.argsort(-near, axis=1, kind="stable")[:, :NEAREST], axis=1)
                bits = np.zeros((len(part), PIVOTS), bool)
                np.put_along_axis(bits, order, True, axis=1)
                lists = pa.array(list(order[:, one] * PIVOTS + order[:, other]), pa.list_(pa.int64()))
                yield part.append_column("lists", lists).append_column("near", pa.array([row.tobytes() for row in np.packbits(bits, axis=1, bitorder="little")]))

    return entries.mapInArrow(run, f"{columns_of(entries)}, lists array<long>, near binary")


def groups_of(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """The first member of each of ``n`` nodes' groups, given their links ``(i, j)``."""
    first = np.arange(n)
    while True:
        low, new = np.minimum(first[i], first[j]), first.copy()
        for end in (first[i], first[j], i, j):
            np.minimum.at(new, end, low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, first):
            return first
        first = new


def linked(tiled: DataFrame, cosine: float) -> DataFrame:
    """Per tile and entry with links there: their number, and the first entry of its group."""

    def compare(tiles: pa.Table) -> pa.RecordBatch:
        rows, n = directions(tiles.column("vector").combine_chunks()), len(tiles)
        copies, entry, block, low, high, pivots = (tiles.column(c).to_numpy() for c in ("copies", "entry", "block", "low", "high", "list"))
        ends = pc.run_end_encode(tiles.column("tile").combine_chunks()).run_ends.to_numpy()
        tile = np.searchsorted(ends, np.arange(n), side="right")
        near = np.frombuffer(b"".join(tiles.column("near").to_pylist()), dtype=np.uint64).reshape(n, -1)
        # The pivots up to the second one of the list; a pair counts where it shares no others of them.
        near = near & np.packbits(np.arange(PIVOTS) <= pivots[:, None] % PIVOTS, axis=1, bitorder="little").view(np.uint64)
        count, one, other = np.zeros(n, np.int64), [], []
        for start in range(0, n, ROWS_AT_ONCE):
            i, j = np.nonzero(rows[start : start + ROWS_AT_ONCE] @ rows[start:].T >= cosine)
            i, j = i[i < j] + start, j[i < j] + start
            own = (tile[i] == tile[j]) & ((low[i] == high[i]) | (block[i] != block[j]))
            own[own] = np.bitwise_count(near[i[own]] & near[j[own]]).sum(axis=1) == SHARED
            i, j = i[own], j[own]
            np.add.at(count, i, copies[j])
            np.add.at(count, j, copies[i])
            first = groups_of(i, j, n)
            joined = np.flatnonzero(first != np.arange(n))
            one.append(joined)
            other.append(first[joined])
        found = np.flatnonzero(count)
        first = groups_of(np.concatenate(one), np.concatenate(other), n)
        return pa.record_batch({"entry": entry[found], "links": count[found], "first": entry[first[found]]})

    def together(tiles: pa.Table, ends: np.ndarray) -> Iterator[pa.Table]:
        """Small tiles of equally long vectors in one table, and each large one alone."""
        lengths, start = pc.list_value_length(tiles.column("vector")).to_numpy(), 0
        while start < len(tiles):
            alike = start + int(np.argmin(np.append(lengths[start:] == lengths[start], False)))
            last = max(np.searchsorted(ends, min(start + ROWS_AT_ONCE, alike), side="right") - 1, np.searchsorted(ends, start, side="right"))
            yield tiles.slice(start, ends[last] - start)
            start = ends[last]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            tiles = pa.Table.from_batches([batch])
            tiles = tiles if rest is None else pa.concat_tables([rest, tiles])
            ends = pc.run_end_encode(tiles.column("tile").combine_chunks()).run_ends.to_numpy()
            whole = int(ends[-2]) if len(ends) > 1 else 0  # the last tile may go on
            yield from map(compare, together(tiles.slice(0, whole), ends))
            rest = tiles.slice(whole)
        if rest is not None and len(rest):
            yield compare(rest)

    return tiled.repartition("tile").sortWithinPartitions("tile").mapInArrow(run, "entry long, links long, first long")


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 cosine: float = COSINE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Per vector the number of others it links with and the group that links put it in.

    Two vectors link when their labels are equal and not NULL, they have the
    same length and their cosine is at least ``cosine``.  A vector that is NULL,
    empty or zero, or holds a NULL or a number that isn't finite, links with
    nothing.  No pair below ``cosine`` is linked; of those at 0.93, about 3 in
    1,000 share too few pivots to be found, and fewer the closer they are.

    Returns ``(vec_id, n_links, component_id, kept)``, one row per input row;
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks
    the rows that have it.  A row that repeats an id is a vector of its own.  A
    row without an id has the group of the others, NULL if none of them has an
    id, and is kept only then.
    """
    spark = vectors.sparkSession
    given = digested(vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"), F.col(label_col).cast("string").alias("label")))
    given = stored(given.withColumn("digest", F.when(F.col("label").isNotNull(), F.col("digest"))), "vectors")
    alike = ["label", "digest"]
    usable = given.where("digest IS NOT NULL").withColumn("space", F.concat_ws(":", F.size("vector"), "label"))
    entries = usable.groupBy(*alike, "space").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"), F.first("vector").alias("vector"))
    entries = stored(entries.withColumn("entry", F.monotonically_increasing_id()), "entries")

    sample = entries.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(SAMPLE)
    pivots = spread_out([r["vector"] for r in sample.collect()])
    listed = described(entries.select("entry", "space", "copies", "vector"), pivots).withColumn("list", F.explode("lists")).drop("lists")
    sizes = listed.groupBy("space", "list").agg(F.count("*").alias("members")).where("members > 1").select("space", "list", F.ceil(F.col("members") / tile_rows).alias("blocks"))
    listed = join_few(listed, stored(sizes, "lists"), ["space", "list"]).withColumn("block", F.pmod(F.xxhash64("entry"), F.col("blocks")))
    # A long list is dealt into blocks, and every two blocks meet in a tile of their own.
    tiled = listed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).withColumn("tile", F.concat_ws(":", "list", "low", "high", "space"))
    links = stored(linked(tiled.select("tile", "list", "low", "high", "block", "entry", "copies", "near", "vector"), cosine), "links")

    counts = links.groupBy("entry").agg(F.sum("links").alias("links"))
    groups = connected_components(spark, counts.select(F.col("entry").alias("id")), links.where("entry <> first").select(
        F.col("entry").alias("src"), F.col("first").alias("dst")).distinct(), new_work_dir(spark, "components")).toDF("entry", "group")
    entries = stored(entries.drop("vector").join(counts, "entry", "left").join(groups, "entry", "left").withColumn("group", F.coalesce("group", "entry")), "grouped")
    least = entries.groupBy("group").agg(F.min("least").alias("component"))
    found = entries.join(least, "group").select(*alike, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component")
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component"))
    return given.drop("vector").join(found, alike, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_vectors_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all vectors of a folder."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
