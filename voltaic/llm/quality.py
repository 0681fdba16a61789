"""A text quality classifier: averaged subword embeddings with a softmax output.

A text's features are its words, its pairs of neighbouring words and its
character n-grams, each hashed to one of ``BUCKETS`` learned vectors.  A text
is the average of its features' vectors, which a softmax turns into label
probabilities.  Vectors and output weights are trained by stochastic gradient
descent in numpy on a bounded sample of labelled texts.  Because both average
and output are linear, the trained model is one number per bucket, and scoring
a text is a mean of looked-up numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.tables import join_few, read_documents, stored, without_rejected
from voltaic.llm.words import CHAIN, SPACED, Texts, mixed, slices
from voltaic.sources.tables import read_table

BUCKETS = 1 << 16
NGRAM_BYTES = (3, 4)
DIMENSIONS = 8
EPOCHS = 8
RATE = 0.2
EXAMPLES = 4000
ACCEPTED = 0.7
SEED = 7


def features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each kind of feature of all rows: its buckets, and the index of each row's first one (rows + 1)."""
    starts, ends, first = texts.words(SPACED)
    words = texts.hashes(starts, ends)
    last = np.uint64(BUCKETS - 1)
    yield (words & last).astype(np.int64), first
    if len(words):
        before = np.concatenate([words[:1], words[:-1]])
        # The same word twice in a row is one feature, whatever the word.
        pairs = np.where(before == words, np.uint64(1), mixed(before * CHAIN + words))
        begins = first[:-1][first[:-1] < first[1:]]
        pairs[begins] = mixed(words[begins])
        yield (pairs & last).astype(np.int64), first
    data = texts.data.astype(np.uint32)
    for n in NGRAM_BYTES:
        if len(data) >= n:
            grams = np.zeros(len(data), np.uint32)
            for i in range(n):
                grams[: len(data) - i] |= data[i:] << np.uint32(8 * i)
            # An n-gram that runs into the next text is not one of either.
            inside = np.ones(len(data), dtype=bool)
            for i in range(1, n):
                cut = texts.offsets[1:] - i
                inside[cut[cut >= 0]] = False
            buckets = ((grams[inside] * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64)
            yield buckets, np.concatenate([[0], np.cumsum(inside)])[texts.offsets]


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[first[1:]] - total[first[:-1]]


def train(examples: list[tuple[np.ndarray, np.ndarray, int]]) -> tuple[np.ndarray, float]:
    """One number per bucket and a constant, whose sum over a text's mean is the log odds of label 1.

    Each example has its distinct buckets, their shares of its features, and
    its label.  Without examples of both labels every text scores as the
    examples do, or 1 if there are none.
    """
    labels = np.array([y for _, _, y in examples])
    if len(set(labels.tolist())) < 2:
        return np.zeros(BUCKETS), 30.0 if labels.all() else -30.0
    rng = np.random.default_rng(SEED)
    vectors = rng.uniform(-0.5, 0.5, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    output, constant = rng.normal(0, 1, (2, DIMENSIONS)), np.zeros(2)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in rng.permutation(len(examples)):
            bucket, share, label = examples[i]
            share = share.astype(np.float64)
            hidden = share @ vectors[bucket]
            odds = output @ hidden + constant
            odds = np.exp(odds - odds.max())
            error = -odds / odds.sum()
            error[label] += 1
            # A step moves the text's average, not each vector, by the rate, so long texts learn as fast as short ones.
            step = rate * (error @ output)
            output += rate * np.outer(error, hidden)
            constant += 0.1 * rate * error
            vectors[bucket] += np.outer(share / (share @ share), step)
    weights = output[1] - output[0]
    return vectors @ weights, float(constant[1] - constant[0])


def examples_of(labelled: DataFrame) -> DataFrame:
    """The features of labelled texts (``doc_id``, ``text``, ``label``): distinct buckets and their shares."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = list(features(Texts(batch.column("text"), lower=False)))
            buckets, shares = [], []
            for i in range(len(batch)):
                own, n = np.unique(np.concatenate([b[f[i] : f[i + 1]] for b, f in found]), return_counts=True)
                buckets.append(own.astype(np.int32).tobytes())
                shares.append((n / max(1, n.sum())).astype(np.float32).tobytes())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "buckets": buckets, "shares": shares, "label": batch.column("label")})

    return labelled.select("doc_id", "text", "label").mapInArrow(run, "doc_id long, buckets binary, shares binary, label long").where("length(buckets) > 0")


def trained_on(examples: DataFrame) -> tuple[np.ndarray, float]:
    """Train in one task, which is enough for a bounded sample; only the model comes to the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = [(np.frombuffer(buckets.as_py(), np.int32), np.frombuffer(shares.as_py(), np.float32), label.as_py())
                    for batch in batches for buckets, shares, label in zip(*(batch.column(c) for c in ("buckets", "shares", "label")))]
        numbers, constant = train(gathered)
        yield pa.record_batch({"numbers": [numbers.tobytes()], "constant": [constant]})

    model = examples.repartition(1).sortWithinPartitions("doc_id", "buckets", "shares").mapInArrow(run, "numbers binary, constant double").first()
    return (np.frombuffer(model["numbers"]), model["constant"]) if model else train([])


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure the classifier on: a quarter of all ids."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def training_labels(labels: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """About ``examples`` labelled documents to learn from, ``(doc_id, label)``, chosen by a hash of their id.

    Both labels are drawn with the same share, so their ratio, and with it what
    a score means, does not depend on the number of labels.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").cast("long").alias("label"))
    usable = usable.dropDuplicates(["doc_id"])
    share = min(1.0, examples / max(1, usable.count()))
    return usable.where(F.pmod(F.xxhash64("doc_id", F.lit("example")), F.lit(1_000_000)) / 1_000_000 < share)


def train_quality(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> tuple[np.ndarray, float]:
    """A model from about ``examples`` documents in the ratio of their labels."""
    return trained_on(examples_of(join_few(docs.select("doc_id", "text"), stored(training_labels(labels, examples), "examples"), "doc_id")))


def scored(docs: DataFrame, model: tuple[np.ndarray, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` of every row; a NULL or empty text scores by the model's constant alone."""
    numbers, constant = model[0].astype(np.float32), model[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            total, count = np.zeros(len(batch)), np.zeros(len(batch))
            for buckets, first in features(Texts(batch.column("text"), lower=False)):
                total += sums(numbers[buckets], first)
                count += np.diff(first)
            odds = np.clip(total / np.maximum(1, count) + constant, -30, 30)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": 1 / (1 + np.exp(-odds))})

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that a classifier trained on ``labels`` rejects."""
    model = train_quality(docs, labels)
    return without_rejected(docs, lambda rows: scored(rows, model).where("predicted = 0"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents of a folder, learned from its labels."""
    docs = read_documents(spark, data_dir)
    return scored(docs, train_quality(docs, read_table(spark, data_dir, "labels")))
