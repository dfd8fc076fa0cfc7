"""Drawing documents that resemble a target corpus, by hashed word features.

Texts are bags of words and word pairs, each counted in the bucket that the CRC-32 of its UTF-8
bytes names.  A bucket's gain is the log ratio between its share of the target and of the corpus; a
document weighs the mean gain of its features, and keyed noise turns the heaviest documents into a
random draw without replacement.

The vocabulary has a head and a tail.  Frequent words are broadcast with their CRC state, from which
the CRC of any pair they begin continues; pairs of the most frequent words are broadcast with their
bucket.  All other features are hashed where they are met.  Which words are in the head changes the
speed only: every occurrence of every feature is counted, in one exact total per bucket.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.llm.word_hashes import text_column, text_slices
from vitrine.llm.workers import map_batches
from vitrine.session import new_run_dir
from vitrine.tables import table_path

# Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z.
_CHARACTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                    for c in range(256))
# A word is frequent if a task meets it in this share of its words, so a task reports at most
# 1 / HEAD_SHARE words.  The head holds HEAD_WORDS words, and the pairs of its first PAIRED words.
HEAD_SHARE = 1e-5
HEAD_WORDS = 100_000
PAIRED = 1_000
_COUNTED = 1_000_000  # distinct words that a task counts at a time


def text_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_CHARACTERS).split()


def _after_zero_bytes(longest: int) -> np.ndarray:
    """[n, k, v]: what becomes of the value v in byte k of a CRC-32 register after n zero bytes."""
    register = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    found = [register]
    for _ in range(longest):
        for _ in range(8):
            register = (register >> 1) ^ np.where(register & 1, np.uint32(0xEDB88320), np.uint32(0))
        found.append(register)
    return np.array(found)


_LONGEST = 64
_ZEROS = _after_zero_bytes(_LONGEST)


def join_crcs(first: np.ndarray, second: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """CRC-32 of joined texts from those of their halves; ``size`` is the second's length, 64 at most."""
    moved = _ZEROS[size, 0, first & 255]
    for k in range(1, 4):
        moved = moved ^ _ZEROS[size, k, (first >> (8 * k)) & 255]
    return moved ^ second


class Vocabulary:
    """CRC states of frequent words and buckets of frequent pairs; hashes all other features directly."""

    def __init__(self, words: list[bytes], buckets: int):
        self.buckets = buckets
        self.rank = {word: i for i, word in enumerate(words)}
        self.crcs = np.array([*map(crc32, words), 0], dtype=np.uint32)  # the last one stands for rare words
        self.sizes = np.array([*map(len, words), 0])
        first, second = self.crcs[:-1][:PAIRED, None], self.crcs[:-1][None, :PAIRED]
        begun = join_crcs(first, np.uint32(crc32(b" ")), 1)
        fits = np.minimum(self.sizes[:-1][None, :PAIRED], _LONGEST)
        self.pairs = (join_crcs(begun, second, fits) % buckets).astype(np.int64)
        self.paired = np.zeros(len(words) + 1, bool)
        self.paired[:PAIRED] = self.sizes[:PAIRED] <= _LONGEST
        self.paired[-1] = False

    def features(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Buckets of all words, and of all pairs of neighbours (one less)."""
        ranks = np.fromiter(map(self.rank.get, words, repeat(-1)), np.int64, len(words))
        crcs, sizes = self.crcs[ranks], self.sizes[ranks]
        rare = np.flatnonzero(ranks < 0)
        some = [words[i] for i in rare.tolist()]
        crcs[rare], sizes[rare] = np.fromiter(map(crc32, some), np.uint32, len(some)), [*map(len, some)]
        pairs = np.empty(max(len(words) - 1, 0), dtype=np.int64)
        paired = self.paired[ranks]
        known = paired[:-1] & paired[1:]
        pairs[known] = self.pairs[ranks[:-1][known], ranks[1:][known]]
        rest = np.flatnonzero(~known)
        begun = join_crcs(crcs[rest], np.uint32(crc32(b" ")), 1)
        fits = np.minimum(sizes[rest + 1], _LONGEST)
        pairs[rest] = join_crcs(begun, crcs[rest + 1], fits) % self.buckets
        for i in np.flatnonzero(sizes[1:] > _LONGEST).tolist():
            pairs[i] = crc32(words[i + 1], crc32(b" ", int(crcs[i]))) % self.buckets
        return crcs.astype(np.int64) % self.buckets, pairs


def _sliced_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Words of bounded slices of the texts, with the number of words of each text."""
    for first, stop in text_slices(texts):
        found = [text_words(t) for t in texts[first:stop].to_pylist()]
        yield np.array([*map(len, found)]), list(chain.from_iterable(found))


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words that make up at least HEAD_SHARE of the task's words."""
    counts, total = Counter(), 0
    for batch in batches:
        for _, words in _sliced_words(text_column(batch.column(0))):
            total += len(words)
            counts.update(words)
            if len(counts) > _COUNTED:  # forget what is rare so far
                counts = Counter({w: n for w, n in counts.items() if n > HEAD_SHARE * total + 1})
    found = [(w, n) for w, n in counts.items() if n >= HEAD_SHARE * total and n > 1]
    yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.binary()), pa.array([n for _, n in found], pa.int64())],
                                     names=["word", "n"])


def _head_vocabulary(texts: DataFrame, buckets: int):
    """Broadcast vocabulary of the texts' most frequent words, the most frequent first."""
    found = map_batches(texts, _frequent, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    most = [bytes(r.word) for r in found.orderBy(F.desc("n"), "word").limit(HEAD_WORDS).collect()]
    return texts.sparkSession.sparkContext.broadcast(Vocabulary(most, buckets))


def _bucket_totals(texts: DataFrame, head, buckets: int) -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for sizes, words in _sliced_words(text_column(batch.column(0))):
                single, pairs = head.value.features(words)
                inside = np.ones(len(words), bool)
                inside[np.cumsum(sizes)[sizes > 0] - 1] = False  # a text's last word begins no pair
                totals += np.bincount(single, minlength=buckets)
                totals += np.bincount(pairs[inside[:-1]], minlength=buckets)
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[some])], names=["bucket", "n"])

    totals = np.zeros(buckets, dtype=np.int64)
    for row in map_batches(texts, count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed bucket shares, target to corpus, rounded down."""
    n, s, t = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + n) / ((a + 1.0) * (t + n))))
                     for a, b in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def _weigh(head, gains: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, sums = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for sizes, words in _sliced_words(text_column(batch.column(1))):
                single, pairs = head.value.features(words)
                ends = np.cumsum(sizes)
                gained = gains[single]
                gained[:-1] += gains[pairs]
                inner = ends[(sizes > 0) & (ends < len(words))] - 1
                gained[inner] -= gains[pairs[inner]]
                sums.append(np.diff(np.concatenate(([0], np.cumsum(gained)))[np.concatenate(([0], ends))]))
                counts.append(sizes)
            n_words = np.concatenate(counts)
            n_features = np.maximum(2 * n_words - 1, 0)
            weight = np.concatenate(sums) // np.maximum(n_features, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (n_words, n_features, weight))],
                                             names=["doc_id", "n_words", "n_features", "weight"])
    return weigh


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7,
             buckets: int = 10_000, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``percent`` % of the documents with ``min_words`` words or more, favouring target-like ones.

    One row per input row: doc_id, n_features, weight, score and rank.  ``target`` has a column of the
    same name ``text``.  The score is the weight plus Gumbel noise keyed by ``seed`` and the id, both in
    thousandths; ranks 1, 2, 3 and so on go to the highest scores, ties to the smaller id, and rows that
    are not drawn have a NULL rank.

    NULL and empty texts have no features and weight 0.  Very long texts count in full.  Repeated rows
    are counted, weighed and drawn one by one; rows with a NULL id share one noise value and come first
    among ties.  Empty tables, either of them, work: without a target all gains follow from the corpus.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(text).alias("text"))
    head = _head_vocabulary(texts, buckets)
    gains = bucket_gains(_bucket_totals(texts, head, buckets),
                         _bucket_totals(target.select(F.col(text).alias("text")), head, buckets))
    weighed = map_batches(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")),
                          _weigh(head, gains), "doc_id long, n_words long, n_features long, weight long")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    folder = new_run_dir(spark, "resampling")
    (weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
     .withColumn("eligible", F.col("n_words") >= min_words).write.parquet(folder))
    scored = spark.read.parquet(folder)

    # Scores are whole thousandths of logarithms, so their distinct values stay few at any size.
    tally = scored.where("eligible").groupBy("score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("score"))
    ahead = tally.select(F.col("score").alias("of"), (F.sum("n").over(higher) - F.col("n")).alias("ahead"))
    drawn = tally.agg(F.floor(percent * F.coalesce(F.sum("n"), F.lit(0)) / 100).alias("drawn"))
    place = F.row_number().over(Window.partitionBy("score", "eligible").orderBy("doc_id", "n_features", "weight"))
    rank = F.col("ahead") + F.col("place")
    return (scored.withColumn("place", place)
            .join(F.broadcast(ahead), F.col("eligible") & (F.col("score") == F.col("of")), "left")
            .join(F.broadcast(drawn))
            .select(F.col("doc_id").alias(doc_id), "n_features", "weight", "score",
                    F.when(rank <= F.col("drawn"), rank).cast("long").alias("rank")))


def documents_like_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """Draw a quarter of the documents with at least 20 words, favouring those that read like the benchmark."""
    read = lambda name: spark.read.parquet(table_path(tables, name))
    return resample(read("documents"), read("benchmark"))
