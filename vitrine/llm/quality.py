"""Document quality: text statistics and a log-likelihood ratio against trusted documents.

Words and three-word windows are hashed into a fixed number of buckets.  One multinomial is counted over
the whole corpus, another over documents that were labelled good; a document's score is its mean
log-likelihood ratio per feature, so long and short documents compare.  All steps are built-in
column expressions.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.tables import table_path

WORD_CHARACTER = r"[^\x20\x09-\x0D]"
BUCKETS = 1 << 14
MIN_SCORE = -0.08
MAX_TRUSTED = 20_000


def _replace_each(text: Column, characters: str, by: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(by))
    return text


def split_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for NULL or blank text."""
    spaced = _replace_each(F.coalesce(text, F.lit("")), "\t\n\x0b\f\r", " ")
    return F.array_remove(F.split(spaced, " "), "")


def with_hashes(docs: DataFrame, words: str) -> DataFrame:
    """Add ``_h``, the hash of every word, and ``_w``, that of every three-word window."""
    hashed = docs.withColumn("_h", F.transform(words, lambda w: F.xxhash64(w)))
    windows = F.transform(F.slice("_h", 3, F.greatest(F.size("_h") - 2, F.lit(0))),
                          lambda h, i: F.xxhash64(F.get("_h", i), F.get("_h", i + 1), h))
    return hashed.withColumn("_w", windows)


def fit_weights(docs: DataFrame, trusted_ids: DataFrame, buckets: int = BUCKETS, smoothing: float = 1.0,
                max_trusted: int = MAX_TRUSTED, doc_id: str = "doc_id", text: str = "text") -> list[float]:
    """Log ratio of trusted to raw probability for each of ``buckets`` (a power of two) buckets.

    The raw multinomial counts every document.  The trusted one counts the documents named in the
    first column of ``trusted_ids``, at most ``max_trusted`` of them (those with the smallest hashes
    of their ids), so their ids can be broadcast.  Without any text all weights are 0.
    """
    key = F.col(trusted_ids.columns[0]).cast("long")
    ids = (trusted_ids.select(key.alias("_trusted")).where("_trusted is not null").distinct()
           .orderBy(F.xxhash64("_trusted"), "_trusted").limit(max_trusted))
    texts = docs.select(F.col(doc_id).cast("long").alias("_id"), F.col(text).alias("_text"))
    known = texts.join(F.broadcast(ids), F.col("_id") == F.col("_trusted"), "left")
    hashed = with_hashes(known.select("_trusted", split_words(F.col("_text")).alias("_words")), "_words")
    counts = (hashed.select(F.col("_trusted").isNotNull().cast("long").alias("good"), F.explode(F.concat("_h", "_w")).alias("h"))
              .groupBy(F.col("h").bitwiseAND(F.lit(buckets - 1).cast("long")).alias("bucket")).agg(F.count(F.lit(1)).alias("raw"), F.sum("good").alias("good")).collect())
    raw, good = ({r["bucket"]: r[name] for r in counts} for name in ("raw", "good"))
    all_raw, all_good = (sum(x.values()) + smoothing * buckets for x in (raw, good))
    return [math.log((good.get(b, 0) + smoothing) / all_good) - math.log((raw.get(b, 0) + smoothing) / all_raw)
            for b in range(buckets)]


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words to every row.

    word_chars counts code points in words, n_symbols the characters ``#*$%&|<>``, n_dup_lines the
    lines holding a word that equal an earlier line, n_repeat_words the words in three-word windows
    found at least twice, first occurrences included.  NULL reads as the empty text, with zeros.
    The word and window hashes stay in ``_h`` and ``_w``.
    """
    kept = [F.col(c) for c in docs.columns]
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(
        *kept, split_words(F.col(text)).alias("_words"),
        (F.octet_length(body) - F.octet_length(_replace_each(body, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        F.filter(F.split(body, "\n"), lambda x: F.rlike(x, F.lit(WORD_CHARACTER))).alias("_lines"))
    counted = split.select(
        *kept, "_words", "n_symbols", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"))
    hashed = with_hashes(counted, "_words").drop("_words")
    # Where a window repeats, each becomes one long: its hash with the low bits replaced by its
    # position, in as many bits as the text needs.  Sorting them puts equal windows side by side.
    room = F.pow(F.lit(2.0), F.ceil(F.log2(F.greatest("n_words", F.lit(2)).cast("double")))).cast("long")
    mask = F.coalesce(-room, F.lit(-1).cast("long"))
    repeats = F.size(F.array_distinct("_w")) < F.size("_w")
    placed = hashed.withColumn("_mask", mask).withColumn("_keys", F.when(repeats, F.sort_array(F.transform(
        "_w", lambda w, i: w.bitwiseAND(F.col("_mask")).bitwiseOR(i.cast("long"))))).otherwise(F.array().cast("array<long>")))

    def equal(key: Column, other: Column) -> Column:
        differing = key.bitwiseXOR(F.get("_keys", other)).bitwiseAND(F.col("_mask"))
        return F.coalesce(differing == 0, F.lit(False))

    starts = placed.withColumn("_at", F.transform(
        F.filter("_keys", lambda key, i: equal(key, i + 1) | equal(key, i - 1)),
        lambda key: key.bitwiseAND(F.bitwise_not(F.col("_mask")))))
    covered = F.array_distinct(F.concat("_at", F.transform("_at", lambda i: i + 1), F.transform("_at", lambda i: i + 2)))
    return starts.select(*kept, "_h", "_w", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         F.size(covered).cast("long").alias("n_repeat_words"))


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, min_score: float = MIN_SCORE, buckets: int = BUCKETS,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add the text statistics, ``base_failed``, ``score`` and ``kept`` to every document.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated three-word windows.
    ``score``: mean log-likelihood ratio per word and three-word window between trusted documents and the
    corpus, 0 for a text without words.  ``kept``: not failed and ``score`` at least ``min_score``.
    The verdict depends on the text alone, so repeated rows share it; NULL ids are judged like any
    other.  Existing columns of these names are replaced.
    """
    weights = fit_weights(docs, trusted_ids, buckets, doc_id=doc_id, text=text)
    added = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score", "kept")
    told = text_statistics(docs.drop(*added), text)
    table = F.lit(np.array(weights))  # one constant of `buckets` doubles
    mask = F.lit(buckets - 1).cast("long")

    def total(hashes: str) -> Column:
        return F.aggregate(hashes, F.lit(0.0), lambda s, h: s + F.coalesce(F.get(table, h.bitwiseAND(mask).cast("int")), F.lit(0.0)))

    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    scored = told.withColumns({"base_failed": failed, "score": (total("_h") + total("_w")) / F.greatest(F.size("_h") + F.size("_w"), F.lit(1))})
    judged = scored.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score))
    # A filter on the verdict would be pushed below and repeat the expressions above in itself, many
    # times over; it stays above a generator.
    return judged.select(*(c for c in docs.columns if c not in added), F.inline(F.array(F.struct(*added))))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of documents labelled as good and not toxic."""
    return labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).select("doc_id")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality verdict with its statistics for every document."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    trusted = trusted_documents(spark.read.parquet(table_path(tables, "labels")))
    return judge_quality(docs, trusted).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                               "n_repeat_words", "base_failed", "kept", "score")
