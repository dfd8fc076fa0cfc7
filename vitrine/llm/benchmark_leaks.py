"""Finding benchmark items inside documents, by latent semantic retrieval.

1. Words are hashed into buckets and weighted by their inverse document frequency in the corpus.
2. A randomised singular value decomposition of the benchmark's TF-IDF passages, computed by Spark from
   products over all passages, gives a latent space of far fewer dimensions than passages.
3. Document passages of 32 words, starting every 16, are folded into the space and compared with the
   items by cosine.  Literal copies do not depend on it: they are also found by the item's rarest
   three-word sequences.
4. Around each candidate, the longest common subsequence of item and document, weighted like the
   words, shows how much of the item is there.  An item that is mostly there is a leak; a paraphrase
   that keeps at least half of it is one if the item's answer is there too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.storage import stored
from vitrine.llm.word_hashes import Words, ngrams, text_column, text_slices
from vitrine.llm.workers import map_batches, ship_package
from vitrine.session import new_run_dir
from vitrine.tables import table_path

BUCKETS, RANK, STEP = 1 << 18, 64, 16
# Random directions beyond the rank, and passes over the passages; both sharpen the decomposition.
EXTRA, PASSES = 8, 3
# Least cosine of a candidate in the latent space, and by its words alone.
MIN_LATENT, MIN_COSINE = 0.5, 0.25
COPIED, PARAPHRASED = 0.8, 0.5
SEQUENCE, SEQUENCES = 3, 8
ITEMS_PER_SEARCH = 5_000
_MATCH = "array<struct<item_id: long, cosine: double, share: double, answer_share: double, first_word: long, last_word: long>>"


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)


def _lowered(column: pa.Array) -> pa.Array:
    """Texts with all letters lower-cased, accented ones too; NULL reads as the empty text."""
    return pc.utf8_lower(text_column(column))


def word_weights(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Inverse document frequency of every bucket, counted over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            texts = _lowered(batch.column(0))
            n += len(texts)
            for first, stop in text_slices(texts):
                words = Words(texts[first:stop])
                rows = np.repeat(np.arange(stop - first), words.counts)
                found += np.bincount(np.unique(rows * BUCKETS + _buckets(words.hashes)) % BUCKETS, minlength=BUCKETS)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1)), pa.array(np.append(found[some], n))], names=["bucket", "n"])

    counted = (map_batches(docs.select(text), count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
               .toPandas())  # at most one row per bucket
    counts = np.zeros(BUCKETS + 1)
    counts[counted["bucket"].to_numpy(np.int64)] = counted["n"]
    return np.log((2 + counts[-1]) / (1 + counts[:-1]))


def _pieces(words: np.ndarray) -> list[np.ndarray]:
    """An item as a whole, or in overlapping pieces if it is much longer than a passage."""
    return [words] if len(words) <= 4 * STEP else [words[i:i + 3 * STEP] for i in range(0, len(words) - STEP, 2 * STEP)]


class Passages:
    """TF-IDF rows of length 1: ``values`` at (``rows``, ``buckets``), and the item that owns each row."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray):
        pieces = [(i, p) for i, item in enumerate(items) if len(item) for p in _pieces(_buckets(item))]
        self.owners = np.array([i for i, _ in pieces], np.int64)
        keys, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *(r * BUCKETS + p for r, (_, p) in enumerate(pieces))]),
                                 return_counts=True)
        self.rows, self.buckets = keys // BUCKETS, keys % BUCKETS
        values = counts * weights[self.buckets]
        norms = np.sqrt(np.bincount(self.rows, values ** 2, len(pieces)))
        self.values = (values / np.maximum(norms, 1e-12)[self.rows]).astype(np.float32)

    def times(self, vectors: np.ndarray) -> np.ndarray:
        """The product with a matrix, given by its rows at ``buckets``."""
        return _summed(self.rows, self.values[:, None] * vectors)[1]


def _summed(keys: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order and the sum of the vectors of each."""
    order = np.argsort(keys, kind="stable")
    distinct, first = np.unique(keys[order], return_index=True)
    return distinct, np.add.reduceat(vectors[order], first) if len(first) else vectors


def _item_words(column: pa.Array) -> list[np.ndarray]:
    words = Words(_lowered(column))
    return [words.hashes[a:b] for a, b in zip(words.docs, words.docs[1:])]


class Basis:
    """A vector for every bucket that occurs in the benchmark; other buckets have the zero vector."""

    def __init__(self, buckets: np.ndarray, vectors: np.ndarray):
        self.nothing = len(buckets)
        self.row = np.full(BUCKETS, self.nothing, np.int32)
        self.row[buckets] = np.arange(len(buckets))
        self.vectors = np.vstack([vectors, np.zeros((1, vectors.shape[1]))]).astype(np.float32)

    def at(self, buckets: np.ndarray) -> np.ndarray:
        return self.vectors[self.row[buckets]]


def _gram_product(items: DataFrame, weights: Broadcast, basis: Broadcast | None, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The passages' matrix, transposed, times itself times ``basis`` (random without one).

    Tasks multiply their own passages; the sums per bucket are formed by Spark.  The result has at most
    ``BUCKETS`` rows, however many passages there are.
    """
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(0).standard_normal((BUCKETS, width), np.float32) if basis is None else None
        for batch in batches:
            passages = Passages(_item_words(batch.column(0)), weights.value)
            vectors = random[passages.buckets] if basis is None else basis.value.at(passages.buckets)
            yield rows(*_summed(passages.buckets, passages.values[:, None] * passages.times(vectors)[passages.rows]))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64), np.zeros((0, width), np.float32)
        for batch in batches:
            total = _summed(*(np.concatenate(p) for p in zip(total, parts(batch))))
        yield rows(*total)

    def rows(buckets: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(buckets), pa.array([v.tobytes() for v in vectors], pa.binary())], names=["bucket", "vector"])

    def parts(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return batch.column(0).to_numpy(), np.frombuffer(b"".join(batch.column(1).to_pylist()), np.float32).reshape(-1, width)

    schema = "bucket long, vector binary"
    return parts(map_batches(map_batches(items.select("text"), multiply, schema).repartition("bucket"), add, schema).toArrow())


def latent_space(items: DataFrame, weights: Broadcast, n_items: int) -> Basis:
    """The strongest latent directions of the items' passages, scaled so that all count alike.

    There are at most ``RANK``, and at most half as many as items.
    """
    context = items.sparkSession.sparkContext
    rank, basis = min(RANK, max(n_items // 2, 1)), None
    for step in range(PASSES):
        buckets, product = _gram_product(items, weights, basis and context.broadcast(basis), rank + EXTRA)
        if not len(buckets):
            return Basis(buckets, np.zeros((0, 1)))
        if step < PASSES - 1:
            basis = Basis(buckets, np.linalg.qr(product)[0])
    old = basis.at(buckets)
    values, turns = np.linalg.eigh(old.T @ product)
    strong = np.flatnonzero(values > 1e-5 * values[-1])[-rank:]
    return Basis(buckets, old @ turns[:, strong] / np.sqrt(values[strong]))


def common_share(item: np.ndarray, weights: np.ndarray, words: np.ndarray) -> float:
    """Weight of the longest common subsequence as a share of the item's weight."""
    best = np.zeros(len(words) + 1)
    for word, weight in zip(item, weights):
        best[1:] = np.maximum.accumulate(np.maximum(best[1:], best[:-1] + weight * (words == word)))
    return float(best[-1] / max(weights.sum(), 1e-12))


class Sequences:
    """The rarest word sequences of every item, to look up where a document has them."""

    def __init__(self, texts: pa.Array, weights: np.ndarray):
        words, found = Words(texts), {}
        for size in range(1, SEQUENCE + 1):  # items of fewer words are one sequence
            hashes, bounds = ngrams(words, size)
            for item in np.flatnonzero(np.minimum(words.counts, SEQUENCE) == size):
                sums = np.convolve(weights[_buckets(words.hashes[words.docs[item]:words.docs[item + 1]])], np.ones(size), "valid")
                rarest = np.argsort(-sums, kind="stable")[:SEQUENCES]
                found.setdefault(size, []).extend((h, item) for h in np.unique(hashes[bounds[item]:bounds[item + 1]][rarest]))
        self.tables = {}
        for size, entries in found.items():
            hashes, items = np.array([h for h, _ in entries], np.uint64), np.array([i for _, i in entries])
            order, seen = np.argsort(hashes, kind="stable"), np.zeros(1 << 20, bool)
            seen[(hashes & np.uint64(len(seen) - 1)).astype(np.int64)] = True
            self.tables[size] = hashes[order], items[order], seen

    def find(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Documents, first words and items of all places that hold a sequence of an item."""
        for size, (known, items, seen) in self.tables.items():
            hashes, bounds = ngrams(words, size)
            at = np.flatnonzero(seen[(hashes & np.uint64(len(seen) - 1)).astype(np.int64)])
            first, stop = (np.searchsorted(known, hashes[at], side) for side in ("left", "right"))
            n = stop - first
            at, entry = np.repeat(at, n), np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
            doc = np.searchsorted(bounds, at, "right") - 1
            yield doc, words.docs[doc] + at - bounds[doc], items[entry]


class Search:
    """The items of one search and their latent vectors; sent to every task."""

    def __init__(self, items: list[tuple[int, str, str]], weights: np.ndarray, basis: Basis):
        self.ids, texts, answers = zip(*items)
        texts = pa.array(texts, pa.string())
        self.items, self.answers = _item_words(texts), _item_words(pa.array(answers, pa.string()))
        self.weights, self.item_weights = weights, [weights[_buckets(x)] for x in self.items]
        self.sequences = Sequences(_lowered(texts), weights)
        passages, self.basis = Passages(self.items, weights), basis
        self.owners = passages.owners
        vectors = passages.times(basis.at(passages.buckets))
        self.vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
        # Buckets and values of each passage in a table; a passage has at most 4 * STEP words.
        place = np.arange(len(passages.rows)) - np.searchsorted(passages.rows, passages.rows)
        self.buckets = np.full((len(self.owners), 4 * STEP), -1, np.int32)
        self.values = np.zeros(self.buckets.shape, np.float32)
        self.buckets[passages.rows, place], self.values[passages.rows, place] = passages.buckets, passages.values

    def find(self, texts: pa.Array) -> Iterator[list[dict]]:
        """Matches per text."""
        for first, stop in text_slices(texts):
            words = Words(texts[first:stop])
            matches: list[dict[int, dict]] = [{} for _ in range(stop - first)]
            if len(words.hashes) and len(self.owners):
                for docs, starts, items in self.sequences.find(words):
                    self._compare(words, matches, docs, starts, items, [None] * len(docs))
                self._search(words, matches)
            yield from (list(m.values()) for m in matches)

    def _search(self, words: Words, matches: list[dict[int, dict]]) -> None:
        buckets = _buckets(words.hashes)
        square = self.weights[buckets] ** 2
        blocks = -(-words.counts // STEP)
        doc = np.repeat(np.arange(len(blocks)), blocks)
        starts = words.docs[doc] + STEP * (np.arange(len(doc)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
        pair = np.append(doc[1:] == doc[:-1], False)

        def of_passages(values: np.ndarray) -> np.ndarray:
            """Sums over each block of words and the one after it."""
            sums = np.add.reduceat(values, starts)
            return sums + np.where(pair, np.append(sums[1:], 0), 0)

        norms = np.maximum(of_passages(square), 1e-12)
        rows = self.basis.row[buckets]
        # A passage whose weight lies mostly on words that no item has cannot reach the cosine.
        likely = of_passages(np.where(rows < self.basis.nothing, square, 0)) >= MIN_COSINE ** 2 * norms
        wanted = np.flatnonzero(likely | np.append(False, (likely & pair)[:-1]))  # a passage needs the block after it
        if not len(wanted):
            return
        lengths = np.minimum(STEP, words.docs[doc[wanted] + 1] - starts[wanted])
        folded = np.zeros((len(wanted), self.vectors.shape[1]), np.float32)
        weight = self.weights[buckets].astype(np.float32)
        for k in range(STEP):
            at = np.minimum(starts[wanted] + k, len(rows) - 1)
            folded += self.basis.vectors[np.where(k < lengths, rows[at], self.basis.nothing)] * weight[at, None]
        follows = np.append((np.diff(wanted) == 1) & pair[wanted[:-1]], False)
        folded[follows] += folded[1:][follows[:-1]]
        folded /= np.maximum(np.linalg.norm(folded, axis=1, keepdims=True), 1e-12)
        for first in range(0, len(wanted), 1024):
            cosines = folded[first:first + 1024] @ self.vectors.T
            passage, near = np.nonzero(cosines >= MIN_LATENT)
            chosen = wanted[first + passage]
            ends = np.minimum(starts[chosen] + 2 * STEP, words.docs[doc[chosen] + 1])
            close = self._word_cosines(buckets, starts[chosen], ends, near) >= MIN_COSINE * np.sqrt(norms[chosen])
            self._compare(words, matches, doc[chosen[close]], starts[chosen[close]], self.owners[near[close]], cosines[passage, near][close])

    def _word_cosines(self, buckets: np.ndarray, starts: np.ndarray, ends: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Cosines of document passages and item passages by their common words, times the former's length."""
        found = np.zeros(len(near), np.float32)
        for i in range(0, len(near), 2048):
            some = slice(i, i + 2048)
            theirs, common = self.buckets[near[some]], np.zeros((len(near[some]), 4 * STEP), bool)
            for k in range(2 * STEP):
                at = starts[some] + k
                common |= theirs == np.where(at < ends[some], buckets[np.minimum(at, len(buckets) - 1)], -2)[:, None]
            found[some] = (common * self.values[near[some]] * self.weights[theirs]).sum(axis=1)
        return found

    def _compare(self, words: Words, matches: list[dict[int, dict]], *candidates: np.ndarray) -> None:
        """Look for the items around candidates, given as documents, starts, items and cosines."""
        for d, start, item, cosine in zip(*candidates):
            old = matches[d].get(item)
            if old and old["share"] >= COPIED:
                continue
            sought, reach = self.items[item], len(self.items[item]) + STEP
            a, b = max(start - reach, words.docs[d]), min(start + 2 * STEP + reach, words.docs[d + 1])
            near, weight = words.hashes[a:b], self.item_weights[item]
            # No subsequence can hold more than the item's words that are there at all.
            if weight[np.isin(sought, near)].sum() < PARAPHRASED * weight.sum():
                continue
            share = common_share(sought, weight, near)
            if share < PARAPHRASED or old and share <= old["share"]:
                continue
            answer = common_share(self.answers[item], self.weights[_buckets(self.answers[item])], near)
            if share >= COPIED or answer >= COPIED:
                matches[d][item] = {"item_id": self.ids[item], "cosine": None if cosine is None else float(cosine), "share": share, "answer_share": answer,
                                    "first_word": int(a - words.docs[d]), "last_word": int(b - words.docs[d])}


def last_sentence(text: str) -> str:
    """The answer of an item without an answer column: its last sentence."""
    return re.split(r"(?<=[.?!])\s+", text.strip())[-1]


def _leaks_udf(search: Broadcast):
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("cosine", pa.float64()), ("share", pa.float64()),
                               ("answer_share", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64())]))

    @F.arrow_udf(_MATCH)
    def leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(list(search.value.find(_lowered(texts))), kind)

    # A filter on the result would otherwise be pushed below it and search every text twice.
    return leaks.asNondeterministic()


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", answer: str | None = None) -> DataFrame:
    """(key, leak) for every benchmark item that a document's text holds; see ``with_leaks``.

    Items are searched in blocks of about 5,000, one job after the other, so that no worker holds more
    of the benchmark than one block.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text"),
                             (F.col(answer) if answer else F.lit(None).cast("string")).alias("answer")).where("text is not null")
    n_items, folder = items.count(), new_run_dir(spark, "leaks")
    blocks = -(-n_items // ITEMS_PER_SEARCH)
    found = spark.createDataFrame([], f"leak {_MATCH[6:-1]}").select(F.lit(None).cast(docs.schema[key].dataType).alias("key"), "leak")
    if blocks:
        weights = word_weights(docs, text)
        basis = latent_space(items, spark.sparkContext.broadcast(weights), n_items)
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        rows = [(r.id, r.text, r.answer or last_sentence(r.text)) for r in some.collect()]
        if rows:
            search = spark.sparkContext.broadcast(Search(rows, weights, basis))
            matches = docs.select(F.col(key).alias("key"), _leaks_udf(search)(F.col(text)).alias("leaks"))
            found = found.union(stored(matches.select("key", F.explode("leaks").alias("leak")), f"{folder}/{block}"))
            search.unpersist()
    return found


def with_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
               answer: str | None = None, column: str = "leaks") -> DataFrame:
    """Add an array column with the benchmark items that each document's text holds.

    Entries name the item, its latent cosine (NULL if its own word sequences led to it), the shares of
    item and answer found, and the range of words searched.  ``answer`` names the benchmark's answer
    column; without it the last sentence is the answer.  Texts are compared by words, without regard to
    case, and searched whole, however long.  NULL and empty texts hold nothing, NULL or empty items are
    in no document, repeated items are reported once per id, repeated documents each get their entries,
    and an empty benchmark gives empty arrays.  An existing column of that name is replaced.
    """
    texts = docs.select(F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    found = (find_leaks(texts, benchmark, "version", "text", item_id, item_text, answer)
             .groupBy("key", "leak.item_id").agg(F.min("leak").alias("leak"))  # copies of a text have one entry
             .groupBy("key").agg(F.collect_list("leak").alias("leaks")))
    joined = docs.join(found, F.xxhash64(docs[text]) == found["key"], "left")
    leaks = F.coalesce(found["leaks"], F.array().cast(_MATCH)).alias(column)
    return joined.select(*(docs[c] for c in docs.columns if c != column), leaks)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """One row per document and benchmark item that it holds; documents without any have no row."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    found = find_leaks(docs, spark.read.parquet(table_path(tables, "benchmark")), "doc_id")
    return found.select(F.col("key").alias("doc_id"), "leak.*")
