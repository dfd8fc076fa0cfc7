"""Removing passages that an earlier document already holds, by suffix automata.

1. Every window of ``window`` words is represented by an anchor: the four-word sequence in it with
   the smallest hash.  Equal windows have equal anchors, so only windows whose anchor occurs in
   several documents can repeat.  About one word in six starts an anchor.
2. The passages around shared anchors are cut out and sent to the reference shard of the anchor,
   named after the first document that holds it.  All occurrences of a window meet in one shard.
3. The distinct passages of a shard form a suffix automaton whose states know the smallest document
   id.  Documents stream through it; the matching statistic, the length of the longest match ending
   at each word, tells which words lie in a window of an earlier document.

Shards with much text are split into several automata, each passage then being matched with all of
them; shards with many documents are copied to several tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.llm.word_hashes import Words, ngrams, text_column, text_slices
from vitrine.llm.workers import map_batches
from vitrine.session import new_run_dir
from vitrine.tables import table_path

ANCHOR_WORDS = 4
SHARD_BYTES = 500_000  # reference text of one automaton, which takes about 100 times as much memory


class SuffixAutomaton:
    """Suffix automaton over the words of several passages, with the smallest owner per state."""

    def __init__(self) -> None:
        self.next, self.link, self.length, self.first, self.last = [{}], [-1], [0], [float("inf")], 0

    def add(self, words: list, owner: int) -> None:
        """Append a passage and a unique mark, which keeps matches within passages."""
        for word in words:
            self._append(word, owner)
        self._append(object(), owner)

    def _append(self, word: object, owner: int) -> None:
        following, link, length, first = self.next, self.link, self.length, self.first
        state, p = len(following), self.last
        following.append({})
        length.append(length[p] + 1)
        first.append(owner)
        link.append(0)
        while p >= 0 and word not in following[p]:
            following[p][word] = state
            p = link[p]
        if p >= 0:
            q = following[p][word]
            if length[p] + 1 == length[q]:
                link[state] = q
            else:
                copy = len(following)
                following.append(following[q].copy())
                length.append(length[p] + 1)
                first.append(float("inf"))
                link.append(link[q])
                while p >= 0 and following[p].get(word) == q:
                    following[p][word] = copy
                    p = link[p]
                link[q] = link[state] = copy
        self.last = state

    def finish(self, window: int) -> None:
        """Work out, per state, the first owner of the last ``window`` words it stands for."""
        order = sorted(range(1, len(self.length)), key=self.length.__getitem__)
        for state in reversed(order):
            parent = self.link[state]
            if self.first[state] < self.first[parent]:
                self.first[parent] = self.first[state]
        self.owner = [None] * len(self.length)
        for state in order:
            if self.length[state] >= window:
                short = self.length[self.link[state]] < window
                self.owner[state] = self.first[state] if short else self.owner[self.link[state]]

    def repeated(self, words: list, window: int, owner: int) -> list[tuple[int, int]]:
        """Maximal word ranges covered by windows that an owner smaller than ``owner`` holds."""
        state, matched, ranges = 0, 0, []
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            if matched >= window:
                # The state may stand for longer matches than this one only below its own length.
                while self.length[self.link[state]] >= matched:
                    state = self.link[state]
                if self.owner[state] < owner:
                    start = i + 1 - window
                    if ranges and start <= ranges[-1][1]:
                        ranges[-1][1] = i + 1
                    else:
                        ranges.append([start, i + 1])
        return [tuple(r) for r in ranges]


def _window_anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(hashes, width).min(axis=1)


def _anchors(window: int):
    width = window - ANCHOR_WORDS + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch.column(2))
            for first, stop in text_slices(texts):
                hashes, bounds = ngrams(Words(texts[first:stop]), ANCHOR_WORDS)
                found = [np.unique(_window_anchors(hashes[a:b], width)) if b - a >= width else hashes[:0]
                         for a, b in zip(bounds, bounds[1:])]
                rows = np.repeat(np.arange(first, stop), [len(x) for x in found])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)),
                    pa.array(np.concatenate(found).view(np.int64))], names=["id", "version", "anchor"])
    return find


def _passages(window: int):
    width = window - ANCHOR_WORDS + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i in range(len(batch)):
                words = Words(text_column(batch.column(2)[i:i + 1]))
                anchors = _window_anchors(ngrams(words, ANCHOR_WORDS)[0], width)
                pairs = batch.column(3)[i].values
                known, shard = (pairs.field(k).to_numpy() for k in range(2))
                order = np.argsort(known)
                at = np.minimum(np.searchsorted(known[order], anchors.view(np.int64)), len(known) - 1)
                hit = known[order][at] == anchors.view(np.int64)
                of = shard[order][at]
                edges = np.flatnonzero(np.concatenate(([True], (hit[1:] != hit[:-1]) | (of[1:] != of[:-1]))))
                for a, b in zip(edges, [*edges[1:], len(hit)]):
                    if hit[a]:
                        piece = words.data[words.starts[a]:words.ends[b + window - 2]].tobytes()
                        out.append((int(of[a]), batch.column(0)[i].as_py(), batch.column(1)[i].as_py(), int(a), piece))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 4 + [pa.binary()])],
                    names=["shard", "id", "version", "start", "passage"])
    return cut


def _match(window: int):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, automaton, ready = None, None, False
        for batch in batches:
            out = []
            for shard, part, copy, asks, owner, version, start, passage in zip(*(c.to_pylist() for c in batch.columns)):
                if (shard, part, copy) != current:
                    current, automaton, ready = (shard, part, copy), SuffixAutomaton(), False
                if not asks:
                    automaton.add(passage.split(), owner)
                    continue
                if not ready:
                    automaton.finish(window)
                    ready = True
                out.extend((owner, version, start + a, start + b) for a, b in automaton.repeated(passage.split(), window, owner))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=["id", "version", "first", "last"])
    return match


def _without_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, total, removed = [], [], []
        for text, ranges in zip(batch.column(1), batch.column(2)):
            words = (text.as_py() or "").encode().split()
            total.append(len(words))
            if ranges.as_py():
                keep = np.ones(len(words), bool)
                for r in ranges.as_py():
                    keep[r["first"]:r["last"]] = False
                words = [w for w, k in zip(words, keep.tolist()) if k]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.string()), pa.array(total, pa.int64()),
                                          pa.array(removed, pa.int64())], names=["id", "text", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame, window: int = 13, doc_id: str = "doc_id", text: str = "text",
                             shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Remove every word covered by a ``window``-word window that starts in an earlier document too.

    One row per input row: doc_id, text (the kept words, joined by single spaces), n_words and
    n_removed.  Earlier means a smaller document id.  Windows are judged on the input, not on what
    is left, and compared word by word, with case and punctuation.

    NULL and empty texts have no words.  Rows that share an id never count as earlier than each
    other.  Rows with a NULL id keep all words and remove none elsewhere.  Other columns are ignored.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(doc_id).cast("long").alias("id"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    known = source.where("id is not null")
    # A document has each anchor once, so even an anchor of all documents is a small share of the rows.
    alike = Window.partitionBy("anchor")
    anchors = map_batches(known, _anchors(window), "id long, version long, anchor long")
    shared = (anchors.withColumns({"shard": F.min("id").over(alike), "last": F.max("id").over(alike)})
              .where("shard < last").groupBy("id", "version").agg(F.collect_list(F.struct("anchor", "shard")).alias("shared")))
    folder = new_run_dir(spark, "repeated-passages")
    cut = map_batches(known.join(shared, ["id", "version"]).select("id", "version", "text", "shared"),
                      _passages(window), "shard long, id long, version long, start long, passage binary")
    cut.write.parquet(f"{folder}/passages")
    passages = spark.read.parquet(f"{folder}/passages")

    distinct = passages.groupBy("shard", "passage").agg(F.min("id").alias("id"))
    text_size = F.ceil(F.sum(F.length("passage")) / shard_bytes).cast("int")
    parts = distinct.groupBy("shard").agg(text_size.alias("parts"))
    copies = passages.groupBy("shard").agg(F.ceil(F.sum(F.length("passage")) / (16 * shard_bytes)).cast("int").alias("copies"))
    dealt = parts.join(copies, "shard")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    nothing = F.lit(0).cast("long")
    reference = (distinct.join(dealt, "shard").select("*", every("copies").alias("copy"))
                 .select("shard", F.pmod(F.xxhash64("passage"), F.col("parts")).cast("int").alias("part"), "copy",
                         F.lit(False).alias("asks"), "id", nothing.alias("version"), nothing.alias("start"), "passage"))
    asking = (passages.join(dealt, "shard").where("id > shard").select("*", every("parts").alias("part"))
              .select("shard", "part", F.pmod(F.xxhash64("id"), F.col("copies")).cast("int").alias("copy"),
                      F.lit(True).alias("asks"), "id", "version", "start", "passage"))
    together = (reference.union(asking).repartition("shard", "part", "copy")
                .sortWithinPartitions("shard", "part", "copy", "asks"))
    found = map_batches(together, _match(window), "id long, version long, first long, last long")
    ranges = found.groupBy("id", "version").agg(F.collect_set(F.struct("first", "last")).alias("ranges"))
    marked = source.join(ranges, ["id", "version"], "left").select("id", "text", "ranges")
    return (map_batches(marked, _without_ranges, "id long, text string, n_words long, n_removed long")
            .withColumnRenamed("id", doc_id))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how many words repeat an earlier document's 13-word windows, and a digest of the rest."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
