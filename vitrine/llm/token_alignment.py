"""Aligning the tokens of two tokenizers and counting which ids stand for the same text.

Wherever tokens of both end at the same byte, a group ends; all pairs of tokens in a group are
linked.  An id pair counts once per document that links it.

1. Every text is encoded once with both tokenizers; the ids are stored.
2. Every task aligns its documents and keeps the pairs it meets with their document counts.
3. Pairs are dealt into blocks.  The distinct pairs of a block get a minimal perfect hash, which
   numbers n pairs from 0 to n - 1 in about three bits each.
4. The tasks' counts become dense vectors indexed by that number and are summed up in a tree.
5. The documents are aligned again and look their pairs up in the broadcast vectors, where the pair
   kept at each number verifies the hit.

Both tokenizers end a token before every space that follows a letter, digit or sign, so a text is
encoded part by part between those places, and frequent parts only once per worker process.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.storage import stored
from vitrine.llm.tokens import tokenizer_file
from vitrine.llm.word_hashes import SLICE_BYTES, mix, text_column, text_slices
from vitrine.llm.workers import map_batches
from vitrine.session import new_run_dir
from vitrine.tables import table_path

BLOCKS = 256
LOOKED_UP = 16_000_000  # pairs broadcast at a time, 16 bytes each; more are looked up in several rounds
LOOKUP_BYTES = 1 << 20  # ids looked up at a time; every block is searched once for them
_LEAVES = 8             # branches of the tree that sums the tasks' counts
_PART = re.compile(r"(?s)(?<=[\w!-~])(?= .)")
_CLOSED = re.compile(r"[\w!-~]").match  # what a part ends with, unless it is the last one
_KEPT_PARTS = 250_000   # encoded parts in each of the two generations that a worker process remembers
_RESULT = {c: "long" for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")} | {"groups_sha256": "string"}
_loaded: dict[tuple[str, str], Vocabularies] = {}


def _byte_level_characters() -> dict[str, int]:
    """The character that a byte-level vocabulary writes for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]  # these bytes stand for themselves
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Vocabularies:
    """A byte-level BPE tokenizer file (A) and a sentencepiece model (B), with the bytes of their tokens."""

    def __init__(self, first: str, second: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
        self.a.encode_special_tokens = True
        codes = _byte_level_characters()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for piece, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(codes[c] for c in piece) if all(c in codes for c in piece) else piece.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array([*map(len, table)]) for table in (self.a_bytes, self.b_bytes))
        self.width = len(pieces)  # a pair is the number a * width + b
        self.parts: dict[str, tuple | None] = {}
        self.older: dict[str, tuple | None] = {}

    def _learn(self, parts: list[str]) -> None:
        """Encode new parts, joined to one text; a part that does not decode to itself has no tokens."""
        joined = "".join(parts)
        raw = joined.encode()
        a = self.a.encode_batch_fast([joined], add_special_tokens=False)[0].ids
        b = self.b.encode(joined[1:])  # adds the leading space itself
        if b"".join(map(self.a_bytes.__getitem__, a)) != raw or b"".join(map(self.b_bytes.__getitem__, b)) != raw:
            if len(parts) == 1:
                self.parts[parts[0]] = None
            else:
                self._learn(parts[:len(parts) // 2])
                self._learn(parts[len(parts) // 2:])
            return
        bounds = np.cumsum([len(p.encode()) for p in parts])
        found = []
        for ids, sizes in ((np.array(a, "<u4"), self.a_sizes), (np.array(b, "<u4"), self.b_sizes)):
            ends = (np.searchsorted(np.cumsum(sizes[ids]), bounds, side="right") * 4).tolist()
            ids = ids.tobytes()
            found.append([ids[i:j] for i, j in zip([0, *ends], ends)])
        self.parts.update(zip(parts, zip(*found)))

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, bytes]]:
        """Ids of A and B per text as little-endian 32-bit numbers; none for a text that does not decode to itself."""
        split = [_PART.split(" " + t) if t else [] for t in texts]
        met = dict.fromkeys(chain.from_iterable(split))
        new = [p for p in met if p not in self.parts]
        if len(self.parts) + len(new) > _KEPT_PARTS:
            self.older, self.parts, new = self.parts, {}, list(met)
        # Parts met again since the last change of generations stay, all others are forgotten.
        self.parts.update((p, self.older[p]) for p in new if p in self.older)
        new = [p for p in new if p not in self.parts]
        # The last part of a text may end in white space, and is then never joined with a following one.
        apart = {parts[-1] for parts in split if parts and not _CLOSED(parts[-1][-1])}
        joined = [p for p in new if p not in apart]
        for some in [*(joined[i:i + 2000] for i in range(0, len(joined), 2000)), *([p] for p in new if p in apart)]:
            self._learn(some)
        found = [[*map(self.parts.__getitem__, parts)] for parts in split]
        return [(b"", b"") if not f or None in f else tuple(map(b"".join, zip(*f))) for f in found]


def _vocabularies(files: tuple[str, str]) -> Vocabularies:
    if files not in _loaded:
        _loaded[files] = Vocabularies(*files)
    return _loaded[files]


@cache
def _decimals(n: int) -> np.ndarray:
    """Digits of the numbers below n, after zero bytes and before room for a sign."""
    scales = 10 ** np.arange(len(str(n)) - 1, -1, -1)
    numbers = np.arange(n)[:, None]
    digits = np.where((numbers >= scales) | (scales == 1), numbers // scales % 10 + ord("0"), 0)
    return np.column_stack((digits, np.zeros(n))).astype(np.uint8)


class Alignment:
    """Token groups of several texts; ``a`` and ``b`` hold the ids of each text as bytes.

    ``links[i]:links[i + 1]`` are the places of text i in ``pairs``, and likewise for ``groups``,
    ``a_docs`` and ``b_docs``.
    """

    def __init__(self, a: list[bytes], b: list[bytes], a_sizes: np.ndarray, b_sizes: np.ndarray):
        self.sizes = a_sizes, b_sizes
        self.a, self.b = (np.frombuffer(b"".join(x), "<u4").astype(np.int64) for x in (a, b))
        self.a_docs, self.b_docs = (np.cumsum([0, *map(len, x)]) // 4 for x in (a, b))
        ends = np.cumsum(a_sizes[self.a])
        shared = np.intersect1d(ends, b_ends := np.cumsum(b_sizes[self.b]), assume_unique=True)
        self.a_stops, self.b_stops = (np.searchsorted(e, shared, side="right") for e in (ends, b_ends))
        self.a_size, self.b_size = np.diff(self.a_stops, prepend=0), np.diff(self.b_stops, prepend=0)
        self.groups = np.searchsorted(shared, np.append(0, ends)[self.a_docs], side="right")
        # Every A token is repeated once for each B token of its group.
        times = np.repeat(self.b_size, self.a_size)
        first = np.repeat(np.repeat(self.b_stops - self.b_size, self.a_size) - np.cumsum(times) + times, times)
        self.pairs = np.repeat(self.a, times) * len(b_sizes) + self.b[first + np.arange(len(first))]
        self.links = np.append(0, np.cumsum(self.a_size * self.b_size))[self.groups]

    def digests(self) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        # Tokens in the order of the text, A before B in every group, each followed by a sign.
        ids = np.empty(len(self.a) + len(self.b), np.int64)
        signs = np.full(len(ids), ord(","), np.uint8)
        ids[np.arange(len(self.a)) + np.repeat(self.b_stops - self.b_size, self.a_size)] = self.a
        ids[np.arange(len(self.b)) + np.repeat(self.a_stops, self.b_size)] = self.b
        signs[self.a_stops + self.b_stops - self.b_size - 1] = ord("|")
        signs[self.a_stops + self.b_stops - 1] = ord(";")
        text = _decimals(max(len(self.sizes[0]), len(self.sizes[1])))[ids]
        text[:, -1] = signs
        shown = text > 0
        ends = np.append(0, np.cumsum(np.count_nonzero(shown, axis=1)))[self.a_docs + self.b_docs].tolist()
        text = text[shown].tobytes()
        return [hashlib.sha256(text[i:j - 1]).hexdigest() if j > i else "" for i, j in zip(ends, ends[1:])]


def _encode(files: tuple[str, str]):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = _vocabularies(files)
        for batch in batches:
            texts = text_column(batch.column(2))
            for first, stop in text_slices(texts, 1 << 20):
                ids = vocabularies.encode(texts[first:stop].to_pylist())
                yield pa.RecordBatch.from_arrays([*(batch.column(k)[first:stop] for k in (0, 1)),
                                                  *(pa.array(x, pa.binary()) for x in zip(*ids))], names=["doc_id", "version", "a", "b"])
    return encode


def _aligned(batch: pa.RecordBatch, a_sizes: np.ndarray, b_sizes: np.ndarray, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, Alignment]]:
    """Row ranges of the columns ``a`` and ``b``, with their alignment."""
    a, b = batch.column("a"), batch.column("b")
    for first, stop in text_slices(a, slice_bytes):
        yield first, stop, Alignment(a[first:stop].to_pylist(), b[first:stop].to_pylist(), a_sizes, b_sizes)


class PerfectHash:
    """Numbers n distinct keys from 0 to n - 1.

    Each level is a bit array.  Keys that meet no other one in the array set their bit; the others go to
    the next level.  A key's number is the count of set bits before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, below = [], 0
        while len(keys):
            size = 2 * len(keys) + 64
            at = self._place(keys, len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            bits = np.packbits(alone, bitorder="little")
            bits = np.concatenate((bits, np.zeros(-len(bits) % 8, np.uint8))).view(np.uint64)
            before = below + np.concatenate(([0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)))
            self.levels.append((size, bits, before))
            below, keys = int(before[-1]), keys[~alone[at]]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys.astype(np.uint64) + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers; keys that were not given get any number or -1."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (size, bits, before) in enumerate(self.levels):
            at = self._place(keys[left], level, size)
            word, shift = bits[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> shift & np.uint64(1)).astype(bool)
            rank = before[at >> 6] + np.bitwise_count(word & ((np.uint64(1) << shift) - np.uint64(1)))
            found[left[hit]] = rank[hit]
            left = left[~hit]
        return found


def _block(pairs: np.ndarray) -> np.ndarray:
    return (mix(pairs.astype(np.uint64)) >> np.uint64(56)).astype(np.int64)


def _binary(arrays) -> pa.Array:
    return pa.array([a.tobytes() for a in arrays], pa.binary())


def _task_counts(a_sizes: np.ndarray, b_sizes: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged():
            pairs, at = np.unique(np.concatenate([p for p, _ in held]), return_inverse=True)
            return pairs, np.bincount(at, weights=np.concatenate([n for _, n in held]), minlength=len(pairs)).astype(np.int64)

        held, size, limit = [], 0, 4_000_000
        for batch in batches:
            for _, _, found in _aligned(batch, a_sizes, b_sizes):
                doc = np.repeat(np.arange(len(found.links) - 1), np.diff(found.links))
                once = np.unique(doc << 40 | found.pairs) & ((1 << 40) - 1)  # a document counts a pair once
                held.append(np.unique(once, return_counts=True))
                size += len(held[-1][0])
                if size > limit:
                    held = [merged()]
                    size = len(held[0][0])
                    limit = 2 * size + 4_000_000
        if held:
            pairs, n = merged()
            order = np.argsort(_block(pairs), kind="stable")
            cuts = np.searchsorted(_block(pairs)[order], np.arange(1, BLOCKS))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(BLOCKS)), *(_binary(np.split(x[order], cuts)) for x in (pairs, n))],
                                             names=["block", "pairs", "n"])
    return count


def _hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct pairs of each block, in the order of their perfect hash; rows arrive block by block."""
    def ordered(block: int, pairs: np.ndarray) -> pa.RecordBatch:
        placed = np.empty_like(pairs)
        placed[PerfectHash(pairs)(pairs)] = pairs
        return pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), _binary([placed])], names=["block", "keys"])

    block, pairs = None, None
    for batch in batches:
        for of, some in zip(batch.column(0).to_pylist(), batch.column(1)):
            some = np.frombuffer(some.as_buffer(), np.int64)
            if of != block and block is not None:
                yield ordered(block, pairs)
            pairs = np.union1d(pairs, some) if of == block else some
            block = of
    if block is not None:
        yield ordered(block, pairs)


def _dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dense count vectors, one per (block, leaf); a row without counts holds its keys and comes first."""
    current, total = None, None
    for batch in batches:
        for block, leaf, pairs, n in zip(*(batch.column(k).to_pylist() for k in (0, 1)), *batch.columns[2:]):
            pairs = np.frombuffer(pairs.as_buffer(), np.int64)
            if (block, leaf) != current:
                if current is not None:
                    yield _vector(current[0], total)
                current, number, total = (block, leaf), PerfectHash(pairs), np.zeros(len(pairs), np.int64)
            else:
                total[number(pairs)] += np.frombuffer(n.as_buffer(), np.int64)
    if current is not None:
        yield _vector(current[0], total)


def _sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, total = None, None
    for batch in batches:
        for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts = np.frombuffer(counts.as_buffer(), np.int64)
            if block != current and current is not None:
                yield _vector(current, total)
            total = total + counts if block == current else counts
            current = block
    if current is not None:
        yield _vector(current, total)


def _vector(block: int, total: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), _binary([total])], names=["block", "counts"])


def pair_counts(encoded: DataFrame, a_sizes: np.ndarray, b_sizes: np.ndarray, folder: str) -> DataFrame:
    """How many documents link each id pair: (block, keys, counts), int64 arrays in perfect-hash order."""
    counted = stored(map_batches(encoded.select("a", "b"), _task_counts(a_sizes, b_sizes), "block long, pairs binary, n binary"),
                     f"{folder}/counted")
    keys = stored(map_batches(counted.select("block", "pairs").repartition("block").sortWithinPartitions("block"), _hash_blocks,
                              "block long, keys binary"), f"{folder}/keys")
    leaves = (keys.select("block", F.explode(F.sequence(F.lit(0), F.lit(_LEAVES - 1))).alias("leaf"), F.col("keys").alias("pairs"),
                          F.lit(None).cast("binary").alias("n"))
              .union(counted.select("block", F.pmod(F.xxhash64("pairs"), F.lit(_LEAVES)).cast("int"), "pairs", "n"))
              .repartition("block", "leaf").sortWithinPartitions("block", "leaf", F.col("n").isNotNull()))
    vectors = map_batches(leaves, _dense, "block long, counts binary")
    summed = map_batches(vectors.repartition("block").sortWithinPartitions("block"), _sum_vectors, "block long, counts binary")
    return stored(keys.join(summed, "block"), f"{folder}/counts")


def _best_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for width, keys, counts in zip(batch.column(0).to_pylist(), *batch.columns[1:]):
            ids = np.frombuffer(keys.as_buffer(), np.int64) // width
            counts = np.frombuffer(counts.as_buffer(), np.int64)
            order = np.lexsort((counts, ids))
            last = np.flatnonzero(np.diff(ids[order], append=-1))
            yield pa.RecordBatch.from_arrays([pa.array(ids[order][last]), pa.array(counts[order][last])], names=["id", "best"])


class PairTable:
    """Counts of the pairs of some blocks."""

    def __init__(self, rows):
        self.blocks = {}
        for row in rows:
            keys = np.frombuffer(row.keys, np.int64)
            self.blocks[row.block] = PerfectHash(keys), keys, np.frombuffer(row.counts, np.int64)

    def __call__(self, pairs: np.ndarray) -> np.ndarray:
        """Counts of pairs, 0 for those of other blocks."""
        counts, of = np.zeros(len(pairs), np.int64), _block(pairs)
        order = np.argsort(of, kind="stable")
        cuts = np.flatnonzero(np.diff(of[order])) + 1
        for some in np.split(order, cuts) if len(order) else ():
            if (block := self.blocks.get(int(of[some[0]]))) is not None:
                number, keys, known = block
                at = number(pairs[some])
                counts[some] = np.where(keys[at] == pairs[some], known[at], 0)
        return counts


def _look_up(a_sizes: np.ndarray, b_sizes: np.ndarray, table, best):
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, found in _aligned(batch, a_sizes, b_sizes, LOOKUP_BYTES):
                pairs, at = np.unique(found.pairs, return_inverse=True)
                counts = table.value(pairs)
                is_best = (counts == best.value[pairs // len(b_sizes)]) & (counts > 0)
                sums = [np.diff(np.append(0, np.cumsum(x[at], dtype=np.int64))[found.links]) for x in (is_best, counts)]
                numbers = *map(np.diff, (found.a_docs, found.b_docs, found.groups, found.links)), *sums
                yield pa.RecordBatch.from_arrays([*(batch.column(k)[first:stop] for k in (0, 1)), *map(pa.array, numbers),
                                                  pa.array(found.digests(), pa.string())], names=["doc_id", "version", *_RESULT])
    return look_up


def align_tokens(docs: DataFrame, first: str, second: str, doc_id: str = "doc_id", text: str = "text",
                 looked_up: int = LOOKED_UP) -> DataFrame:
    """Align each text's tokens under a byte-level BPE file (A) and a sentencepiece model (B).

    One row per input row: doc_id; n_a and n_b, the tokens; n_groups; n_links, all pairs of an A and a B
    token in one group; n_best, the links whose document count is the highest of their A id; count_sum,
    the document counts of all links; groups_sha256, the digest of the ids as ``a1,a2|b1;a3|b2,b3``.

    Texts are encoded with a leading space.  NULL and empty texts, and texts that do not decode to
    themselves, have no tokens: zeros and an empty digest.  Very long texts are aligned in full.  Repeated
    rows count as documents of their own, and a NULL id like any other.  An empty table gives no rows;
    other columns are ignored.
    """
    spark, files = docs.sparkSession, (first, second)
    folder, vocabularies = new_run_dir(spark, "token-alignment"), _vocabularies(files)
    sizes, kind = (vocabularies.a_sizes, vocabularies.b_sizes), docs.schema[doc_id].dataType.simpleString()
    source = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    encoded = stored(map_batches(source, _encode(files), f"doc_id {kind}, version long, a binary, b binary"), f"{folder}/encoded")
    counts = pair_counts(encoded, *sizes, folder)
    best = np.zeros(len(sizes[0]), np.int64)
    found = map_batches(counts.select(F.lit(vocabularies.width).alias("width"), "keys", "counts"), _best_counts, "id long, best long")
    for row in found.groupBy("id").agg(F.max("best").alias("best")).collect():  # one row per id of A at most
        best[row.id] = row.best
    rounds, room = [[]], looked_up
    for block, size in counts.select("block", F.length("keys") / 8).collect():
        if size > room and rounds[-1]:
            rounds.append([])
            room = looked_up
        rounds[-1].append(block)
        room -= size

    share = spark.sparkContext.broadcast
    schema = f"doc_id {kind}, version long, " + ", ".join(f"{c} {t}" for c, t in _RESULT.items())
    results = [map_batches(encoded, _look_up(*sizes, share(PairTable(counts.where(F.col("block").isin(blocks)).collect())), share(best)), schema)
               for blocks in rounds]
    result = results[0]
    for k, more in enumerate(results[1:]):  # a text's counts add up over the rounds
        more = more.groupBy("version").agg(F.first("n_best").alias(f"best_{k}"), F.first("count_sum").alias(f"sum_{k}"))
        result = result.join(more, "version").withColumns(
            {"n_best": F.col("n_best") + F.col(f"best_{k}"), "count_sum": F.col("count_sum") + F.col(f"sum_{k}")})
    return result.select(F.col("doc_id").alias(doc_id), *_RESULT)


def aligned_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how its tokens under two public vocabularies align, with corpus-wide link counts."""
    return align_tokens(spark.read.parquet(table_path(tables, "documents")),
                        tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
