"""A word bigram model with Katz backoff, learned from and applied to whole corpora.

Good-Turing discounting takes mass from counts of up to five, and backoff weights are set so that every
context's probabilities add up to 1 over the vocabulary, the end of text and one unknown word.

1. Texts are stored in chunks as word numbers, with the distinct words of each chunk.
2. A chunk's distinct words are dealt into blocks by their hashes.  A block sums up the counts of all
   chunks, numbers its words and answers each chunk in the order in which it asked.
3. Distinct word pairs are counted in the same way, so every pair crosses the network once per chunk,
   in a few bytes each way.  Pairs with one context meet in one block.
4. Every chunk scores its texts from the answers.

Only contexts of at least a ``share`` of all tokens are spread over several blocks.  There are at most
1 / ``share`` of them, so their totals are summed up apart and sent to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.storage import stored
from vitrine.llm.word_hashes import Words, mix, text_column, text_slices
from vitrine.llm.workers import map_batches
from vitrine.session import new_run_dir
from vitrine.tables import table_path

SHARE = 2e-6
DISCOUNTED = 5  # counts above this are taken as they are
END = np.uint64(0x5851F42D4C957F2D)
CHUNK = 1 << 21  # tokens of a chunk; one longer text is a chunk of its own
_TOLD_APART = DISCOUNTED + 3  # counts 0 .. DISCOUNTED + 1, and all higher ones
_LOW = [f"low_{r}" for r in range(1, DISCOUNTED + 1)]
_CHUNKS = "chunk long, size long, id array<long>, held_out array<boolean>, sizes binary, tokens binary, words binary, seen binary"
_WORD_ANSWERS = "chunk long, block int, n binary, numbers binary, found array<long>"
_PAIRS = "block int, chunk long, contexts binary, times binary, runs binary, words binary, n binary, alone binary, size int"
_PAIR_ANSWERS = ("chunk long, block int, n binary, low binary, lower binary, "
                 f"often array<struct<context:long,n:long,lower:double,{','.join(f'{c}:long' for c in _LOW)}>>, "
                 "pairs array<struct<context:long,word:long,n:long>>, found array<long>")


def _packed(numbers: np.ndarray) -> bytes:
    """Small numbers in few bytes: the first bytes of all, then the second ones, and so on, compressed."""
    planes = np.ascontiguousarray(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<i8").ravel()


def _joined(column: pa.ChunkedArray, read: Callable = _unpacked) -> np.ndarray:
    return np.concatenate([read(x) for x in column.to_pylist()])


def _hashes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint64)


def _block(hashes: np.ndarray, blocks: int) -> np.ndarray:
    """Blocks of evenly spread hashes, in ascending order for ascending hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)


def _ranked(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each count's rank, the highest one's being 0, and the places in this order."""
    order = np.argsort(-counts, kind="stable")
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return ranks, order


def _first_row(rows: int, *columns: np.ndarray, names: list[str]) -> pa.Array:
    """A column of ``rows`` lists of structs, all but the first one empty."""
    values = pa.StructArray.from_arrays([pa.array(c) for c in columns], names=names)
    return pa.ListArray.from_arrays(pa.array([0] + [len(values)] * rows, pa.int32()), values)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of texts (id, held_out, text), A-Z lower-cased; each text closes with END.

    ``words`` are the hashes of a chunk's distinct words, frequent ones first, ``tokens`` are places among
    them, and ``seen`` counts each word in the texts that are not held out.
    """
    waiting, size, made = [], 0, TaskContext.get().partitionId() << 32

    def chunk() -> pa.RecordBatch:
        ids, held_out, tokens, sizes = zip(*waiting)
        words, tokens, counts = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
        ranks, order = _ranked(counts)
        words, tokens = words[order], ranks[tokens]
        held_out, sizes = np.concatenate(held_out), np.concatenate(sizes)
        seen = np.bincount(tokens[np.repeat(~held_out, sizes)], minlength=len(words))
        row = (made, size, sum(ids, []), held_out.tolist(), _packed(sizes), _packed(tokens), words.tobytes(), _packed(seen))
        kinds = pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), *[pa.binary()] * 4
        return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds)],
                                          names=["chunk", "size", "id", "held_out", "sizes", "tokens", "words", "seen"])

    for batch in batches:
        texts = text_column(batch.column(2))
        for first, stop in text_slices(texts):
            words = Words(texts[first:stop], lower=True)
            tokens = np.insert(words.hashes, words.docs[1:], END)
            waiting.append((batch.column(0)[first:stop].to_pylist(), batch.column(1)[first:stop].to_numpy(zero_copy_only=False),
                            tokens, words.counts + 1))
            size += len(tokens)
            if size > CHUNK:
                yield chunk()
                waiting, size, made = [], 0, made + 1
    if waiting:
        yield chunk()


def _deal_words(blocks: int) -> Callable:
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, words, seen in zip(*(c.to_pylist() for c in batch.columns)):
                order = np.argsort(words := _hashes(words))
                cuts = np.searchsorted(_block(words[order], blocks), np.arange(1, blocks))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(blocks, dtype=np.int32)), pa.array([chunk] * blocks, pa.int64()),
                     pa.array([w.tobytes() for w in np.split(words[order], cuts)], pa.binary()),
                     pa.array([_packed(n) for n in np.split(_unpacked(seen)[order], cuts)], pa.binary())], names=["block", "chunk", "words", "n"])
    return deal


def _split(values: np.ndarray, sizes: list[int], write: Callable = _packed) -> pa.Array:
    """One value for each chunk that asked."""
    return pa.array([write(x) for x in np.split(values, np.cumsum(sizes)[:-1])], pa.binary())


def _answers(rows: pa.Table, found: np.ndarray, **columns: pa.Array) -> pa.Table:
    """Rows for the chunks that asked; the first one also says what the whole block ``found``."""
    found = pa.array([found.tolist()] + [None] * (len(rows) - 1), pa.list_(pa.int64()))
    return pa.table({"chunk": rows["chunk"], "block": rows["block"], **columns, "found": found})


def _count_words(blocks: int) -> Callable:
    def count(rows: pa.Table) -> pa.Table:
        """Training counts of one block's words, and numbers that no other word has, small ones for frequent words."""
        words, at = np.unique(_joined(rows["words"], _hashes), return_inverse=True)
        n = np.bincount(at, _joined(rows["n"]), len(words)).astype(np.int64)
        found = np.append(np.bincount(np.minimum(n, _TOLD_APART - 1), minlength=_TOLD_APART), n.sum())
        numbers, sizes = _ranked(n)[0] * blocks + rows["block"][0].as_py(), [len(w) // 8 for w in rows["words"].to_pylist()]
        return _answers(rows, found, n=_split(n[at], sizes), numbers=_split(numbers[at], sizes))
    return count


def discounts(count_of_counts: dict[int, int]) -> np.ndarray:
    """Katz's factors for counts 0 .. DISCOUNTED by Good-Turing; 1 where too few counts are known."""
    n, k = count_of_counts, DISCOUNTED
    factors = np.ones(k + 1)
    if n.get(1):
        tail = (k + 1) * n.get(k + 1, 0) / n[1]
        for r in range(1, k + 1):
            if n.get(r) and tail < 1:
                turing = (r + 1) * n.get(r + 1, 0) / (r * n[r])
                factor = (turing - tail) / (1 - tail)
                factors[r] = factor if 0 < factor < 1 else 1
    return factors


def _kept(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Counts after discounting."""
    return counts * np.where(counts <= DISCOUNTED, factors[np.minimum(counts, DISCOUNTED)], 1.0)


class KatzModel:
    """The part of a model that every task holds: the discounts, and the frequent words as contexts."""

    def __init__(self, tokens: int, types: int, word_counts: dict[int, int]):
        self.n, self.types = tokens, types
        self.word_factors, self.pair_factors = discounts(word_counts), discounts({})
        discounted = tokens - sum(r * word_counts.get(r, 0) * (1 - self.word_factors[r]) for r in range(1, DISCOUNTED + 1))
        self.total = max(tokens, 1) if discounted < tokens or not tokens else tokens + 1
        self.unknown = np.log10(max(1 - discounted / self.total, 1e-300))

    def word_log(self, counts: np.ndarray) -> np.ndarray:
        """log10 probability without context of words with these training counts."""
        return np.where(counts > 0, np.log10(np.maximum(_kept(counts, self.word_factors), 1e-300) / self.total), self.unknown)

    def base_log(self, counts: np.ndarray) -> np.ndarray:
        """log10 probability under additive smoothing by 0.1."""
        return np.log10((counts + 0.1) / (self.n + 0.1 * (self.types + 1)))

    def weigh(self, counts: np.ndarray, low: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Totals and log10 backoff weights of contexts with these training counts.

        ``low[:, r - 1]`` says how many words followed them r times, and ``lower`` is the probability without
        context of all words that did.
        """
        free = low @ (np.arange(1, DISCOUNTED + 1) * (1 - self.pair_factors[1:]))
        # Where discounting left nothing for unseen words, one more occurrence makes room for them.
        room = free <= 0
        return counts + room, np.log10((free + room) / (counts + room) / (1 - lower))

    def set_contexts(self, words: np.ndarray, counts: np.ndarray, low: np.ndarray, lower: np.ndarray) -> None:
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        self.totals, self.backoff = self.weigh(self.counts, low[order], lower[order])

    def place(self, words: np.ndarray) -> np.ndarray:
        """Index among the frequent words, -1 for others."""
        if not len(self.words):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, -1)

    def set_pairs(self, context: np.ndarray, word: np.ndarray, counts: np.ndarray) -> None:
        """Take frequent pairs, as ``context << 32 | word`` of the frequent words' places."""
        context, word = self.place(context), self.place(word)
        order = np.argsort(keys := context << 32 | word)
        self.pairs, self.pair_log = keys[order], np.log10(_kept(counts, self.pair_factors) / self.totals[context])[order]


class Chunk:
    """One row made by ``_encode``, with its words' training counts ``n`` and numbers, and its distinct pairs.

    Pairs are in the order of their blocks, and in each block by context.  ``runs`` are the places where the
    block or the context changes, ``cuts`` those where the block does, and ``at`` is the pair of each token.
    """

    def __init__(self, row: pa.Table, answers: pa.Table, limit: int, blocks: int):
        self.row = row.to_pylist()[0]
        words, self.sizes, self.tokens = _hashes(self.row["words"]), *(_unpacked(self.row[c]) for c in ("sizes", "tokens"))
        self.n, self.numbers, asked = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), np.argsort(words)
        self.n[asked], self.numbers[asked] = (_joined(answers.sort_by("block")[c]) for c in ("n", "numbers"))
        before = np.append(np.flatnonzero(words == END), self.tokens[:-1])  # a text starts after an END
        pairs, at = np.unique(before << 32 | self.tokens, return_inverse=True)
        context, word = pairs >> 32, pairs & 0xFFFFFFFF
        part = self.numbers[word] % (1 + self.n[context] // limit)  # 0 for all but frequent contexts
        block = _block(mix((self.numbers[context] | part << 32).astype(np.uint64)), blocks)
        order = np.argsort(block.astype(np.min_scalar_type(blocks)), kind="stable")
        self.context, self.word, block = context[order], word[order], block[order]
        self.cuts = np.searchsorted(block, np.arange(1, blocks))
        self.runs = np.flatnonzero((np.diff(self.context, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.at = place[at]


def _deal_pairs(limit: int, blocks: int) -> Callable:
    def deal(row: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk(row, answers, limit, blocks)
        learned = np.repeat(~np.array(chunk.row["held_out"]), chunk.sizes)
        context, lengths = chunk.context[chunk.runs], np.diff(chunk.runs, append=len(chunk.context))
        by_run = np.searchsorted(chunk.runs, chunk.cuts)
        columns = {"contexts": (chunk.numbers[context], by_run), "times": (chunk.n[context], by_run), "runs": (lengths, by_run),
                   "words": (chunk.numbers[chunk.word], chunk.cuts), "alone": (chunk.n[chunk.word], chunk.cuts),
                   "n": (np.bincount(chunk.at[learned], minlength=len(chunk.context)), chunk.cuts)}
        return pa.table({"block": np.arange(blocks, dtype=np.int32), "chunk": np.full(blocks, chunk.row["chunk"]),
                         "size": np.diff(chunk.cuts, prepend=0, append=len(chunk.context)).astype(np.int32)}
                        | {name: pa.array([_packed(x) for x in np.split(values, cuts)], pa.binary()) for name, (values, cuts) in columns.items()})
    return deal


def _count_pairs(model: KatzModel, limit: int) -> Callable:
    def count(rows: pa.Table) -> pa.Table:
        """Training counts of one block's pairs, and of each rare context ``low`` and ``lower`` as in ``KatzModel.weigh``."""
        runs = [_unpacked(x) for x in rows["runs"].to_pylist()]
        contexts, first_run, of = np.unique(_joined(rows["contexts"]), return_index=True, return_inverse=True)
        context, words = np.repeat(of, np.concatenate(runs)), _joined(rows["words"])
        _, first, at = np.unique(context << 32 | words, return_index=True, return_inverse=True)
        n = np.bincount(at, _joined(rows["n"]), len(first)).astype(np.int64)
        context, words, chances = context[first], words[first], 10 ** model.word_log(_joined(rows["alone"])[first])
        low = np.bincount(context * _TOLD_APART + np.minimum(n, _TOLD_APART - 1), minlength=len(contexts) * _TOLD_APART).reshape(-1, _TOLD_APART)
        lower = np.bincount(context, np.where(n > 0, chances, 0.0), len(contexts))
        found, low, times = low.sum(axis=0), low[:, 1:DISCOUNTED + 1], _joined(rows["times"])[first_run]
        often, pairs = times >= limit, n >= limit
        frequent = _first_row(len(rows), contexts[often], times[often], lower[often], *low[often].T, names=["context", "n", "lower", *_LOW])
        low, lower, lengths = np.where(often, 0, low.T), np.where(often, 0, lower), [*map(len, runs)]
        return _answers(rows, found, n=_split(n[at], rows["size"].to_pylist()), low=_split(low.T[of], lengths, lambda x: _packed(x.T.ravel())),
                        lower=_split(lower[of], lengths, np.ndarray.tobytes), often=frequent,
                        pairs=_first_row(len(rows), contexts[context[pairs]], words[pairs], n[pairs], names=["context", "word", "n"]))
    return count


def _found(answers: DataFrame, size: int) -> np.ndarray:
    """What all blocks found together; one short row each."""
    return np.sum([np.zeros(size, np.int64), *(r.found for r in answers.where("found is not null").select("found").collect())], axis=0)


def _fit(docs: DataFrame, folder: str, share: float) -> tuple[KatzModel, DataFrame, DataFrame, DataFrame, int, int]:
    """Learn from the rows of (id, held_out, text) that are not held out; all rows' words and pairs are looked up."""
    chunks = stored(map_batches(docs, _encode, _CHUNKS), f"{folder}/chunks")
    blocks = 1 + (chunks.agg(F.sum("size")).first()[0] or 0) // CHUNK
    words = stored(map_batches(chunks.select("chunk", "words", "seen"), _deal_words(blocks), "block int, chunk long, words binary, n binary")
                   .groupBy("block").applyInArrow(_count_words(blocks), _WORD_ANSWERS), f"{folder}/words")
    *low, total = _found(words, _TOLD_APART + 1).tolist()
    model, limit = KatzModel(total, sum(low[1:]), dict(enumerate(low))), max(1, int(np.ceil(share * total)))
    pairs = stored(chunks.groupBy("chunk").cogroup(words.drop("found").groupBy("chunk")).applyInArrow(_deal_pairs(limit, blocks), _PAIRS)
                   .groupBy("block").applyInArrow(_count_pairs(model, limit), _PAIR_ANSWERS), f"{folder}/pairs")
    model.pair_factors = discounts(dict(enumerate(_found(pairs, _TOLD_APART).tolist())))
    often = (pairs.select(F.inline("often")).groupBy("context")
             .agg(F.first("n").alias("n"), *(F.sum(c).alias(c) for c in ("lower", *_LOW))).toPandas())  # at most 1 / share rows
    model.set_contexts(often["context"].to_numpy(np.int64), often["n"].to_numpy(np.int64),
                       often[_LOW].to_numpy(np.int64), often["lower"].to_numpy(float))
    return model, chunks, words, pairs, limit, blocks


def learn(texts: DataFrame, folder: str, share: float = SHARE) -> KatzModel:
    """A model of the one text column of ``texts``, with its words and pairs of at least a ``share`` of all tokens.

    ``folder`` gets the counts of all others.
    """
    model, _, _, pairs, _, _ = _fit(texts.select(F.lit(None).cast("long"), F.lit(False), texts.columns[0]), folder, share)
    often = pairs.select(F.inline("pairs")).toPandas()
    model.set_pairs(*(often[c].to_numpy(np.int64) for c in ("context", "word", "n")))
    return model


def score_texts(docs: DataFrame, train: str = "train", doc_id: str = "doc_id", text: str = "text",
                share: float = SHARE) -> DataFrame:
    """Score every text by a model learned from the rows whose ``train`` column is true.

    One row per input row: doc_id, held_out (not trained on), n_tokens (words and the end), n_known
    (tokens seen in training), train_tokens, base_score (additive unigram baseline) and score, the
    log10 probability of the text.

    NULL and empty texts consist of the end alone.  Repeated rows are scored each.  With nothing to
    train on, all words are unknown and scores are finite.  Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), (~F.coalesce(F.col(train), F.lit(False))).alias("held_out"), F.col(text).alias("text"))
    model, chunks, words, pairs, limit, blocks = _fit(rows, new_run_dir(spark, "language-model"), share)
    sent = spark.sparkContext.broadcast(model)

    def score(row: pa.Table, answers: pa.Table) -> pa.Table:
        model, of_words = sent.value, pc.is_valid(answers["numbers"])
        chunk, of_pairs = Chunk(row, answers.filter(of_words), limit, blocks), answers.filter(pc.invert(of_words)).sort_by("block")
        low, lower = np.zeros((len(chunk.n), DISCOUNTED), np.int64), np.zeros(len(chunk.n))
        n, context = _joined(of_pairs["n"]), chunk.context[chunk.runs]
        low[context] = _joined(of_pairs["low"], lambda x: _unpacked(x).reshape(DISCOUNTED, -1).T)
        lower[context] = _joined(of_pairs["lower"], np.frombuffer)
        totals, backoff = model.weigh(chunk.n, low, lower)
        often = (at := model.place(chunk.numbers)) >= 0
        totals[often], backoff[often] = model.totals[at[often]], model.backoff[at[often]]
        scores = np.where(n > 0, np.log10(np.maximum(_kept(n, model.pair_factors), 1e-300) / totals[chunk.context]),
                          backoff[chunk.context] + model.word_log(chunk.n)[chunk.word])
        starts = np.cumsum(chunk.sizes) - chunk.sizes
        known, base, total = (np.add.reduceat(x, starts) for x in (
            (chunk.n > 0).astype(np.int64)[chunk.tokens], model.base_log(chunk.n)[chunk.tokens], scores[chunk.at]))
        return pa.table({doc_id: pa.array(chunk.row["id"], pa.int64()), "held_out": pa.array(chunk.row["held_out"], pa.bool_()),
                         "n_tokens": chunk.sizes, "n_known": known, "train_tokens": np.full(len(known), model.n),
                         "base_score": base, "score": total})

    none = F.lit(None).cast("binary")
    answers = (words.select("chunk", "block", "n", "numbers", none.alias("low"), none.alias("lower"))
               .union(pairs.select("chunk", "block", "n", none, "low", "lower")))
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        score, f"`{doc_id}` long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents, a tenth of which (by a checksum of the id) is held out of training."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    return score_texts(docs.withColumn("train", F.crc32(F.col("doc_id").cast("string")) % 10 != 0))
