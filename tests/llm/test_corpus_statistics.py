"""Resampling, byte-string removal and token alignment against brute-force statements of their rules."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vitrine.llm import resampling, token_alignment
from vitrine.llm.tokens import tokenizer_file

# Columns whose names the operators use inside; they must not disturb them.
SCHEMA = "doc_id long, text string, id string, version int, shard int, score string, rank int"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with shared passages, near copies and odd rows."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(300)] + ["été", "naïve", "日本", "A1", "x,y;"]
    some = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, base = some(25), some(150)
    texts = [f"{some(20)} {shared} {some(20)}" for _ in range(8)] + [base] * 3
    for i in range(10):
        changed = base.split()
        for _ in range(i):
            changed[rng.randrange(150)] = f"n{rng.random()}"
        texts.append(" ".join(changed))
    return texts + ["", " \t\n ", None, "one", "trailing ", "  a  b \n\t c", "▁ mark", "<|endoftext|> <s>", "z" * 70, "z" * 90, "é" * 60,
                    "long" * 40, some(4000), "same line\n" * 40]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, 2, "s", 3) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(rows):
    return {r[0]: tuple(r)[1:] for r in rows.collect()}


def without_repeats(texts, window=50):
    first, out = {}, {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for p in range(len(data) - window + 1):
            if first.setdefault(data[p:p + window], i) < i:
                covered[p:p + window] = b"\1" * window
        kept = bytes(b for b, c in zip(data, covered) if not c)
        out[i] = kept, len(data), sum(covered), len(re.findall(rb"\x01+", bytes(covered)))
    return out


def drawn(texts, target, percent=25, min_words=20, seed=7, buckets=10_000):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

    def features(text):
        words = word.findall((text or "").translate(lower))
        return words, [zlib.crc32(f.encode()) % buckets for f in [*words, *map(" ".join, zip(words, words[1:]))]]

    found = {i: features(t) for i, t in enumerate(texts)}
    corpus, wanted = Counter(b for _, f in found.values() for b in f), Counter(b for t in target for b in features(t)[1])
    n, t = corpus.total() + buckets, wanted.total() + buckets
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * n / ((corpus[b] + 1) * t)))
    out = {}
    for i, (_, f) in found.items():
        weight = sum(map(gain, f)) // len(f) if f else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    ranked = sorted((-out[i][2], i) for i, (words, _) in found.items() if len(words) >= min_words)
    for rank, (_, i) in enumerate(ranked[:percent * len(ranked) // 100], 1):
        out[i][3] = rank
    return {i: tuple(v) for i, v in out.items()}


@pytest.mark.parametrize("head", [(100_000, 1_000), (5, 3)])
def test_resampling_matches_brute_force(docs, texts, spark, monkeypatch, head):
    monkeypatch.setattr(resampling, "HEAD_WORDS", head[0])
    monkeypatch.setattr(resampling, "PAIRED", head[1])
    target = ["w1 w2 w3 été", None, "w1 w2 " + "verylongword" * 9]
    rows = spark.createDataFrame([(t,) for t in target], "text string")
    assert by_id(resampling.resample(docs, rows, percent=40)) == drawn(texts, target, percent=40)


def test_resampling_of_empty_tables(docs, texts, empty):
    assert resampling.resample(empty, docs).count() == 0
    assert by_id(resampling.resample(docs, empty)) == drawn(texts, [])


def test_joined_crcs():
    words = [b"", b"a", b"word", "é日".encode(), b"x" * 64]
    first, second = zip(*((a, b) for a in words for b in words))
    crcs = [np.array([*map(zlib.crc32, x)], np.uint32) for x in (first, second)]
    assert resampling.join_crcs(*crcs, np.array([*map(len, second)])).tolist() == [zlib.crc32(a + b) for a, b in zip(first, second)]


FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def aligned(texts):
    """Token groups by stepping through both whole encodings, and the statistics over them."""
    known = token_alignment.Vocabularies(*map(tokenizer_file, FILES))

    def groups(text):
        if not text:
            return None
        ids = known.a.encode(" " + text, add_special_tokens=False).ids, known.b.encode(text)
        parts = [[table[i] for i in x] for table, x in zip((known.a_bytes, known.b_bytes), ids)]
        if any(b"".join(p) != (" " + text).encode() for p in parts):
            return None
        ends = [{sum(map(len, p[:k + 1])): k + 1 for k in range(len(p))} for p in parts]
        cuts = [(ends[0][e], ends[1][e]) for e in sorted(ends[0].keys() & ends[1].keys())]
        return [(ids[0][i:k], ids[1][j:m]) for (i, j), (k, m) in zip([(0, 0), *cuts], cuts)]

    found = {i: groups(t) for i, t in enumerate(texts)}
    links = {i: [(a, b) for x, y in g or () for a in x for b in y] for i, g in found.items()}
    counts = Counter(pair for x in links.values() for pair in set(x))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    show = lambda g: ";".join("|".join(",".join(map(str, side)) for side in pair) for pair in g)
    return {i: (sum(len(x) for x, _ in g or ()), sum(len(y) for _, y in g or ()), len(g or ()), len(links[i]),
                sum(counts[p] == best[p[0]] for p in links[i]), sum(counts[p] for p in links[i]),
                hashlib.sha256(show(g).encode()).hexdigest() if g else "") for i, g in found.items()}


@pytest.mark.parametrize("looked_up", [token_alignment.LOOKED_UP, 200])
def test_token_alignment_matches_brute_force(spark, texts, looked_up):
    some = [t if t is None else t[:1500] for t in texts]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(some)], "doc_id long, text string, version string")
    assert by_id(token_alignment.align_tokens(rows, *map(tokenizer_file, FILES), looked_up=looked_up)) == aligned(some)


def test_new_parts_of_many_texts_are_encoded_together(monkeypatch):
    known, calls = token_alignment.Vocabularies(*map(tokenizer_file, FILES)), []
    learn = known._learn
    monkeypatch.setattr(known, "_learn", lambda parts: (calls.append(parts), learn(parts)))
    texts = [f"word{i} again" for i in range(300)] + ["open end  ", None, ""]
    found = known.encode(texts)
    assert len(calls) == 2  # a last part that ends in white space is encoded apart
    for text, ids in zip(texts, found):
        whole = (known.a.encode(" " + text, add_special_tokens=False).ids, known.b.encode(text)) if text else ([], [])
        assert ids == tuple(np.array(x, "<u4").tobytes() for x in whole)


def test_token_alignment_of_an_empty_table(empty):
    assert token_alignment.align_tokens(empty, *map(tokenizer_file, FILES)).count() == 0


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 31, 5000))
    number = token_alignment.PerfectHash(keys)
    assert sorted(number(keys).tolist()) == list(range(len(keys)))
    assert number(keys[::-1]).tolist() == number(keys).tolist()[::-1]


def test_pair_counts_are_looked_up_for_many_texts_at_once():
    ids = np.arange(1000, dtype="<u4").tobytes()
    batch = pa.RecordBatch.from_pydict({"doc_id": range(200), "version": range(200), "a": [ids] * 200, "b": [ids] * 200})
    calls = []

    def counts(pairs):
        calls.append(len(pairs))
        return np.full(len(pairs), 7)

    sizes = np.ones(1000, np.int64)
    look_up = token_alignment._look_up(sizes, sizes, SimpleNamespace(value=counts), SimpleNamespace(value=np.full(1000, 7)))
    found = pa.Table.from_batches(look_up(iter([batch])))
    assert found["count_sum"].to_pylist() == [7000] * 200 and found["n_best"].to_pylist() == [1000] * 200
    assert calls == [1000]
