"""Binary token files: one id array per file with Elias-Fano coded document boundaries.

Layout of a file::

    ids      all token ids, 2 bytes each for vocabularies of up to 65,536 ids, else 4
    low      lowest bits of every boundary, packed
    high     remaining bits of the boundaries as a unary-coded bit vector
    samples  position of every 256th set bit of `high`, 4 bytes each
    footer   JSON with the counts and document ids' coding, then its length in 4 bytes

A boundary takes about 2 + log2(tokens / documents) bits.  Document ids ascend, so they are coded
the same way.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.llm.tokens import text_encoder, tokenizer_file
from vitrine.llm.workers import map_batches, small_batches
from vitrine.session import new_run_dir
from vitrine.tables import table_path

SAMPLE = 256
_READ_TOKENS = 1 << 21


class EliasFano:
    """A non-decreasing sequence of integers in near-minimal space, with constant-time access."""

    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes, samples: bytes):
        self.n, self.low_bits = n, low_bits
        self.low, self.high = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        self.samples = np.frombuffer(samples, "<u4")

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.int64)
        n = len(values)
        spread = int(values[-1]) // n if n else 0
        bits = max(spread.bit_length() - 1, 0)
        low = np.packbits((values[:, None] >> np.arange(bits)) & 1 == 1, bitorder="little") if bits else np.zeros(0, np.uint8)
        ones = (values >> bits) + np.arange(n)
        marks = np.zeros(int(ones[-1]) + 1 if n else 0, dtype=bool)
        marks[ones] = True
        return cls(n, bits, low.tobytes(), np.packbits(marks, bitorder="little").tobytes(),
                   ones[::SAMPLE].astype("<u4").tobytes())

    def select(self, i: int) -> int:
        """Position of the i-th set bit: jump to the sample before it, then count bits by byte."""
        position, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        if not left:
            return position
        byte = position // 8
        while True:
            bits = np.flatnonzero(np.unpackbits(self.high[byte:byte + 64], bitorder="little")) + 8 * byte
            bits = bits[bits > position]
            if len(bits) >= left:
                return int(bits[left - 1])
            left -= len(bits)
            byte += 64
            position = 8 * byte - 1

    def __getitem__(self, i: int) -> int:
        first, last = i * self.low_bits, (i + 1) * self.low_bits
        bits = np.unpackbits(self.low[first // 8:(last + 7) // 8], bitorder="little")[first % 8:][:self.low_bits]
        low = int(bits @ (1 << np.arange(self.low_bits))) if self.low_bits else 0
        return ((self.select(i) - i) << self.low_bits) | low

    def values(self) -> np.ndarray:
        """The whole sequence."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.n] - np.arange(self.n)
        low = np.zeros(self.n, dtype=np.int64)
        if self.low_bits:
            bits = np.unpackbits(self.low, bitorder="little")[:self.n * self.low_bits]
            low = bits.reshape(self.n, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits))
        return (high.astype(np.int64) << self.low_bits) | low


def _store(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (pafs.LocalFileSystem(), path)


class TokenFile:
    """Random access to one written file."""

    def __init__(self, path: str):
        store, name = _store(path)
        self.file = store.open_input_file(name)
        size = self.file.size()
        length = int.from_bytes(self.file.read_at(4, size - 4), "little")
        self.footer = json.loads(self.file.read_at(length, size - 4 - length))
        self.boundaries, self.keys = (self._coded(x) for x in self.footer["coded"])
        self.width = self.footer["id_bytes"]

    def _coded(self, x: dict) -> EliasFano:
        parts = [self.file.read_at(n, at) for at, n in x["parts"]]
        return EliasFano(x["n"], x["low_bits"], *parts)

    def ids(self, first: int, last: int) -> np.ndarray:
        raw = self.file.read_at((last - first) * self.width, first * self.width)
        return np.frombuffer(raw, f"<u{self.width}")

    def document(self, i: int) -> np.ndarray:
        """Ids of the i-th document of the file."""
        return self.ids(self.boundaries[i], self.boundaries[i + 1])

    def doc_ids(self) -> list[int | None]:
        return [None] * self.footer["null_keys"] + (self.keys.values() + self.footer["first_key"]).tolist()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Write all documents' ids in ascending document-id order; returns the manifest.

    The manifest, also stored as ``folder/manifest``, has a row per file: part (files in order),
    file, n_docs, n_tokens, and start, the number of ids in the files before it.  Files are written
    by the tasks that hold a range of document ids; a repeated task writes a new file, and only the
    file of the attempt that succeeded enters the manifest.  ``end_id`` closes every document, so
    NULL and empty texts are that id alone.  NULL document ids come first; repeated ids stay next to
    each other.  Other columns are ignored; an empty table writes no file.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out = text_encoder(tokenizer), None
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        lengths, keys, part = [], [], 0
        for batch in batches:
            for part, key, ids in zip(*(batch.column(k).to_pylist() for k in (0, 1)), encoder.encode_column(batch.column(2))):
                if out is None:
                    store, name = _store(f"{folder}/tokens-{part:06d}-{uuid.uuid4().hex}.bin")
                    store.create_dir(name.rpartition("/")[0])
                    out = store.open_output_stream(name)
                ids = np.append(ids, np.uint32(end_id)).astype(f"<u{width}")
                out.write(ids.tobytes())
                lengths.append(len(ids))
                keys.append(key)
        encoder.forget_words()
        if out is None:
            return
        nulls = sum(k is None for k in keys)
        known = np.array(keys[nulls:], dtype=np.int64)
        first = int(known[0]) if len(known) else 0
        coded = []
        for values in (np.concatenate(([0], np.cumsum(lengths))), known - first):
            x, parts = EliasFano.encode(values), []
            for data in (x.low, x.high, x.samples):
                parts.append((out.tell(), data.nbytes))
                out.write(data.tobytes())
            coded.append({"n": x.n, "low_bits": x.low_bits, "parts": parts})
        footer = json.dumps({"id_bytes": width, "null_keys": nulls, "first_key": first, "coded": coded}).encode()
        out.write(footer + len(footer).to_bytes(4, "little"))
        out.close()
        path = name if "://" not in folder and not folder.startswith("file:") else f"{folder}/{name.rpartition('/')[2]}"
        yield pa.RecordBatch.from_pylist([{"part": part, "file": path, "n_docs": len(lengths), "n_tokens": sum(lengths)}],
                                         schema=pa.schema([("part", pa.int32()), ("file", pa.string()),
                                                           ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    spark = docs.sparkSession
    ordered = (docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id")
               .select(F.spark_partition_id().alias("part"), "id", "text"))
    with small_batches(spark):
        (map_batches(ordered, write, "part int, file string, n_docs long, n_tokens long")
         .write.parquet(f"{folder}/manifest"))
    manifest = spark.read.parquet(f"{folder}/manifest")
    before = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")  # one row per file
    return manifest.withColumn("start", before)


def read_token_files(manifest: DataFrame) -> DataFrame:
    """One row per document of the files: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts all ids before the document in the whole collection; ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = TokenFile(row["file"])
                bounds, keys = tokens.boundaries.values(), tokens.doc_ids()
                i = 0
                while i < len(keys):
                    stop = max(int(np.searchsorted(bounds, bounds[i] + _READ_TOKENS, side="right")) - 1, i + 1)
                    ids, base = tokens.ids(int(bounds[i]), int(bounds[stop])).astype("<u4"), int(bounds[i])
                    cuts = (bounds[i:stop + 1] - base).tolist()
                    yield pa.RecordBatch.from_arrays([
                        pa.array(keys[i:stop], pa.int64()), pa.array(bounds[i:stop] + row["start"]),
                        pa.array(np.diff(bounds[i:stop + 1])),
                        pa.array([zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:])], pa.int64())], schema=schema)
                    i = stop

    files = manifest.select("part", "file", "start")
    spread = files.repartition(max(files.sparkSession.sparkContext.defaultParallelism, 1), "part")
    return map_batches(spread, read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token files of all documents, each closed by id 1, and read every document back."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    return read_token_files(write_token_files(docs, new_run_dir(spark, "token-files"), tokenizer_file(), end_id=1))
