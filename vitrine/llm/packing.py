"""Packing documents into training sequences of a fixed token capacity.

A layout is computed from the histogram of piece lengths alone, which has one entry per possible
length however large the corpus is.  Pieces above one third of the capacity fit at most twice into
a sequence: the longest is matched with the longest partner that still fits.  All shorter pieces
then go, longest first, into the tightest remaining gap.  Pieces are numbered within their length
and find their sequence in the layout by a broadcast join.
"""

from __future__ import annotations

import bisect
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.llm.tokens import text_encoder, tokenizer_file
from vitrine.llm.workers import map_batches, small_batches
from vitrine.session import new_run_dir
from vitrine.tables import table_path

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_SALTS = 64


def layout(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``histogram[length]`` pieces of each length; returns runs of equal placements.

    A run (length, first_rank, n, first_sequence, per_sequence, offset) says that the pieces of
    this length with ranks first_rank .. first_rank + n - 1 fill consecutive sequences,
    ``per_sequence`` in each, from ``offset`` on.
    """
    left = Counter({k: n for k, n in histogram.items() if n})
    # Equal sequences are one group: [how many, [(length, per sequence), ...]], found by free gap.
    groups: dict[int, list[list]] = defaultdict(list)
    gaps: list[int] = []

    def keep(gap: int, count: int, parts: list[tuple[int, int]]) -> None:
        if gap not in groups or not groups[gap]:
            if gap not in groups:
                bisect.insort(gaps, gap)
        groups[gap].append([count, parts])

    large = sorted(k for k in left if 3 * k > capacity)
    while large:
        a = large[-1]
        fit = bisect.bisect_right(large, capacity - a) - 1
        if fit < 0:
            keep(capacity - a, left[a], [(a, 1)])
            left[a] = 0
        elif large[fit] == a:
            if left[a] > 1:
                keep(capacity - 2 * a, left[a] // 2, [(a, 2)])
            left[a] %= 2
            if left[a]:
                b = large[fit - 1] if fit else None
                if b:
                    left[b] -= 1
                keep(capacity - a - (b or 0), 1, [(a, 1)] + [(b, 1)] * bool(b))
                left[a] = 0
        else:
            b = large[fit]
            n = min(left[a], left[b])
            keep(capacity - a - b, n, [(a, 1), (b, 1)])
            left[a] -= n
            left[b] -= n
        large = [k for k in large if left[k]]
    for size in sorted((k for k in left if left[k]), reverse=True):
        n = left[size]
        while n:
            at = bisect.bisect_left(gaps, size)
            while at < len(gaps) and not groups[gaps[at]]:
                del groups[gaps[at]], gaps[at]
            if at == len(gaps):
                gap, count, parts = capacity, n, []
            else:
                gap = gaps[at]
                count, parts = groups[gap].pop()
            each = min(gap // size, n)
            filled = min(count, n // each)
            keep(gap - each * size, filled, [*parts, (size, each)])
            if parts and count > filled:
                groups[gap].append([count - filled, parts])
            n -= each * filled
    runs, ranks, sequence = [], Counter(), 0
    for gap in sorted(groups):
        for count, parts in groups[gap]:
            offset = 0
            for size, each in parts:
                runs.append((size, ranks[size], count * each, sequence, each, offset))
                ranks[size] += count * each
                offset += size * each
            sequence += count
    return runs


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Encode every document, append ``end_id`` and cut it into pieces of at most ``capacity`` ids.

    Columns doc_id, piece, start, length and ids_crc32, the checksum of the piece's ids as
    little-endian 32-bit integers.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for key, ids in zip(batch.column(0).to_pylist(), encoder.encode_column(batch.column(1))):
                ids = ids.tobytes() + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start:start + 4 * capacity]
                    rows.append((key, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) if rows else [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])
        encoder.forget_words()

    return map_batches(docs.select(F.col(doc_id).cast("long"), F.col(text)), encode, _PIECES)


def place_pieces(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces of 1 .. ``capacity`` tokens.

    ``pieces`` must give the same rows each time it is read (a written table).  Sequences have no
    gaps between their pieces; equal rows are placed each.
    """
    spark = pieces.sparkSession
    columns = pieces.columns
    histogram = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}  # at most `capacity` rows
    runs = layout(histogram, capacity)
    plan = spark.createDataFrame(runs, "_length long, _first long, _n long, _sequence long, _each long, _offset long")
    # Ranks within a length are counted in salted parts, so a very common length is no single task.
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(*columns), F.lit(_SALTS)))
    sizes = salted.groupBy(F.col(length).alias("_l"), F.col("_salt").alias("_s")).agg(F.count(F.lit(1)).alias("_c"))
    before = sizes.select("_l", "_s", (F.sum("_c").over(Window.partitionBy("_l").orderBy("_s")) - F.col("_c")).alias("_before"))
    ranked = (salted.withColumn("_row", F.row_number().over(
        Window.partitionBy(length, "_salt").orderBy(*columns)) - 1)
        .join(F.broadcast(before), (F.col(length) == F.col("_l")) & (F.col("_salt") == F.col("_s")))
        .withColumn("_rank", F.col("_row") + F.col("_before")))
    within = F.col("_rank") - F.col("_first")
    return (ranked.join(F.broadcast(plan), (F.col(length) == F.col("_length")) & (within >= 0) & (within < F.col("_n")))
            .select(*columns, (F.col("_sequence") + F.floor(within / F.col("_each"))).cast("long").alias("sequence_id"),
                    (F.col("_offset") + within % F.col("_each") * F.col(length)).cast("long").alias("offset")))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    One row per piece: doc_id, piece (from 0), start (ids of the document before it), length,
    ids_crc32, sequence_id and offset.  Only documents longer than ``capacity`` are cut.  NULL and
    empty texts are the end id alone; repeated rows and NULL ids are packed each; an empty table
    gives no rows.  Other columns are ignored.  Texts are encoded once, into a table in the
    session's shared work folder.
    """
    spark = docs.sparkSession
    stored = new_run_dir(spark, "token-pieces")
    with small_batches(spark):
        token_pieces(docs, tokenizer, capacity, end_id, doc_id, text).write.parquet(stored)
    return place_pieces(spark.read.parquet(stored), capacity)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Placement of every document in sequences of 2048 tokens, each document ending in id 0."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    return pack_documents(docs, tokenizer_file(), capacity=2048, end_id=0)
