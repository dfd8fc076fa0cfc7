"""Near-duplicate documents by b-bit MinHash.

1. Every document's shingle set is reduced to minima under many hash functions.  Groups of minima
   form band keys; of every minimum only the lowest four bits are kept, packed into 64 bytes.
2. Documents with equal sets are one class from here on, so thousands of copies cost one row.
3. Classes that share a band key are compared by their packed signatures: the share of equal
   four-bit fields, corrected for chance collisions, estimates the similarity.  Within a bucket,
   members are only compared with its leaders (members unlike all earlier leaders), so a bucket of
   n alike members takes n comparisons, not n squared.  This gives coarse clusters, within which
   every possible link lies.
4. Links are confirmed on the full sets inside each cluster.  A pair whose ends are connected
   already needs no test.  Large clusters are dealt out in blocks: each block is tested within
   itself and against a few pivots.  The documents still outside the cluster's main component are
   compared with the cluster by signature, and tested only against blocks that hold a likely link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.llm.word_hashes import Words, mix, ngrams, text_column, text_slices
from vitrine.llm.workers import map_batches
from vitrine.operators.graph import connected_components
from vitrine.session import new_run_dir
from vitrine.tables import table_path

HASHES, BANDS, ROWS = 128, 24, 4
BLOCK = 4000  # documents that one task compares with each other
PIVOTS = 64
_FACTORS = np.random.default_rng(11).integers(0, 1 << 63, size=HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FIELDS = np.uint64(0x1111111111111111)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, shingle hashes, bounds) per slice of texts, A-Z lower-cased.

    A text of fewer than ``size`` words is one shingle, a text without words has none.
    """
    for first, stop in text_slices(texts):
        words = Words(texts[first:stop], lower=True)
        hashes, bounds = ngrams(words, size)
        short = np.flatnonzero((words.counts > 0) & (words.counts < size))
        if len(short):
            whole = [ngrams_of_all(words.hashes[words.docs[i]:words.docs[i + 1]]) for i in short]
            hashes = np.insert(hashes, bounds[short], np.array(whole, dtype=np.uint64))
            counts = np.diff(bounds)
            counts[short] = 1
            bounds = np.concatenate(([0], np.cumsum(counts)))
        yield first, hashes, bounds


def ngrams_of_all(hashes: np.ndarray) -> np.uint64:
    """One hash of a whole word sequence shorter than a shingle."""
    total = np.uint64(len(hashes))
    for h in hashes:
        total = mix(np.array([total ^ h]))[0]
    return total


def _binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def _signatures(size: int) -> Callable:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in shingle_sets(text_column(batch.column(1)), size):
                n = len(bounds) - 1
                minima = np.zeros((HASHES, n), dtype=np.uint64)
                filled = np.flatnonzero(np.diff(bounds))
                if len(filled):
                    product, starts = np.empty_like(hashes), bounds[:-1][filled]
                    for k in range(HASHES):
                        np.multiply(hashes, _FACTORS[k], out=product)
                        minima[k, filled] = np.minimum.reduceat(product, starts)
                sizes, sums = np.zeros(n, np.int64), np.zeros((2, n), np.uint64)
                for i in filled:
                    distinct = np.unique(hashes[bounds[i]:bounds[i + 1]])
                    sizes[i] = len(distinct)
                    sums[0, i] = np.sum(distinct)
                    sums[1, i] = np.bitwise_xor.reduce(mix(distinct * _FACTORS[0]))
                bands = np.zeros((n, BANDS), dtype=np.uint64)
                for b in range(BANDS):
                    key = np.full(n, b, dtype=np.uint64)
                    for r in range(ROWS):
                        key = mix(key ^ minima[b * ROWS + r])
                    bands[:, b] = key
                low = (minima & np.uint64(15)).astype(np.uint8).T
                packed = low[:, 0::2] | (low[:, 1::2] << 4)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[first:first + n], pa.array(sizes), pa.array(sums[0].view(np.int64)),
                    pa.array(sums[1].view(np.int64)), _binary(packed, np.arange(n + 1) * (HASHES // 2)),
                    pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BANDS, pa.int32()), pa.array(bands.view(np.int64).ravel()))],
                    names=["id", "n", "s1", "s2", "signature", "bands"])
    return sign


def estimated_similarity(signature: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard estimates from packed signatures (uint64 words): equal fields, less chance matches."""
    differing = signature ^ others
    differing |= differing >> np.uint64(1)
    differing |= differing >> np.uint64(2)
    equal = 1 - np.bitwise_count(differing & _FIELDS).sum(axis=-1) / HASHES
    return (equal - 1 / 16) / (1 - 1 / 16)


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Groups of rows with equal first ``keys`` columns, from batches sorted by them."""
    current, rows = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[:keys] != current:
                if rows:
                    yield current, rows
                current, rows = row[:keys], []
            rows.append(row[keys:])
    if rows:
        yield current, rows


def _coarse_links(close: float, loose: float) -> Callable:
    """Link bucket members to leaders that may share a near-duplicate with them.

    A member joins leaders it resembles by ``loose`` or more, and becomes a leader itself unless it
    resembles one by ``close``.  Rows stream through; only leaders are held.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, current, leaders, matrix, root = [], None, [], None, {}
        for batch in batches:
            for bucket, salt, salts, member, signature in zip(*(c.to_pylist() for c in batch.columns)):
                vector = np.frombuffer(signature, np.uint64)
                if (bucket, salt) != current:
                    current, leaders, matrix, root = (bucket, salt), [], np.empty((4, len(vector)), np.uint64), {}
                near, similar = (), None
                if leaders:
                    similar = estimated_similarity(vector, matrix[:len(leaders)])
                    near = np.flatnonzero(similar >= loose)
                if len(near):
                    first = root[leaders[near[0]]]
                    out.append((member, first, bucket, False))
                    for i in near[1:]:
                        other = root[leaders[i]]
                        if other != first:
                            out.append((other, first, bucket, False))
                            root = {k: first if v == other else v for k, v in root.items()}
                if similar is None or similar.max() < close:
                    if len(leaders) == len(matrix):
                        matrix = np.concatenate([matrix, np.empty_like(matrix)])
                    matrix[len(leaders)] = vector
                    leaders.append(member)
                    root[member] = root[leaders[near[0]]] if len(near) else member
                    if salts > 1:
                        out.append((member, member, bucket, True))
            if out:
                yield _rows(out)
                out = []
    return link


def _likely_blocks(loose: float) -> Callable:
    """(id, cluster, at) for each stray and other block with a document that may link it to another component."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (cluster, _), rows in _groups(batches, 2):
            members, strays = ([r for r in rows if r[0] == stray] for stray in (False, True))
            if not members or not strays:
                continue
            component, block = (np.array([r[i] for r in members]) for i in (2, 3))
            signatures = np.array([np.frombuffer(r[4], np.uint64) for r in members])
            out = [(node, cluster, at) for _, node, own, home, signature in strays for at in np.unique(block[
                (component != own) & (block != home) & (estimated_similarity(np.frombuffer(signature, np.uint64), signatures) >= loose)]).tolist()]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int32()))],
                                                 names=["id", "cluster", "at"])
    return compare


_LINK = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("bucket", pa.int64()), ("leader", pa.bool_())])


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _LINK.types)], schema=_LINK)


def _confirmed_links(percent: int) -> Callable:
    """Links on full sets within each (cluster, block): all pairs that include a probe.

    Only links that connect two components seen so far are returned, which is enough to connect
    everything that is linked.
    """
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _groups(batches, 2):
            if len(rows) < 2:
                continue
            rows.sort(key=lambda r: not r[1])  # probes first
            sets = [np.frombuffer(r[2], np.uint64) for r in rows]
            sizes = np.array([len(s) for s in sets])
            values, ids = np.unique(np.concatenate(sets), return_inverse=True)
            ids = np.split(ids.ravel(), np.cumsum(sizes)[:-1])
            present, component, out = np.zeros(len(values), bool), np.arange(len(rows)), []
            for i, row in enumerate(rows[:-1]):
                if not row[1]:
                    break
                small, large = np.minimum(sizes[i], sizes[i + 1:]), np.maximum(sizes[i], sizes[i + 1:])
                rest = i + 1 + np.flatnonzero((component[i + 1:] != component[i]) & (100 * small >= percent * large))
                if not len(rest):
                    continue
                present[ids[i]] = True
                starts = np.concatenate(([0], np.cumsum(sizes[rest])[:-1]))
                common = np.add.reduceat(present[np.concatenate([ids[j] for j in rest])], starts, dtype=np.int64)
                present[ids[i]] = False
                for j in rest[100 * common >= percent * (sizes[i] + sizes[rest] - common)]:
                    if component[j] != component[i]:
                        out.append((row[0], rows[j][0], 0, False))
                        component[component == component[j]] = component[i]
            if out:
                yield _rows(out)
    return confirm


def _components(links: DataFrame) -> DataFrame:
    """(id, component) of every linked id, the component being its smallest id."""
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("via")).union(links.select("b", "b"))
    return connected_components(ends.select("node"), ends).select(F.col("node").alias("id"), F.col("group_id").alias("component"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80, doc_id: str = "doc_id",
                    text: str = "text", block: int = BLOCK) -> DataFrame:
    """Connected groups of documents whose shingle sets are alike by ``min_percent`` or more.

    One row per input row: doc_id, n_shingles (size of its set of ``shingle_words``-word shingles,
    A-Z lower-cased), component_id (smallest document id reachable over links, its own included)
    and kept (whether it is that document).

    A text with fewer words is a single shingle; an empty or NULL text has none and is linked with
    nothing.  Rows that repeat an id count as one document if their texts are alike.  A row with a
    NULL id has a NULL component and is kept.  Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-duplicates")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    signed = stored(map_batches(texts, _signatures(shingle_words),
                                "id long, n long, s1 long, s2 long, signature binary, bands array<long>"), "signatures")
    same = ["n", "s1", "s2"]
    classes = signed.where("n > 0 and id is not null").groupBy(same).agg(F.min("id").alias("first"))
    alone = signed.join(classes.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    first_rows = stored(alone.select("id", "signature", "bands"), "classes")

    keys = first_rows.select("id", F.explode("bands").alias("bucket"))
    shared = (keys.groupBy("bucket").agg(F.min("id").alias("lo"), F.max("id").alias("hi"), F.count(F.lit(1)).alias("size"))
              .where("lo < hi").select("bucket", F.ceil(F.col("size") / (4 * block)).cast("int").alias("salts")))
    members = (keys.join(shared, "bucket").join(first_rows.select("id", "signature"), "id")
               .select("bucket", F.pmod(F.xxhash64("id"), F.col("salts")).cast("int").alias("salt"), "salts", "id", "signature"))
    similarity, close = min_percent / 100, min_percent / 100 - 0.05

    def coarse(rows: DataFrame, loose: float) -> DataFrame:
        dealt = rows.repartition("bucket", "salt").sortWithinPartitions("bucket", "salt", "id")
        return map_batches(dealt, _coarse_links(close, loose), "a long, b long, bucket long, leader boolean")

    # A near-duplicate of a member resembles the member's leader by similarity + close - 1 or more;
    # 0.2 below that allows for the estimate's error.
    links = stored(coarse(members, similarity + close - 1.2), "coarse-links")
    leaders = (links.where("leader").select(F.col("a").alias("id"), "bucket").join(first_rows.select("id", "signature"), "id")
               .select("bucket", F.lit(0).alias("salt"), F.lit(1).alias("salts"), "id", "signature"))
    between = coarse(leaders, max(similarity + 2 * close - 2.2, 0.1)).select("a", "b")
    clusters = _components(links.where("not leader").select("a", "b").union(between))

    sized = clusters.withColumn("blocks", F.ceil(F.count(F.lit(1)).over(Window.partitionBy("component")) / block).cast("int"))
    clustered = stored(sized.select("id", F.col("component").alias("cluster"), "blocks",
                                    F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block")), "clusters")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in shingle_sets(text_column(batch.column(4)), shingle_words):
                sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([*(c[first:first + len(sets)] for c in batch.columns[:4]), pa.array(sets, pa.binary())],
                                                 names=["id", "cluster", "blocks", "block", "shingles"])

    chosen = texts.join(clustered, "id").select("id", "cluster", "blocks", "block", "text")
    sets = stored(map_batches(chosen, full_sets, "id long, cluster long, blocks int, block int, shingles binary"), "sets")

    def confirmed(rows: DataFrame) -> DataFrame:
        dealt = rows.repartition("cluster", "block").sortWithinPartitions("cluster", "block", "id")
        return map_batches(dealt.select("cluster", "block", "id", "probe", "shingles"), _confirmed_links(min_percent),
                           "a long, b long, bucket long, leader boolean").select("a", "b")

    def to_all_blocks(rows: DataFrame) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("at")
        return (rows.select("id", "cluster", "block", "shingles", every).where("at <> block")
                .select("cluster", F.col("at").alias("block"), "id", F.lit(True).alias("probe"), "shingles"))

    columns = ["cluster", "block", "id", "probe", "shingles"]
    inside = sets.withColumn("probe", F.lit(True)).select(columns)
    large = sets.where("blocks > 1")
    pivots = large.join(_pivots(large), ["cluster", "id"], "left_semi")
    links = stored(confirmed(inside.union(to_all_blocks(pivots))), "links")
    if large.limit(1).count():
        found = _components(links)
        labelled = (large.select("id", "cluster", "blocks", "block").join(found, "id", "left")
                    .withColumn("component", F.coalesce("component", "id")))
        counts = labelled.groupBy("cluster", "component").agg(F.count(F.lit(1)).alias("size"))
        main = (counts.groupBy("cluster").agg(F.max_by("component", F.struct("size", "component")).alias("main"),
                                              (F.sum("size") - F.max("size")).alias("strays")).where("strays > 0"))
        # Signatures are small, so four blocks of them are compared with as many strays at a time.
        parts = {"across": F.ceil(F.col("blocks") / 4).cast("int"), "down": F.ceil(F.col("strays") / (4 * block)).cast("int")}
        signed_rows = labelled.join(main, "cluster").join(first_rows.select("id", "signature"), "id").withColumns(parts)

        def side(rows: DataFrame, stray: bool) -> DataFrame:
            own = F.pmod(F.xxhash64("id"), F.col("down")) if stray else F.pmod("block", "across")
            placed = rows.select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("across" if stray else "down") - 1)).alias("other"))
            pair = F.col("other") * F.col("down") + F.col("own") if stray else F.col("own") * F.col("down") + F.col("other")
            return placed.select("cluster", pair.cast("long").alias("pair"), F.lit(stray).alias("stray"), "id", "component", "block", "signature")

        pairs = side(signed_rows, False).union(side(signed_rows.where("component <> main"), True))
        dealt = pairs.repartition("cluster", "pair").sortWithinPartitions("cluster", "pair")
        # 0.2 below the similarity allows for the estimate's error.
        likely = stored(map_batches(dealt, _likely_blocks(similarity - 0.2), "id long, cluster long, at int"), "likely-blocks")
        # A block with very many probes is tested in several rounds, numbered as further blocks.
        rounds = likely.groupBy("cluster", "at").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("rounds"))
        probes = (large.select("id", "blocks", "shingles").join(likely, "id").join(rounds, ["cluster", "at"])
                  .withColumn("block", F.col("at") + F.col("blocks") * F.pmod(F.xxhash64("id", "at"), F.col("rounds")))
                  .withColumn("probe", F.lit(True)))
        tested = (large.join(rounds.withColumnRenamed("at", "block"), ["cluster", "block"])
                  .withColumn("round", F.explode(F.sequence(F.lit(0), F.col("rounds") - 1)))
                  .withColumn("block", F.col("block") + F.col("blocks") * F.col("round")).withColumn("probe", F.lit(False)))
        links = links.union(stored(confirmed(tested.select(columns).union(probes.select(columns))), "links-across"))

    groups = _components(links).withColumnRenamed("id", "first")
    named = classes.join(groups, "first", "left").select(*same, F.coalesce("component", "first").alias("component"))
    result = signed.select("id", *same).join(named, same, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return result.select(F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), component.alias("component_id"),
                         F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def _pivots(rows: DataFrame) -> DataFrame:
    """A few documents of every cluster: those with the smallest hashes of their ids."""
    order = Window.partitionBy("cluster").orderBy(F.xxhash64("id"), "id")
    return rows.select("cluster", "id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PIVOTS).drop("rank")


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are alike by 85 % or more."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    return near_duplicates(docs, shingle_words=3, min_percent=85)
