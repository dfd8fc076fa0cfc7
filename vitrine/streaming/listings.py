"""Changes of the collection as new id listings arrive.

Pages are read as a file stream and kept by listing.  After every batch the job compares each listing that
the batch touched, and the one after it, with the complete listing before.  Pages may arrive in any order:
a listing is reported once all of its pages are there, and again if later pages change what it holds.

Every batch writes its own folder, which a repeated batch overwrites, so a job that stops and restarts
gives the same changes.  Of several reports on one listing the last one counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitrine.schemas import RAW_SCHEMAS
from vitrine.session import new_run_dir
from vitrine.sources import listing

_CHANGES = "batch_id long, listing_id long, object_id long, change string"


def listings_to_report(complete: dict[int, bool], touched: set[int]) -> dict[int, int | None]:
    """Listings whose changes may differ now, with the complete listing before each."""
    whole = sorted(i for i, ok in complete.items() if ok)
    before = dict(zip(whole, [None, *whole]))
    later = {next((i for i in whole if i > t), None) for t in touched}
    return {i: before.get(i) for i in (touched | later) - {None}}


def report_changes(pages: DataFrame, touched: set[int]) -> DataFrame:
    """Ids in exactly one of a touched listing and the complete one before it.

    A listing also gets a row without an id, which tells that this report replaces earlier ones.
    """
    spark = pages.sparkSession
    # One entry per listing snapshot, not per page or id.
    complete = {r.listing_id: r.complete for r in listing.complete_listings(pages).collect()}
    report = listings_to_report(complete, touched)
    marks = spark.createDataFrame([(i, None, None) for i in report], "listing_id long, object_id long, change string")
    pairs = [(i, i, True) for i in report if complete[i]] + [(i, b, False) for i, b in report.items() if complete[i] and b is not None]
    compared = F.broadcast(spark.createDataFrame(pairs, "newer long, listing_id long, is_new boolean"))
    ids = listing.complete_id_sets(pages, sorted({p[1] for p in pairs}))
    found = ids.join(compared, "listing_id").groupBy("newer", "object_id").agg(F.min("is_new").alias("all"), F.max("is_new").alias("any"))
    changes = found.where(F.col("all") == F.col("any")).select(
        F.col("newer").alias("listing_id"), "object_id", F.when(F.col("all"), "added").otherwise("removed").alias("change"))
    return marks.union(changes)


def start_change_stream(stream: DataFrame, folder: str, available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Report changes to ``folder``/changes as listing pages arrive; progress is kept in ``folder`` too."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("listing_id").parquet(f"{folder}/pages/batch_id={batch_id}")
        spark = batch.sparkSession
        schema = T.StructType([*RAW_SCHEMAS["listing_pages"].fields, T.StructField("batch_id", T.LongType())])
        pages = spark.read.schema(schema).parquet(f"{folder}/pages").where(F.col("batch_id") <= batch_id)
        touched = {r.listing_id for r in pages.where(F.col("batch_id") == batch_id).select("listing_id").distinct().collect()}
        if touched:
            report_changes(pages, touched).write.mode("overwrite").parquet(f"{folder}/changes/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{folder}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def reported_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing's latest report: (listing_id, object_id, change)."""
    reports = spark.read.schema(_CHANGES).parquet(f"{folder}/changes")
    last = reports.where("object_id is null").groupBy("listing_id").agg(F.max("batch_id").alias("batch_id"))
    return (reports.where("object_id is not null").join(F.broadcast(last), ["listing_id", "batch_id"], "left_semi")
            .select("listing_id", "object_id", "change"))


def stream_listing_changes(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Ids added to or removed from the collection with each complete listing, read as a stream."""
    folder = run_dir or new_run_dir(spark, "stream-listings")
    stream = (spark.readStream.schema(RAW_SCHEMAS["listing_pages"]).option("maxFilesPerTrigger", 256)
              .parquet(f"{base_dir.rstrip('/')}/listing_pages*.parquet"))
    start_change_stream(stream, folder).awaitTermination()
    return reported_changes(spark, folder)
