"""Structured Streaming jobs over the response log.

The log is read as a file stream.  Each job keeps its progress in a checkpoint
folder, so it can stop and restart at any point:

* :func:`start_parse_stream`  - de-duplicates ``response_id`` across batches with
  state (RocksDB, spread over shuffle partitions) and appends parsed records and
  rejects per batch.  Batch outputs go to ``batch_id=<n>`` folders written in
  overwrite mode, so a replayed batch rewrites its own folder: exactly-once output.
* :func:`start_upsert_stream` - merges each batch's newest OK response per object into a
  current-record table partitioned by a hash bucket of the object id; only touched
  buckets are rewritten, and a record is replaced only by a newer one (by
  ``requested_at``, then ``response_id``), so late, older responses never win.
* :func:`start_error_rate_stream` - request and error counts per ten-minute window of
  request time; late rows update their own window (no watermark, so none is
  dropped; window state is bounded by the time span, 144 windows a day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.schemas import API_RESPONSES_SCHEMA, OBJECT_COLUMNS
from vitrine.sources import responses, sinks
from vitrine.session import new_run_dir

WINDOW = "10 minutes"


# Files per micro-batch: a backlog is worked off in bounded batches (also under the
# available-now trigger), so a batch that is cached for its two outputs stays small.
MAX_FILES_PER_TRIGGER = 256


def response_stream(spark: SparkSession, path: str,
                    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """The response log at ``path`` (a folder or file glob of Parquet files) as a stream."""
    return (spark.readStream.schema(API_RESPONSES_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(path))


def _start(stream: DataFrame, writer_fn, checkpoint: str, output_mode: str = "append",
           available_now: bool = True, name: str | None = None,
           interval: str = "1 minute") -> StreamingQuery:
    w = stream.writeStream.foreachBatch(writer_fn).option("checkpointLocation", checkpoint) \
        .outputMode(output_mode)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


# ----------------------------------------------------------------------------- parse

def start_parse_stream(stream: DataFrame, records_path: str, rejects_path: str, checkpoint: str,
                       available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Parse the log continuously (or until caught up with ``available_now``)."""
    deduped = stream.dropDuplicates(["response_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ok = responses.ok_responses(batch)
        responses.parse_records(ok).write.mode("overwrite").parquet(f"{records_path}/batch_id={batch_id}")
        rej = responses.with_outcome(batch).where(F.col("outcome") != "ok").select(
            "response_id", "object_id", F.col("outcome").alias("reason"), "error")
        rej.write.mode("overwrite").parquet(f"{rejects_path}/batch_id={batch_id}")
        batch.unpersist()

    return _start(deduped, write_batch, checkpoint, available_now=available_now, interval=interval)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All batch folders appended under ``path`` (without the batch column)."""
    return spark.read.parquet(path).drop("batch_id")


# ----------------------------------------------------------------------------- upsert

def start_upsert_stream(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True,
                        buckets: int = 16, interval: str = "1 minute") -> StreamingQuery:
    """Merge each batch's OK responses into the current-record table at ``target``.

    Size ``buckets`` to the table (about one bucket per gigabyte of records): a batch
    rewrites only the buckets its objects fall into.

    Per batch the newest OK response per object (by ``requested_at``, then
    ``response_id``) is parsed and merged into the bucket-partitioned target, where it
    replaces an existing record only if it is newer, so late, older responses never win.
    """
    ok = responses.ok_responses(stream.select("response_id", "run_id", "object_id", "requested_at",
                                              "http_status", "body"))
    order = [F.col("requested_at").desc(), F.col("response_id").desc()]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        w = Window.partitionBy("object_id").orderBy(*order)
        newest = batch.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
        records = responses.parse_records(newest)
        sinks.merge_newest_into_buckets(records, target, f"{checkpoint}/_staging/batch_id={batch_id}",
                                        "objectID", order, buckets)

    return _start(ok, write_batch, checkpoint, available_now=available_now, interval=interval)


def current_records(spark: SparkSession, target: str) -> DataFrame:
    """The current-record table kept by :func:`start_upsert_stream`."""
    columns = ["response_id", "run_id", "requested_at", *OBJECT_COLUMNS]
    if not sinks._exists(spark, target):  # no response was OK so far
        none = spark.createDataFrame([], API_RESPONSES_SCHEMA)
        return responses.parse_records(none).select(columns)
    return spark.read.parquet(target).select(columns)


# ----------------------------------------------------------------------------- error-rate windows

def is_error(status: str = "http_status"):
    s = F.col(status)
    return s.isNull() | (s == 429) | (s >= 500)


def start_error_rate_stream(stream: DataFrame, windows_path: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    deduped = stream.select("response_id", "requested_at", "http_status").dropDuplicates(["response_id"])
    counts = deduped.groupBy(F.window("requested_at", WINDOW).alias("w")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(is_error()).alias("errors"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                     F.col("w.end").cast("timestamp_ntz").alias("window_end"), "requests", "errors") \
            .write.mode("overwrite").parquet(f"{windows_path}/batch_id={batch_id}")

    return _start(counts, write_batch, checkpoint, output_mode="update", available_now=available_now)


def current_windows(spark: SparkSession, windows_path: str) -> DataFrame:
    """Latest emitted counts per window, with the error rate."""
    emitted = spark.read.parquet(windows_path)
    w = Window.partitionBy("window_start").orderBy(F.col("batch_id").desc())
    latest = emitted.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return latest.select("window_start", "window_end", F.col("requests").cast("bigint"),
                         F.col("errors").cast("bigint"),
                         (F.col("errors") / F.col("requests")).cast("double").alias("error_rate"))


# ----------------------------------------------------------------------------- jobs over a folder

def _log_path(base_dir: str) -> str:
    return f"{base_dir.rstrip('/')}/api_responses*.parquet"


def stream_parse_responses(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run the parse stream over the response log until caught up; return the parsed records."""
    run_dir = run_dir or new_run_dir(spark, "stream-parse")
    q = start_parse_stream(response_stream(spark, _log_path(base_dir)), f"{run_dir}/records",
                           f"{run_dir}/rejects", f"{run_dir}/_checkpoint")
    q.awaitTermination()
    return read_batches(spark, f"{run_dir}/records")


def stream_upsert_objects(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run the upsert stream until caught up; return the current record per object."""
    run_dir = run_dir or new_run_dir(spark, "stream-upsert")
    q = start_upsert_stream(response_stream(spark, _log_path(base_dir)), f"{run_dir}/current",
                            f"{run_dir}/_checkpoint")
    q.awaitTermination()
    return current_records(spark, f"{run_dir}/current")


def stream_error_rate_windows(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run the error-rate stream until caught up; return the counts per window."""
    run_dir = run_dir or new_run_dir(spark, "stream-errors")
    q = start_error_rate_stream(response_stream(spark, _log_path(base_dir)), f"{run_dir}/windows",
                                f"{run_dir}/_checkpoint")
    q.awaitTermination()
    return current_windows(spark, f"{run_dir}/windows")
