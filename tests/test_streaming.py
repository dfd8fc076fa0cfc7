"""Streaming jobs: same final rows as the batch jobs, also across stop and restart."""

import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from vitrine.plans import ingest
from vitrine.schemas import API_RESPONSES_SCHEMA
from vitrine.streaming import responses as streaming


def _split_log(spark, base, folder, parts=4):
    """Write the response log as several files, in log order, so the stream sees several batches."""
    table = pq.read_table(f"{base}/api_responses.parquet")
    os.makedirs(folder, exist_ok=True)
    chunk = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * chunk, chunk), f"{folder}/part{i}.parquet")
    return f"{folder}/part*.parquet"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_parse_matches_batch_over_restarts(spark, small_dir, tmp_path):
    src = _split_log(spark, small_dir, str(tmp_path / "log"))
    run = str(tmp_path / "run")
    for _ in range(2):  # first run stops after one file; the restart picks up the rest
        stream = spark.readStream.schema(API_RESPONSES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        q = streaming.start_parse_stream(stream, f"{run}/records", f"{run}/rejects", f"{run}/_cp",
                                         available_now=False, interval="1 second")
        q.processAllAvailable() if _ else _one_batch(q)
        q.stop()
    got = streaming.read_batches(spark, f"{run}/records")
    expected = ingest.parse_object_responses(spark, small_dir)
    assert _rows(got.select(*expected.columns)) == _rows(expected)


def _one_batch(q):
    import time
    deadline = time.time() + 120
    while time.time() < deadline and (q.lastProgress is None):
        time.sleep(0.5)


def test_stream_upsert_matches_latest_records(spark, small_dir, tmp_path):
    src = _split_log(spark, small_dir, str(tmp_path / "log"), parts=3)
    run = str(tmp_path / "run")
    stream = spark.readStream.schema(API_RESPONSES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    q = streaming.start_upsert_stream(stream, f"{run}/current", f"{run}/_cp", buckets=8)
    q.awaitTermination()
    got = streaming.current_records(spark, f"{run}/current")
    expected = ingest.latest_object_records(spark, small_dir)
    assert _rows(got.select(*expected.columns)) == _rows(expected)


def test_stream_error_rate_windows(spark, small_dir):
    got = streaming.stream_error_rate_windows(spark, small_dir).toPandas()
    pdf = pd.read_parquet(f"{small_dir}/api_responses.parquet").drop_duplicates("response_id")
    pdf["w"] = pdf.requested_at.dt.floor("10min")
    err = pdf.http_status.isna() | (pdf.http_status == 429) | (pdf.http_status >= 500)
    exp = pdf.assign(e=err).groupby("w").agg(requests=("response_id", "size"), errors=("e", "sum"))
    assert len(got) == len(exp)
    for r in got.itertuples():
        row = exp.loc[r.window_start]
        assert (r.requests, r.errors) == (row.requests, row.errors)
        assert r.window_end - r.window_start == pd.Timedelta(minutes=10)
        assert r.error_rate == pytest.approx(row.errors / row.requests)
