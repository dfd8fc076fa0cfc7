"""Distributed fetch against an in-process transport (responses made up for the test)."""

import json
import threading

from pyspark import cloudpickle
from pyspark.sql import functions as F

from vitrine.sources import fetch, responses


class FakeTransport:
    """Made-up API: 200 records, a 404, a cut-off body, a flaky id and a dead connection."""

    def __init__(self):
        self.calls = {}
        self.lock = threading.Lock()

    def get(self, object_id, timeout):
        with self.lock:
            n = self.calls[object_id] = self.calls.get(object_id, 0) + 1
        if object_id == 4:
            return 404, json.dumps({"message": "Not Found"})
        if object_id == 5:
            return 200, '{"objectID": 5, "title": "Cut'
        if object_id == 6 and n == 1:
            return 503, "<html>busy</html>"
        if object_id == 7:
            raise ConnectionError("connection refused")
        return 200, json.dumps({"objectID": object_id, "title": f"T{object_id}"})


def _run(spark, path):
    cloudpickle.register_pickle_by_value(__import__(__name__))
    ids = spark.createDataFrame([(i,) for i in range(1, 9)] + [(None,)], "object_id bigint")
    return fetch.fetch_to_table(ids, FakeTransport, path=path, partitions=3, max_workers=4, retries=1,
                                backoff=0.0, timeout=1.0)


def test_fetch_twice_gives_identical_tables(spark, tmp_path):
    first = _run(spark, str(tmp_path / "a"))
    second = _run(spark, str(tmp_path / "b"))
    cols = ["object_id", "http_status", "body", "error", "attempts"]
    a = sorted(tuple(r) for r in first.select(*cols).collect())
    b = sorted(tuple(r) for r in second.select(*cols).collect())
    assert a == b
    by_id = {r[0]: r for r in a}
    assert sorted(by_id) == list(range(1, 9))
    assert by_id[6][1] == 200 and by_id[6][4] == 2          # retried once after a 503
    assert by_id[7][1] is None and "ConnectionError" in by_id[7][3] and by_id[7][4] == 2
    outcome = {r.object_id: r.outcome for r in first.withColumn("outcome", responses.outcome()).collect()}
    assert outcome == {1: "ok", 2: "ok", 3: "ok", 4: "not_found", 5: "invalid_body", 6: "ok",
                       7: "transport_error", 8: "ok"}
    assert first.where(F.col("requested_at") > F.col("received_at")).count() == 0


def test_fetch_respects_a_request_rate_cap(spark, tmp_path):
    import time
    cloudpickle.register_pickle_by_value(__import__(__name__))
    ids = spark.createDataFrame([(i,) for i in range(100, 140)], "object_id bigint")
    start = time.monotonic()
    out = fetch.fetch_objects(ids, FakeTransport, partitions=2, max_workers=8, retries=0, backoff=0.0,
                              max_requests_per_second=20).collect()
    assert len(out) == 40 and all(r.http_status == 200 for r in out)
    assert time.monotonic() - start >= 1.5  # 40 requests at 20 per second take about two seconds
