"""Distributed fetching of object records from a collection API.

The id list is a DataFrame; its partitions are fetched in parallel on the
executors, each task running a bounded thread pool over its ids.  The transport is
injected (a factory called once per task), so the same job runs against the real
API, a replay of logged responses or an in-process fake in tests.  Every request
yields one row (status, body, error, timing); nothing is dropped, and records and
rejects are split afterwards with the same OK rule as the response log.

Spark may run a task more than once (retries, speculation, recomputation), which
would repeat requests; :func:`fetch_to_table` therefore saves the responses once
and downstream steps read the saved copy.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = ("object_id bigint, requested_at timestamp_ntz, received_at timestamp_ntz, "
                "http_status int, latency_ms int, body string, error string, attempts int")

# Statuses worth retrying: rate limiting and transient server errors.
RETRYABLE_STATUSES = (429, 500, 502, 503, 504)


class Transport(Protocol):
    def get(self, object_id: int, timeout: float) -> tuple[int, str]:
        """Return (status, body) or raise on a transport failure."""


class HttpTransport:
    """GET ``<base_url>/<id>`` with the standard library."""

    def __init__(self, base_url: str):
        self.base_url = base_url.rstrip("/")

    def get(self, object_id: int, timeout: float) -> tuple[int, str]:
        try:
            with urllib.request.urlopen(f"{self.base_url}/{object_id}", timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def fetch_one(transport: Transport, object_id: int, timeout: float, retries: int,
              backoff: float, pacer: "_Pacer | None" = None) -> dict:
    """One logical request with bounded retries; the last attempt is reported.

    A pacer, when given, is waited on before each attempt, outside the latency timing.
    """
    attempt = 0
    while True:
        attempt += 1
        if pacer is not None:
            pacer.wait()
        started = _now()
        t0 = time.monotonic()
        try:
            status, body = transport.get(int(object_id), timeout)
            error = None
        except Exception as exc:  # transport failures become rows, never task failures
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        latency = int((time.monotonic() - t0) * 1000)
        retry = (status is None or status in RETRYABLE_STATUSES) and attempt <= retries
        if not retry:
            return {"object_id": int(object_id), "requested_at": started, "received_at": _now(),
                    "http_status": status, "latency_ms": latency if status is not None else None,
                    "body": body, "error": error, "attempts": attempt}
        time.sleep(backoff * (2 ** (attempt - 1)))


class _Pacer:
    """Spaces request starts so one task issues at most ``rate`` requests per second."""

    def __init__(self, rate: float | None):
        self.interval = 1.0 / rate if rate else 0.0
        self.lock = threading.Lock()
        self.next_at = time.monotonic()

    def wait(self) -> None:
        if not self.interval:
            return
        with self.lock:
            now = time.monotonic()
            start = max(now, self.next_at)
            self.next_at = start + self.interval
        if start > now:
            time.sleep(start - now)


def fetch_objects(ids: DataFrame, transport_factory: Callable[[], Transport], id_column: str = "object_id",
                  partitions: int | None = None, max_workers: int = 16, timeout: float = 10.0,
                  retries: int = 2, backoff: float = 0.5,
                  max_requests_per_second: float | None = None) -> DataFrame:
    """One response row per id, fetched in parallel across executors.

    Concurrency against the API is ``partitions x max_workers``; size both to the
    API's rate limit, not to the cluster.  ``max_requests_per_second`` caps the total
    request rate: each of the ``partitions`` tasks paces itself to its share.
    """
    if max_requests_per_second is not None and not partitions:
        raise ValueError("a request-rate cap needs an explicit partition count")
    task_rate = max_requests_per_second / partitions if max_requests_per_second else None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        pacer = _Pacer(task_rate)
        with ThreadPoolExecutor(max_workers=max_workers) as pool:
            for pdf in batches:
                rows = list(pool.map(lambda i: fetch_one(transport, i, timeout, retries, backoff, pacer),
                                     pdf[id_column].tolist()))
                out = pd.DataFrame(rows, columns=["object_id", "requested_at", "received_at", "http_status",
                                                  "latency_ms", "body", "error", "attempts"])
                yield out.astype({"http_status": "Int32", "latency_ms": "Int32", "attempts": "int32"})

    src = ids.select(F.col(id_column).alias(id_column)).where(F.col(id_column).isNotNull())
    if partitions:
        src = src.repartition(partitions, id_column)
    return src.mapInPandas(run, FETCH_SCHEMA)


def fetch_to_table(ids: DataFrame, transport_factory: Callable[[], Transport], path: str, **kwargs) -> DataFrame:
    """Fetch and save the responses once at ``path``; returns the saved table."""
    fetch_objects(ids, transport_factory, **kwargs).write.mode("errorifexists").parquet(path)
    return ids.sparkSession.read.parquet(path)
