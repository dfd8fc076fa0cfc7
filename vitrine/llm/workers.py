"""Making this package importable in Spark's Python workers."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the package to the executors, once per application.

    Nothing is sent when it was submitted as an archive (``--py-files``) or when PYTHONPATH, which
    workers inherit, names its folder.
    """
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    root = os.path.dirname(package)
    known = [os.path.abspath(p) for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    application = spark.sparkContext.applicationId
    if application in _shipped or root in known or not os.path.isdir(package):
        return
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="package-"), os.path.basename(package)),
                                  "zip", root, os.path.basename(package))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(application)


def map_batches(rows: DataFrame, function, schema: str) -> DataFrame:
    """``rows.mapInArrow(function, schema)`` with the package available to the workers."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(function, schema)


@contextmanager
def small_batches(spark: SparkSession, size: int = 1 << 22) -> Iterator[None]:
    """Jobs run inside send their workers batches of about ``size`` bytes, or one row if that is longer.

    By default a batch is a number of rows, so its memory would grow with the length of the texts.
    """
    before = spark.conf.get(_BATCH_BYTES)
    spark.conf.set(_BATCH_BYTES, str(size))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES, before)
