"""Intermediate tables of multi-step jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_written: set[str] = set()


def stored(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet and read them back.

    What the job shuffled is deleted when it ends, so the steps of a long job need the disk of their
    largest step, not of all together.  If an executor is lost later, the written table is read again.
    """
    conf = rows.sparkSession.conf
    before = conf.get(_CLEANUP, "false")
    conf.set(_CLEANUP, "true")
    try:
        rows.write.option("compression", "zstd").parquet(path)
        _written.add(path)
    finally:
        conf.set(_CLEANUP, before)
    return rows.sparkSession.read.parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a table that ``stored`` wrote in this process and that no later step reads."""
    _written.remove(path)  # an error for any other path
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
