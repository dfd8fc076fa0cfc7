"""Tables that are replaced as a whole, version by version.

A table is a folder.  Each load writes a complete new version next to the old ones and then creates one
small marker file, which publishes it.  Readers take the newest published version, so a load that stops at
any step leaves them the old one, and a reader that has begun keeps the files it reads.

Versions are never deleted here, since a reader may still need them; :func:`unused_versions` names those
that a clean-up job can remove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _names(spark: SparkSession, folder: str) -> list[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []


def published_versions(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the published versions, the current one last."""
    return sorted(int(n) for n in _names(spark, f"{table}/published") if n.isdigit())


def publish(rows: DataFrame, table: str) -> DataFrame:
    """Make ``rows`` the new contents of ``table`` and return them as stored.

    Of two loads that run at the same time, the one that ends first is published; the other raises an
    error and changes nothing.
    """
    spark = rows.sparkSession
    before = published_versions(spark, table)
    written = [int(n.removeprefix("version-")) for n in _names(spark, table) if n.startswith("version-")]
    number = max([0, *before, *written]) + 1
    rows.write.mode("errorifexists").parquet(f"{table}/version-{number}")
    if published_versions(spark, table) != before:
        raise RuntimeError(f"{table} was replaced by another load; version {number} is not published")
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/published/{number}")
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).create(marker, False).close()
    return spark.read.parquet(f"{table}/version-{number}")


def current(spark: SparkSession, table: str) -> DataFrame | None:
    """The table's current contents, or None if nothing was published yet."""
    versions = published_versions(spark, table)
    return spark.read.parquet(f"{table}/version-{versions[-1]}") if versions else None


def unused_versions(spark: SparkSession, table: str) -> list[str]:
    """Folders of older versions and of loads that were not published."""
    newest = published_versions(spark, table)[-1:]
    return sorted(f"{table}/{n}" for n in _names(spark, table)
                  if n.startswith("version-") and int(n.removeprefix("version-")) not in newest)
