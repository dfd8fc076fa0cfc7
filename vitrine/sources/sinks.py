"""Table sinks: full refresh and keyed merge.

A full refresh replaces a table's contents while keeping its definition:

1. validate the new data against the existing definition (or create the table),
2. align columns by name and cast them to the table's types,
3. write the new contents to a staging location first, and only then
4. replace the table from the complete staged copy.

Tables are either catalog tables (``table=``) or folders of Parquet files (``path=``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.operators.reshape import deduplicate
from vitrine.session import new_run_dir


class SchemaMismatch(ValueError):
    """The new data cannot be loaded into the existing table definition."""


class ModelInputError(ValueError):
    """Loaded JSON texts that the models would skip or blank."""


def _existing_schema(spark: SparkSession, table: str | None, path: str | None) -> T.StructType | None:
    if table is not None:
        return spark.table(table).schema if spark.catalog.tableExists(table) else None
    try:
        return spark.read.parquet(path).schema
    except Exception as exc:  # a missing or empty folder means the table does not exist yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def align_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name (case-insensitive) and cast to its types.

    Raises :class:`SchemaMismatch` when a column is missing or the new data has
    columns the definition lacks.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    extra = sorted(set(present) - {f.name.lower() for f in schema.fields})
    if missing or extra:
        raise SchemaMismatch(f"missing columns {missing}, unexpected columns {extra}")
    return df.select(*[F.col(f"`{present[f.name.lower()]}`").cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def full_refresh(df: DataFrame, *, table: str | None = None, path: str | None = None,
                 staging_root: str | None = None) -> DataFrame:
    """Replace a table's contents with ``df``; create it when absent.

    When the table exists, the new contents are completely written to a staging folder
    before the target is touched, so a failing computation never touches the table; only
    the final copy can leave it incomplete, and the staged contents remain to repeat it.
    A new table is written in place.
    Returns the table as stored.
    """
    if (table is None) == (path is None):
        raise ValueError("give exactly one of table= and path=")
    spark = df.sparkSession
    schema = _existing_schema(spark, table, path)
    if schema is None:
        # A new table: the commit protocol publishes the files only when the job succeeds.
        if table is not None:
            df.write.saveAsTable(table)
            return spark.table(table)
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)
    data = align_to_schema(df, schema)
    root = staging_root or (path.rstrip("/") + "__staging" if path else None)
    if root is None:
        root = new_run_dir(spark, "staging")
    stage = f"{root}/{uuid.uuid4().hex}"
    data.write.mode("errorifexists").parquet(stage)
    staged = spark.read.parquet(stage)
    if table is not None:
        staged.write.insertInto(table, overwrite=True)
        return spark.table(table)
    staged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def merge_latest(existing: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Keyed merge: rows of ``updates`` replace rows of ``existing`` with the same key;
    keys only in ``existing`` keep their row.  Nothing is deleted."""
    kept = existing.join(updates.select(key).distinct(), key, "left_anti")
    return updates.unionByName(kept.select(*updates.columns))


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as exc:  # a missing folder means the table does not exist yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise


def merge_newest_into_buckets(updates: DataFrame, target: str, staging: str, key: str,
                              order_by: list, buckets: int = 64) -> None:
    """Merge ``updates`` into the Parquet table at ``target``, keeping the newest row per ``key``.

    The table is partitioned by ``_bucket = pmod(xxhash64(key), buckets)``.  Only the
    buckets that ``updates`` touch are read (dynamic partition pruning through a
    semi-join with the touched bucket list), merged and rewritten with dynamic partition
    overwrite; the merged buckets are first staged completely at ``staging``.  Rerunning
    with the same updates gives the same table, so a replayed batch is harmless.
    """
    spark = updates.sparkSession
    if updates.isEmpty():  # a batch without any record changes nothing
        return
    upd = updates.withColumn("_bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int"))
    if _exists(spark, target):
        placed = spark.read.parquet(target).limit(1000)
        if placed.where(F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)) != F.col("_bucket")).limit(1).count():
            raise ValueError(f"{target} was written with another number of buckets than {buckets}")
        touched = upd.select("_bucket").distinct()
        old = spark.read.parquet(target).join(F.broadcast(touched), "_bucket", "left_semi")
        combined = old.unionByName(upd)
    else:
        combined = upd
    # One writer task per bucket: each touched bucket is rewritten as one file set.
    newest = deduplicate(combined, [key], order_by).repartition("_bucket")
    newest.write.mode("overwrite").partitionBy("_bucket").parquet(staging)
    staged = spark.read.schema(newest.schema).parquet(staging)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_bucket").parquet(target))
