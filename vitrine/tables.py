"""Reading the raw tables of a catalogue folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.schemas import RAW_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a raw table; project tables use their declared schema, others the file's own."""
    reader = spark.read
    schema = RAW_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))
