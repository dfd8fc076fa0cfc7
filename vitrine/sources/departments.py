"""The department listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_departments(departments: DataFrame) -> DataFrame:
    """Raw departments table as loaded: drop all-NULL entries, rename the display name.

    Entries are kept as delivered: no trimming and no deduplication.
    """
    return (departments.where(F.col("departmentId").isNotNull() | F.col("displayName").isNotNull())
            .select("departmentId", F.col("displayName").alias("departmentName")))


def departments_from_listing(body: DataFrame, column: str = "body") -> DataFrame:
    """Departments from raw bodies of the departments endpoint (``{"departments": [...]}``)."""
    schema = "struct<departments: array<struct<departmentId: bigint, displayName: string>>>"
    entries = body.select(F.explode(F.from_json(column, schema).getField("departments")).alias("d"))
    return clean_departments(entries.where(F.col("d").isNotNull()).select("d.*"))
