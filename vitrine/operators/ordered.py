"""Previous-row values along a global or per-group ordering.

Per group this is a plain ``lag`` window.  Without groups a window would pull every
row into one task, so the rows are range-partitioned on the sort key instead: each
range bucket computes its ``lag`` locally, and the first row of each bucket takes
the last row of the nearest non-empty preceding bucket from a table of one row per
bucket (bounded by the bucket count, hence safe to broadcast).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import work_root


def with_previous(df: DataFrame, order_by: Sequence[str], values: Sequence[str],
                  partition_by: Sequence[str] = (), buckets: int | None = None,
                  prefix: str = "prev_", flag_next: bool = False) -> DataFrame:
    """Add ``<prefix><value>`` = the value of the previous row in order (NULL for the first).

    ``order_by`` names ascending sort columns (NULLs first) and must give a total order
    for deterministic results.  With ``flag_next``
    a boolean ``_has_next`` tells whether a following row exists in the same partition.
    """
    order_by = list(order_by)
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(*order_by)
        out = df.withColumns({f"{prefix}{v}": F.lag(v).over(w) for v in values})
        if flag_next:
            out = out.withColumn("_has_next", F.lead(F.lit(True)).over(w).isNotNull())
        return out
    spark = df.sparkSession
    work_root(spark)  # makes sure the session has a checkpoint folder
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range buckets are materialised once so that both uses see the same assignment.
    ranged = df.repartitionByRange(n, *order_by).withColumn("_b", F.spark_partition_id()).checkpoint()
    w = Window.partitionBy("_b").orderBy(*order_by)
    local = ranged.withColumns({f"{prefix}{v}": F.lag(v).over(w) for v in values}) \
        .withColumn("_rn", F.row_number().over(w))
    if flag_next:
        local = local.withColumn("_local_next", F.lead(F.lit(True)).over(w).isNotNull())
    order_struct = F.struct(*[F.col(c) for c in order_by])
    last = ranged.groupBy("_b").agg(F.max_by(F.struct(*values), order_struct).alias("_last"))
    edges_w = Window.orderBy("_b")
    edges = last.withColumn("_prev_last", F.lag("_last").over(edges_w)) \
        .withColumn("_bucket_has_next", F.lead(F.lit(True)).over(edges_w).isNotNull())
    joined = local.join(F.broadcast(edges.select("_b", "_prev_last", "_bucket_has_next")), "_b", "left")
    fixed = joined.withColumns({
        f"{prefix}{v}": F.when(F.col("_rn") == 1, F.col(f"_prev_last.{v}")).otherwise(F.col(f"{prefix}{v}"))
        for v in values})
    if flag_next:
        fixed = fixed.withColumn("_has_next", F.col("_local_next") | F.col("_bucket_has_next")) \
            .drop("_local_next")
    return fixed.drop("_b", "_rn", "_prev_last", "_bucket_has_next")

