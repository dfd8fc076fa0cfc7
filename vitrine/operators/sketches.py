"""Approximate aggregates for one-pass monitoring at scale.

* Distinct counts use a mergeable theta sketch, which holds the values' hashes themselves
  up to its size, so small groups are counted exactly.
* Quantiles use Spark's ``percentile_approx`` (Greenwald-Khanna summary) whose rank
  error is bounded by ``1 / accuracy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the number of hashes kept: groups below 2**14 distinct values are exact, larger
# ones have a relative error of about 0.8%.
LG_K = 14


def approx_distinct(df: DataFrame, group_by: Sequence[str], column: str, name: str = "approx_distinct",
                    lg_k: int = LG_K) -> DataFrame:
    """Estimated distinct non-NULL values of ``column`` per group, in one pass."""
    return (df.where(F.col(column).isNotNull()).groupBy(*group_by)
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg(F.col(column), lg_k)).alias(name)))


def approx_quantiles(df: DataFrame, group_by: Sequence[str], column: str, quantiles: Sequence[float],
                     names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Observed values at (approximately) the given quantiles per group, plus ``n``."""
    q = F.percentile_approx(F.col(column), list(quantiles), accuracy)
    agg = df.where(F.col(column).isNotNull()).groupBy(*group_by).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    cols: list[Column] = [F.col(c) for c in group_by] + [F.col("n")]
    cols += [F.col("_q")[i].alias(name) for i, name in enumerate(names)]
    return agg.select(*cols)
