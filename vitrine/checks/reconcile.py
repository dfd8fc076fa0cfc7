"""Checks comparing two tables: references, set equality, counts and aggregates.

Each side is aggregated on its own (partial aggregation before the shuffle) and the
small per-group results are then full-outer joined, so the join never sees raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.checks.core import col, where


def relationships_where(child: DataFrame, column: str, parent: DataFrame, field: str,
                        from_condition=None, to_condition=None) -> DataFrame:
    """Child rows with a non-NULL key that has no parent (each side filtered first).

    Duplicated child rows are all reported.
    """
    kids = where(child, from_condition).where(col(column).isNotNull())
    parents = where(parent, to_condition).select(col(field).alias("_parent_key")).distinct()
    return kids.join(parents, col(column) == F.col("_parent_key"), "left_anti")


def equality(a: DataFrame, b: DataFrame, compare_columns: Sequence[str] | None = None) -> DataFrame:
    """Symmetric set difference tagged ``which_diff`` = ``a_minus_b`` / ``b_minus_a``."""
    cols = list(compare_columns) if compare_columns else a.columns
    left, right = a.select(*cols), b.select(*cols)
    return (left.subtract(right).withColumn("which_diff", F.lit("a_minus_b"))
            .unionByName(right.subtract(left).withColumn("which_diff", F.lit("b_minus_a"))))


def equality_score(diff: DataFrame) -> DataFrame:
    """Failure score of :func:`equality`: rows plus the absolute imbalance between the tags."""
    return diff.agg((F.count(F.lit(1)) + F.abs(F.count_if(F.col("which_diff") == "a_minus_b")
                                               - F.count_if(F.col("which_diff") == "b_minus_a")))
                    .alias("score"))


def cardinality_equality(a: DataFrame, column: str, b: DataFrame, field: str,
                         value_name: str = "value") -> DataFrame:
    """(value, count) pairs present on one side only; NULL values compare equal."""
    ca = a.groupBy(col(column).alias(value_name)).agg(F.count(F.lit(1)).alias("n"))
    cb = b.groupBy(col(field).alias(value_name)).agg(F.count(F.lit(1)).alias("n"))
    return equality(ca, cb)


def _counts(df: DataFrame, group_by: Sequence[str], name: str) -> DataFrame:
    if group_by:
        return df.groupBy(*group_by).agg(F.count(F.lit(1)).alias(name))
    return df.agg(F.count(F.lit(1)).alias(name))


def _full_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    if not keys:
        return left.crossJoin(right)
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    joined = left.join(right, cond, "full")
    return joined.select(*[F.coalesce(left[k], right[k]).alias(k) for k in keys],
                         *[c for c in left.columns if c not in keys],
                         *[c for c in right.columns if c not in keys])


def equal_rowcount(a: DataFrame, b: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """All groups with both counts and ``diff``; the score sums ``diff`` over groups on both sides."""
    joined = _full_join(_counts(a, group_by, "count_a"), _counts(b, group_by, "count_b"), group_by)
    diff = F.when(F.col("count_a").isNull() | F.col("count_b").isNull(), F.lit(0)) \
        .otherwise(F.abs(F.col("count_a") - F.col("count_b")))
    return joined.withColumn("diff", diff)


def fewer_rows_than(a: DataFrame, b: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups with counts and a score: the excess of A over B, 1 when equal, else 0."""
    joined = _full_join(_counts(a, group_by, "count_a"), _counts(b, group_by, "count_b"), group_by)
    ca, cb = F.coalesce(F.col("count_a"), F.lit(0)), F.coalesce(F.col("count_b"), F.lit(0))
    score = F.when(ca > cb, ca - cb).when(ca == cb, F.lit(1)).otherwise(F.lit(0))
    return joined.withColumn("score", score)


def equal_expression(a: DataFrame, expression: Column, b: DataFrame | None = None,
                     compare_expression: Column | None = None, group_by: Sequence[str] = (),
                     compare_group_by: Sequence[str] | None = None, row_condition=None,
                     compare_row_condition=None, tolerance: float = 0.0,
                     tolerance_percent: float | None = None) -> DataFrame:
    """Groups whose aggregate differs from the other side's beyond a tolerance.

    ``expression`` is an aggregate Column.  Unset ``compare_*`` arguments inherit the
    left's.  A missing side counts as 0.  ``tolerance_percent`` is a fraction of the
    left value.  NULL group keys do not match.
    """
    b = a if b is None else b
    compare_expression = expression if compare_expression is None else compare_expression
    compare_group_by = list(group_by) if compare_group_by is None else list(compare_group_by)
    compare_row_condition = row_condition if compare_row_condition is None else compare_row_condition
    left_data, right_data = where(a, row_condition), where(b, compare_row_condition)
    keys = [f"_g{i}" for i in range(len(group_by))]
    if group_by:
        left = left_data.groupBy(*[col(g).alias(k) for g, k in zip(group_by, keys)]).agg(
            expression.alias("expression"))
        right = right_data.groupBy(*[col(g).alias(k) for g, k in zip(compare_group_by, keys)]).agg(
            compare_expression.alias("compare_expression"))
        joined = left.join(right, keys, "full")
    else:
        joined = left_data.agg(expression.alias("expression")).crossJoin(
            right_data.agg(compare_expression.alias("compare_expression")))
    lv = F.coalesce(F.col("expression"), F.lit(0))
    rv = F.coalesce(F.col("compare_expression"), F.lit(0))
    diff = F.abs(lv - rv)
    if tolerance_percent is not None:
        ok = diff <= F.abs(lv) * F.lit(tolerance_percent)
        ok = ok | (lv <= 0)
    else:
        ok = diff <= F.lit(tolerance)
    out = joined.where(~ok)
    return out.select(*[F.col(k).alias(g) for k, g in zip(keys, group_by)], "expression",
                      "compare_expression")


def row_count_equal_other_table(a: DataFrame, b: DataFrame, factor: float = 1, group_by: Sequence[str] = (),
                                compare_group_by: Sequence[str] | None = None, row_condition=None,
                                compare_row_condition=None) -> DataFrame:
    """Row count (per group) differs from the other table's count times ``factor``."""
    return equal_expression(a, F.count(F.lit(1)), b, F.count(F.lit(1)) * F.lit(factor), group_by,
                            compare_group_by, row_condition, compare_row_condition)


def distinct_count_equal_other_table(a: DataFrame, column: str, b: DataFrame, compare_column: str,
                                     row_condition=None, compare_row_condition=None) -> DataFrame:
    return equal_expression(a, F.count_distinct(col(column)), b, F.count_distinct(col(compare_column)),
                            row_condition=row_condition, compare_row_condition=compare_row_condition)
