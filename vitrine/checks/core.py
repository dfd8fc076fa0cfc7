"""Check kernels.

A check returns the rows (or groups) that violate it, as a lazy ``DataFrame``;
an empty result means the check passes.  Three kernels cover almost every check:

* :func:`row_violations`     - rows where a predicate is false,
* :func:`group_violations`   - groups whose aggregates make a predicate false,
* :func:`bounds`             - the inclusive/strict range predicate both use.

Shared rules: ``row_condition`` filters rows first, and a predicate that evaluates
to NULL passes unless a check says otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    """A column name or an expression Column."""
    return F.col(c) if isinstance(c, str) else c


def where(df: DataFrame, row_condition: str | Column | None) -> DataFrame:
    """Apply an optional filter given as SQL text or a Column (as its own filter)."""
    if row_condition is None:
        return df
    cond = F.expr(row_condition) if isinstance(row_condition, str) else row_condition
    return df.where(cond)


def fails(predicate: Column, null_passes: bool = True) -> Column:
    """Condition selecting violating rows of ``predicate``."""
    return ~F.coalesce(predicate, F.lit(null_passes))


def bounds(expr: Column, min_value=None, max_value=None, strictly: bool = False) -> Column:
    """Range predicate; at least one bound is required."""
    if min_value is None and max_value is None:
        raise ValueError("at least one of min_value and max_value is required")
    pred = F.lit(True)
    lo = F.lit(min_value) if min_value is not None and not isinstance(min_value, Column) else min_value
    hi = F.lit(max_value) if max_value is not None and not isinstance(max_value, Column) else max_value
    if lo is not None:
        pred = pred & ((expr > lo) if strictly else (expr >= lo))
    if hi is not None:
        pred = pred & ((expr < hi) if strictly else (expr <= hi))
    return pred


def row_violations(df: DataFrame, predicate: Column, row_condition=None,
                   null_passes: bool = True) -> DataFrame:
    """Rows of ``df`` where ``predicate`` is false (NULL passes by default)."""
    return where(df, row_condition).where(fails(predicate, null_passes))


def group_violations(df: DataFrame, group_by: Sequence[str] | None, aggregates: dict[str, Column],
                     predicate, row_condition=None, null_passes: bool = True) -> DataFrame:
    """Groups whose aggregates violate ``predicate``.

    ``aggregates`` maps output names to aggregate expressions; ``predicate`` is a
    Column over those names (or a callable taking the aggregated frame's columns).
    Aggregation is partial before the shuffle, so hot groups stay cheap.
    """
    data = where(df, row_condition)
    aggs = [expr.alias(name) for name, expr in aggregates.items()]
    grouped = data.groupBy(*group_by).agg(*aggs) if group_by else data.agg(*aggs)
    pred = predicate(grouped) if callable(predicate) else predicate
    return grouped.where(fails(pred, null_passes))

