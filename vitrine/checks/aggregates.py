"""Aggregate and uniqueness checks, per group or over the whole table.

Aggregates are computed with partial (map-side) aggregation, so a hot group costs
one partial row per input partition.  Ungrouped checks return at most one row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.checks.core import bounds, col, group_violations, where


def _groups(group_by: Sequence[str] | str | None) -> list[str]:
    if group_by is None:
        return []
    return [group_by] if isinstance(group_by, str) else list(group_by)


# ----------------------------------------------------------------------------- uniqueness

def unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Key combinations occurring more than once; NULLs group as equal."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def compound_unique(df: DataFrame, columns: Sequence[str], ignore_row_if: str = "all_values_are_missing",
                    row_condition=None) -> DataFrame:
    """Combinations occurring more than once with ``n_records``, skipping rows where all
    (default) or any key column is NULL; otherwise NULL is a value."""
    nulls = [col(c).isNull() for c in columns]
    if ignore_row_if == "all_values_are_missing":
        skip = reduce(lambda a, b: a & b, nulls)
    elif ignore_row_if == "any_value_is_missing":
        skip = reduce(lambda a, b: a | b, nulls)
    else:
        raise ValueError("ignore_row_if must be 'all_values_are_missing' or 'any_value_is_missing'")
    return unique_combination(where(df, row_condition).where(~skip), columns)


def values_unique(df: DataFrame, column: str, row_condition=None) -> DataFrame:
    return compound_unique(df, [column], row_condition=row_condition)


# ----------------------------------------------------------------------------- presence

def at_least_one(df: DataFrame, column: str, group_by: Sequence[str] | None = None) -> DataFrame:
    """Groups with no non-NULL value."""
    return group_violations(df, _groups(group_by), {"n_present": F.count(col(column))},
                            F.col("n_present") > 0)


def not_constant(df: DataFrame, column: str, group_by: Sequence[str] | None = None) -> DataFrame:
    """Groups whose non-NULL values have exactly one distinct value (all NULL passes)."""
    return group_violations(df, _groups(group_by),
                            {"distinct_values": F.count_distinct(col(column))},
                            F.col("distinct_values") != 1)


def not_null_proportion(df: DataFrame, column: str, at_least: float, at_most: float = 1.0,
                        group_by: Sequence[str] | None = None) -> DataFrame:
    """Groups whose share of non-NULL values lies outside [at_least, at_most]."""
    share = F.try_divide(F.count(col(column)).cast("double"), F.count(F.lit(1)).cast("double"))
    return group_violations(df, _groups(group_by), {"proportion": share},
                            bounds(F.col("proportion"), at_least, at_most))


# ----------------------------------------------------------------------------- aggregate bounds

def _stat(kind: str, c: Column, quantile: float | None = None) -> Column:
    if kind == "min":
        return F.min(c)
    if kind == "max":
        return F.max(c)
    if kind == "sum":
        return F.sum(c)
    if kind == "mean":
        return F.avg(c)
    if kind == "stdev":
        return F.stddev_samp(c)
    if kind == "median":
        return F.percentile(c.cast("double"), 0.5)
    if kind == "quantile":
        if quantile is None:
            raise ValueError("quantile is required")
        return F.percentile(c.cast("double"), quantile)
    raise ValueError(f"unknown statistic {kind!r}")


def stat_between(df: DataFrame, column: str, statistic: str, min_value=None, max_value=None,
                 group_by: Sequence[str] | None = None, row_condition=None, strictly: bool = False,
                 quantile: float | None = None) -> DataFrame:
    """Groups whose min, max, sum, mean, stdev (sample), median or quantile is out of bounds.

    Median and quantiles are exact with linear interpolation.  A NULL statistic passes.
    """
    return group_violations(df, _groups(group_by), {statistic: _stat(statistic, col(column), quantile)},
                            bounds(F.col(statistic), min_value, max_value, strictly), row_condition)


def distinct_count(df: DataFrame, column: str, op: str, value: int | None = None, min_value=None,
                   max_value=None, group_by: Sequence[str] | None = None, row_condition=None,
                   strictly: bool = False) -> DataFrame:
    """Groups whose distinct non-NULL count violates ``=``, ``>``, ``<`` or ``between``."""
    dc = F.col("distinct_count")
    pred = {"=": lambda: dc == value, ">": lambda: dc > value, "<": lambda: dc < value,
            "between": lambda: bounds(dc, min_value, max_value, strictly)}[op]()
    return group_violations(df, _groups(group_by), {"distinct_count": F.count_distinct(col(column))},
                            pred, row_condition)


def proportion_unique_between(df: DataFrame, column: str, min_value=None, max_value=None,
                              group_by: Sequence[str] | None = None, row_condition=None,
                              strictly: bool = False) -> DataFrame:
    """Groups whose distinct-to-non-NULL ratio is out of bounds."""
    ratio = F.try_divide(F.count_distinct(col(column)).cast("double"), F.count(col(column)).cast("double"))
    return group_violations(df, _groups(group_by), {"proportion": ratio},
                            bounds(F.col("proportion"), min_value, max_value, strictly), row_condition)


def row_count_between(df: DataFrame, min_value=None, max_value=None, group_by: Sequence[str] | None = None,
                      row_condition=None, strictly: bool = False) -> DataFrame:
    return group_violations(df, _groups(group_by), {"n": F.count(F.lit(1))},
                            bounds(F.col("n"), min_value, max_value, strictly), row_condition)


def row_count_equal(df: DataFrame, value: int, group_by: Sequence[str] | None = None,
                    row_condition=None) -> DataFrame:
    return group_violations(df, _groups(group_by), {"n": F.count(F.lit(1))}, F.col("n") == value,
                            row_condition)


def multicolumn_sum_equal(df: DataFrame, columns: Sequence[str], sum_total: float | str,
                          group_by: Sequence[str] | None = None, row_condition=None) -> DataFrame:
    """Groups where the sum of the column totals differs from a number or a column's total."""
    total = reduce(lambda a, b: a + b, [F.coalesce(F.sum(col(c)), F.lit(0)) for c in columns])
    target = F.sum(col(sum_total)) if isinstance(sum_total, str) else F.lit(sum_total)
    return group_violations(df, _groups(group_by), {"total": total, "expected": target},
                            F.col("total") == F.col("expected"), row_condition)


# ----------------------------------------------------------------------------- value sets

def _distinct_values(df: DataFrame, column: str, row_condition) -> DataFrame:
    return where(df, row_condition).select(col(column).alias("value")).distinct()


def _set_frame(df: DataFrame, values: Sequence) -> DataFrame:
    spark = df.sparkSession
    field = df.schema[df.columns[0]].dataType if df.columns else None
    frame = spark.createDataFrame([(v,) for v in values], ["value"])
    return frame.select(F.col("value").cast(field).alias("value")) if field is not None else frame


def distinct_values_in_set(df: DataFrame, column: str, value_set: Sequence, row_condition=None) -> DataFrame:
    """Observed distinct values not in the set (an observed NULL fails)."""
    observed = _distinct_values(df, column, row_condition)
    allowed = _set_frame(observed, value_set)
    return observed.join(F.broadcast(allowed), observed["value"].eqNullSafe(allowed["value"]), "left_anti") \
        .withColumn("direction", F.lit("observed_not_in_set"))


def distinct_values_contain_set(df: DataFrame, column: str, value_set: Sequence,
                                row_condition=None) -> DataFrame:
    """Set values never observed."""
    observed = _distinct_values(df, column, row_condition)
    wanted = _set_frame(observed, value_set)
    return wanted.join(observed, wanted["value"].eqNullSafe(observed["value"]), "left_anti") \
        .withColumn("direction", F.lit("set_not_observed"))


def distinct_values_equal_set(df: DataFrame, column: str, value_set: Sequence, row_condition=None) -> DataFrame:
    """Both directions of the difference between observed values and the set."""
    return distinct_values_in_set(df, column, value_set, row_condition).unionByName(
        distinct_values_contain_set(df, column, value_set, row_condition))


def most_common_value_in_set(df: DataFrame, column: str, value_set: Sequence, top_n: int = 1,
                             row_condition=None) -> DataFrame:
    """The value ranked exactly ``top_n`` by frequency (ties by value) when it is outside the set.

    NULL values are not ranked.  Returns (value, n) or no row.
    """
    counts = (where(df, row_condition).where(col(column).isNotNull())
              .groupBy(col(column).alias("value")).agg(F.count(F.lit(1)).alias("n")))
    ranked = counts.orderBy(F.col("n").desc(), F.col("value").asc()).offset(top_n - 1).limit(1)
    return ranked.where(~F.col("value").isin(list(value_set)))


def consistent_casing(df: DataFrame, column: str, display_inconsistent_columns: bool = True) -> DataFrame:
    """Values that occur in more than one letter case.

    With ``display_inconsistent_columns`` one row per lower-cased value with its number
    of distinct spellings.  Otherwise one summary row when any value is inconsistent or
    any value is NULL.
    """
    distinct = df.select(col(column).alias("value")).distinct()
    per_lower = (distinct.where(F.col("value").isNotNull()).groupBy(F.lower("value").alias("value_lower"))
                 .agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") > 1))
    if display_inconsistent_columns:
        return per_lower
    inconsistent = per_lower.agg(F.count(F.lit(1)).alias("inconsistent_values"))
    nulls = distinct.agg(F.count_if(F.col("value").isNull()).alias("null_values"))
    return inconsistent.crossJoin(nulls).where("inconsistent_values > 0 OR null_values > 0")
