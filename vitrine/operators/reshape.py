"""Reshaping, key and cleaning operators over DataFrames."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


# ----------------------------------------------------------------------------- deduplicate

def deduplicate(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """First row per key under an ordering (give explicit NULL ordering in ``order_by``).

    The top-1 filter is applied before and after the shuffle, so a hot key costs one
    row per input partition in the final task.  Ties keep an arbitrary row.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


# ----------------------------------------------------------------------------- union by name

def union_relations(relations: Sequence[DataFrame], names: Sequence[str] | None = None,
                    column_override: dict[str, str] | None = None, include: Sequence[str] = (),
                    exclude: Sequence[str] = (), source_column_name: str | None = "_source_relation",
                    where: str | None = None) -> DataFrame:
    """UNION ALL by name over the superset of columns, NULL-filling missing ones.

    The first type seen for a column wins unless ``column_override`` names one.
    ``include`` and ``exclude`` match case-insensitively and are mutually exclusive.
    A source column records which input a row came from; ``where`` filters each input.
    """
    if include and exclude:
        raise ValueError("include and exclude are mutually exclusive")
    if not relations:
        raise ValueError("at least one relation is required")
    names = list(names) if names is not None else [f"relation_{i}" for i in range(len(relations))]
    inc = {c.lower() for c in include}
    exc = {c.lower() for c in exclude}
    override = {k.lower(): v for k, v in (column_override or {}).items()}
    order: list[str] = []
    types: dict[str, T.DataType | str] = {}
    seen: dict[str, str] = {}
    for rel in relations:
        for field in rel.schema.fields:
            key = field.name.lower()
            if (inc and key not in inc) or key in exc:
                continue
            if key not in seen:
                seen[key] = field.name
                order.append(key)
                types[key] = override.get(key, field.dataType)
    parts = []
    for name, rel in zip(names, relations):
        present = {f.name.lower(): f.name for f in rel.schema.fields}
        data = rel.where(where) if where else rel
        cols = []
        if source_column_name:
            cols.append(F.lit(name).alias(source_column_name))
        for key in order:
            target = types[key]
            src = F.col(present[key]) if key in present else F.lit(None)
            cols.append(src.cast(target).alias(seen[key]))
        parts.append(data.select(*cols))
    return reduce(lambda a, b: a.unionByName(b), parts)


def like_matcher(pattern: str) -> re.Pattern:
    """Case-insensitive matcher of a SQL LIKE pattern (``%`` any run, ``_`` one character)."""
    regex = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in pattern)
    return re.compile(f"^{regex}$", re.IGNORECASE | re.DOTALL)


def relations_by_pattern(spark: SparkSession, schema_pattern: str, table_pattern: str,
                         exclude: str = "") -> list[tuple[str, str]]:
    """(database, table) pairs whose names match SQL LIKE patterns, case-insensitively,
    minus those matching ``exclude``.  Reads only catalog metadata."""
    s_re, t_re = like_matcher(schema_pattern), like_matcher(table_pattern)
    x_re = like_matcher(exclude) if exclude else None
    found = []
    for db in spark.catalog.listDatabases():
        if not s_re.match(db.name):
            continue
        for tbl in spark.catalog.listTables(db.name):
            if t_re.match(tbl.name) and not (x_re and x_re.match(tbl.name)):
                found.append((db.name, tbl.name))
    return sorted(found)


def paths_by_pattern(paths: Sequence[str], table_pattern: str, exclude: str = "") -> list[str]:
    """File-based variant: table paths whose base name matches a LIKE pattern, case-insensitively."""
    def base(p: str) -> str:
        return p.rstrip("/").rsplit("/", 1)[-1].split(".", 1)[0]
    t_re = like_matcher(table_pattern)
    x_re = like_matcher(exclude) if exclude else None
    return sorted(p for p in paths if t_re.match(base(p)) and not (x_re and x_re.match(base(p))))


def union_tables_by_pattern(spark: SparkSession, schema_pattern: str, table_pattern: str,
                            exclude: str = "", **union_args) -> DataFrame:
    """Union by name every catalog table whose schema and name match the patterns."""
    found = relations_by_pattern(spark, schema_pattern, table_pattern, exclude)
    if not found:
        raise ValueError(f"no table matches {schema_pattern}.{table_pattern}")
    rels = [spark.table(f"`{db}`.`{t}`") for db, t in found]
    return union_relations(rels, names=[f"{db}.{t}" for db, t in found], **union_args)


# ----------------------------------------------------------------------------- pivot / unpivot

def pivot(df: DataFrame, group_by: Sequence[str], column: str, values: Sequence, agg: str = "sum",
          cmp: str = "=", prefix: str = "", suffix: str = "", then_value=1, else_value=0,
          names: Sequence[str] | None = None, distinct: bool = False) -> DataFrame:
    """One conditional aggregate per value: ``agg(CASE WHEN column cmp value THEN then ELSE else)``.

    With the defaults a group with no match gets 0 (``DataFrame.pivot`` would give NULL).
    Columns are called prefix + value + suffix, or by ``names`` in the order of the values.
    """
    fn = {"sum": F.sum, "max": F.max, "min": F.min, "avg": F.avg, "count": F.count}[agg]
    ops = {"=": lambda a, b: a == b, "!=": lambda a, b: a != b, "<>": lambda a, b: a != b,
           ">": lambda a, b: a > b, "<": lambda a, b: a < b, ">=": lambda a, b: a >= b,
           "<=": lambda a, b: a <= b}
    if cmp not in ops:
        raise ValueError(f"unsupported comparison {cmp!r}")
    aggs = []
    for v, name in zip(values, names or [f"{prefix}{v}{suffix}" for v in values], strict=True):
        expr = F.when(ops[cmp](F.col(column), F.lit(v)), F.lit(then_value)).otherwise(F.lit(else_value))
        if distinct:
            once = {"count": F.count_distinct(expr), "sum": F.sum_distinct(expr),
                    "avg": F.sum_distinct(expr) / F.count_distinct(expr)}
            expr = once.get(agg, fn(expr))
        else:
            expr = fn(expr)
        aggs.append(expr.alias(name))
    return df.groupBy(*group_by).agg(*aggs)


def unpivot(df: DataFrame, exclude: Sequence[str] = (), remove: Sequence[str] = (), cast_to: str = "string",
            field_name: str = "field_name", value_name: str = "value") -> DataFrame:
    """Columns to rows in one scan: ``exclude`` are the id columns, ``remove`` are dropped.

    Values are cast to one type and NULLs are kept.  Booleans become 'true'/'false'.
    """
    ids = list(exclude)
    drop = {c.lower() for c in remove} | {c.lower() for c in ids}
    fields = [c for c in df.columns if c.lower() not in drop]
    if not fields:
        raise ValueError("no columns left to unpivot")
    casted = df.select(*ids, *[F.col(c).cast(cast_to).alias(c) for c in fields])
    return casted.unpivot(ids, fields, field_name, value_name)


# ----------------------------------------------------------------------------- projection and cleaning

def star(df: DataFrame, except_: Sequence[str] = (), prefix: str = "", suffix: str = "",
         relation_alias: str | None = None) -> DataFrame:
    """All columns except a case-insensitive list, in order, optionally renamed."""
    drop = {c.lower() for c in except_}
    cols = []
    for c in df.columns:
        if c.lower() in drop:
            continue
        ref = F.col(f"{relation_alias}.`{c}`") if relation_alias else F.col(f"`{c}`")
        cols.append(ref.alias(f"{prefix}{c}{suffix}"))
    return df.select(*cols)


def blank_strings_to_null(df: DataFrame) -> DataFrame:
    """Every string column: a value exactly '' becomes NULL; other values are unchanged."""
    return df.withColumns({f.name: F.nullif(F.col(f"`{f.name}`"), F.lit(""))
                           for f in df.schema.fields if isinstance(f.dataType, T.StringType)})


def column_value_counts(df: DataFrame, column: str, max_records: int | None = None,
                        where: str | None = None) -> DataFrame:
    """Distinct values with their row counts, most frequent first, then by value (NULL last)."""
    data = df.where(where) if where else df
    out = (data.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("value").asc_nulls_last()))
    return out.limit(max_records) if max_records else out


def ranked_column_values(df: DataFrame, columns: Sequence[str], key: str, order_by: Sequence[Column] | None = None,
                         default: str | None = None) -> DataFrame:
    """The distinct values of several text columns in a chosen order: (column_name, value, n, rank).

    ``n`` counts the distinct ``key``s that have the value in any row; NULL and '' are no values.
    ``order_by`` may use ``value`` and ``n``: most frequent first by default, then by value.  A column
    without values gives one row with the value ``default`` and n = 0, or none without a default.
    """
    order = list(order_by or (F.col("n").desc(), F.col("value")))
    pairs = df.select(F.col(key).alias("_key"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.nullif(F.col(c), F.lit("")).alias("value")) for c in columns])))
    counts = pairs.where("value is not null").groupBy("column_name", "value").agg(F.count_distinct("_key").alias("n"))
    if default is not None:
        names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
        empty = names.join(counts.select("column_name").distinct(), "column_name", "left_anti")
        counts = counts.union(empty.select("column_name", F.lit(default), F.lit(0).cast("long")))
    return counts.withColumn("rank", F.row_number().over(Window.partitionBy("column_name").orderBy(*order)).cast("long"))


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """``generated_number`` 1..n; n <= 0 is an error."""
    if upper_bound is None or upper_bound <= 0:
        raise ValueError(f"upper_bound must be positive, got {upper_bound}")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


def series_to(bound: DataFrame, column: str) -> DataFrame:
    """``generated_number`` 1..n where n is the single value in ``bound[column]``.

    The series is built inside the plan (no value travels through the driver);
    a bound at most 0 raises at run time.
    """
    n = F.col(column)
    checked = F.when(n > 0, n).otherwise(F.raise_error(F.concat(
        F.lit("series bound must be positive, got "), F.coalesce(n.cast("string"), F.lit("NULL")))))
    return bound.select(F.explode(F.sequence(F.lit(1).cast("bigint"), checked.cast("bigint")))
                        .alias("generated_number"))
